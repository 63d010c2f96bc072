"""Encoding text as the pieces of a byte-pair SentencePiece model, as a shortest path.

The model is compiled into a transducer.  Its first part escapes spaces; its second
reads characters along a tree of the pieces and writes a piece id at each node that
ends one; characters that no piece covers are written as bytes.  A byte-pair model
doesn't rank whole segmentations.  It has one right segmentation, which is known by its joints:
two pieces may stand side by side exactly if merging their characters alone gives back
the two.  Such a joint weighs nothing and any other is infinitely heavy, so the
shortest path in the tropical semiring is what the model's merges produce.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2

from tagsift.llm.chunks import Remembered, groups

MODEL_FILE = "piece_bpe_32k.model"

SPACE = "▁"
_END = ""
_BREAK = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")

# Joints that are remembered before all are forgotten.
JOINTS = 2_000_000


class PieceTransducer:
    """The compiled model."""

    def __init__(self, path: str):
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        kinds, how = model.SentencePiece, model.normalizer_spec
        if model.trainer_spec.model_type != model.trainer_spec.BPE or how.precompiled_charsmap or how.remove_extra_whitespaces:
            raise ValueError("only byte-pair models that keep the text as it is can be compiled")
        self._prefix = how.add_dummy_prefix
        self._byte = {int(p.piece[1:-1], 16): i for i, p in enumerate(model.pieces) if p.type == kinds.BYTE}
        byte_of = {i: bytes([b]) for b, i in self._byte.items()}
        # What each piece adds to a decoded text.
        self._written = [b"" if p.type == kinds.CONTROL else byte_of.get(i) or p.piece.encode()
                         for i, p in enumerate(model.pieces)]
        normal = {p.piece: i for i, p in enumerate(model.pieces) if p.type == kinds.NORMAL}
        if any(SPACE in p.lstrip(SPACE) for p in normal):
            raise ValueError("pieces that go on behind a space can't be compiled")
        # Merges come in the order of the scores.
        order = sorted(normal, key=lambda p: (-model.pieces[normal[p]].score, normal[p]))
        self._rank = {p: k for k, p in enumerate(order)}
        self._halves: dict[str, tuple[str, str]] = {}
        self._tree: dict = {}
        for p in sorted(normal, key=len):
            if len(p) == 1 or self._split(p):
                node = self._tree
                for c in p:
                    node = node.setdefault(c, {})
                node[_END] = p
        self._id = normal
        self._joint: dict[tuple[str, str], bool] = {}
        self._known = Remembered(lambda new: [self._encode(SPACE + c) for c in new])

    def _split(self, piece: str) -> bool:
        """Find the last merge that makes ``piece``; false if merging its characters never does."""
        for k in range(1, len(piece)):
            a, b = piece[:k], piece[k:]
            if all(x in self._halves or len(x) == 1 and x in self._rank for x in (a, b)) and self._stand(a, b, self._rank[piece]):
                self._halves[piece] = (a, b)
                return True
        return False

    def _stand(self, left: str, right: str, until: int | None = None) -> bool:
        """Whether merging the characters of both gives ``left`` and ``right``, before merge ``until``.

        Runs the merges next to the joint backwards.  At each moment the two symbols
        there mustn't have been the next to merge; of equal merges the left one is first.
        """
        born = lambda x: self._rank[x] if len(x) > 1 else -1
        if until is not None and max(born(left), born(right)) > until:
            return False
        next_merge, right_side = (len(self._rank) if until is None else until), False
        while True:
            rank = self._rank.get(left + right)
            if rank is not None and (rank < next_merge or rank == next_merge and right_side):
                return False
            if len(left) == len(right) == 1:
                return True
            # The younger of the two was merged last; of equals, the right one.
            right_side = born(right) >= born(left)
            next_merge = born(right) if right_side else born(left)
            if right_side:
                right = self._halves[right][0]
            else:
                left = self._halves[left][1]

    def _fits(self, left: str | None, right: str) -> bool:
        if not left:
            return True
        known = self._joint.get((left, right))
        if known is None:
            if len(self._joint) > JOINTS:
                self._joint.clear()
            known = self._joint[left, right] = self._stand(left, right)
        return known

    def _encode(self, text: str) -> bytes:
        """Compose ``text`` with the transducer and follow the path without a heavy joint."""
        # last[i]: the piece that ends the path to i; "" for a character that is written as bytes.
        last: list[str | None] = [None] * (len(text) + 1)
        start: list[int] = [0] * (len(text) + 1)
        for i in range(len(text)):
            if last[-1] is not None:  # there is only one such path
                break
            before, node = last[i], self._tree
            if i and before is None:
                continue
            if text[i] not in node:
                last[i + 1], start[i + 1] = "", i
                continue
            for j in range(i, len(text)):
                node = node.get(text[j])
                if node is None:
                    break
                piece = node.get(_END)
                if piece is not None and last[j + 1] is None and self._fits(before, piece):
                    last[j + 1], start[j + 1] = piece, i
        ids: list[int] = []
        at = len(text)
        while at:
            if last[at]:
                ids.append(self._id[last[at]])
            else:
                ids += [self._byte[b] for b in reversed(text[start[at]:at].encode("utf-8", "replace"))]
            at = start[at]
        return np.array(ids[::-1], "<i4").tobytes()

    def _chunks(self, text: str) -> list[str]:
        """Parts that no piece spans, without the space that each starts with."""
        if not text:
            return []
        if self._prefix and SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        escaped = (SPACE if self._prefix else "") + text.replace(" ", SPACE)
        return [c[1:] for c in _BREAK.split(escaped)]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text."""
        out = []
        for group in groups(texts):
            chunks = [self._chunks(t) for t in group]
            self._known.learn(chunks)
            out += [np.frombuffer(b"".join(map(self._known.__getitem__, c)), "<i4") for c in chunks]
        return out

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for; the inverse of :meth:`encode`."""
        out = b"".join(map(self._written.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return out[1:] if self._prefix and out[:1] == " " else out


def _encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    model = PieceTransducer(path)
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = part.column("text").to_pylist()
            ids = model.encode([t or "" for t in texts])
            same = [model.decode(i.tolist()) == (t or "").replace(SPACE, " ") for i, t in zip(ids, texts, strict=True)]
            yield pa.record_batch([part.column("doc_id"), pa.array(ids, pa.list_(pa.int32())), pa.array(same)],
                                  names=["doc_id", "ids", "decodes"])


def encoded(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the piece ``ids`` of each whole text, and whether they decode to the text again.

    A null text is empty and has no pieces.  Rows are independent, so nulls and repeats in
    ``doc_id`` pass through.
    """
    return docs.select(docs[f"`{doc_id}`"].cast("long").alias("doc_id"), docs[f"`{text}`"].alias("text")).mapInArrow(
        partial(_encoded, path=model_file), "doc_id long, ids array<int>, decodes boolean")
