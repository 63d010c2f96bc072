"""Splitting texts at spaces where tokenizers always start a new token.

Most words of a corpus have been seen before, so encoding each distinct chunk
once per worker is several times cheaper than encoding the running text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

# A space before something that isn't white space.  Python also counts U+001C to U+001F
# as white space; the tokenizers don't.
_BREAK = re.compile(r" (?=[^\s]|[\x1c-\x1f])")

# Chunks that a worker remembers, and their characters; it forgets them all when there are more of either.
REMEMBERED = 600_000
REMEMBERED_CHARS = 6_000_000

# Longer chunks, as in text without spaces, hardly come again and are forgotten with the next texts.
LONG_CHUNK = 64

# Characters of text that are split at a time, to bound the memory of the lists.
GROUP_CHARS = 1_000_000


def split_chunks(text: str) -> list[str]:
    """Parts of ``text`` between spaces that open a new token; those spaces are dropped."""
    return _BREAK.split(text) if "  " in text else text.split(" ")


def groups(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in order, in runs of about :data:`GROUP_CHARS` characters."""
    run, size = [], 0
    for t in texts:
        run.append(t)
        size += len(t)
        if size >= GROUP_CHARS:
            yield run
            run, size = [], 0
    if run:
        yield run


class Remembered(dict):
    """What ``encode`` gives for each chunk, found for all new ones at once."""

    def __init__(self, encode: Callable[[list[str]], list], limit: int = REMEMBERED, chars: int = REMEMBERED_CHARS):
        super().__init__()
        self._encode = encode
        self._limit = limit
        self._limit_chars = chars
        self._chars = 0
        self._long: list[str] = []

    def learn(self, chunks: list[list[str]]) -> None:
        """Make sure that every chunk in ``chunks`` is known until the next call."""
        for chunk in self._long:
            self.pop(chunk, None)
        if len(self) > self._limit or self._chars > self._limit_chars:
            self.clear()
            self._chars = 0
        new = list(set().union(*chunks).difference(self))
        if new:
            self.update(zip(new, self._encode(new), strict=True))
        self._long = [c for c in new if len(c) > LONG_CHUNK]
        self._chars += sum(map(len, new)) - sum(map(len, self._long))
