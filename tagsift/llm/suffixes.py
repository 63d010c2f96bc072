"""Finding repeated windows in a batch of byte strings with a two-stage suffix sort."""

from __future__ import annotations

import numpy as np

# Above every byte of UTF-8 text, so that the last suffix is smaller than what follows it.
_END = b"\xff" * 8


def _smaller_than_next(data: np.ndarray) -> np.ndarray:
    """Whether each suffix sorts before the one that starts a byte later."""
    step = np.sign(np.diff(data.astype(np.int16), append=np.int16(256)))
    n = len(data)
    decides = np.minimum.accumulate(np.where(step != 0, np.arange(n), n - 1)[::-1])[::-1]
    return step[decides] > 0


def sort_suffixes(text: bytes, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the suffixes there; those that share ``depth`` bytes lie together.

    Only suffixes smaller than their successors are sorted as strings.  Any
    other one is a byte followed by a suffix with a smaller or equal first byte,
    so a scan over the finished buckets, one per first byte, puts it in place.
    """
    text += _END
    data = np.frombuffer(text, np.uint8)
    small = _smaller_than_next(data)
    wanted = np.zeros(len(data), bool)
    wanted[starts] = True
    follow = starts
    while len(follow := follow[~small[follow]] + 1):  # an induced suffix needs its successor
        follow = follow[~wanted[follow]]
        wanted[follow] = True
    direct = np.flatnonzero(wanted & small)
    keys = [text[i:i + depth] for i in direct.tolist()]
    direct = direct[sorted(range(len(keys)), key=keys.__getitem__)]
    del keys
    induced = wanted & ~small
    first_bytes = data[direct]  # ascending
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for c in range(256):
        batch = np.concatenate(waiting[c]) if waiting[c] else direct[:0]
        done = []
        while len(batch):  # runs of the byte c, one step longer each time
            done.append(batch)
            before = batch[batch > 0] - 1
            batch = before[induced[before] & (data[before] == c)]
        a, b = np.searchsorted(first_bytes, [c, c + 1])
        bucket = np.concatenate([*done, direct[a:b]])
        order.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[induced[before] & (data[before] > c)]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            cuts = np.flatnonzero(np.diff(data[before])) + 1
            for part in np.split(before, cuts):
                waiting[data[part[0]]].append(part)
    order = np.concatenate(order)
    mine = np.zeros(len(data), bool)
    mine[starts] = True
    return order[mine[order]]


def repeated_starts(text: bytes, starts: np.ndarray, size: int) -> np.ndarray:
    """Those of ``starts`` whose next ``size`` bytes also follow another of them."""
    order = sort_suffixes(text, starts, size)
    data = np.frombuffer(text + _END, np.uint8)
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    same = np.arange(len(order) - 1)
    for at in [*range(0, size - 7, 8), *([size - 8] if size % 8 else [])]:  # common prefixes of neighbours
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    twice = np.zeros(len(order), bool)
    twice[same] = twice[same + 1] = True
    return np.sort(order[twice])
