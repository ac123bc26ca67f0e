"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np

#: Texts are hashed together up to this many bytes.
CHUNK = 1 << 18
BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
            size = max(n, CHUNK + CHUNK // 2)
            cls.up = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, BASE)], dtype=np.uint64)
            cls.down = np.cumprod(np.r_[np.uint64(1), np.full(size - 1, inverse)], dtype=np.uint64)
        return cls.up[:n], cls.down[:n]


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the lower-cased texts, and the number for each text."""
    flat = np.frombuffer(b" ".join(texts).lower() + b" ", np.uint8)
    gap = IS_SPACE[flat]
    starts = np.flatnonzero(~gap & np.r_[True, gap[:-1]])
    ends = np.flatnonzero(gap & np.r_[False, ~gap[:-1]])
    up, down = _Powers.upto(len(flat))
    sums = np.r_[np.uint64(0), np.cumsum((flat.astype(np.uint64) + np.uint64(1)) * up, dtype=np.uint64)]
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.r_[0, np.searchsorted(starts, text_ends)])


def shingle_sets(texts: Iterable[str], words: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``words`` words.

    A shorter text is one shingle; a text without words has none.
    """
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text.encode())
        size += len(group[-1])
        if size >= CHUNK:
            yield from _sets(group, words)
            group, size = [], 0
    if group:
        yield from _sets(group, words)


def _sets(group: list[bytes], words: int) -> Iterator[np.ndarray]:
    hashes, counts = word_hashes(group)
    at = 0
    runs = mix(_rolled(hashes, words)) if len(hashes) >= words else hashes[:0]
    for n in counts.tolist():
        if n >= words:
            yield np.unique(runs[at : at + n - words + 1])
        elif n:
            yield mix(_rolled(hashes[at : at + n], n) + np.uint64(n))
        else:
            yield hashes[:0]
        at += n


def _rolled(hashes: np.ndarray, words: int) -> np.ndarray:
    """Ordered hash of every run of ``words`` neighbouring word hashes."""
    out = hashes[: len(hashes) - words + 1].copy()
    for i in range(1, words):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[i : len(hashes) - words + 1 + i]
    return out
