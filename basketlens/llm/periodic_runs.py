"""Periodic runs of words, found by string synchronising sets.

A run is a stretch of words that repeats with its smallest period q at least
four times and can't be made longer.  For every scale s = 4, 8, 16, ... a
window of s words is named by a hash of its words.  A position is selected if
the smallest name among the s + 1 windows from it on is the first or the last
of them.  Whether it is depends only on the 2 s words that follow, so in a run
the same positions are selected in every period.  The next selected position
with the same 2 s words proposes a period from s to 2 s, which the words
themselves then confirm.

Windows that repeat with a quarter of their length or less are left out of
the choice, or highly periodic regions would select almost every position.
Their small periods are known by then: those below 4 from comparing each word
with the next ones, the others from smaller scales.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run holds its period at least this often, and at least so many words.
REPEATS, MIN_WORDS = 4, 6
#: Words searched at once; a longer text is searched alone.
BATCH_WORDS = 400_000
NOT_CHOSEN = np.uint64(2**64 - 1)


def word_runs(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs in texts that lie one after the other, longest first.

    ``words`` holds a number for each word, ``sizes`` the words of each text.
    """
    ends = np.cumsum(sizes)
    runs = _small_periods(words, np.repeat(ends, sizes))
    names = _mixed(words.astype(np.uint64), np.uint64(0))
    width = 1
    while (fit := int(np.searchsorted(-sizes, -REPEATS * width, side="right"))) > 0:
        total = int(ends[fit - 1])
        names = names[: total - width + 1]
        wider = _mixed(names[:-width], names[width:])
        if width >= 4:
            chosen = _synchronising(names, width, runs)
            text_ends = ends[np.searchsorted(ends, chosen, side="right")]
            inside = chosen + 2 * width <= text_ends
            runs = np.concatenate([runs, _confirmed(words, sizes, ends, *_proposed(chosen[inside], wider, text_ends[inside], width))])
        names, width = wider, 2 * width
    return runs


def _mixed(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """One 64-bit hash of each two."""
    x = (first ^ (first >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) + second * np.uint64(0xC2B2AE3D27D4EB4F)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _small_periods(words: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
    """Runs of periods 1 to 3, by comparing each word with the next ones."""
    found = [np.zeros((0, 3), np.int64)]
    for q in range(1, min(4, len(words))):
        same = np.r_[False, (words[:-q] == words[q:]) & (text_ends[:-q] == text_ends[q:]), False]
        starts, stops = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
        long = stops - starts >= (REPEATS - 1) * q
        starts, lengths = starts[long], (stops - starts)[long] + q
        smallest = np.full(len(starts), q == 1)
        for k in range(1, q):
            smallest |= words[starts] != words[starts + k]
        found.append(np.c_[starts, lengths, np.full(len(starts), q)][smallest])
    return np.concatenate(found)


def _synchronising(names: np.ndarray, width: int, runs: np.ndarray) -> np.ndarray:
    """Positions whose smallest following name is that of the first or last window."""
    order = np.minimum(names, NOT_CHOSEN - np.uint64(1))
    small = runs[(REPEATS * runs[:, 2] <= width) & (runs[:, 1] >= width) & (runs[:, 0] < len(names))]
    for start, length, _ in small.tolist():
        order[start : start + length - width + 1] = NOT_CHOSEN
    low, span = order, 1
    while span < width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    first, last = order[:-width], order[width:]
    low = np.minimum(low[: len(last)], last)
    return np.flatnonzero(((first == low) | (last == low)) & (low != NOT_CHOSEN))


def _proposed(chosen: np.ndarray, contexts: np.ndarray, text_ends: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions with the distance to the next one of the same context, if that is ``width`` to twice as many words."""
    contexts = contexts[chosen]
    positions, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    open_, ahead = np.arange(len(chosen)), 1
    while len(open_ := open_[open_ + ahead < len(chosen)]):
        distance = chosen[open_ + ahead] - chosen[open_]
        near = (distance < 2 * width) & (text_ends[open_ + ahead] == text_ends[open_])
        open_, distance = open_[near], distance[near]
        same = contexts[open_ + ahead] == contexts[open_]
        hit = same & (distance >= width)
        positions.append(chosen[open_[hit]])
        periods.append(distance[hit])
        open_, ahead = open_[~same], ahead + 1
    positions, periods = np.concatenate(positions), np.concatenate(periods)
    order = np.argsort(positions, kind="stable")
    return positions[order], periods[order]


def _confirmed(words: np.ndarray, sizes: np.ndarray, ends: np.ndarray, positions: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """The runs around ``positions`` with ``periods``, as far as the words repeat."""
    texts = np.searchsorted(ends, positions, side="right")
    found, reached = [], {}
    for at, q, end, size in zip(positions.tolist(), periods.tolist(), ends[texts].tolist(), sizes[texts].tolist(), strict=True):
        if at + q < reached.get(q, 0):
            continue
        stop = at + q + _equal(words[at : end - q], words[at + q : end])
        begin = at - _equal(words[end - size : at][::-1], words[end - size + q : at + q][::-1])
        reached[q] = stop
        if stop - begin >= REPEATS * q:
            found.append((begin, stop - begin, q))
    return np.array(found, np.int64).reshape(-1, 3)


def _equal(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries are the same."""
    at, step = 0, 64
    while at < len(a):
        differ = a[at : at + step] != b[at : at + step]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return len(a)


def _search(texts: list[bytes]) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of every text, and its words without the repeats."""
    split = [t.split() for t in texts]
    longest_first = sorted(range(len(split)), key=lambda i: -len(split[i]))
    numbers: dict[bytes, int] = {}
    words = np.array([numbers.setdefault(w, len(numbers)) for i in longest_first for w in split[i]], np.int64)
    sizes = np.array([len(split[i]) for i in longest_first], np.int64)
    runs = word_runs(words, sizes)
    runs = runs[runs[:, 1] >= MIN_WORDS]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], np.r_[0, np.cumsum(sizes)]).tolist()
    out: list = [None] * len(texts)
    first = 0
    for k, i in enumerate(longest_first):
        own = [(start - first, length, q) for start, length, q in runs[cuts[k] : cuts[k + 1]].tolist()]
        kept = split[i]
        if own:
            stays = np.ones(len(kept), bool)
            for start, length, q in own:
                stays[start + q : start + length] = False
            kept = [kept[j] for j in np.flatnonzero(stays)]
        out[i] = (own, b" ".join(kept))
        first += len(split[i])
    return out


def find_periodic_runs(table: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``runs`` and ``collapsed`` of every row of ``table``.

    ``runs`` lists start, length and period in words, by start, then period;
    ``collapsed`` is the text's words without those that a run repeats, joined
    by a space.  Words lie between ASCII white space.  NULL and empty texts
    have no runs and an empty ``collapsed``; repeated rows and NULL ids give a
    row each, an empty table gives none.  Texts are searched whole, however
    long; one row must fit in a task's memory.
    """
    rows = table.select(F.col(id_col), F.coalesce(text_col, F.lit("")).cast("binary").alias("_text"))
    kind = rows.schema[0].dataType.simpleString()
    runs_type = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A word and the blank after it take two bytes at least.
            sizes = np.array([len(t.as_buffer()) // 2 + 1 for t in batch.column(1)], np.int64)
            part = (np.cumsum(sizes) - sizes) // BATCH_WORDS
            for number in np.unique(part):
                at = np.flatnonzero(part == number)
                piece = batch.slice(at[0], len(at))
                found = _search(piece.column(1).to_pylist())
                runs = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own, _ in found]
                collapsed = pa.array([text for _, text in found], pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays([piece.column(0), pa.array(runs, runs_type), collapsed], [id_col, "runs", "collapsed"])

    return rows.mapInArrow(search, f"`{id_col}` {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string")
