"""Runs of words that repeat with a period, such as a sentence written five times over.

A run is a stretch of words in which words one period apart are equal, that
lasts three periods or more, and that no neighbouring word carries on.

If a stretch of words occurs at two places, and neither the words before the
two nor those after them are equal, the places are a maximal pair.  One whose
occurrences overlap by at least half is exactly a run: the distance is its
period, so nothing has to be extended word by word.  Pairs are found in the tree of
intervals of the suffix array, from the longest common beginnings up.  An
interval lists its places in order, each in the class of the word to its
left.  When two intervals join, each place of the smaller looks at its nearest
neighbours in the larger: all places within half a common beginning lie a
whole number of periods apart, so the nearest one tells the period.

Suffix arrays of many documents are built together, by doubling the length of
the compared stretches; documents in which no stretch of 16 words occurs
twice leave after four doublings.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
SHARED = 16  # the shortest stretch that both places of such a run's pair share: LEAST_WORDS less a third
WORDS_AT_ONCE = 1 << 20

Run = tuple[int, int, int]  # start, length, period


def _doubled(ranks: np.ndarray, size: int) -> np.ndarray:
    """Ranks of stretches of twice `size` words, from those of `size` words."""
    beyond = np.zeros_like(ranks)
    beyond[:-size] = ranks[size:] + 1
    return np.unique(ranks * (len(ranks) + 2) + beyond, return_inverse=True)[1]


def _shared_beginnings(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """How many words each suffix in `order` shares with the one before it; 0 for the first."""
    n = len(order)
    a, b, shared = order[:-1].copy(), order[1:].copy(), np.zeros(n, np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(a, b) < n
        same = inside & (levels[k][np.where(inside, a, 0)] == levels[k][np.where(inside, b, 0)])
        step = same.astype(np.int64) << k
        shared[1:] += step
        a += step
        b += step
    return shared


def _overlapping_pairs(order: np.ndarray, shared: np.ndarray, left: list[int]) -> dict[tuple[int, int], int]:
    """The period of every (start, end) that a maximal pair covers three times or more."""
    joins = np.flatnonzero(shared >= SHARED)
    joins = joins[np.argsort(-shared[joins], kind="stable")]
    places: dict[int, list[int]] = {}  # of the interval that begins at a rank, in order
    begins: dict[int, int] = {}  # the first rank of the interval that ends at one
    ends: dict[int, int] = {}
    found: dict[tuple[int, int], int] = {}
    for rank, size in zip(joins.tolist(), shared[joins].tolist(), strict=True):
        first, last = begins.pop(rank - 1, rank - 1), ends.pop(rank, rank)
        lower = places.pop(first, None) or [int(order[first])]
        upper = places.pop(rank, None) or [int(order[rank])]
        few, many = (lower, upper) if len(lower) < len(upper) else (upper, lower)
        for place in few:
            i = bisect(many, place)
            for a, b in ((many[i - 1], place) if i else (0, size), (place, many[i]) if i < len(many) else (0, size)):
                period = b - a
                if (LEAST_PERIODS - 1) * period <= size and period + size >= LEAST_WORDS and left[a] != left[b]:
                    found[a, b + size] = min(period, found.get((a, b + size), period))
        if len(few) > 64:
            many = sorted(many + few)
        else:
            for place in few:
                insort(many, place)
        places[first], begins[last], ends[first] = many, first, last
    return found


def find_runs(documents: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each document's words, by start, then period."""
    out: list[list[Run]] = [[] for _ in documents]
    sizes = np.array([len(ws) + 1 for ws in documents])
    starts = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    codes = np.arange(total)  # a word's code is its first place in its document; each document ends with a code of its own
    for ws, start in zip(documents, starts.tolist(), strict=True):
        if len(ws) >= LEAST_WORDS:
            seen: dict[bytes, int] = {}
            codes[start: start + len(ws)] = np.fromiter(map(seen.setdefault, ws, count(start)), np.int64, len(ws))
    levels, size = [codes], 1
    while size < SHARED:
        levels.append(_doubled(levels[-1], size))
        size *= 2
    repeated = np.bincount(levels[-1])[levels[-1]] > 1
    kept = np.flatnonzero(np.logical_or.reduceat(repeated, starts)) if total else []
    if not len(kept):
        return out
    mine = np.repeat(np.isin(np.arange(len(sizes)), kept), sizes)
    levels = [np.unique(level[mine], return_inverse=True)[1] for level in levels]
    while levels[-1].max() + 1 < len(levels[-1]):
        levels.append(_doubled(levels[-1], size))
        size *= 2
    order = np.argsort(levels[-1])
    left = [-1, *levels[0][:-1].tolist()]
    starts = np.cumsum(sizes[kept]) - sizes[kept]
    for (start, end), period in sorted(_overlapping_pairs(order, _shared_beginnings(levels, order), left).items()):
        i = int(np.searchsorted(starts, start, "right")) - 1
        out[kept[i]].append((start - int(starts[i]), end - start, period))
    for runs in out:
        runs.sort(key=lambda r: (r[0], r[2]))
    return out


def without_repeats(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words less those that repeat: of every run its first period stays."""
    if not runs:
        return words
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return [w for w, covered in zip(words, np.cumsum(change[:-1]).tolist(), strict=True) if not covered]


def _some_at_a_time(sizes: list[int]) -> Iterator[slice]:
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > WORDS_AT_ONCE:
            yield slice(start, i)
            start, held = i, 0
        held += size
    yield slice(start, len(sizes))


def collapse(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, runs and text.

    `runs` lists (start, length, period), counted in words from 0, by start,
    then period; `text` has the words that stay, joined by single spaces:
    those that repeat the first period of a run go.  A word is a run of
    characters other than ASCII white space.  Null and empty texts have no
    runs and an empty text.  Repeated rows each get their result, and other
    columns are left alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            found, texts = [], []
            split = [(t or b"").split() for t in batch.column("text").to_pylist()]
            for part in _some_at_a_time([len(ws) for ws in split]):
                for ws, runs in zip(split[part], find_runs(split[part]), strict=True):
                    found.append([{"start": s, "length": n, "period": p} for s, n, p in runs])
                    texts.append(b" ".join(without_repeats(ws, runs)).decode())
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind), pa.array(texts, pa.string())], names=["doc_id", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, text string")
