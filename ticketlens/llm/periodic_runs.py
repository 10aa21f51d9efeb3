"""Periodic runs in texts: stretches of words that repeat with a fixed period, found with string synchronising sets.

A run is a stretch of words with smallest period q, at least 3 q long, that no neighbouring word
extends keeping the period.  Comparing a text with itself at every distance would take quadratic
time.  Instead, at each scale t = 4, 8, 16, ..., a hash picks positions of the text by what stands in
the 2 t words from there on alone, at least one in every t words, except inside stretches with a
period of t / 3 or less.  A run with a period from 3 t to below 6 t then holds a picked position
whose surroundings return exactly one period later.  So pairs of picked positions with equal
surroundings propose the periods.  Stretches with small periods, where no position is picked, come
from the smaller scales, and periods below 12 from a direct comparison.  Every proposed period is
settled by comparing the words themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticketlens.llm.text import join_words, mix, pieces, sliding, split_words, word_array

EXPONENT = 3  # the scales above rely on three repeats
FIRST_SCALE = 4
NEVER = np.uint64(2**64 - 1)

Runs = np.ndarray  # rows of (start, end, period)


def _stretches(x: np.ndarray, period: int) -> Runs:
    """All longest stretches of ``x`` with this period, at least three times as long."""
    same = np.flatnonzero(x[:-period] == x[period:])
    if not len(same):
        return np.zeros((0, 3), dtype=np.int64)
    cut = np.flatnonzero(np.diff(same) > 1)
    begin, end = same[np.append(0, cut + 1)], same[np.append(cut, len(same) - 1)] + 1 + period
    long = end - begin >= EXPONENT * period
    return np.stack([begin[long], end[long], np.full(long.sum(), period)], axis=1)


def _smallest_periods(runs: Runs) -> Runs:
    """A stretch found with several periods keeps the smallest one."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[: len(runs)]
    return runs[new]


def _synchronising(block: np.ndarray, scale: int, runs: Runs) -> np.ndarray:
    """Positions whose own block, or the one ``scale`` later, has the least hash of all blocks that start in between.

    ``block`` holds the hash of the ``scale`` words from each position on.  Blocks with a period of a third of
    their length or less don't count.
    """
    periodic = runs[(runs[:, 2] * 3 <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    inside = np.zeros(len(block) + 1, dtype=np.int32)
    np.add.at(inside, periodic[:, 0], 1)
    np.add.at(inside, periodic[:, 1] - scale + 1, -1)
    block = np.where(np.cumsum(inside[:-1]) > 0, NEVER, block)
    least = sliding(np.minimum, block, scale + 1)
    return np.flatnonzero((least < NEVER) & ((least == block[: len(least)]) | (least == block[scale:])))


def _proposed(around: np.ndarray, picked: np.ndarray, scale: int) -> np.ndarray:
    """Pairs (position, distance) of equal surroundings from 3 to below 6 scales apart, with a repeated period beside them."""
    order = np.argsort(around[picked], kind="stable")
    place, value = picked[order], around[picked][order]
    found = []
    # Equal surroundings are over a third of a scale apart, so a position has fewer than 18 partners in reach.
    for step in range(1, len(place)):
        apart = place[step:] - place[:-step]
        near = (value[step:] == value[:-step]) & (apart < 6 * scale)
        if not near.any():
            break
        near &= apart >= 3 * scale
        found.append(np.stack([place[:-step][near], apart[near]], axis=1))
    if not found:
        return np.zeros((0, 2), dtype=np.int64)
    pairs = np.concatenate(found)
    at, period = pairs[:, 0], pairs[:, 1]

    def repeats(begin: np.ndarray) -> np.ndarray:
        """Whether the period from ``begin`` on comes twice, by the three blocks of 2 scales that cover it."""
        last = len(around) - 1
        ok = (begin >= 0) & (begin + 2 * period - 2 * scale <= last)
        for shift in (0, np.minimum(2 * scale, period - 2 * scale), period - 2 * scale):
            one = np.clip(begin + shift, 0, last)
            ok &= around[one] == around[np.minimum(one + period, last)]
        return ok

    return pairs[repeats(at) | repeats(at - period)]


def periodic_stretches(words: np.ndarray, first: np.ndarray) -> Runs:
    """(start, end, smallest period) of all runs in texts given as word numbers one after the other.

    ``first`` says where each text starts, with one entry more for the end.
    """
    # A mark that occurs nowhere else ends every text, so that nothing matches across.
    size = np.diff(first)
    x = np.empty(len(words) + len(size), dtype=np.int64)
    start = first[:-1] + np.arange(len(size))
    marks = start + size
    solid = np.ones(len(x), dtype=bool)
    solid[marks] = False
    x[solid], x[marks] = words, -1 - np.arange(len(size))

    direct = [_stretches(x, period) for period in range(1, 3 * FIRST_SCALE) if period < len(x)]
    runs = _smallest_periods(np.concatenate([np.zeros((0, 3), dtype=np.int64), *direct]))
    scale, block = 1, mix(x.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1))
    while 9 * scale <= size.max(initial=0):
        # Hashes of twice as many words from those of the two halves.
        around = mix(block[:-scale] * np.uint64(0xD6E8FEB86659FD93) + block[scale:])
        if scale >= FIRST_SCALE:
            pairs = _proposed(around, _synchronising(block, scale, runs), scale)
            text = np.searchsorted(start, pairs[:, 0], side="right") - 1
            more = [runs]
            for t, period in np.unique(np.stack([text, pairs[:, 1]], axis=1), axis=0).tolist():
                more.append(_stretches(x[start[t]: marks[t]], period) + [start[t], start[t], 0])
            runs = _smallest_periods(np.concatenate(more))
        scale, block = 2 * scale, around
    text = np.searchsorted(start, runs[:, 0], side="right") - 1
    return runs - np.stack([text, text, np.zeros_like(text)], axis=1)


def find_runs(docs: DataFrame, min_words: int = 24) -> DataFrame:
    """One row per document: doc_id, n_words, runs and collapsed_text.

    ``runs`` lists (start, length, period) in words, by start, then period: every run of at least
    ``min_words`` words and three periods.  ``collapsed_text`` keeps of each run only its first period; kept
    words are joined by one blank.  A null or empty text has no words and no runs.  Documents are
    independent of each other, so repeated rows and ids each give a row.  A text is handled whole in one
    task, in memory proportional to its length.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                letters, at, first = split_words(part.column("text"))
                numbers = pc.dictionary_encode(word_array(letters, at)).indices.to_numpy(zero_copy_only=False)
                found = periodic_stretches(numbers, first)
                found = found[found[:, 1] - found[:, 0] >= min_words]
                found = found[np.lexsort((found[:, 2], found[:, 0]))]
                text = np.searchsorted(first, found[:, 0], side="right") - 1
                change = np.zeros(len(numbers) + 1, dtype=np.int64)
                np.add.at(change, found[:, 0] + found[:, 2], 1)
                np.add.at(change, found[:, 1], -1)
                spans = pa.StructArray.from_arrays(
                    [pa.array(found[:, 0] - first[text]), pa.array(found[:, 1] - found[:, 0]), pa.array(found[:, 2])],
                    ["start", "length", "period"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(len(first))), pa.int32()), spans)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(first)), lists,
                     join_words(letters, at, first, np.cumsum(change[:-1]) == 0)],
                    ["doc_id", "n_words", "runs", "collapsed_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed_text string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
