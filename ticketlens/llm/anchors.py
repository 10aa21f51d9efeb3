"""Repeated windows of a text collection, found from winnowed anchors.

A window is ``size`` consecutive units (bytes or words) of one document.  Every window selects an
anchor: its short gram of the least hash.  Equal windows select equal anchors, so only windows
around an anchor that occurs twice can repeat.  An occurrence's context is all that its windows can
reach.  Equal contexts are settled at once; of each distinct context one occurrence goes on to a
comparison of single windows.  No step forms pairs within a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import byte_values, mix, pieces, sliding, span_hashes, split_words, text_bytes, word_hashes
from ticketlens.llm.work import Workspace
from ticketlens.operators.joins import hot_key_split_join

KEY = ["doc_id", "_uid"]  # a document: its id, and a hash that tells documents of one id apart
HOT_DIVISOR = 2000  # anchors with more than about this part of all occurrences are spread over many tasks


@dataclass(frozen=True)
class Scheme:
    """Window and anchor lengths, in bytes or words."""

    size: int
    gram: int
    words: bool = False

    @property
    def reach(self) -> int:
        """How far a window extends to either side of its anchor at most."""
        return self.size - self.gram

    def values(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """A 64-bit value for every unit, and the first unit of each text."""
        if self.words:
            letters, at, first = split_words(texts)
            return word_hashes(letters, at), first
        data, first = text_bytes(texts)
        return byte_values(data), first

    def select(self, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash of the gram at each unit, which grams are anchors, and each window's anchor hash (0: no window)."""
        n = len(values)
        if n < self.size:
            return np.zeros(0, np.uint64), np.zeros(0, bool), np.zeros(0, np.uint64)
        at = np.arange(n - self.gram + 1)
        gram = span_hashes(values, at, at + self.gram) | np.uint64(1)
        least = sliding(np.minimum, gram, self.reach + 1)
        end = np.repeat(first[1:], np.diff(first))
        least = np.where(np.arange(len(least)) + self.size <= end[: len(least)], least, np.uint64(0))
        around = sliding(np.maximum, np.pad(least, self.reach), self.reach + 1)
        return gram, around == gram, least


def keyed(docs: DataFrame) -> DataFrame:
    """doc_id, text (null as empty) and the hash that completes the document's key."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("doc_id", "text").alias("_uid"))


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _select_anchors(texts: DataFrame, scheme: Scheme) -> DataFrame:
    """All anchor occurrences, those with equal surroundings within a text in one row (``_at``, more places in ``_more``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                values, first = scheme.values(part.column("text"))
                gram, anchor, _ = scheme.select(values, first)
                at = np.flatnonzero(anchor)
                text = np.searchsorted(first, at, "right") - 1
                left = np.minimum(at - first[text], scheme.reach)
                end = np.minimum(at + scheme.size, first[text + 1])
                context = mix(span_hashes(values, at - left, end) + left.astype(np.uint64))
                # A text that repeats itself sends one row for each context, with the places of the rest.
                order = np.lexsort((at, context, text))
                at, text, context = at[order], text[order], context[order]
                new = np.append(True, (np.diff(text) != 0) | (np.diff(context) != 0))[: len(at)]
                begin, again = np.flatnonzero(new), np.append(0, np.cumsum(~new))
                place, row = (at - first[text]).astype(np.int32), pa.array(text[begin])
                bounds = np.append(again[begin], again[-1]).astype(np.int32)
                more = pa.ListArray.from_arrays(pa.array(bounds, mask=np.append(np.diff(bounds) == 0, False)), pa.array(place[~new]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(row), part.column("_uid").take(row), pa.array(place[begin]), more,
                     pa.array(gram[at[begin]].view(np.int64)), pa.array(context[begin].view(np.int64))],
                    [*KEY, "_at", "_more", "_anchor", "_context"])

    return texts.mapInArrow(run, f"doc_id {_kind(texts)}, _uid long, _at int, _more array<int>, _anchor long, _context long")


def _hot_anchors(found: DataFrame) -> list[int]:
    """Every anchor with more than 2/HOT_DIVISOR of all rows; fewer than HOT_DIVISOR anchors in all.

    An anchor's rows are counted in the batches where it holds more than 1/HOT_DIVISOR.  What that
    leaves out is at most 1/HOT_DIVISOR of all rows, so every anchor with twice that share is found.
    """

    def often(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchor, n = np.unique(batch.column(0).to_numpy(), return_counts=True)
            many = n * HOT_DIVISOR > batch.num_rows
            # The last row, without an anchor, counts the batch.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.append(anchor[many], 0), mask=np.append(np.zeros(many.sum(), bool), True)), pa.array(np.append(n[many], batch.num_rows))],
                ["_anchor", "_n"])

    sums = found.select("_anchor").mapInArrow(often, "_anchor long, _n long").groupBy("_anchor").agg(F.sum("_n").alias("_n"))
    top = sums.orderBy(F.desc("_n"), F.asc_nulls_first("_anchor")).limit(HOT_DIVISOR + 1).collect()
    return [r._anchor for r in top[1:] if r._n * HOT_DIVISOR > top[0]._n]


def _mark_in_order(found: DataFrame) -> DataFrame:
    """What ``find_occurrences`` tells of each row, from the sorted rows of its anchor."""
    ordered = Window.partitionBy("_anchor").orderBy("_context", "doc_id", "_at")
    everything = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before, after = (f("_context").over(ordered).eqNullSafe(F.col("_context")) for f in (F.lag, F.lead))
    # Not later than the first row of its context: texts that share a doc_id may all be later than another document.
    context = Window.partitionBy("_anchor", "_context").orderBy("doc_id", "_at")
    tied = F.first("doc_id").over(context).eqNullSafe(F.col("doc_id")) & F.first("_at").over(context).eqNullSafe(F.col("_at"))
    varied = F.first("_context").over(everything) != F.last("_context").over(everything)
    return found.select(
        *KEY, "_at", "_more", "_anchor", (~before).alias("_first"), (before & ~tied).alias("_later"),
        (before | after | F.col("_more").isNotNull()).alias("_twice"), F.when(varied, F.count(F.lit(1)).over(everything)).otherwise(0).alias("_contexts"))


def _mark_by_sums(found: DataFrame, work: Workspace) -> DataFrame:
    """The same for hot anchors: contexts meet as sums, and no task gets all rows of an anchor or a context."""
    contexts = work.save(found.groupBy("_context").agg(
        F.first("_anchor").alias("_anchor"), F.min(F.struct("doc_id", "_at", "_uid")).alias("_lo"),
        F.count(F.lit(1)).alias("_rows"), F.count("_more").alias("_inner")), "hot-contexts")
    per_anchor = contexts.groupBy("_anchor").agg(F.count(F.lit(1)).alias("_n"))
    twice = (F.col("_rows") > 1) | (F.col("_inner") > 0)
    leading = contexts.join(F.broadcast(per_anchor), "_anchor").select(  # fewer than HOT_DIVISOR anchors
        "_lo.doc_id", "_lo._uid", "_lo._at", F.lit(None).cast("array<int>").alias("_more"), "_anchor", F.lit(True).alias("_first"),
        F.lit(False).alias("_later"), twice.alias("_twice"), F.when(F.col("_n") > 1, F.col("_n")).otherwise(0).alias("_contexts"))
    rows = hot_key_split_join(found.drop("_anchor"), contexts.where(twice), "_context", "_rows")
    later = F.struct("doc_id", "_at") > F.struct("_lo.doc_id", "_lo._at")
    return leading.unionByName(rows.select(
        *KEY, "_at", "_more", "_anchor", F.lit(False).alias("_first"), later.alias("_later"), F.lit(True).alias("_twice"), F.lit(0).cast("long").alias("_contexts")))


def find_occurrences(texts: DataFrame, scheme: Scheme, work: Workspace) -> DataFrame:
    """All anchor occurrences that share their anchor or their context with another one.

    Columns: the document's key, ``_at`` (unit within the text), ``_anchor``, and

    - ``_first``: it stands for its context, being the first by (doc_id, _at),
    - ``_later``: another occurrence of its context starts earlier,
    - ``_twice``: its context occurs at least twice,
    - ``_contexts``: with ``_first``, a bound on the anchor's contexts if there are several, else 0.
    """
    found = work.save(_select_anchors(texts, scheme), "anchors")
    hot = F.col("_anchor").isin(_hot_anchors(found))
    marked = _mark_in_order(found.where(~hot)).unionByName(_mark_by_sums(found.where(hot), work))
    places = F.concat(F.array("_at"), F.coalesce("_more", F.array().cast("array<int>")))
    every = marked.where("_twice OR _contexts > 0").select("*", F.posexplode(places).alias("_number", "_place"))
    lead = F.col("_number") == 0
    seeds = work.save(every.select(
        *KEY, F.col("_place").alias("_at"), "_anchor", (F.col("_first") & lead).alias("_first"), (F.col("_later") | ~lead).alias("_later"),
        "_twice", "_contexts"), "seeds")
    work.drop("anchors", "hot-contexts")
    return seeds


def with_lists(texts: DataFrame, rows: DataFrame, name: str, item: Column, how: str = "left") -> DataFrame:
    """The texts with a list of what ``rows`` hold for each."""
    lists = rows.groupBy(*KEY).agg(F.collect_list(item).alias(name))
    t, r = texts.alias("t"), lists.alias("r")
    same = (F.col("t._uid") == F.col("r._uid")) & F.col("t.doc_id").eqNullSafe(F.col("r.doc_id"))
    return t.join(r, same, how).select("t.doc_id", "t._uid", "t.text", f"r.{name}")


def listed(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Rows and values of a list column."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), counts), column.flatten()


def compare_windows(texts: DataFrame, occurrences: DataFrame, scheme: Scheme, covered: Callable[[Column, Column, Column], Column]) -> DataFrame:
    """Extend occurrences window by window: spans (document's key, _from, _to) of the windows that ``covered`` accepts.

    ``covered`` gets the window's place and the first and last place of equal windows, each a
    struct (doc_id, _start, _uid).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                values, first = scheme.values(part.column("text"))
                gram, _, least = scheme.select(values, first)
                row, at = listed(part.column("_list"))
                at = first[row] + at.to_numpy()
                # Windows that selected one of the listed anchors.
                start = np.unique((at[:, None] - np.arange(scheme.reach + 1)).ravel())
                start = start[(start >= 0) & (start < len(least))]
                text = np.searchsorted(first, start, "right") - 1
                chosen = np.isin(least[start], gram[at]) & (least[start] > 0)
                start, text = start[chosen], text[chosen]
                content = span_hashes(values, start, start + scheme.size)
                of = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(of), part.column("_uid").take(of), pa.array((start - first[text]).astype(np.int32)), pa.array(content.view(np.int64))],
                    [*KEY, "_start", "_content"])

    windows = with_lists(texts, occurrences, "_list", F.col("_at"), "inner").mapInArrow(
        run, f"doc_id {_kind(texts)}, _uid long, _start int, _content long")
    place = F.struct("doc_id", "_start", "_uid")
    # Equal windows meet as sums first; only their ends travel back.
    ends = windows.groupBy("_content").agg(F.min(place).alias("_lo"), F.max(place).alias("_hi")).where("_lo <> _hi")
    return windows.join(ends, "_content").where(covered(place, F.col("_lo"), F.col("_hi"))).select(
        *KEY, F.col("_start").alias("_from"), (F.col("_start") + scheme.size).alias("_to"))


def context_spans(occurrences: DataFrame, scheme: Scheme) -> DataFrame:
    """The whole reach of occurrences as spans; they may pass the ends of the text."""
    return occurrences.select(*KEY, (F.col("_at") - scheme.reach).alias("_from"), (F.col("_at") + scheme.size).alias("_to"))


def covered_units(first: np.ndarray, spans: pa.Array) -> np.ndarray:
    """Which units lie in a span of their text."""
    row, span = listed(spans)
    change = np.zeros(first[-1] + 1, dtype=np.int64)
    if len(row):
        low, high = (span.field(i).to_numpy() for i in (0, 1))
        np.add.at(change, np.clip(first[row] + low, first[row], first[row + 1]), 1)
        np.add.at(change, np.clip(first[row] + high, first[row], first[row + 1]), -1)
    return np.cumsum(change[:-1]) > 0


def per_text(flags: np.ndarray, first: np.ndarray) -> np.ndarray:
    """How many flags are set in each text."""
    total = np.append(0, np.cumsum(flags))
    return total[first[1:]] - total[first[:-1]]


def sha256_of(data: np.ndarray, ends: np.ndarray, trim: int = 0) -> list[str]:
    """Digest of each stretch of data between ends, without its last ``trim`` bytes."""
    raw = data.tobytes()
    return [hashlib.sha256(raw[a:max(a, b - trim)]).hexdigest() for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())]
