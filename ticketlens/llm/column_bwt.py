"""Suffix de-duplication by column-wise construction of a collection's Burrows-Wheeler transform.

Bytes covered by a 100-byte string that starts earlier in the collection are removed.  The strings
around shared anchors are laid under each other, anchor to anchor.  From the last column to the
first, each round puts one symbol in front of every string, and updates the suffix order and the
lengths of common prefixes from those of the round before.  The symbols of a column in suffix order
are its part of the transform.  Neighbours with a common prefix of 100 bytes are equal strings.

The strings come as files sorted by anchor, read once from start to end in blocks of bounded size.
Anchors with more distinct surroundings than fit into a block are compared by window hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import anchors
from ticketlens.llm.text import pieces, stored_bytes, text_bytes
from ticketlens.llm.work import Workspace

BYTES = anchors.Scheme(size=100, gram=32)
BLOCK_ROWS = 20_000
OUTSIDE = 256  # stands for all places beyond the ends of a document; equals nothing


def earlier_equal(symbols: np.ndarray, size: int, n_starts: int) -> np.ndarray:
    """For strings (rows) under each other: does an earlier row hold the same ``size`` symbols from this column on?

    Answers for the first ``n_starts`` columns.
    """
    n, width = symbols.shape
    order = np.arange(n)
    common = np.zeros(n + 1, dtype=np.int32)  # with the string before it in the order
    out = np.zeros((n, n_starts), dtype=bool)
    for column in range(width - 1, -1, -1):
        transform = symbols[order, column]
        put = np.argsort(transform, kind="stable")
        symbol = transform[put]
        same = (symbol[1:] == symbol[:-1]) & (symbol[1:] != OUTSIDE)
        # What two strings with the same new symbol share is the least of what lies between them.
        ends = np.stack([put[:-1] + 1, put[1:] + 1], axis=1).ravel()
        least = np.minimum.reduceat(common, ends)[::2] if n > 1 else np.zeros(0, np.int32)
        common[1:n] = np.where(same, least + 1, 0)
        common[0] = common[n] = 0
        order = order[put]
        if column < n_starts:
            run = np.flatnonzero(common[:n] < size)
            earliest = np.repeat(np.minimum.reduceat(order, run), np.diff(np.append(run, n)))
            out[order, column] = order > earliest
    return out


def _cut_strings(texts: DataFrame, occurrences: DataFrame, scheme: anchors.Scheme) -> DataFrame:
    """The surroundings of each occurrence, and how many bytes of them stand before the anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                data, first = text_bytes(part.column("text"))
                row, item = anchors.listed(part.column("_list"))
                at = first[row] + item.field(0).to_numpy()
                low, high = np.maximum(first[row], at - scheme.reach), np.minimum(first[row + 1], at + scheme.size)
                raw, of = data.tobytes(), pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [item.field(1), part.column("doc_id").take(of), part.column("_uid").take(of), item.field(0),
                     pa.array((at - low).astype(np.int32)), pa.array([raw[a:b] for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                    ["_anchor", *anchors.KEY, "_at", "_left", "_string"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return anchors.with_lists(texts, occurrences, "_list", F.struct("_at", "_anchor"), "inner").mapInArrow(
        run, f"_anchor long, doc_id {kind}, _uid long, _at int, _left int, _string binary")


def _insert_columns(strings: DataFrame, scheme: anchors.Scheme) -> DataFrame:
    """Spans of the windows that start earlier too, from strings sorted by anchor."""
    names = [*anchors.KEY, "_from", "_to"]

    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        data, first = stored_bytes(rows.column("_string"))
        at, left = rows.column("_at").to_numpy(), rows.column("_left").to_numpy()
        symbols = np.full((len(at), scheme.reach + scheme.size), OUTSIDE, dtype=np.uint16)
        row = np.repeat(np.arange(len(at)), np.diff(first))
        symbols[row, np.arange(len(data)) - first[row] + scheme.reach - left[row]] = data
        found = earlier_equal(symbols, scheme.size, scheme.reach + 1)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, begin = np.nonzero(edge == 1)
        end = np.nonzero(edge == -1)[1]
        start, of = at[row] - scheme.reach, pa.array(row)
        values = [pa.chunked_array(rows.column(c)).take(of).combine_chunks() for c in anchors.KEY]
        return pa.RecordBatch.from_arrays(
            [*values, pa.array((start + begin).astype(np.int32)), pa.array((start + end - 1 + scheme.size).astype(np.int32))], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor = batch.column("_anchor").to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
            if held and sum(b.num_rows for b in held) + last >= BLOCK_ROWS and (last or held[-1].column("_anchor")[-1].as_py() != anchor[0]):
                yield solve(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
                batch = batch.slice(last)
            held.append(batch)
        if held:
            yield solve(pa.Table.from_batches(held))

    kind = strings.schema["doc_id"].dataType.simpleString()
    ordered = strings.repartition("_anchor").sortWithinPartitions("_anchor", "doc_id", "_at")
    return ordered.mapInArrow(run, f"doc_id {kind}, _uid long, _from int, _to int")


def remove_earlier(docs: DataFrame, scheme: anchors.Scheme = BYTES, with_bytes: bool = False) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and kept_bytes if asked for.

    Texts are UTF-8 bytes, a null one is empty.  A byte goes if a 100-byte string that covers it also
    starts earlier: in a document with a smaller doc_id, or earlier in the same one.  The first
    occurrence stays.  Rows that repeat a doc_id with equal text are not earlier than each other.
    """
    work = Workspace(docs.sparkSession, "column-bwt")
    texts = anchors.keyed(docs)
    seeds = anchors.find_occurrences(texts, scheme, work)
    varied = seeds.where("_first AND _contexts > 0")
    strings = work.save(_cut_strings(texts, varied.where(F.col("_contexts") <= BLOCK_ROWS), scheme), "strings")
    is_later = lambda own, lo, hi: (own["doc_id"] > lo["doc_id"]) | (own["doc_id"].eqNullSafe(lo["doc_id"]) & (own["_start"] > lo["_start"])) | (own["doc_id"].isNotNull() & lo["doc_id"].isNull())
    crowded = anchors.compare_windows(texts, varied.where(F.col("_contexts") > BLOCK_ROWS), scheme, is_later)
    spans = anchors.context_spans(seeds.where("_later"), scheme).unionByName(_insert_columns(strings, scheme)).unionByName(crowded)
    spans = work.save(spans, "spans")
    work.drop("seeds", "strings")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                data, first = text_bytes(part.column("text"))
                gone = anchors.covered_units(first, part.column("_spans"))
                begins = gone.copy()
                begins[1:] &= ~gone[:-1]
                edge = first[:-1][first[:-1] < len(data)]
                begins[edge] = gone[edge]
                n_gone = anchors.per_text(gone, first)
                kept, ends = data[~gone], np.append(0, np.cumsum(np.diff(first) - n_gone))
                columns = [part.column("doc_id"), pa.array(np.diff(first)), pa.array(n_gone), pa.array(anchors.per_text(begins, first)),
                           pa.array(anchors.sha256_of(kept, ends), pa.string())]
                if with_bytes:
                    raw = kept.tobytes()
                    columns.append(pa.array([raw[a:b] for a, b in zip(ends[:-1], ends[1:])], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_bytes"][: len(columns)])

    joined = anchors.with_lists(texts, spans, "_spans", F.struct("_from", "_to"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(
        run, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept_bytes binary" * with_bytes)
