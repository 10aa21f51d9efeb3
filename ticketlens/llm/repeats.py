"""Substring de-duplication by seed and extend: passages of many words that occur more than once.

Winnowed anchors of eight words are the seeds.  Documents meet where they share one; the match is
extended to both sides, at once where the whole surroundings agree, else window by window.  Windows
that touch merge into maximal repeats, all of them at least ``size`` words long.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm import anchors
from ticketlens.llm.text import pieces, split_words
from ticketlens.llm.work import Workspace

WORDS = anchors.Scheme(size=35, gram=8, words=True)


def repeated_spans(docs: DataFrame, scheme: anchors.Scheme, work: Workspace) -> DataFrame:
    """Spans of words (document's key, _from, _to) that together cover every repeated window."""
    texts = anchors.keyed(docs)
    seeds = anchors.find_occurrences(texts, scheme, work)
    whole = anchors.context_spans(seeds.where("_twice"), scheme)
    edges = anchors.compare_windows(texts, seeds.where("_first AND _contexts > 0"), scheme, lambda own, lo, hi: F.lit(True))
    spans = work.save(whole.unionByName(edges), "spans")
    work.drop("seeds")
    return spans


def remove_repeats(docs: DataFrame, scheme: anchors.Scheme = WORDS, with_text: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_sha256, and kept_text if asked for.

    A word goes if a window of 35 words that holds it occurs anywhere else too, in another document
    or the same; all occurrences go.  Kept words are joined by one blank.  A null text has no words.
    Repeated rows are copies of each other like any documents of equal text.
    """
    work = Workspace(docs.sparkSession, "repeats")
    spans = repeated_spans(docs, scheme, work)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                letters, at, first = split_words(part.column("text"))
                gone = anchors.covered_units(first, part.column("_spans"))
                length = np.diff(at)[~gone]
                # Every kept word is followed by a blank; the last one is cut off again.
                out = np.full(length.sum() + len(length), 0x20, dtype=np.uint8)
                kept = letters[np.repeat(~gone, np.diff(at))]
                out[np.arange(len(kept)) + np.repeat(np.arange(len(length)), length)] = kept
                n_gone = anchors.per_text(gone, first)
                ends = np.append(0, np.cumsum(length + 1))[np.append(0, np.cumsum(np.diff(first) - n_gone))]
                columns = [part.column("doc_id"), pa.array(np.diff(first)), pa.array(n_gone), pa.array(anchors.sha256_of(out, ends, trim=1), pa.string())]
                if with_text:
                    raw = out.tobytes()
                    columns.append(pa.array([raw[a:max(a, b - 1)].decode() for a, b in zip(ends[:-1], ends[1:])], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"][: len(columns)])

    joined = anchors.with_lists(anchors.keyed(docs), spans, "_spans", F.struct("_from", "_to"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text)
