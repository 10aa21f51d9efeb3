"""Benchmark decontamination: training passages against a BM25 index of benchmark items.

Documents are read as overlapping passages, each a query.  The index holds the impact of every word
on every item.  As in block-max WAND, items stand in blocks that keep each word's greatest impact:
a passage whose sum of these stays under the block's threshold skips the block, so only few pairs
are scored in full.  Every pair over the item's threshold is then verified: the passage must hold
word runs of both the question and the answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import pieces, span_hashes, split_words, text_bytes, word_array, word_hashes

INDEX_BYTES = 4 << 20  # benchmark text indexed at once; a larger benchmark takes several passes
BLOCK = 16  # items in a block
SUMS_AT_ONCE = 1 << 20  # impacts added up in one go
K1, B = 1.2, 0.75
LEAST_SCORE = 0.6  # of the score that the item's own text reaches
LEAST_OVERLAP = 0.5  # of the question's word runs, and of the answer's
RUN = 3  # words in a run

_PLAIN = np.full(256, 0x20, dtype=np.uint8)  # letters, digits and bytes of longer characters; else a blank
for _a, _b in ((48, 58), (97, 123), (128, 256)):
    _PLAIN[_a:_b] = np.arange(_a, _b)


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words in small letters without ASCII punctuation, as ``split_words`` gives them."""
    data, starts = text_bytes(pc.utf8_lower(texts))
    clean = pa.StringArray.from_buffers(len(texts), pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(_PLAIN[data]))
    return split_words(clean)


class ItemIndex:
    """Inverted index: the impacts of words on items, in blocks of items with similar thresholds.

    A word's postings are the blocks that hold it, each with the impacts on the block's items.  Its
    size follows the benchmark's text, not the product of words and items.
    """

    def __init__(self, ids: list, texts: list[str], questions: list[int] | None = None):
        letters, at, first = plain_words(pa.array(texts, pa.string()))
        known = np.diff(first) > 0
        self.hashes = word_hashes(letters, at)
        coded = word_array(letters, at).dictionary_encode()
        self.vocabulary, term = coded.dictionary, np.asarray(coded.indices)
        length = np.diff(first)
        item = np.repeat(np.arange(len(ids)), length)
        pair, count = np.unique(item * np.int64(len(self.vocabulary) or 1) + term, return_counts=True)
        item, term = pair // (len(self.vocabulary) or 1), pair % (len(self.vocabulary) or 1)
        held = np.bincount(term, minlength=len(self.vocabulary))
        rarity = np.log(1 + (len(ids) - held + 0.5) / (held + 0.5))
        impact = rarity[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[item] / max(1e-9, length[known].mean() if known.any() else 1)))
        own = np.bincount(item, weights=impact, minlength=len(ids))
        order = np.argsort(own, kind="stable")
        order = order[known[order]]
        place = np.full(len(ids), -1)
        place[order] = np.arange(len(order))
        self.ids = [ids[i] for i in order]
        self.n_blocks = -(-len(order) // BLOCK)
        self.least = np.full((self.n_blocks, BLOCK), np.inf)
        self.least.ravel()[: len(order)] = own[order] * LEAST_SCORE
        self.block_least = self.least.min(axis=1) if self.n_blocks else np.zeros(0)
        posting, at_posting = np.unique(term * np.int64(self.n_blocks or 1) + place[item] // BLOCK, return_inverse=True)
        self.impact = np.zeros((len(posting), BLOCK), np.float32)
        self.impact[at_posting, place[item] % BLOCK] = impact
        self.block, self.block_impact = posting % (self.n_blocks or 1), self.impact.max(axis=1)
        self.begin = np.searchsorted(posting // (self.n_blocks or 1), np.arange(len(self.vocabulary) + 1))
        self.stride = int(length.max()) if len(ids) else 1  # passages are two strides long, so an item fits into one
        self.runs = []  # of the question and of the answer
        for i in order:
            a, b = first[i], first[i + 1]
            middle = a + (questions[i] if questions else (b - a + 1) // 2)
            self.runs.append([_runs(self.hashes, a, middle), _runs(self.hashes, middle, b)])

    def _scores(self, term: np.ndarray, edge: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(passage, block, scores of its items) wherever the block's bound reaches its threshold.

        ``term`` holds the passages' words one after the other, ``edge`` where each passage begins.
        """
        n_postings = self.begin[term + 1] - self.begin[term]
        bounds = np.append(edge, len(term))
        part = np.cumsum(np.add.reduceat(n_postings, edge) + self.n_blocks) // SUMS_AT_ONCE
        cuts = np.flatnonzero(np.diff(part)) + 1
        for p, q in zip([0, *cuts.tolist()], [*cuts.tolist(), len(edge)]):
            a, b = bounds[p], bounds[q]
            n = n_postings[a:b]
            posting = np.repeat(self.begin[term[a:b]] - np.cumsum(n) + n, n) + np.arange(n.sum())
            passage = np.repeat(np.repeat(np.arange(q - p), np.diff(bounds[p: q + 1])), n)
            cell = passage * self.n_blocks + self.block[posting]
            bound = np.bincount(cell, weights=self.block_impact[posting], minlength=(q - p) * self.n_blocks)
            alive = (bound.reshape(-1, self.n_blocks) >= self.block_least * (1 - 1e-5)).ravel()[cell]
            if alive.any():
                posting, cell = posting[alive], cell[alive]
                order = np.argsort(cell, kind="stable")
                posting, cell = posting[order], cell[order]
                first = np.flatnonzero(np.append(True, np.diff(cell) > 0))
                yield p + cell[first] // self.n_blocks, cell[first] % self.n_blocks, np.add.reduceat(self.impact[posting], first)

    def matches(self, texts: pa.Array) -> tuple[np.ndarray, list, np.ndarray, np.ndarray, np.ndarray]:
        """Leaks as (text number, item id, score, question overlap, answer overlap), the best passage of each."""
        letters, at, first = plain_words(texts)
        n_words = len(at) - 1
        if not n_words or not self.n_blocks:
            return np.zeros(0, int), [], *[np.zeros(0)] * 3
        word = word_array(letters, at)
        term = np.asarray(pc.fill_null(pc.index_in(word, value_set=self.vocabulary), -1))
        text = np.repeat(np.arange(len(texts)), np.diff(first))
        blocks = -(-np.diff(first) // self.stride)
        first_block = np.append(0, np.cumsum(blocks))
        block = first_block[text] + (np.arange(n_words) - first[text]) // self.stride
        hit = term >= 0
        # A passage is a block of words and the next one of the same text.
        back = hit & (block > first_block[text])
        size = np.int64(len(self.vocabulary))
        pair = np.unique(np.concatenate([block[hit] * size + term[hit], (block[back] - 1) * size + term[back]]))
        passage, term = pair // size, pair % size
        if not len(pair):
            return np.zeros(0, int), [], *[np.zeros(0)] * 3
        edge = np.flatnonzero(np.append(True, passage[1:] != passage[:-1]))
        passages = passage[edge]
        best: dict[tuple[int, int], tuple] = {}
        own_hashes = None
        for number, item_block, score in self._scores(term, edge):
            for i, j in zip(*np.nonzero(score >= self.least[item_block] * (1 - 1e-5))):
                where, item = passages[number[i]], int(item_block[i]) * BLOCK + int(j)
                t = int(np.searchsorted(first_block, where, "right") - 1)
                if own_hashes is None:
                    own_hashes = word_hashes(letters, at)
                begin = first[t] + (where - first_block[t]) * self.stride
                end = min(first[t + 1], begin + 2 * self.stride)
                held = [_share(r, own_hashes, begin, end) for r in self.runs[item]]
                if min(held) >= LEAST_OVERLAP:
                    best[t, item] = max(best.get((t, item), (0.0,)), (float(score[i, j]), *held))
        keys = sorted(best)
        found = np.array([best[k] for k in keys]).reshape(-1, 3)
        return np.array([k[0] for k in keys], int), [self.ids[k[1]] for k in keys], *found.T


def _runs(hashes: np.ndarray, begin: int, end: int) -> tuple[int, np.ndarray]:
    """Hashes of the runs of words (of ``RUN`` words, fewer in a shorter part), and their length."""
    size = int(max(1, min(RUN, end - begin)))
    at = np.arange(begin, end - size + 1)
    return size, np.unique(span_hashes(hashes[begin:end], at - begin, at - begin + size)) if len(at) else np.zeros(0, np.uint64)


def _share(part: tuple[int, np.ndarray], hashes: np.ndarray, begin: int, end: int) -> float:
    size, runs = part
    if not len(runs):
        return 1.0  # an item of one word has no answer part
    at = np.arange(0, end - begin - size + 1)
    return float(np.isin(runs, span_hashes(hashes[begin:end], at, at + size)).mean()) if len(at) else 0.0


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """The benchmark's index, in slices of bounded size."""
    items = benchmark.where("text IS NOT NULL").select("item_id", "text")
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = -(-n_bytes // INDEX_BYTES)
    for i in range(slices):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(slices)) == i).collect()
        rows.sort(key=lambda r: (str(r.item_id), r.text))
        yield ItemIndex([r.item_id for r in rows], [r.text for r in rows])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, score, question_overlap, answer_overlap.

    Items without a separate answer count their second half as the answer.  Null and empty texts
    match nothing; an item that occurs twice in the benchmark is reported twice.
    """
    kinds = [f"{c} {t.schema[c].dataType.simpleString()}" for t, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = ", ".join([*kinds, "score double, question_overlap double, answer_overlap double"])
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)  # at most INDEX_BYTES of text

        def run(batches, shared=shared):
            for batch in batches:
                for part in pieces(batch):
                    text, ids, *figures = shared.value.matches(part.column("text"))
                    yield pa.RecordBatch.from_arrays(
                        [part.column("doc_id").take(pa.array(text)), pa.array(ids, pa.int64() if not ids or isinstance(ids[0], int) else pa.string()), *map(pa.array, figures)],
                        ["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    at, schema = docs.columns.index("text"), docs.schema
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches, shared=shared):
            for batch in batches:
                for part in pieces(batch, at):
                    clean = np.ones(part.num_rows, dtype=bool)
                    clean[shared.value.matches(part.column(at))[0]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(run, schema)
    return docs
