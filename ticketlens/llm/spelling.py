"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Words that are one insertion, deletion or replacement apart have nearly the same letters.  So every
word gets a vector of letter counts, and words are arranged in a trie whose levels are successive
letter groups and whose branches are counts.  Two words can only be near if the way to one differs
from the way to the other by a surplus of at most one letter and a deficit of at most one.  The
search goes down the trie with that budget, and compares the words in the leaves that it reaches.

The first levels, counts of a few coarse letter groups, deal the vocabulary to tasks: each word lies
below one node and visits the few nodes within the budget.  Below a node, all visitors go down
together: they form a trie of their own, and the search walks over pairs of nodes of the two tries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.text import pieces, split_runs, text_bytes, word_array
from ticketlens.llm.work import Workspace

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", 0xC3]] = True
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)

COUNTED_BYTES = 4 << 20
LEVELS = 32  # letter groups of the trie in a task: code points modulo 32 tell a to z apart
LEAF_PAIRS = 32  # a pair of nodes with this many pairs of words or fewer is compared word by word
PAIRS_AT_ONCE = 200_000
VISITORS_AT_ONCE = 50_000
TOP_GROUPS = (4, 8, 16, 32)  # letter groups of the first levels; more of them when a node would hold too many words
NODE_WORDS = 100_000
BLOCK_WORDS = 10_000  # about how many words a task holds, unless a node has more


def count_words(docs: DataFrame) -> DataFrame:
    """How often each run of letters (A-Z, a-z, and those from U+00C0 to U+00FF) occurs in all texts; A to Z count as a to z."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, limit=COUNTED_BYTES):
                data, starts = text_bytes(part.column("text"))
                # In UTF-8 the letters from U+00C0 on are 0xC3 and one more byte.
                solid = _LETTER[data]
                solid[1:] |= data[:-1] == 0xC3
                letters, at, _ = split_runs(_LOWER[data], starts, solid)
                seen = pc.value_counts(word_array(letters, at))
                yield pa.RecordBatch.from_arrays([seen.field("values"), seen.field("counts")], ["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(words: list[str], groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter counts of each word by code point modulo ``groups``; all letters, and where each word starts in them."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    at = np.append(0, np.cumsum(size))
    cell = np.repeat(np.arange(len(words)) * groups, size) + letters % groups
    return np.bincount(cell, minlength=len(words) * groups).reshape(-1, groups).astype(np.int32), letters, at


class Trie:
    """Words in the order of their letter counts; a node is a stretch of words with equal counts so far.

    ``tops`` names the node of the first, coarse levels that each word lies below or visits.
    """

    def __init__(self, words: list[str], tops: np.ndarray, levels: np.ndarray | None = None):
        counts, letters, at = letter_counts(words, LEVELS)
        # Levels that split the words best come first.
        self.levels = np.argsort(-counts.std(axis=0), kind="stable") if levels is None else levels
        counts = counts[:, self.levels]
        order = np.argsort(np.ascontiguousarray(counts, ">u2").view(f"S{2 * LEVELS}").ravel(), kind="stable")
        order = order[np.argsort(tops[order], kind="stable")]
        self.counts = counts[order]
        self.order = order
        self.letters, self.begin, self.size = letters, at[:-1][order], np.diff(at)[order]
        # The first two and the last two letters; in words of four letters or more an edit leaves one of the two.
        second, end = np.minimum(self.begin + 1, len(letters) - 1), self.begin + self.size
        self.head = np.where(self.size < 4, -1, letters[self.begin] << 32 | letters[second])
        self.tail = np.where(self.size < 4, -1, letters[np.maximum(end - 2, 0)] << 32 | letters[end - 1])
        tops = tops[order]
        self._new = np.append(False, tops[1:] != tops[:-1])[: len(words)]  # whether a word begins another node than the word before
        self.top_starts = np.unique(np.concatenate([[0], np.flatnonzero(self._new), [len(words)]]))
        self.tops = tops[self.top_starts[:-1]]
        self._nodes: list[tuple[np.ndarray, np.ndarray]] = []

    def nodes(self, level: int) -> tuple[np.ndarray, np.ndarray]:
        """The nodes below ``level``: the number of each word's node, and where each node starts, with the end of the last."""
        while len(self._nodes) <= level:
            self._new[1:] |= self.counts[1:, len(self._nodes)] != self.counts[:-1, len(self._nodes)]
            self._nodes.append((np.cumsum(self._new), np.concatenate([[0], np.flatnonzero(self._new), [len(self._new)]])))
        return self._nodes[level]


def _products(n_left: np.ndarray, n_right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each pair of sizes, all pairs of places: (number of the pair, place left, place right)."""
    total = n_left * n_right
    pair = np.repeat(np.arange(len(total)), total)
    place = np.arange(total.sum()) - np.repeat(np.cumsum(total) - total, total)
    return pair, place // n_right[pair], place % n_right[pair]


def one_edit_apart(a: Trie, b: Trie, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Whether words differ by exactly one inserted, deleted or replaced letter."""
    likely = (a.head[i] == b.head[j]) | (a.tail[i] == b.tail[j]) | (a.head[i] < 0) | (b.head[j] < 0)
    near = np.zeros(len(i), dtype=bool)
    near[likely] = _compare(a, b, i[likely], j[likely])
    return near


def _compare(a: Trie, b: Trie, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    shorter, longer = np.minimum(a.size[i], b.size[j]), np.maximum(a.size[i], b.size[j])
    same = np.zeros(len(i), dtype=np.int64)  # letters shared at the start, then also at the end
    for from_end in (False, True):
        live = np.flatnonzero(same < shorter)
        step = 0
        while len(live):
            x, y = i[live], j[live]
            left = a.begin[x] + (a.size[x] - 1 - step if from_end else step)
            right = b.begin[y] + (b.size[y] - 1 - step if from_end else step)
            live = live[a.letters[left] == b.letters[right]]
            same[live] += 1
            step += 1
            live = live[same[live] < shorter[live]]
    return (longer - shorter <= 1) & (same >= longer - 1) & ~((longer == shorter) & (same == longer))


def near_words(a: Trie, b: Trie) -> tuple[np.ndarray, np.ndarray]:
    """Places (in the words of a, of b) of all words one edit apart, by a depth-first walk over pairs of trie nodes.

    A trie is compared with itself pair by pair, each pair once.
    """
    out = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    # Each entry: a level, and pairs of nodes (begin and end on both sides) with the surplus and deficit spent.
    _, x, y = np.intersect1d(a.tops, b.tops, assume_unique=True, return_indices=True)
    none = np.zeros_like(x)
    stack = [(0, np.stack([a.top_starts[x], a.top_starts[x + 1], b.top_starts[y], b.top_starts[y + 1], none, none], axis=1))]
    while stack:
        level, pairs = stack.pop()
        if len(pairs) > PAIRS_AT_ONCE:
            stack += [(level, pairs[PAIRS_AT_ONCE:]), (level, pairs[:PAIRS_AT_ONCE])]
            continue
        n_left, n_right = pairs[:, 1] - pairs[:, 0], pairs[:, 3] - pairs[:, 2]
        leaf = (n_left * n_right <= LEAF_PAIRS) | (level == LEVELS)
        for part in _leaf_blocks(pairs[leaf]):
            pair, x, y = _products(part[:, 1] - part[:, 0], part[:, 3] - part[:, 2])
            x, y = x + part[pair, 0], y + part[pair, 2]
            if a is b:
                x, y = x[x < y], y[x < y]
            near = one_edit_apart(a, b, x, y)
            out.append((a.order[x[near]], b.order[y[near]]))
        pairs = pairs[~leaf]
        if not len(pairs):
            continue
        (node_a, starts_a), (node_b, starts_b) = a.nodes(level), b.nodes(level)
        from_a, from_b = node_a[pairs[:, 0]], node_b[pairs[:, 2]]
        pair, x, y = _products(node_a[pairs[:, 1] - 1] + 1 - from_a, node_b[pairs[:, 3] - 1] + 1 - from_b)
        x, y = x + from_a[pair], y + from_b[pair]
        apart = a.counts[starts_a[x], level] - b.counts[starts_b[y], level]
        surplus, deficit = pairs[pair, 4] + np.maximum(apart, 0), pairs[pair, 5] + np.maximum(-apart, 0)
        ok = (surplus <= 1) & (deficit <= 1)
        if a is b:
            ok &= x <= y
        x, y = x[ok], y[ok]
        stack.append((level + 1, np.stack([starts_a[x], starts_a[x + 1], starts_b[y], starts_b[y + 1], surplus[ok], deficit[ok]], axis=1)))
    return np.concatenate([x for x, _ in out]), np.concatenate([y for _, y in out])


def _leaf_blocks(leaves: np.ndarray) -> Iterator[np.ndarray]:
    """Leaf pairs in blocks of bounded size; a large pair of leaves is cut into smaller ones."""
    small = []
    for row in leaves[(leaves[:, 1] - leaves[:, 0]) * (leaves[:, 3] - leaves[:, 2]) > PAIRS_AT_ONCE].tolist():
        step = max(1, PAIRS_AT_ONCE // (row[3] - row[2]))
        small += [[x, min(x + step, row[1]), *row[2:]] for x in range(row[0], row[1], step)]
    yield from (np.array([row]) for row in small)
    leaves = leaves[(leaves[:, 1] - leaves[:, 0]) * (leaves[:, 3] - leaves[:, 2]) <= PAIRS_AT_ONCE]
    block = (np.cumsum((leaves[:, 1] - leaves[:, 0]) * (leaves[:, 3] - leaves[:, 2])) - 1) // PAIRS_AT_ONCE
    yield from np.split(leaves, np.flatnonzero(np.diff(block)) + 1) if len(leaves) else []


def _below_nodes(words: DataFrame, groups: int, visits: bool) -> DataFrame:
    """Each word with the node that it lies below, or with the other nodes that it has to visit.

    Of two nodes within the budget of each other, words visit the one with more letters in the first
    group that differs, so that they meet once.
    """
    one = np.eye(groups, dtype=np.int64)
    steps = [*one, *(one[i] - one[j] for i in range(groups) for j in range(i + 1, groups))] if visits else [0 * one[0]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = letter_counts(batch.column("word").to_pylist(), groups)[0]
            for step in steps:
                there = np.flatnonzero((counts + step >= 0).all(axis=1))
                names = (counts[there] + step).astype(">u4").tobytes()
                node = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * groups), len(there), [None, pa.py_buffer(names)])
                yield pa.RecordBatch.from_arrays([node.cast(pa.binary()), *batch.take(pa.array(there)).columns], ["node", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "node binary, word string, n long")


def _best(words: list[str], n: np.ndarray, word: np.ndarray, near: np.ndarray) -> pa.Table:
    """Of pairs of places in ``words``: per word the number of near words, and the most frequent of them."""
    rank = np.empty(len(words), dtype=np.int64)
    rank[sorted(range(len(words)), key=words.__getitem__)] = np.arange(len(words))
    order = np.lexsort((rank[near], -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.append(True, word[1:] != word[:-1])[: len(word)])
    names = pa.array(words, pa.string())
    return pa.table({
        "word": names.take(pa.array(word[first])), "n_near": np.diff(np.append(first, len(word))),
        "near": names.take(pa.array(near[first])), "near_n": n[near[first]]})


def most_frequent_neighbours(words: DataFrame, groups: int, blocks: int) -> DataFrame:
    """(word, n_near, near, near_n): how many words are one edit away, and the most frequent one; ties to the first by code point.

    ``groups`` sets the number of nodes that deal out the words, ``blocks`` how many tasks share the nodes.
    """

    def trie(part: pa.Table, levels: np.ndarray | None = None) -> tuple[list[str], np.ndarray, Trie]:
        names = part.column("word").to_pylist()
        tops = np.array(part.column("node").to_pylist(), dtype=f"S{4 * groups}")
        return names, part.column("n").to_numpy(), Trie(names, tops, levels)

    def meet(own: pa.Table, visitors: pa.Table) -> pa.Table:
        here, n_here, below = trie(own)
        i, j = near_words(below, below)
        found = [_best(here, n_here, np.append(i, j), np.append(j, i))]
        for at in range(0, visitors.num_rows, VISITORS_AT_ONCE):
            there, n_there, visiting = trie(visitors.slice(at, VISITORS_AT_ONCE), below.levels)
            i, j = near_words(visiting, below)
            i = i + len(here)
            found.append(_best(here + there, np.append(n_here, n_there), np.append(i, j), np.append(j, i)))
        return pa.concat_tables(found)

    # The rows are few but costly, so the number of tasks is set here and not by their size.
    own, visitors = (
        _below_nodes(words, groups, visits).withColumn("block", F.pmod(F.xxhash64("node"), F.lit(blocks)))
        .repartition(blocks, "block").groupBy("block") for visits in (False, True))
    found = own.cogroup(visitors).applyInArrow(meet, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def group_variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3) -> DataFrame:
    """One row per word of the texts: word, n, n_near, form, form_n and root.

    Words are runs of letters, A to Z in lower case, of at least ``min_letters`` letters that occur
    ``min_count`` times or more.  ``n_near`` counts the words exactly one inserted, deleted or replaced letter
    away.  ``form`` is the most frequent of these (ties: the first by code point) if it occurs at least twice as
    often as the word, else null; ``root`` follows the forms to the last.  Null and empty texts have no words;
    repeated rows count each time.  The result is empty if no word is frequent enough.
    """
    work = Workspace(docs.sparkSession, "spelling")
    words = work.save(count_words(docs).where((F.col("n") >= min_count) & (F.length("word") >= min_letters)), "words")
    for groups in TOP_GROUPS:
        nodes = _below_nodes(words, groups, False).groupBy("node").count()
        largest, total = nodes.agg(F.coalesce(F.max("count"), F.lit(0)), F.coalesce(F.sum("count"), F.lit(0))).first()
        if largest <= NODE_WORDS:
            break
    near = most_frequent_neighbours(words, groups, 1 + total // BLOCK_WORDS)
    is_form = F.col("near_n") >= 2 * F.col("n")
    found = work.save(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    return found.join(_roots(found, work), "word", "left").withColumn("root", F.coalesce("root", "word"))


def _roots(forms: DataFrame, work: Workspace) -> DataFrame:
    """(word, root) of all words with a form. Each round doubles the steps taken; counts double with every step, so six rounds are the most."""
    found = work.save(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "roots-0")
    for number in range(1, 7):
        onward = found.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        joined = work.save(found.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), f"roots-{number}")
        found = joined.select("word", "root")
        if not joined.where("_moved").take(1):
            break
    return found
