"""Scoring with a class-based n-gram model, after Brown et al.

Words belong to classes.  A text's probability is the product over its tokens of the transition
from the class before and the emission of the token by its class.  Exchange clustering chooses the
classes: words move to the class that most raises the likelihood of the class bigrams.

The clustering has two steps.  The most frequent words, and the endings of all others, move one by
one until they settle.  Then every other word seen at least ``LEAST`` times moves once, in parallel:
Spark counts its neighbours by class, and tasks weigh the moves against the small table of class
bigrams.  So the clustered vocabulary grows with the corpus.  Rarer and unseen words take the class
of their ending.  Texts get the classes of frequent words from memory and all others by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlens.llm.text import pieces, split_words, stored_bytes, word_hashes
from ticketlens.llm.work import Workspace

FREQUENT = 4096  # words that move one by one
ENDINGS = 1024  # units for the rest, by the last two bytes
LEAST = 5  # times that a word must occur for a class of its own choice
IN_MEMORY = 1 << 18  # words that every task holds, at most; the others are joined
CLASSES = 48
PASSES = 6
PRIOR = 2.0  # weight of the class's overall share in its transitions

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending of every word in small letters (A to Z only), and the first word of each text."""
    letters, at, first = split_words(texts)
    letters = _LOWER[letters]
    if len(at) < 2:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), first
    last = letters[at[1:] - 1].astype(np.int64)
    before = np.where(np.diff(at) > 1, letters[np.maximum(at[1:] - 2, 0)], 0).astype(np.int64)
    return word_hashes(letters, at).view(np.int64), (before * 31 + last * 7) % ENDINGS, first


@dataclass
class Units:
    """Maps words to units: 0 is the end of a text, then the frequent words, then the endings."""

    frequent: np.ndarray  # sorted hashes

    @property
    def size(self) -> int:
        return 1 + len(self.frequent) + ENDINGS

    def of(self, word: np.ndarray, ending: np.ndarray) -> np.ndarray:
        if not len(self.frequent):
            return 1 + ending
        at = np.minimum(np.searchsorted(self.frequent, word), len(self.frequent) - 1)
        return np.where(self.frequent[at] == word, 1 + at, 1 + len(self.frequent) + ending)

    def sequence(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Units of all texts, each text closed by an end; its bounds; words and their places among the units."""
        word, ending, first = tokens(texts)
        bounds = first + np.arange(len(first))
        place = np.arange(len(word)) + np.repeat(np.arange(len(first) - 1), np.diff(first))
        out = np.zeros(bounds[-1], dtype=np.int64)
        out[place] = self.of(word, ending)
        return out, bounds, word, place


def _x_log_x(x: np.ndarray) -> np.ndarray:
    return np.where(x > 0, x * np.log(np.maximum(x, 1e-300)), 0.0)


def exchange(classes: np.ndarray, after: np.ndarray, before: np.ndarray, total: np.ndarray, order: np.ndarray) -> np.ndarray:
    """One pass of exchange clustering: each unit, in the given order, goes where the likelihood is highest.

    ``after`` and ``before`` count each unit's neighbours by class (units x classes) as of the start
    of the pass; ``total`` counts the units.  The class bigrams follow every move.
    """
    k = after.shape[1]
    classes = classes.copy()
    table = np.zeros((k, k))
    np.add.at(table, classes, after)
    size = np.bincount(classes, weights=total, minlength=k)
    f = _x_log_x
    for u in order:
        own, right, left, n = classes[u], after[u], before[u], total[u]
        table[own] -= right
        table[:, own] -= left
        np.maximum(table, 0, out=table)
        size[own] -= n
        gain = (f(table + right[None, :]) - f(table)).sum(axis=1) + (f(table + left[:, None]) - f(table)).sum(axis=0) - 2 * (f(size + n) - f(size))
        best = int(np.argmax(gain))
        classes[u] = best
        table[best] += right
        table[:, best] += left
        size[best] += n
    return classes


def best_classes(table: np.ndarray, size: np.ndarray, own: np.ndarray, after: np.ndarray, before: np.ndarray) -> np.ndarray:
    """Where each word raises the likelihood most, if only that word moves.

    ``after`` and ``before`` count each word's neighbours by class (words x classes); ``own`` is its class so far.
    """
    gain = np.zeros(after.shape)
    for near, bigrams in ((after, table), (before, table.T)):
        word, other = np.nonzero(near)
        n = near[word, other]
        rest = bigrams[:, other].T.copy()
        at = np.arange(len(word)), own[word]
        rest[at] = np.maximum(rest[at] - n, 0)
        more = _x_log_x(rest + n[:, None]) - _x_log_x(rest)
        gain += np.add.reduceat(more, np.searchsorted(word, np.arange(len(own))), axis=0)
    total = after.sum(axis=1)
    rest = np.tile(size, (len(own), 1))
    at = np.arange(len(own)), own
    rest[at] = np.maximum(rest[at] - total, 0)
    return np.argmax(gain - 2 * (_x_log_x(rest + total[:, None]) - _x_log_x(rest)), axis=1)


@dataclass
class Clusters:
    """The frequent words and endings with their classes, and the class bigrams that they give."""

    units: Units
    classes: np.ndarray
    table: np.ndarray  # class before x class
    size: np.ndarray  # tokens of each class

    @property
    def of_endings(self) -> np.ndarray:
        return self.classes[1 + len(self.units.frequent):]


@dataclass
class ClassModel:
    """What scoring needs of bounded size."""

    end_class: int
    of_endings: np.ndarray  # class of each ending
    size: np.ndarray  # what a word's count is divided by within its class
    n_texts: int
    n_tokens: int
    n_distinct: int
    word: np.ndarray  # hashes of the words held in memory, sorted
    count: np.ndarray
    word_class: np.ndarray
    placed: np.ndarray  # whether the word has a class of its own choice


def _count_words(texts: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                word, ending, _ = tokens(part.column("text"))
                word, at, n = np.unique(word, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(ending[at].astype(np.int32)), pa.array(n)], ["_word", "_ending", "_n"])

    return texts.mapInArrow(run, "_word long, _ending int, _n long").groupBy("_word").agg(F.first("_ending").alias("_ending"), F.sum("_n").alias("_n"))


def _count_pairs(texts: DataFrame, units: Units) -> DataFrame:
    """How often each unit follows each; the end stands before the first word too."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for batch in batches:
            for part in pieces(batch):
                unit, *_ = units.sequence(part.column("text"))
                code, n = np.unique(np.append(0, unit[:-1]) * units.size + unit, return_counts=True)
                code, at = np.unique(np.concatenate([held[0], code]), return_inverse=True)
                held = [code, np.bincount(at, weights=np.concatenate([held[1], n])).astype(np.int64)]
                if len(code) > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["_pair", "_n"])
                    held = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held], ["_pair", "_n"])

    return texts.mapInArrow(run, "_pair long, _n long").groupBy("_pair").agg(F.sum("_n").alias("_n"))


def _neighbours(spark: SparkSession, pairs: DataFrame, classes: np.ndarray, n_units: int) -> tuple[np.ndarray, np.ndarray]:
    """Each unit's neighbours by class, after and before it: two tables of units x classes."""
    to_class = F.broadcast(spark.createDataFrame(pa.table({"_u": np.arange(n_units), "_class": classes})))  # one row per unit
    sides = pairs.select("_n", (F.col("_pair") % n_units).alias("_b"), F.floor(F.col("_pair") / n_units).alias("_a"))
    out = []
    for unit, other in (("_a", "_b"), ("_b", "_a")):
        found = sides.join(to_class, F.col(other) == F.col("_u")).groupBy(unit, "_class").agg(F.sum("_n").alias("_n")).toArrow()
        table = np.zeros((n_units, CLASSES))
        table[found.column(unit).to_numpy(), found.column("_class").to_numpy()] = found.column("_n").to_numpy()
        out.append(table)
    return out[0], out[1]


def _seed(texts: DataFrame, words: DataFrame, n_texts: int, work: Workspace) -> Clusters:
    """Exchange clustering of the most frequent words and the endings of all others."""
    spark = texts.sparkSession
    top = words.orderBy(F.desc("_n"), "_word").limit(FREQUENT).select("_word", "_n").toArrow()
    order = np.argsort(top.column("_word").to_numpy())
    units = Units(top.column("_word").to_numpy()[order])
    endings = np.zeros(ENDINGS)
    others = words.join(F.broadcast(spark.createDataFrame(top.select(["_word"]))), "_word", "left_anti")
    found = others.groupBy("_ending").agg(F.sum("_n").alias("_n")).toArrow()
    endings[found.column("_ending").to_numpy()] = found.column("_n").to_numpy()
    counts = np.concatenate([[n_texts], top.column("_n").to_numpy()[order], endings])

    pairs = work.save(_count_pairs(texts, units), "pairs")
    by_count = np.argsort(-counts, kind="stable")
    classes = np.zeros(units.size, dtype=np.int64)
    classes[by_count] = np.arange(units.size) % CLASSES
    for _ in range(PASSES):
        after, before = _neighbours(spark, pairs, classes, units.size)
        moved = exchange(classes, after, before, counts, by_count[counts[by_count] > 0])
        if (moved == classes).all():
            break
        classes = moved
    after, _ = _neighbours(spark, pairs, classes, units.size)
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, classes, after)
    return Clusters(units, classes, table, np.bincount(classes, weights=counts, minlength=CLASSES))


def _place(texts: DataFrame, seed: Clusters) -> DataFrame:
    """(_word, _class) of every word that is not among the frequent ones and occurs ``LEAST`` times or more."""
    shared = texts.sparkSession.sparkContext.broadcast(seed)  # bounded: frequent words, endings and classes

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Words with their ending and the classes before and after them in one number, counted within the task."""
        s, held = shared.value, []

        def counted() -> pa.RecordBatch:
            word, near = (np.concatenate(x) for x in zip(*held))
            order = np.lexsort((near, word))
            word, near = word[order], near[order]
            new = np.flatnonzero(np.append(True, (np.diff(word) != 0) | (np.diff(near) != 0))[: len(word)])
            return pa.RecordBatch.from_arrays([pa.array(x) for x in (word[new], near[new], np.diff(np.append(new, len(word))))], ["_word", "_near", "_n"])

        for batch in batches:
            for part in pieces(batch):
                unit, _, word, place = s.units.sequence(part.column("text"))
                ending = unit[place] - 1 - len(s.units.frequent)
                other = ending >= 0
                c, at = s.classes[unit], place[other]
                before = np.where(at > 0, c[at - 1], s.classes[0])
                held.append((word[other], (ending[other] * CLASSES + before) * CLASSES + c[at + 1]))  # an end follows every last word
                if sum(len(w) for w, _ in held) > 1_000_000:
                    yield counted()
                    held.clear()
        if held:
            yield counted()

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                lists = part.column("_all")
                row = np.repeat(np.arange(part.num_rows), lists.value_lengths().to_numpy())
                near, n = lists.flatten().flatten()
                near, n = near.to_numpy(), n.to_numpy()
                after, before = (
                    np.bincount(row * CLASSES + side, weights=n, minlength=part.num_rows * CLASSES).reshape(-1, CLASSES)
                    for side in (near % CLASSES, near // CLASSES % CLASSES))
                first = np.searchsorted(row, np.arange(part.num_rows))
                own = s.of_endings[near[first] // CLASSES**2]
                yield pa.RecordBatch.from_arrays([part.column("_word"), pa.array(best_classes(s.table, s.size, own, after, before))], ["_word", "_class"])

    # Added up by surroundings first, so that a word has at most CLASSES**2 of them however often it occurs.
    near = texts.mapInArrow(surroundings, "_word long, _near long, _n long").repartition("_word").groupBy("_word", "_near").agg(F.sum("_n").alias("_n"))
    lists = near.groupBy("_word").agg(F.sum("_n").alias("_total"), F.collect_list(F.struct("_near", "_n")).alias("_all"))
    return lists.where(F.col("_total") >= LEAST).select("_word", "_all").mapInArrow(move, "_word long, _class long")


def fit(texts: DataFrame, work: Workspace) -> tuple[ClassModel, DataFrame]:
    """Cluster the words of all the given texts.

    Returns the model and a table of all words: _word, _n, _class, and _placed, false for those that
    go by their ending.
    """
    spark = texts.sparkSession
    counted = work.save(_count_words(texts), "words")
    n_texts = texts.count()
    seed = _seed(texts, counted, n_texts, work)
    frequent = spark.createDataFrame(pa.table({"_word": seed.units.frequent, "_class": seed.classes[1: 1 + len(seed.units.frequent)]}))
    endings = spark.createDataFrame(pa.table({"_ending": np.arange(ENDINGS, dtype=np.int32), "_by_ending": seed.of_endings}))
    placed = _place(texts, seed).unionByName(frequent)
    words = counted.join(placed, "_word", "left").join(F.broadcast(endings), "_ending").select(  # one row per ending
        "_word", "_n", F.coalesce("_class", "_by_ending").alias("_class"), F.col("_class").isNotNull().alias("_placed"))
    words = work.save(words, "classes")

    # Words that go by their ending count once more, and each ending keeps room for a new word, so that every text has a probability.
    sums = words.groupBy("_class").agg(
        F.sum(F.col("_n") + F.when(F.col("_placed"), 0).otherwise(1)).alias("_size"), F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_words")).toArrow()
    size = np.bincount(seed.of_endings, minlength=CLASSES).astype(float)
    size[sums.column("_class").to_numpy()] += sums.column("_size").to_numpy()
    size[seed.classes[0]] += max(n_texts, 1)

    # The most frequent words, cut where a step of the logarithm ends, so that none has to be ranked.
    step = F.floor(F.log2("_n") * 8)
    steps = words.groupBy(step.alias("_step")).agg(F.count(F.lit(1)).alias("_words")).orderBy(F.desc("_step")).toArrow()
    fits = np.cumsum(steps.column("_words").to_numpy()) <= IN_MEMORY
    least = int(steps.column("_step").to_numpy()[fits].min()) if fits.any() else 1 << 20
    held = words.where(step >= least).orderBy("_word").toArrow()
    n_distinct = int(np.sum(sums.column("_words").to_numpy())) + (n_texts > 0)
    model = ClassModel(
        int(seed.classes[0]), seed.of_endings, size, n_texts, int(np.sum(sums.column("_n").to_numpy())) + n_texts, n_distinct,
        *[held.column(c).to_numpy() for c in ("_word", "_n", "_class", "_placed")])
    return model, words


def _log_count(n: np.ndarray, placed: np.ndarray) -> np.ndarray:
    return np.log10(np.maximum(n + ~placed, 1))


def _read(texts: DataFrame, model: ClassModel) -> DataFrame:
    """Each text's class sequence and sums over the words in memory; other words with their places, for the join."""
    shared = texts.sparkSession.sparkContext.broadcast(model)  # bounded: IN_MEMORY words

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            for part in pieces(batch):
                word, ending, first = tokens(part.column("text"))
                text = np.repeat(np.arange(part.num_rows), np.diff(first))
                bounds = first + np.arange(len(first))
                place = np.arange(len(word)) + text
                at = np.minimum(np.searchsorted(m.word, word), max(len(m.word) - 1, 0))
                found = m.word[at] == word if len(m.word) else np.zeros(len(word), bool)
                # An end closes each text.
                c = np.full(bounds[-1], m.end_class, dtype=np.uint8)
                base = np.full(bounds[-1], np.log10(m.n_texts + 1))
                own = np.full(bounds[-1], np.log10(max(m.n_texts, 1)))
                known = np.full(bounds[-1], int(m.n_texts > 0))
                for out in (base, own, known):
                    out[place] = 0
                c[place] = m.of_endings[ending]
                at, here = at[found], place[found]
                c[here], known[here], base[here], own[here] = m.word_class[at], 1, np.log10(m.count[at] + 1), _log_count(m.count[at], m.placed[at])
                ends = np.searchsorted(text[~found], np.arange(part.num_rows + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x[~found])) for x in (word, place - bounds[text])]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("held_out"), pa.array(np.diff(bounds)), *[pa.array(np.add.reduceat(x, bounds[:-1])) for x in (known, base, own)],
                     _sequences(c, bounds), *lists],
                    ["doc_id", "held_out", "n_tokens", "_known", "_base", "_own", "_classes", "_words", "_at"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(run, f"doc_id {kind}, held_out boolean, n_tokens long, _known long, _base double, _own double, _classes binary, _words array<long>, _at array<long>")


def _sequences(classes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(classes)])


def _with_joined_words(read: DataFrame, words: DataFrame) -> DataFrame:
    """The texts read, with the sums and classes of the words that were not in memory."""
    others = read.select("_row", F.explode(F.arrays_zip("_words", "_at")).alias("w")).select("_row", F.col("w._words").alias("_word"), F.col("w._at").alias("_at"))
    # No word here is very frequent: those are in memory.
    sums = others.join(words, "_word").groupBy("_row").agg(
        F.count(F.lit(1)).alias("_seen"), F.sum(F.log10(F.col("_n") + 1)).alias("_more_base"),
        F.sum(F.log10(F.col("_n") + F.when(F.col("_placed"), 0).otherwise(1))).alias("_more_own"),
        F.collect_list(F.when(F.col("_placed"), F.col("_at") * 256 + F.col("_class"))).alias("_moved"))
    plus = lambda a, b: (F.col(a) + F.coalesce(b, F.lit(0))).alias(a)
    joined = read.drop("_words", "_at").join(sums, "_row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("_known", "_seen"), plus("_base", "_more_base"), plus("_own", "_more_own"), "_classes", "_moved")
    same = ["doc_id", "held_out", "n_tokens", "_known", "_base", "_own"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            c, bounds = _read_sequences(part)
            moved = part.column("_moved")
            text = np.repeat(np.arange(part.num_rows), pc.fill_null(moved.value_lengths(), 0).to_numpy(zero_copy_only=False))
            new, c = moved.flatten().to_numpy(), c.copy()
            c[bounds[text] + new // 256] = new % 256
            yield pa.RecordBatch.from_arrays([*[part.column(x) for x in same], _sequences(c, bounds)], [*same, "_classes"])

    return joined.mapInArrow(run, joined.drop("_moved").schema)


def _read_sequences(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return stored_bytes(pa.chunked_array([part.column("_classes")]))


def transitions(coded: DataFrame, model: ClassModel) -> np.ndarray:
    """Log10 probability of each class after each, from all the given class sequences."""
    end = model.end_class

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**2, dtype=np.int64)
        for part in batches:
            c, _ = _read_sequences(part)
            if len(c):
                total += np.bincount(np.append(end, c[:-1]).astype(np.int64) * CLASSES + c, minlength=CLASSES**2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(CLASSES**2)), pa.array(total)], ["_pair", "_n"])

    found = coded.select("_classes").mapInArrow(run, "_pair long, _n long").groupBy("_pair").agg(F.sum("_n").alias("_n")).toArrow()
    table = np.zeros(CLASSES**2)
    table[found.column("_pair").to_numpy()] = found.column("_n").to_numpy()
    table = table.reshape(CLASSES, CLASSES)
    overall = (model.size + 1e-3) / (model.size + 1e-3).sum()
    return np.log10((table + PRIOR * overall) / (table.sum(axis=1, keepdims=True) + PRIOR))


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity.

    Learns from the documents that are not held out and scores all.  Tokens are the words and one end
    per text; a null text has just the end.  ``base_score`` is the log10 probability under single-word
    counts with add-one smoothing, ``score`` that of the class model.  Repeated rows are scored each;
    an empty table gives an empty result.
    """
    work = Workspace(docs.sparkSession, "class-lm")
    texts = docs.select("doc_id", "text", held_out.alias("held_out"))
    model, words = fit(texts.where("NOT held_out").select("text"), work)
    read = work.save(_read(texts, model).withColumn("_row", F.monotonically_increasing_id()), "read")
    coded = work.save(_with_joined_words(read, words), "coded")
    work.drop("read")
    step = transitions(coded.where("NOT held_out"), model) - np.log10(np.maximum(model.size, 1))
    end, same = model.end_class, ["doc_id", "held_out", "n_tokens", "_known", "_base", "_own"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            c, bounds = _read_sequences(part)
            score = np.add.reduceat(step[np.append(end, c[:-1]).astype(np.int64), c], bounds[:-1]) if len(c) else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*[part.column(x) for x in same], pa.array(score)], [*same, "_steps"])

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in coded.schema if f.name in same)
    total = float(np.log10(model.n_tokens + model.n_distinct + 1))
    score = F.col("_steps") + F.col("_own")
    return coded.mapInArrow(run, kinds + ", _steps double").select(
        "doc_id", "held_out", "n_tokens", F.col("_known").alias("n_known"), F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("_base") - F.col("n_tokens") * total).alias("base_score"), score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))
