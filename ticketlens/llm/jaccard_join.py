"""Similarity join of documents on word n-grams by chosen paths.

Two texts are linked if their sets of five-word runs have a Jaccard similarity of 0.8 or more.  A set
is represented by minimum hashes, each a run sampled from it by a shared rule: two sets share such a
run with the probability of their similarity.  One run of the algorithm splits all sets on a sampled
run, splits buckets that are still large on further ones, and compares the sets in small buckets by
brute force.  Runs are repeated until a link at the threshold is missed with a chance below
``1 - RECALL``.  Buckets that stay large hold many alike texts and are compared in blocks.

Equal texts are one class throughout; their copies are never paired.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticketlens.llm.components import connected
from ticketlens.llm.text import pieces, span_hashes, split_words, stored_bytes, word_hashes
from ticketlens.llm.work import Workspace

GRAM = 5
SIMILARITY = 0.8
RECALL = 0.9995
DEPTH = 3  # splits of a bucket that stays large
SMALL = 256  # members of a bucket that is not split further
BLOCK = 1000  # members compared at once
RUNS = math.ceil(math.log(1 - RECALL) / math.log(1 - SIMILARITY**DEPTH))

_SEEDS = np.random.default_rng(3).integers(1, 2**63, (RUNS * DEPTH, 2), dtype=np.uint64) | np.uint64(1)


def gram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and the first of each text. A shorter text is one run."""
    letters, at, first = split_words(texts)
    words, n = word_hashes(letters, at), np.diff(first)
    count = np.where(n > 0, np.maximum(n - GRAM + 1, 1), 0)
    bounds = np.append(0, np.cumsum(count))
    text = np.repeat(np.arange(len(n)), count)
    begin = first[text] + np.arange(bounds[-1]) - bounds[text]
    return span_hashes(words, begin, np.minimum(begin + GRAM, first[text + 1])), bounds


def _sketch(texts: DataFrame) -> DataFrame:
    """The texts' minimum hashes, RUNS * DEPTH each; none for a text without words."""
    other = [f for f in texts.schema if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                gram, bounds = gram_sets(part.column("text"))
                full = np.diff(bounds) > 0
                least = np.zeros((full.sum(), len(_SEEDS)), dtype=np.int64)
                for i, (a, b) in enumerate(_SEEDS if full.any() else []):
                    x = (gram ^ a) * b
                    least[:, i] = np.minimum.reduceat(x ^ (x >> np.uint64(32)), bounds[:-1][full]).view(np.int64)
                ends = np.append(0, np.cumsum(full * len(_SEEDS))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in other], pa.ListArray.from_arrays(pa.array(ends), pa.array(least.ravel()))],
                    [*[f.name for f in other], "_least"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in other)
    return texts.mapInArrow(run, schema + ", _least array<long>")


def _buckets(classes: DataFrame, work: Workspace) -> DataFrame:
    """(_id, _run, _bucket) after splitting."""
    paths = []
    for r in range(RUNS):
        keys = [F.xxhash64(F.lit(r), *[F.col("_least")[r * DEPTH + i] for i in range(d)]) for d in range(1, DEPTH + 1)]
        paths.append(F.struct(F.lit(r).alias("_run"), *[k.alias(f"_k{d}") for d, k in enumerate(keys)]))
    rows = classes.where(F.size("_least") > 0).select("_id", F.explode(F.array(*paths)).alias("p")).select("_id", "p.*", F.col("p._k0").alias("_bucket"))
    for d in range(1, DEPTH):
        rows = work.save(rows, f"split-{d}")
        large = rows.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > SMALL)
        rows = rows.join(large, "_bucket", "left").withColumn("_bucket", F.when(F.col("_n") > SMALL, F.col(f"_k{d}")).otherwise(F.col("_bucket"))).drop("_n")
    return rows.select("_id", "_run", "_bucket")


def _members(buckets: DataFrame, work: Workspace) -> DataFrame:
    """Who is compared where: (_id, _bucket, _run, _size, _buckets), the last being all buckets of the member by run.

    Buckets of one member go, and of buckets with the same members all but that of the first run.
    """
    buckets = work.save(buckets, "buckets")
    mark = F.xxhash64("_id").cast("decimal(38,0)")
    sizes = buckets.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"), F.sum(mark).alias("_mark"), F.min("_run").alias("_run")).where("_size > 1")
    chosen = sizes.groupBy("_size", "_mark").agg(F.min(F.struct("_run", "_bucket")).alias("b")).select("_size", "b.*")
    kept = work.save(buckets.drop("_run").join(chosen, "_bucket"), "kept")
    everywhere = buckets.join(kept.select("_id").distinct(), "_id", "left_semi").groupBy("_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("_run", "_bucket"))), lambda x: x["_bucket"]).alias("_buckets"))
    return kept.join(everywhere, "_id")


def _with_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Members with their sorted set of runs (32 bits of each hash), one row for each block they are compared in."""
    blocks = F.ceil(F.col("_size") / BLOCK).cast("int")
    places = members.select("_class", "_doc", F.struct("_bucket", "_run", blocks.alias("_blocks"), "_id", "_buckets").alias("_place"))
    lists = places.groupBy("_class", "_doc").agg(F.collect_list("_place").alias("_places"))
    t = texts.alias("t")
    joined = t.join(lists.alias("l"), (F.col("t._class") == F.col("l._class")) & F.col("t.doc_id").eqNullSafe(F.col("l._doc")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch):
                gram, bounds = gram_sets(part.column("text"))
                gram = gram.astype(np.uint32)
                sets = [np.unique(gram[a:b]).tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
                yield pa.RecordBatch.from_arrays([part.column("_places"), pa.array(sets, pa.binary())], ["_places", "_set"])

    kind = lists.schema["_places"].dataType.simpleString()
    sets = joined.select("t.text", "l._places").mapInArrow(run, f"_places {kind}, _set binary")
    rows = sets.select(F.explode("_places").alias("p"), "_set").select("p.*", "_set")
    own = F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int")
    rows = rows.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    return rows.select("_bucket", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), "_own", "_run", "_id", "_buckets", "_set")


def _shared(gram: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many elements each two sets share, from products of narrow 0/1 tables."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    order = np.argsort(gram, kind="stable")
    new = np.append(True, np.diff(gram[order]) != 0)[: len(order)]
    number = np.cumsum(new) - 1
    often = np.bincount(number)[number] > 1 if len(number) else np.zeros(0, bool)
    number, owner = np.unique(number[often], return_inverse=True)[1], owner[order][often]
    out = np.zeros((n, n), dtype=np.float32)
    if n < 12 and len(number):  # few sets: the overlap of each two, straight
        for a in range(n):
            have = np.zeros(number.max() + 1, dtype=bool)
            have[number[owner == a]] = True
            out[a] = np.bincount(owner, weights=have[number], minlength=n)
        return out
    width = 4096
    cuts = np.searchsorted(number, np.arange(0, (number[-1] if len(number) else -1) + width + 1, width))
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        table = np.zeros((n, width), dtype=np.float32)
        table[owner[a:b], number[a:b] - i * width] = 1
        out += table @ table.T
    return out


def compare(ids: np.ndarray, own: np.ndarray, pair: tuple[int, int], run: int, buckets: np.ndarray, gram: np.ndarray, bounds: np.ndarray):
    """Links within one block of a bucket: (members, their least linked member, links counted here).

    A link counts in the first run that brings its ends together, so that no run repeats it.
    """
    size = np.diff(bounds)
    both = _shared(gram, bounds)
    alike = both >= SIMILARITY * (size[:, None] + size[None, :] - both) - 1e-4
    alike &= ids[:, None] != ids[None, :]
    if pair[0] != pair[1]:
        alike &= own[:, None] != own[None, :]
    a, b = np.nonzero(alike)
    first = (buckets[a] == buckets[b]).argmax(axis=1) == run
    count = np.bincount(a[first], minlength=len(ids))
    # Every member points to the least one it reaches within the block.
    root = np.arange(len(ids))
    while len(a):
        least = root.copy()
        np.minimum.at(least, a, root[b])
        least = np.minimum(least, least[least])
        if (least == root).all():
            break
        root = least
    linked = np.flatnonzero(alike.any(axis=1))
    return ids[linked], ids[root[linked]], count[linked]


def _compare_all(rows: DataFrame) -> DataFrame:
    """(_id, _root, _links) from all blocks, each read in one piece from sorted rows."""
    key = ["_bucket", "_i", "_j"]

    def solve(part: pa.Table) -> list:
        part = part.combine_chunks()
        bucket, i, j = (part.column(c).to_numpy() for c in key)
        raw, ends = stored_bytes(part.column("_set"))
        gram, bounds = raw.view(np.uint32) if raw.ctypes.data % 4 == 0 else raw.copy().view(np.uint32), ends // 4
        ids, own, run = (part.column(c).to_numpy() for c in ("_id", "_own", "_run"))
        buckets = part.column("_buckets").combine_chunks().flatten().to_numpy().reshape(-1, RUNS)
        edge = np.flatnonzero(np.append(True, (np.diff(bucket) != 0) | (np.diff(i) != 0) | (np.diff(j) != 0)))
        return [compare(ids[a:b], own[a:b], (i[a], j[a]), run[a], buckets[a:b], gram[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a])
                for a, b in zip(edge, np.append(edge[1:], len(ids))) if b - a > 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        last_key = lambda b, at: tuple(b.column(c)[at].as_py() for c in key)

        def flush():
            found = solve(pa.Table.from_batches(held)) if held else []
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["_id", "_root", "_links"])

        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                final = last_key(part, part.num_rows - 1)
                cut = part.num_rows - 1  # where the last block of this part begins
                while cut > 0 and last_key(part, cut - 1) == final:
                    cut -= 1
                if cut or (held and last_key(held[-1], held[-1].num_rows - 1) != final):
                    if cut:
                        held.append(part.slice(0, cut))
                    yield from flush()
                    held = [part.slice(cut)]
                else:
                    held.append(part)
        yield from flush()

    ordered = rows.repartition(*key).sortWithinPartitions(*key)
    return ordered.mapInArrow(run, "_id long, _root long, _links long")


def near_duplicates(docs: DataFrame, work: Workspace | None = None) -> DataFrame:
    """One row per document: doc_id, class_id, group_id, n_links, n_copies (and ``_row`` and ``_root`` if docs has ``_row``).

    ``class_id`` is the least doc_id of the documents with the same text, ``n_links`` the number of
    other texts that are similar, ``n_copies`` the number of documents with this text, and
    ``group_id`` the least doc_id of all documents joined by links, directly or through others.
    Texts of fewer than five words count as one run; texts without words (null ones are empty) have no links.
    Rows that repeat a doc_id stay rows of their own.  Groups can share a ``group_id`` then, or have none
    if all their doc_ids are null; ``_root`` always tells them apart.
    """
    work = work or Workspace(docs.sparkSession, "jaccard")
    extra = [c for c in ("_row",) if c in docs.columns]
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(*extra, "doc_id", text.alias("text"), F.md5(text.cast("binary")).alias("_class"))
    sketches = work.save(_sketch(texts), "sketches")
    classes = sketches.groupBy("_class").agg(F.min("doc_id").alias("_doc"), F.count(F.lit(1)).alias("n_copies"), F.first("_least").alias("_least"))
    classes = work.save(classes.withColumn("_id", F.monotonically_increasing_id()), "classes")

    members = work.save(_members(_buckets(classes, work), work).join(classes.select("_id", "_class", "_doc"), "_id"), "members")
    work.drop(*[f"split-{d}" for d in range(1, DEPTH)], "buckets", "kept")
    found = work.save(_compare_all(_with_sets(texts, members)), "found")
    work.drop("members")
    links = found.groupBy("_id").agg(F.sum("_links").alias("n_links"))
    roots = connected(found.select(F.col("_id").alias("_a"), F.col("_root").alias("_b")), work)
    grouped = classes.drop("_least").join(roots, F.col("_id") == F.col("_node"), "left").join(links, "_id", "left").select(
        "_class", "_doc", "n_copies", F.coalesce("_root", "_id").alias("_root"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    grouped = work.save(grouped, "grouped")
    least = grouped.groupBy("_root").agg(F.min("_doc").alias("group_id"))
    root = ["_root"] if extra else []
    named = grouped.join(least, "_root").select("_class", *root, F.col("_doc").alias("class_id"), "group_id", "n_links", "n_copies")
    return sketches.select(*extra, "doc_id", "_class").join(named, "_class").select(
        *extra, *root, "doc_id", "class_id", "group_id", "n_links", "n_copies")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those that repeat another one: the least doc_id of each group stays."""
    work = Workspace(docs.sparkSession, "jaccard")
    stored = work.save(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc")), "documents")
    found = near_duplicates(stored.select("_row", "_doc.doc_id", "_doc.text"), work)
    kept = found.groupBy("_root").agg(F.min(F.struct("doc_id", "_row")).alias("k")).select("k._row")
    return stored.join(kept, "_row", "left_semi").select("_doc.*")
