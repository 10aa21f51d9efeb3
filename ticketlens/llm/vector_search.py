"""Nearest neighbours by largest inner product over balanced posting lists.

Centroids come from a bounded sample that is halved again and again, so that their lists are near
equal.  Every vector joins the list of its nearest centroid, and those of others nearly as near.  A
query finds its centroids through a neighbour graph held in memory and reads the lists whose
distance is within a ratio of the nearest.  Lists and their queries are compared in blocks of bounded
size, so a list that holds a large share of all vectors is spread over many tasks.

Equal vectors are searched for once, and of their copies only those with the least ids can be found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.work import Workspace
from ticketlens.operators.joins import hot_key_split_join

SAMPLE = 50_000  # vectors that the centroids are fitted on, at most
LIST_SIZE = 400  # vectors of the sample or the table per list
NEIGHBOURS = 16
COPIES, COPY_RATIO = 3, 1.08  # lists that a vector joins at most, and how much farther they may be
PROBES, PROBE_RATIO = 48, 1.35  # lists that a query reads
BLOCK_ROWS = 20_000
QUERY_ROWS = 500


class CentroidGraph:
    """Centroids with links to their nearest neighbours, searched best first for many vectors at once.

    Vectors get one more coordinate that brings them all to one length, which turns the largest
    inner product into the smallest distance.
    """

    def __init__(self, sample: np.ndarray, n_lists: int, longest: float, seed: int = 5):
        self.longest = longest
        rng = np.random.default_rng(seed)
        parts, done = [np.unique(self.lift(sample), axis=0)], []
        size = max(1, len(parts[0]) // max(1, n_lists))
        while parts:
            part = parts.pop()
            (done if len(part) < 2 * size or len(part) < 2 else parts).extend([part] if len(part) < 2 * size or len(part) < 2 else _halves(part, rng))
        self.points = np.array([p.mean(axis=0) for p in done], dtype=np.float32).reshape(-1, sample.shape[1] + 1)
        near = [np.argsort(((self.points - p) ** 2).sum(axis=1), kind="stable")[1: NEIGHBOURS + 1] for p in self.points]
        links = np.array(near, dtype=np.int64).reshape(len(self.points), -1)
        # A few random links keep the graph in one piece.
        self.links = np.concatenate([links, rng.integers(0, max(1, len(links)), (len(links), 4))], axis=1)
        self.entries = rng.choice(len(links), min(len(links), 24), replace=False)

    def lift(self, x: np.ndarray) -> np.ndarray:
        x = x / self.longest
        return np.concatenate([x, np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1)))[:, None]], axis=1).astype(np.float32)

    def search(self, x: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest ``width`` centroids of each vector, nearest first: (numbers, squared distances)."""
        width = min(width, len(self.points))
        away = np.full((len(x), len(self.points)), np.inf, dtype=np.float32)
        spent = np.zeros(away.shape, dtype=bool)
        row, col = np.repeat(np.arange(len(x)), len(self.entries)), np.tile(self.entries, len(x))
        while len(row):
            away[row, col] = ((x[row] - self.points[col]) ** 2).sum(axis=1)
            beam = np.argpartition(away, width - 1, axis=1)[:, :width]
            rows = np.repeat(np.arange(len(x)), width)
            fresh = ~spent[rows, beam.ravel()] & np.isfinite(away[rows, beam.ravel()])
            row, col = rows[fresh], beam.ravel()[fresh]
            spent[row, col] = True
            row, col = np.repeat(row, self.links.shape[1]), self.links[col].ravel()
            new = ~np.isfinite(away[row, col])
            code = np.unique(row[new] * len(self.points) + col[new])
            row, col = code // len(self.points), code % len(self.points)
        order = np.argsort(away, axis=1, kind="stable")[:, :width]
        return order, np.take_along_axis(away, order, axis=1)


def _halves(x: np.ndarray, rng: np.random.Generator) -> list[np.ndarray]:
    """Two halves of equal size, cut across the line between two means."""
    a, b = x[rng.choice(len(x), 2, replace=False)]
    for _ in range(4):
        side = ((x - a) ** 2).sum(axis=1) < ((x - b) ** 2).sum(axis=1)
        if side.all() or not side.any():
            break
        a, b = x[side].mean(axis=0), x[~side].mean(axis=0)
    order = np.argsort(x @ (a - b), kind="stable")
    return [x[order[: len(x) // 2]], x[order[len(x) // 2:]]]


def _vectors(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _leading_copies(vectors: DataFrame, n: int) -> DataFrame:
    """Of equal vectors, the n with the least ids."""
    copies = Window.partitionBy(F.xxhash64("embedding"), "embedding").orderBy("vec_id")
    return vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= n).drop("_copy")


def _top(query_ids, queries, ids, vectors, k) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best vectors for each query: exact products in double precision, ties to the smaller id."""
    queries, vectors = queries.astype(np.float64), vectors.astype(np.float64)
    rough = queries @ vectors.T
    kth = np.partition(rough, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(queries), -np.inf)
    slack = 1e-9 * (1 + np.abs(np.where(np.isfinite(kth), kth, 0)))
    q, v = np.nonzero(rough >= (kth - slack)[:, None])
    # The same order of additions for every pair: equal vectors get equal scores.
    score = np.zeros(len(q))
    for d in range(queries.shape[1]):
        score += queries[q, d] * vectors[v, d]
    order = np.lexsort((ids[v], -score, q))
    q, v, score = q[order], v[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return query_ids[q[best]], ids[v[best]], score[best]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k nearest of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score, nearest first.

    Both tables have vec_id and embedding.  ``score`` is the inner product of the original vectors;
    ties go to the smaller vec_id, and a query never finds its own vec_id.  Vectors that are null,
    zero, of another length than most, or hold null or non-finite components take no part.  Of several
    rows with one vec_id the least vector counts.  Without any usable vector the result is empty.
    """
    spark = vectors.sparkSession
    work = Workspace(spark, "vectors")
    whole = F.col("embedding").isNotNull() & F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(whole & F.col("vec_id").isNotNull()).select("vec_id", "embedding", F.size("embedding").alias("_size"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    sizes = usable.groupBy("_size").agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("m")).orderBy(F.desc("n"), "_size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    n, longest = sizes["n"], float(np.sqrt(sizes["m"])) * (1 + 1e-6)
    one = lambda rows: rows.where(F.size("embedding") == sizes["_size"]).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    reach = k + 1  # a query's own vector may be among the nearest, and goes at the end
    usable = work.save(_leading_copies(one(vectors.where(whole & F.col("vec_id").isNotNull())), reach), "usable")
    asked = work.save(one(queries.where(whole & F.col("vec_id").isNotNull())), "asked")
    # One query stands for all that are equal; its id names them.
    distinct = work.save(asked.groupBy("embedding").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("_n")), "distinct")
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) / (1 << 30)
    sample = usable.where(draw < min(1.0, SAMPLE / n)).select("embedding").toPandas()["embedding"]
    sample = np.stack(sample.to_list() or [np.ones(sizes["_size"])])
    shared = spark.sparkContext.broadcast(CentroidGraph(sample, -(-min(n, SAMPLE) // LIST_SIZE), longest))

    def listed(width: int, ratio: float):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            graph = shared.value
            for batch in batches:
                for at in range(0, batch.num_rows, 1000):
                    part = batch.slice(at, 1000)
                    number, away = graph.search(graph.lift(_vectors(part.column("embedding"))), width)
                    row, col = np.nonzero(away <= away[:, :1] * ratio**2 + 1e-12)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(number[row, col]), *[part.column(c).take(pa.array(row)) for c in ("vec_id", "embedding")]],
                        ["list", "vec_id", "embedding"])
        return run

    kind = vectors.schema["embedding"].dataType.simpleString()
    row_schema = f"list long, vec_id long, embedding {kind}"
    postings = work.save(usable.mapInArrow(listed(COPIES, COPY_RATIO), row_schema), "postings")
    probes = work.save(distinct.select("vec_id", "embedding").mapInArrow(listed(PROBES, PROBE_RATIO), row_schema), "probes")
    count = lambda rows, name: rows.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias(name))
    sized = F.broadcast(count(postings, "_vectors").join(count(probes, "_queries"), "list"))  # one row per centroid

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own block of the list, once for every block of the other side."""
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        return rows.join(sized, "list").select(
            "list", F.pmod(F.xxhash64("vec_id"), F.col(own)).alias(f"{own}_at"), every.alias(f"{other}_at"), "vec_id", "embedding")

    def best(q: pd.DataFrame, v: pd.DataFrame) -> pd.DataFrame:
        """One row per query: the best of this block."""
        ids, found = v["vec_id"].to_numpy(), []
        matrix = np.stack(v["embedding"].to_list()) if len(q) and len(v) else None
        for at in range(0, len(q) if matrix is not None else 0, QUERY_ROWS):
            some = q.iloc[at: at + QUERY_ROWS]
            of, near, score = _top(some["vec_id"].to_numpy(), np.stack(some["embedding"].to_list()), ids, matrix, reach)
            edge = np.flatnonzero(np.append(True, np.diff(of) != 0))[: len(of)]
            found += [(of[a], near[a:b], score[a:b]) for a, b in zip(edge, np.append(edge[1:], len(of)))]
        return pd.DataFrame(found, columns=["query_id", "ids", "scores"])

    block = ["list", "_queries_at", "_vectors_at"]
    found = spread(probes, "_queries", "_vectors").groupBy(*block).cogroup(spread(postings, "_vectors", "_queries").groupBy(*block)).applyInPandas(
        best, "query_id long, ids array<long>, scores array<double>")
    # A query has k + 1 rows from each block it read: few enough to merge in one value.
    pairs = F.transform(F.arrays_zip("scores", "ids"), lambda x: F.struct((-x["scores"]).alias("away"), x["ids"].alias("vec_id")))
    merged = found.groupBy("query_id").agg(F.flatten(F.collect_list(pairs)).alias("all"))
    # A vector stands in at most COPIES lists, so this many rows hold the nearest ones even if all repeat.
    best_rows = F.slice(F.array_sort("all"), 1, reach * COPIES)
    nearest = merged.select("query_id", F.slice(F.array_distinct(best_rows), 1, reach).alias("nearest"))
    answers = work.save(distinct.join(nearest, F.col("vec_id") == F.col("query_id")).select("embedding", "_n", "nearest"), "answers")
    others = F.slice(F.filter("nearest", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    named = hot_key_split_join(asked.withColumnRenamed("vec_id", "query_id"), answers, "embedding", "_n")
    return named.select("query_id", F.posexplode(others).alias("at", "found")).select(
        "query_id", (F.col("at") + 1).cast("int").alias("rank"), "found.vec_id", (-F.col("found.away")).alias("score"))
