"""Secret scan with corpus-wide ownership, in DataFrame operations only.

Three patterns find assigned secrets, cloud access keys and long hexadecimal strings.  Long tokens
of mixed characters are further candidates.  A value that many owners publish, or one owner in many
repositories, is a widely copied example; one that a single owner holds in a few repositories looks
live.  The counts are exact and cover every document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.work import Workspace
from ticketlens.operators.joins import hot_key_split_join

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Runs are matched whole, so the least lengths can stand in the patterns of these two.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
# A token of 20 or more characters with a digit, a capital and a small letter.
MIXED = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{20,}"

KINDS = ("assign", "access", "hex", "owned")  # in the order that breaks ties of the start
MIN_ASSIGNED = 12
EXAMPLE_OWNERS = 3
EXAMPLE_REPOSITORIES = 10  # also under one owner


def _matches(text: str, pattern: str, value: int = 0) -> Column:
    """Matches of a pattern in order: the letters before each one (gap), its own (size), and hash and letters of its value.

    The piece after the last match comes as a gap without a match.  Values are kept as hashes: the stored
    tables never hold a secret in clear.  Texts without a match cost one search.
    """
    found, values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(value))
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("gap"), F.transform(found, F.length).alias("size"),
        F.transform(values, lambda v: F.xxhash64(v)).alias("value"), F.transform(values, F.length).alias("letters"))
    return F.when(F.col(text).rlike(pattern), parts)


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1)
    return F.array_join(F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", name(s), s["start"], s["stop"])), ",")


def _place_spans(rows: DataFrame) -> DataFrame:
    """One row per match with its start and stop in code points, from running sums within the text."""
    matches = rows.select("_row", "_repo", "_owner", F.posexplode("_kinds").alias("rank", "_found")).select(
        "_row", "_repo", "_owner", "rank", F.posexplode("_found").alias("_number", "m")).where("m.size IS NOT NULL")
    upto = Window.partitionBy("_row", "rank").orderBy("_number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = matches.withColumn("stop", F.sum(F.col("m.gap") + F.col("m.size")).over(upto).cast("int"))
    return placed.where((F.col("rank") > 0) | (F.col("m.letters") >= MIN_ASSIGNED)).select(
        "_row", "_repo", "_owner", "rank", (F.col("stop") - F.col("m.size")).alias("start"), "stop", "m.value")


def scan_secrets(
        docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS,
        example_repositories: int = EXAMPLE_REPOSITORIES) -> DataFrame:
    """One row per document: doc_id, n_assign, n_access, n_hex, base_sha256, spans, n_live, n_examples.

    ``spans`` lists ``kind:start:end`` by start, in code points, end exclusive: every match of the
    three patterns, plus as ``owned`` the mixed tokens outside them that look live.
    ``n_examples`` counts the document's distinct values that at least ``example_owners`` owners or
    ``example_repositories`` repositories hold, ``n_live`` those of one owner that are no examples.
    Repositories of different owners are different ones.  A null text has no spans; null is an owner
    and a repository like any other.
    Repeated rows are scanned each for itself and count once in the statistics.
    """
    work = Workspace(docs.sparkSession, "secrets")
    read = docs.select(
        F.monotonically_increasing_id().alias("_row"), F.col("doc_id"), F.col(repository).alias("_repo"),
        F.col(owner).alias("_owner"), F.coalesce("text", F.lit("")).alias("_text"))
    rows = work.save(read.select(
        "_row", "doc_id", "_repo", "_owner",
        F.array(_matches("_text", ASSIGN, 2), _matches("_text", ACCESS), _matches("_text", HEX), _matches("_text", MIXED)).alias("_kinds")), "found")
    spans = work.save(_place_spans(rows), "spans")

    holdings = spans.groupBy("value", "_owner", "_repo").agg(F.count(F.lit(1)).alias("_rows")).groupBy("value", "_owner").agg(
        F.count(F.lit(1)).alias("_repos"), F.sum("_rows").alias("_rows"))
    owners = holdings.groupBy("value").agg(F.count(F.lit(1)).alias("_owners"), F.sum("_repos").alias("_repos"), F.sum("_rows").alias("_rows"))
    example = (F.col("_owners") >= example_owners) | (F.col("_repos") >= example_repositories)
    live = (F.col("_owners") == 1) & ~example
    judged = hot_key_split_join(
        spans.drop("_repo", "_owner"), owners.select("value", "_rows", example.alias("_example"), live.alias("_live")), "value", "_rows")

    # A mixed token is outside the base spans if those that start before it end by its start, and the others start at its end or later.
    base = F.col("rank") < 3
    before = F.max(F.when(base, F.col("stop"))).over(Window.partitionBy("_row").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    after = F.min(F.when(base, F.col("start"))).over(Window.partitionBy("_row").orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, -1))
    outside = F.coalesce(before <= F.col("start"), F.lit(True)) & F.coalesce(after >= F.col("stop"), F.lit(True))
    span = F.struct("start", "rank", "stop")
    per_row = judged.withColumn("_outside", outside).groupBy("_row").agg(
        *[F.count_if(F.col("rank") == rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])],
        F.collect_list(F.when(base, span)).alias("_base"),
        F.collect_list(F.when(base | (F.col("_live") & F.col("_outside")), span)).alias("_all"),
        F.size(F.collect_set(F.when(F.col("_live"), F.col("value")))).cast("long").alias("n_live"),
        F.size(F.collect_set(F.when(F.col("_example"), F.col("value")))).cast("long").alias("n_examples"))
    listed = per_row.select("_row", *[f"n_{k}" for k in KINDS[:3]], "n_live", "n_examples", _listed(F.col("_base")).alias("_base"), _listed(F.col("_all")).alias("spans"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return rows.select("_row", "doc_id").join(listed, "_row", "left").select(
        "doc_id", *[count(f"n_{k}") for k in KINDS[:3]], F.sha2(F.coalesce("_base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"), count("n_live"), count("n_examples"))
