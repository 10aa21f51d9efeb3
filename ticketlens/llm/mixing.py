"""Mixing sources to target weights by entropy balancing, in DataFrame operations only.

Every document gets a rate, the expected number of copies in the mix.  Among all rates between 0
and ``max_repeats`` that give each source its target number of words, the mix takes those that
stay closest to 1 in relative entropy.  They have the form ``exp(lambda * x)`` with one multiplier
per source and ``x = words / (words + mean words of the source)``: short documents change least
and long ones share nearly one rate.  The multipliers solve a convex dual; each Newton step is one
aggregation over the word counts.  Rates are then rounded into whole copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import WORD
from ticketlens.llm.work import Workspace

WEIGHTS = (5, 2, 1)
NEWTON_STEPS = 12
SETTLE_PASSES = 3
BROADCAST_SOURCES = 100_000  # up to so many sources, their figures are broadcast; beyond, they are shuffled


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_repeats: float = 3) -> DataFrame:
    """Target words per source from its size: (source, source_size) -> with _source number and target.

    Sources in code point order, null last, take the weights in turn and share the total by them.
    A target stops at ``max_repeats`` times its source; what is over is shared among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("_source") % len(weights) + 1).cast("int"))
    ranked = sizes.withColumn("_source", F.row_number().over(order) - 1).withColumn("_weight", weight.cast("double"))
    cap = F.col("source_size") * F.lit(float(max_repeats))
    by_room = Window.orderBy(cap / F.col("_weight"), "_source")
    before, onward = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    # With all sources of less room filled, this is the level that the rest would share.
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("_weight").over(onward)
    levels = ranked.withColumn("_level", level).withColumn("_open", F.col("_level") * F.col("_weight") <= cap)
    shared = F.min(F.when(F.col("_open"), F.struct(cap / F.col("_weight"), F.col("_source"), F.col("_level")))).over(everything)["_level"]
    return levels.withColumn("target", F.least(cap, shared * F.col("_weight"))).drop("_weight", "_level", "_open")


def _rate(size, mean, multiplier, max_repeats):
    return F.least(F.lit(float(max_repeats)), F.exp(multiplier * size / (size + mean)))


def solve_multipliers(work: Workspace, counts: DataFrame, targets: DataFrame, max_repeats: float) -> DataFrame:
    """Newton's method, kept inside a shrinking bracket, on (_source, size, _docs) for all sources at once."""
    state = targets.select(
        "_source", "target", "_mean",
        F.lit(-60.0).alias("_low"), (F.log(F.lit(float(max_repeats))) * (1 + F.col("_mean"))).alias("_high"),
        F.log(F.greatest(F.col("target"), F.lit(1e-9)) / F.greatest(F.col("source_size"), F.lit(1))).alias("_l"),
    )
    keys = state.columns
    for step in range(1, NEWTON_STEPS + 1):
        mass = F.col("size") * F.col("_docs") * _rate(F.col("size"), F.col("_mean"), F.col("_l"), max_repeats)
        free = F.col("_l") * F.col("size") < F.log(F.lit(float(max_repeats))) * (F.col("size") + F.col("_mean"))
        slope = F.when(free, mass * F.col("size") / (F.col("size") + F.col("_mean"))).otherwise(0.0)
        sums = counts.join(state, "_source").groupBy(*keys).agg((F.sum(mass) - F.col("target")).alias("_f"), F.sum(slope).alias("_df"))
        low = F.when(F.col("_f") < 0, F.col("_l")).otherwise(F.col("_low"))
        high = F.when(F.col("_f") > 0, F.col("_l")).otherwise(F.col("_high"))
        newton = F.col("_l") - F.col("_f") / F.when(F.col("_df") > 0, F.col("_df"))
        inside = (newton >= low) & (newton <= high)
        state = sums.select("_source", "target", "_mean", low.alias("_low"), high.alias("_high"),
                            F.when(F.col("_f") == 0, F.col("_l")).when(inside, newton).otherwise((low + high) / 2).alias("_l"))
        if step % 4 == 0:
            state = work.save(state, f"multipliers-{step}")
    return state.select("_source", "_l")


def _settle(rows: DataFrame, work: Workspace, name: str, max_repeats: int, near: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Give or take single copies of short documents until a source is nearer to its target.

    Candidates are a hashed share of the source just large enough to hold the difference, so the
    running sum orders few rows, however large the source.
    """
    gap = rows.groupBy("_source").agg((F.first("target") - F.sum(F.col("size") * F.col("copies"))).alias("_gap"))
    marked = rows.join(near(gap), "_source")
    draw = F.pmod(F.xxhash64(F.lit(name), "doc_id", "size"), F.lit(1 << 30)) / (1 << 30)
    possible = F.when(F.col("_gap") > 0, F.col("copies") < max_repeats).otherwise(F.col("copies") > 0)
    chosen = (F.col("size") > 0) & (F.col("size") * 4 <= F.abs("_gap")) & possible & (draw * F.col("source_size") <= 16 * F.abs("_gap"))
    marked = marked.withColumn("_draw", draw).withColumn("_chosen", chosen)
    so_far = F.sum("size").over(Window.partitionBy("_source").orderBy("_draw", "_row"))
    change = F.when(so_far <= F.abs("_gap"), F.signum("_gap")).otherwise(0).cast("int")
    moved = marked.where("_chosen").withColumn("copies", F.col("copies") + change)
    return work.save(moved.unionByName(marked.where("NOT _chosen")).select(rows.columns), name)


def _mix(work: Workspace, docs: DataFrame, weights, max_repeats: int) -> DataFrame:
    """docs: _row, doc_id, text, source."""
    sized = work.save(
        docs.select("_row", "doc_id", "source", F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size")),
        "sizes",
    )
    per_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.avg("size").alias("_mean"))
    targets = work.save(source_targets(per_source, weights, max_repeats), "targets")
    near = F.broadcast if targets.count() <= BROADCAST_SOURCES else lambda table: table
    numbered = sized.join(near(targets), sized.source.eqNullSafe(targets.source)).select(
        "_row", "doc_id", "size", "_source", "source_size", "target", "_mean")
    counts = work.save(numbered.where("size > 0").groupBy("_source", "size").agg(F.count(F.lit(1)).alias("_docs")), "counts")
    multipliers = solve_multipliers(work, counts, targets, max_repeats)
    rate = F.coalesce(_rate(F.col("size"), F.col("_mean"), F.col("_l"), max_repeats), F.lit(1.0))
    chance = F.pmod(F.xxhash64("doc_id", "size"), F.lit(1 << 30)) / (1 << 30)
    rows = numbered.join(near(multipliers), "_source", "left").select(
        "_row", "doc_id", "size", "_source", "source_size", "target",
        F.when(F.col("size") == 0, 1.0).otherwise(rate).alias("rate"))
    rows = work.save(rows.withColumn("copies", F.least(F.lit(max_repeats), F.floor(F.col("rate") + chance)).cast("int")), "rounded")
    for i in range(SETTLE_PASSES):
        rows = _settle(rows, work, f"settled-{i}", max_repeats, near)
    return rows


def mix_rates(docs: DataFrame, weights=WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies, rate.

    ``size`` is the number of words of the text, 0 for a null one; ``taken`` is size times copies.
    Documents without words keep one copy.  Null is a source of its own, the last.  Repeated rows
    count each for itself.  The same input gives the same mix; an empty table gives an empty one.
    """
    work = Workspace(docs.sparkSession, "mixing")
    rows = _mix(work, docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", "text", "source"), weights, max_repeats)
    return rows.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies", "rate")


def mixed_documents(docs: DataFrame, weights=WEIGHTS, max_repeats: int = 3) -> DataFrame:
    """The mix itself: each document, with all its columns, as often as it was taken."""
    work = Workspace(docs.sparkSession, "mixing")
    stored = work.save(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct(*docs.columns).alias("_doc")), "documents")
    copies = _mix(work, stored.select("_row", "_doc.doc_id", "_doc.text", "_doc.source"), weights, max_repeats)
    taken = stored.join(copies.where("copies > 0").select("_row", "copies"), "_row")
    return taken.select("_doc", F.explode(F.sequence(F.lit(1), "copies"))).select("_doc.*")
