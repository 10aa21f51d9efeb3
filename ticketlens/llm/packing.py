"""Sharding by vector bin packing: shards end up near equal in bytes, words and rows at once.

Documents with equal texts form a group.  A group stays in one shard unless it is larger than a
fair shard, in which case it is dealt out in pieces.  Groups are placed largest first, each where
the dot product of its (bytes, words, rows) with the shard's residual capacity is highest.

The placement runs on a bounded list: a group that holds more than ``1/n_items`` of the corpus in
any measure is an item of its own (there are fewer than ``3 * n_items``), and the small groups are
gathered by hash into ``n_items`` bundles.  The list does not grow with the corpus.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.llm.text import WORD
from ticketlens.llm.work import Workspace

ROW_OVERHEAD = 8  # bytes counted for a document besides its text
PIECES_PER_SHARD = 8  # an oversized group is dealt in pieces of at most this fraction of a shard

ITEM = ["_own", "_item", "_piece"]


def place(sizes: np.ndarray, n_shards: int) -> np.ndarray:
    """Shard of each item, given the items' sizes (items x measures)."""
    total = sizes.sum(axis=0).astype(float)
    share = sizes * n_shards / np.where(total > 0, total, 1)  # 1.0: a fair shard
    room = np.ones((n_shards, sizes.shape[1]))
    shard = np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-share.max(axis=1), kind="stable"):
        fits = (room >= share[i]).all(axis=1)
        score = room @ share[i]
        shard[i] = np.argmax(np.where(fits, score, score - 1e6) if fits.any() else score)
        room[shard[i]] -= share[i]
    return shard


def pack_shards(docs: DataFrame, n_shards: int = 24, n_items: int = 8192) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard.

    ``size`` is the text's UTF-8 bytes plus 8; a null text counts as empty and belongs to the
    group of empty texts.  ``law`` names what holds: ``bytes``, shard sizes are near equal.
    ``slot`` numbers the documents of a shard without gaps from 0.  ``grown_shard`` is null, since
    another shard count means another packing.  Repeated rows are documents of their own; an empty
    table gives an empty result; columns other than doc_id and text are not read.
    """
    work = Workspace(docs.sparkSession, "packing")
    text = F.coalesce("text", F.lit(""))
    rows = work.save(
        docs.select(
            F.col("doc_id"),
            (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("_words"),
            F.xxhash64(text).alias("_group"),
            F.monotonically_increasing_id().alias("_row"),
        ),
        "rows",
    )
    measures = [F.sum("size").alias("_b"), F.sum("_words").alias("_w"), F.count(F.lit(1)).alias("_n")]
    total = rows.agg(*measures).first()
    groups = rows.groupBy("_group").agg(*measures)
    share = F.greatest(*[F.col(c) / F.lit(max(total[c] or 0, 1)) for c in ("_b", "_w", "_n")])
    large = groups.where(share * n_items > 1).select(
        "_group",
        F.when(share * n_shards > 1, F.ceil(share * n_shards * PIECES_PER_SHARD)).otherwise(1).alias("_pieces"),
    )
    items = rows.join(F.broadcast(large), "_group", "left").select(  # fewer than 3 * n_items rows
        "doc_id", "size", "text_crc32", "_words",
        F.col("_pieces").isNotNull().alias("_own"),
        F.when(F.col("_pieces").isNull(), F.pmod("_group", F.lit(n_items))).otherwise(F.col("_group")).alias("_item"),
        # By row number, as doc_ids may be null or repeat.
        F.coalesce(F.pmod(F.xxhash64("_row"), "_pieces"), F.lit(0)).alias("_piece"),
    )
    found = items.groupBy(*ITEM).agg(*measures).orderBy(*ITEM).collect()  # bounded by n_items
    shard = place(np.array([[r._b, r._w, r._n] for r in found], dtype=float).reshape(-1, 3), n_shards)
    first, placed = [0] * n_shards, []
    for r, s in zip(found, shard.tolist()):
        placed.append((r._own, r._item, r._piece, s, first[s]))
        first[s] += r._n
    places = docs.sparkSession.createDataFrame(placed, "_own boolean, _item long, _piece long, shard int, _first long")
    within = F.row_number().over(Window.partitionBy(*ITEM).orderBy("doc_id", "text_crc32"))
    return (
        items.withColumn("_at", within - 1)
        .join(F.broadcast(places), ITEM)
        .select(
            "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
            (F.col("_first") + F.col("_at")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
        )
    )
