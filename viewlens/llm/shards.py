"""Sharding by jump consistent hash.

A row's key seeds a sequence of random numbers, and the key jumps upwards
from shard 0: from shard ``b`` the next stop is ``floor((b + 1) / r)`` with
``r`` uniform in (0, 1]. Its shard is the last stop below the shard count.
The stops do not depend on the count, so with one more shard a key either
stays or moves to the new shard, and ``1 / (count + 1)`` of the keys move. No
ring or table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators.growth import rank_within
from viewlens.sources.tables import read_table

# A key makes about ln(shards) jumps; more than this many happen to no key in
# practice, and a key that stops there is still placed consistently.
MAX_JUMPS = 64


def jump_shard(key: str | Column, shards: int) -> Column:
    """Shard from 0 to ``shards - 1`` for ``key``; a null key is a key like any other."""
    if shards < 1:
        raise ValueError("at least one shard is needed")
    key = F.col(key) if isinstance(key, str) else key

    def jump(state: Column, step: Column) -> Column:
        share = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(2.0 ** 31)
        onward = F.floor((state["next"] + 1) / share)
        return F.when(state["next"] < shards,
                      F.struct(state["next"].alias("at"), onward.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(0), F.lit(min(shards, MAX_JUMPS) - 1))
    return F.aggregate(steps, start, jump, lambda state: state["at"].cast("int"))


def document_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """Deal documents to ``shards`` by doc_id and number the rows of each shard.

    (doc_id, size, text_crc32, law, shard, slot, grown_shard): ``size`` is the
    text's bytes plus 1, ``slot`` runs from 0 without gaps in each shard, and
    ``grown_shard`` is the shard with one more shard. Law ``key`` says that
    doc_id and the shard count alone decide. A null text has no bytes.
    Slots come from ranges of rows, so no shard is numbered in one task.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    dealt = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        jump_shard("doc_id", shards).alias("shard"),
        jump_shard("doc_id", shards + 1).alias("grown_shard"))
    numbered = rank_within(dealt, "shard", [F.col("doc_id"), F.col("text_crc32"), F.col("size")], "slot")
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard",
                           (F.col("slot") - 1).alias("slot"), "grown_shard")
