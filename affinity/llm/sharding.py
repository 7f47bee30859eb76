"""Deals documents to weighted shards by rendezvous hashing.

Every (record key, shard) pair has a pseudo-random score and the best score
wins, so a record's shard depends on its key and the shards' weights alone.  A
further shard only wins records for itself; none moves between older shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.session import materialize


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key; shard i receives ``weights[i]`` of the total weight.

    With u uniform in (0, 1), the smallest -ln(u) / weight falls to each shard in
    proportion to its weight.  A null key is a key like any other.
    """

    def score(shard: int, weight: float) -> Column:
        # The outer hash spreads neighbouring keys; the top 52 bits give u.
        bits = F.shiftrightunsigned(F.xxhash64(F.xxhash64(key), F.lit(shard)), 12)
        return F.struct((-F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52))) / F.lit(float(weight))).alias("score"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def deal(
    docs: DataFrame, weights: Sequence[float], grown_weight: float = 1.0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each document with its shard and its gapless slot there.

    Returns ``doc_id``, ``size`` (UTF-8 bytes and one separator; a null text has no
    bytes), ``text_crc32``, ``shard``, ``slot`` and ``grown_shard``, the shard after one
    of ``grown_weight`` is added.  Slots follow the order of the table.  A shard is
    numbered in parts, one for each partition of the table, so that no task
    handles a whole shard.
    """
    key, text = F.col(id_column), F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    dealt = materialize(
        docs.select(
            key.alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            rendezvous_shard(key, weights).alias("shard"),
            rendezvous_shard(key, [*weights, grown_weight]).alias("grown_shard"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    counts = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each shard and partition.
    bases = counts.select("shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("base"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return (
        dealt.withColumn("slot", within.cast("long") - 1)
        .join(bases, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("slot") + F.col("base")).alias("slot"), "grown_shard")
    )
