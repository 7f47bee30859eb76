"""Bloom filters as tables, for plans that stay in DataFrame operations.

A filter is a table with one row for each 64 slots, so it can be broadcast: it
never has more than ``SLOTS / 64`` rows.  More keys than slots only mean more
false alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 26
HASHES = 2


def _slots(key: Column, slots: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(i)), F.lit(slots)) for i in range(HASHES)]


def of_keys(rows: DataFrame, key: Column, times: int = 1, slots: int = SLOTS) -> DataFrame:
    """The filter of all keys, or of the slots that rows set at least ``times`` times.

    Shuffles one number for each slot that a task has met, not the rows.
    """
    used = rows.select(F.explode(F.array(*_slots(key, slots))).alias("slot")).groupBy("slot").agg(F.count("*").alias("times"))
    bit = F.expr("shiftleft(1L, cast(slot % 64 as int))")
    return used.where(F.col("times") >= times).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))


def with_hit(rows: DataFrame, key: Column, words: DataFrame, name: str, slots: int = SLOTS) -> DataFrame:
    """Adds the boolean column ``name``: false only if the filter surely lacks the key."""
    hits = []
    for i, slot in enumerate(_slots(key, slots)):
        at, bits = f"{name}_{i}_at", f"{name}_{i}_bits"
        rows = rows.withColumn(at, slot).join(
            F.broadcast(words.select(F.col("word").alias(f"{at}_word"), F.col("bits").alias(bits))), F.floor(F.col(at) / 64) == F.col(f"{at}_word"), "left"
        )
        hits.append(F.coalesce(F.getbit(bits, F.pmod(at, F.lit(64)).cast("int")) == 1, F.lit(False)))
    added = [f"{name}_{i}_{part}" for i in range(HASHES) for part in ("at", "at_word", "bits")]
    return rows.withColumn(name, hits[0] & hits[1]).drop(*added)
