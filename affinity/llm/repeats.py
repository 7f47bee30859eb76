"""Finds documents whose texts are equal but for white space, and keeps one of each.

Two passes spare unique documents the shuffle.  The first counts how many rows
set each slot of a Bloom filter.  The second tests every row: if all its slots
were set at least twice, its hash may be repeated and the row is grouped with its
equals; any other row is certainly unique and passes straight through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm import bloom
from affinity.session import materialize

# A group's rows are spread over this many parts when they learn which row stays.
PARTS = 32


def normalised(text: Column) -> Column:
    """The text without white space (tab, line feed, vertical tab, form feed, return, space)."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), " \t\n\x0b\x0c\r", "")


def split_by_repeats(rows: DataFrame, code: str, slots: int = bloom.SLOTS) -> tuple[DataFrame, DataFrame]:
    """Splits ``rows`` into those whose ``code`` may occur twice and those where it can't."""
    repeated = bloom.of_keys(rows, F.col(code), times=2, slots=slots)
    tested = bloom.with_hit(rows, F.col(code), repeated, "may_repeat", slots)
    return tested.where("may_repeat").drop("may_repeat"), tested.where("not may_repeat").drop("may_repeat")


def equal_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = bloom.SLOTS) -> DataFrame:
    """Says for each row which row of its group of equal texts stays.

    Of equal texts the longest original stays, then the smallest id (null last),
    then the first row of the table.  A null text counts as empty.  Returns ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    hashes = materialize(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.sha2(normalised(F.col(text_column)).cast("binary"), 256).alias("text_sha256"),
            F.char_length(text).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    maybe, unique = split_by_repeats(hashes, "text_sha256", slots)
    order = F.struct((-F.col("n_chars")).alias("length"), F.col("doc_id").isNull().alias("no_id"), F.col("doc_id"), F.col("row"))
    groups = maybe.groupBy("text_sha256").agg(F.min(order).alias("best"), F.count("*").alias("group_size"))
    groups = groups.withColumn("of_group", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    decided = maybe.withColumn("of_group", F.pmod(F.xxhash64("row"), F.lit(PARTS)).cast("int")).join(groups, ["text_sha256", "of_group"]).select(
        "doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("best.row")).alias("kept"),
        "text_sha256",
    )
    alone = unique.select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return decided.unionByName(alone)


def drop_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", slots: int = bloom.SLOTS) -> DataFrame:
    """One whole row for each group of equal texts, by the same choice as ``equal_texts``.

    Only rows whose hash may be repeated are shuffled, at most one from each task
    and group.  Extra columns are kept; the order of rows is not.
    """
    code = F.xxhash64(normalised(F.col(text_column)))
    whole = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), code.alias("code"))
    maybe, unique = split_by_repeats(whole, "code", slots)
    text = F.coalesce(F.col(f"doc.{text_column}").cast("string"), F.lit(""))
    key = F.col(f"doc.{id_column}")
    order = F.struct((-F.char_length(text)).alias("length"), key.isNull().alias("no_id"), key.alias("id"))
    best = maybe.groupBy(F.sha2(normalised(F.col(f"doc.{text_column}")).cast("binary"), 256).alias("sha")).agg(F.min_by("doc", order).alias("doc"))
    return best.select("doc.*").unionByName(unique.select("doc.*"))
