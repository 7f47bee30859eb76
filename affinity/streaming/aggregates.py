"""Incremental per-user statistics and per-business MinHash signatures over
the review feed.

Both consume the signed review changes of :func:`review_changes` (state kept
in Spark's state store, keyed by review_id) and append one delta folder per
micro-batch, overwritten if the batch is replayed.  Results are folded from
the deltas, so they do not depend on where the batch boundaries fell.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from affinity.operators.minhash import explode_signatures, minhash_signatures
from affinity.streaming.feed import _touch, batch_table, review_changes

USER_DELTAS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("dn", T.LongType()),
        T.StructField("dtotal", T.DoubleType()),
    ]
)
MEMBER_DELTAS = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("d", T.LongType()),
    ]
)
SIGNATURE_ROWS = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("minhash", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def start_user_rating_stats(feed_stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Append per-user deltas ``(user_id, dn, dtotal)`` of every micro-batch."""
    spark = feed_stream.sparkSession
    deltas_dir = f"{out_dir}/deltas"
    _touch(spark, deltas_dir, USER_DELTAS)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        deltas = changes.groupBy("user_id").agg(
            F.sum("sign").cast("long").alias("dn"),
            F.sum(F.col("sign") * F.col("stars")).alias("dtotal"),
        )
        deltas.write.mode("overwrite").parquet(f"{deltas_dir}/batch-{batch_id}")

    return (
        review_changes(feed_stream)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def user_rating_stats_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(user_id, n, total, mean)`` folded from the deltas; users left with no review drop out."""
    deltas = batch_table(spark, f"{out_dir}/deltas", USER_DELTAS)
    folded = deltas.groupBy("user_id").agg(
        F.sum("dn").cast("long").alias("n"), F.sum("dtotal").alias("total")
    )
    return folded.filter(F.col("n") > 0).select(
        "user_id", "n", "total", (F.col("total") / F.col("n")).alias("mean")
    )


def membership_sources(members_dir: str, batch_id: int, snapshot_every: int) -> list[str]:
    """Folders whose deltas sum to the net membership after ``batch_id``.

    Batches whose id is a positive multiple of ``snapshot_every`` write
    ``snapshot-<id>``, the folded membership up to and including that batch.  A batch reads the latest
    snapshot strictly before it plus the delta folders after that snapshot, so
    at most ``snapshot_every`` delta folders are opened however long the stream
    runs.  The snapshot ids follow from the batch id alone, so a replayed batch
    reads exactly what its first attempt read.
    """
    last = ((batch_id - 1) // snapshot_every) * snapshot_every if batch_id > 0 else 0
    if last > 0:
        return [f"{members_dir}/snapshot-{last}"] + [
            f"{members_dir}/batch-{i}" for i in range(last + 1, batch_id + 1)
        ]
    return [f"{members_dir}/batch-{i}" for i in range(0, batch_id + 1)]


def start_business_signatures(
    feed_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    num_hashes: int = 70,
    seed: int = 42,
    snapshot_every: int = 20,
) -> StreamingQuery:
    """Keep MinHash signatures of each business's reviewer set current.

    Each batch appends membership deltas per (business, user), then recomputes
    the signatures of only the businesses the batch touched, from their net
    membership; a business whose last reviewer left gets an empty marker.  The
    net membership is read from the latest snapshot and the deltas after it
    (see :func:`membership_sources`).
    """
    spark = feed_stream.sparkSession
    members_dir, sig_dir = f"{out_dir}/members", f"{out_dir}/signatures"
    _touch(spark, members_dir, MEMBER_DELTAS)
    _touch(spark, sig_dir, SIGNATURE_ROWS)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            deltas = changes.groupBy("business_id", "user_id").agg(F.sum("sign").cast("long").alias("d"))
            deltas.write.mode("overwrite").parquet(f"{members_dir}/batch-{batch_id}")
            net = (
                spark.read.schema(MEMBER_DELTAS)
                .parquet(*membership_sources(members_dir, batch_id, snapshot_every))
                .groupBy("business_id", "user_id")
                .agg(F.sum("d").cast("long").alias("d"))
                .filter(F.col("d") > 0)
            )
            if batch_id > 0 and batch_id % snapshot_every == 0:
                net.write.mode("overwrite").parquet(f"{members_dir}/snapshot-{batch_id}")
                net = spark.read.schema(MEMBER_DELTAS).parquet(f"{members_dir}/snapshot-{batch_id}")
            touched = changes.select("business_id").distinct()
            members = net.join(touched, "business_id", "left_semi")
            sigs = explode_signatures(
                minhash_signatures(members, "business_id", "user_id", num_hashes, seed), "business_id"
            )
            emptied = touched.join(members.select("business_id").distinct(), "business_id", "left_anti").select(
                "business_id", F.lit(None).cast("int").alias("k"), F.lit(None).cast("long").alias("minhash")
            )
            out = sigs.unionByName(emptied).withColumn("batch_id", F.lit(batch_id).cast("long"))
            out.write.mode("overwrite").parquet(f"{sig_dir}/batch-{batch_id}")
        finally:
            changes.unpersist()

    return (
        review_changes(feed_stream)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def business_signatures_view(spark: SparkSession, out_dir: str) -> DataFrame:
    """``(business_id, k, minhash)`` from each business's most recent recomputation."""
    rows = batch_table(spark, f"{out_dir}/signatures", SIGNATURE_ROWS)
    latest = rows.groupBy("business_id").agg(F.max("batch_id").alias("batch_id"))
    return (
        rows.join(latest, ["business_id", "batch_id"])
        .filter(F.col("k").isNotNull())
        .select("business_id", "k", "minhash")
    )
