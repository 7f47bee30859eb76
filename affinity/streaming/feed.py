"""Streaming ingestion of the review feed.

* ``ingest_feed`` classifies each micro-batch and appends accepted lines and
  rejects to two sibling tables, one folder per batch id.  A batch replayed
  after a failure overwrites its own folder, so restarts from the checkpoint
  neither lose nor duplicate lines.  The current review table is the latest
  line per review_id over the accepted log, which does not depend on how the
  feed was cut into batches.
* ``review_changes`` keeps, in Spark's state store, the current version of
  every review and emits a retraction of the old version and an insertion of
  the new one whenever a later line arrives.  Downstream aggregates consume
  these signed changes, so a revision replaces its earlier stars.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from affinity.operators.feed import accepted_lines, classify_feed_lines, latest_per_review, rejected_lines

ACCEPTED = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("feed_offset", T.LongType()),
    ]
)
REJECTED = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
CHANGES = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("sign", T.IntegerType()),
    ]
)
REVIEW_STATE = T.StructType(
    [
        T.StructField("feed_offset", T.LongType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
    ]
)


def batch_table(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Read a table written one sub-folder per micro-batch."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def _touch(spark: SparkSession, folder: str, schema: T.StructType) -> None:
    # An empty part makes the table readable before the first batch commits.
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{folder}/init")


def ingest_feed(feed_stream: DataFrame, out_dir: str, checkpoint: str) -> StreamingQuery:
    """Start the ingestion query; accepted lines go to ``<out_dir>/accepted``,
    rejects to ``<out_dir>/rejected``.  Runs until the available input is done."""
    spark = feed_stream.sparkSession
    accepted_dir, rejected_dir = f"{out_dir}/accepted", f"{out_dir}/rejected"
    _touch(spark, accepted_dir, ACCEPTED)
    _touch(spark, rejected_dir, REJECTED)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        classified = classify_feed_lines(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            accepted_lines(classified).write.mode("overwrite").parquet(f"{accepted_dir}/batch-{batch_id}")
            rejected_lines(classified).write.mode("overwrite").parquet(f"{rejected_dir}/batch-{batch_id}")
        finally:
            classified.unpersist()

    return (
        feed_stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def accepted_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return batch_table(spark, f"{out_dir}/accepted", ACCEPTED)


def rejected_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return batch_table(spark, f"{out_dir}/rejected", REJECTED)


def current_feed_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per review_id: its accepted line with the greatest feed_offset."""
    return latest_per_review(accepted_table(spark, out_dir))


def review_changes(feed_stream: DataFrame) -> DataFrame:
    """Signed changes ``(review_id, user_id, business_id, stars, sign)`` of the
    current review versions, from a stream of raw feed lines."""
    columns = [f.name for f in CHANGES.fields]

    # Defined here so that it ships to the Python workers by value.
    def track_review(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        """State per review_id: the line with the greatest offset seen so far.

        When a newer line arrives, emit ``-1`` for the stored version (if any)
        and ``+1`` for the new one.  Older or repeated lines change nothing.
        """
        lines = pd.concat(list(batches), ignore_index=True)
        best = lines.loc[lines["feed_offset"].idxmax()]
        rows = []
        if state.exists:
            offset, user, business, stars = state.get
            if int(best["feed_offset"]) <= offset:
                return
            rows.append((key[0], user, business, stars, -1))
        rows.append((key[0], best["user_id"], best["business_id"], float(best["stars"]), 1))
        state.update((int(best["feed_offset"]), best["user_id"], best["business_id"], float(best["stars"])))
        yield pd.DataFrame(rows, columns=columns)

    accepted = accepted_lines(classify_feed_lines(feed_stream)).select(
        "review_id", "user_id", "business_id", "stars", "feed_offset"
    )
    return accepted.groupBy("review_id").applyInPandasWithState(
        track_review, CHANGES, REVIEW_STATE, "append", GroupStateTimeout.NoTimeout
    )
