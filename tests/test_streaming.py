"""Feed streams: restart from a checkpoint and batch boundaries change nothing."""

import os

import pyarrow.parquet as pq
import pytest

from affinity.operators.feed import accepted_lines, classify_feed_lines, latest_per_review, rejected_lines
from affinity.sources.tables import REVIEW_FEED
from affinity.streaming.feed import current_feed_reviews, ingest_feed, rejected_table
from affinity.operators.interactions import user_rating_stats


def split_feed(src_file, folder, parts):
    table = pq.read_table(src_file).sort_by("feed_offset")
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    return [table.slice(bounds[i], bounds[i + 1] - bounds[i]) for i in range(parts)]


def stream_of(spark, folder):
    return spark.readStream.schema(REVIEW_FEED).option("maxFilesPerTrigger", 1).parquet(folder)


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture
def feed_parts(sf001, tmp_dir):
    return split_feed(os.path.join(sf001, "review_feed.parquet"), os.path.join(tmp_dir, "in"), 4), tmp_dir


def test_ingest_restarts_without_loss_or_duplicates(spark, sf001, feed_parts):
    parts, root = feed_parts
    src_dir, out, ckpt = os.path.join(root, "in"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    # First run sees two files, is stopped, and restarts once two more arrive.
    for i in range(2):
        pq.write_table(parts[i], os.path.join(src_dir, f"part-{i}.parquet"))
    ingest_feed(stream_of(spark, src_dir), out, ckpt).awaitTermination()
    for i in range(2, 4):
        pq.write_table(parts[i], os.path.join(src_dir, f"part-{i}.parquet"))
    ingest_feed(stream_of(spark, src_dir), out, ckpt).awaitTermination()

    feed = spark.read.schema(REVIEW_FEED).parquet(os.path.join(sf001, "review_feed.parquet"))
    classified = classify_feed_lines(feed)
    cols = ["review_id", "user_id", "business_id", "stars", "text", "created_at", "received_at", "feed_offset"]
    assert collect(current_feed_reviews(spark, out), cols) == collect(latest_per_review(accepted_lines(classified)), cols)
    rcols = ["feed_offset", "reason"]
    assert collect(rejected_table(spark, out), rcols) == collect(rejected_lines(classified), rcols)
