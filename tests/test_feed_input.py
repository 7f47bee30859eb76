"""The feed as one file and as a folder of part files, with made-up payloads."""

import json
import os

from affinity.operators.feed import classify_feed_lines
from affinity.sources.tables import REVIEW_FEED, read_feed_stream


def payload(i):
    return json.dumps({"review_id": f"r{i}", "user_id": "u", "business_id": "b", "stars": 4, "text": "{ ok }", "date": "2025-12-01 10:00:00"})


def test_text_after_the_object_is_malformed(spark):
    lines = [payload(0), payload(1) + " junk", payload(2) + payload(3), payload(4) + "]", payload(5) + "}", payload(6) + ", 1", "  " + payload(7) + " ", None]
    feed = spark.createDataFrame([(i, None, line) for i, line in enumerate(lines)], REVIEW_FEED)
    got = {r.feed_offset: r.reason for r in classify_feed_lines(feed).collect()}
    assert got == {i: None if i in (0, 6) else "malformed" for i in range(len(lines))}


def test_stream_reads_a_folder_of_part_files(spark, tmp_dir):
    rows = spark.createDataFrame([(i, None, payload(i)) for i in range(60)], REVIEW_FEED)
    rows.repartition(3).write.parquet(os.path.join(tmp_dir, "review_feed.parquet"))
    stream = read_feed_stream(spark, tmp_dir).writeStream.format("memory").queryName("parts_of_feed").trigger(availableNow=True).start()
    stream.awaitTermination(120)
    assert spark.table("parts_of_feed").count() == 60
