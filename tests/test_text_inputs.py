"""Reviews and stop words that come as text files."""

import json
import os

import pytest

from affinity import jobs
from affinity.sources import tables


def write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")


# A review made up for the test.
REVIEW = {
    "review_id": "r1", "user_id": "u1", "business_id": "b1", "stars": 4.0, "text": 'Añejo\n"good"', "useful": 0,
    "created_at": "2020-01-02T03:04:05.678901Z", "ingested_at": "2020-01-03T00:00:00Z",
}


def line(**changes):
    return json.dumps(REVIEW | changes)


def test_json_lines_from_a_folder_of_files(spark, tmp_dir):
    write(tmp_dir, "a.json", [line(other=[1])])
    write(tmp_dir, "b.json", [json.dumps(dict(reversed((REVIEW | {"review_id": "r2", "text": None, "stars": None}).items())))])
    rows = tables.read_json_lines(spark, tmp_dir, "reviews")
    assert rows.schema == tables.REVIEWS
    got = {r.review_id: r for r in rows.collect()}
    assert set(got) == {"r1", "r2"} and got["r1"].text == 'Añejo\n"good"' and got["r2"].text is None and got["r2"].stars is None
    assert rows.where("created_at = timestamp'2020-01-02 03:04:05.678901Z'").count() == 2


@pytest.mark.parametrize("bad", [
    line()[:-20], line() + line(), line() + ", " + line(), line() + " x", "", "7", "null", "[]", line(stars="four"), line(created_at="soon"),
    json.dumps({k: v for k, v in REVIEW.items() if k != "ingested_at"}),
])
def test_a_bad_line_stops_the_job(spark, tmp_dir, bad):
    write(tmp_dir, "reviews.json", [line(), bad, line()])
    with pytest.raises(Exception, match="(?i)malformed|missing field .*ingested_at|not one JSON object"):
        tables.read_json_lines(spark, tmp_dir, "reviews").select("user_id").collect()


def test_content_model_from_files(spark, tmp_dir):
    os.mkdir(os.path.join(tmp_dir, "reviews"))
    write(os.path.join(tmp_dir, "reviews"), "a.json", [line(text="The good soup"), line(review_id="r2", user_id="u2", business_id="b2", text="good bread")])
    write(tmp_dir, "words.txt", [" the ", ""])
    got = {(r.t, r.id): r.words for r in jobs.content_train_from_files(spark, f"{tmp_dir}/reviews", f"{tmp_dir}/words.txt").collect()}
    assert got == {("b", "b1"): ["soup", "good"], ("b", "b2"): ["bread", "good"], ("u", "u1"): ["soup", "good"], ("u", "u2"): ["bread", "good"]}
    write(os.path.join(tmp_dir, "reviews"), "b.json", [line()[:-1]])
    with pytest.raises(Exception, match="(?i)malformed"):
        jobs.content_train_from_files(spark, f"{tmp_dir}/reviews", f"{tmp_dir}/words.txt")


def test_stop_words_from_text(spark, tmp_dir):
    write(tmp_dir, "words.txt", ["The", " and ", "", "the"])
    words = tables.read_stop_words_text(spark, os.path.join(tmp_dir, "words.txt"))
    assert words.schema.fieldNames() == ["word"]
    assert sorted(r.word for r in words.collect()) == ["", " and ", "The", "the"]
