"""Token tables, term frequency, document frequency and TF-IDF over businesses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.text import token_array
from affinity.session import materialize


def tokenize_reviews(reviews: DataFrame, mode: str = "split") -> DataFrame:
    """``(review_id, business_id, position, token)``, one row per token occurrence."""
    return reviews.select(
        "review_id", "business_id", F.posexplode(token_array(F.col("text"), mode)).alias("position", "token")
    ).select("review_id", "business_id", F.col("position").cast("int").alias("position"), "token")


# Most rows of a table with one row for each business or term that are sent to every task.
BROADCAST_ROWS = 2_000_000


def sent_to_tasks(table: DataFrame, broadcast_limit: int = BROADCAST_ROWS) -> DataFrame:
    """The ``table``, computed once; up to ``broadcast_limit`` rows of it go to where a larger one lies, so that stays."""
    stored = materialize(table)
    return F.broadcast(stored) if stored.count() <= broadcast_limit else stored


# Most stop words that are shipped to every task; a longer list is joined by shuffle.
BROADCAST_STOP_WORDS = 100_000


def remove_stop_words(
    tokens: DataFrame, stop_words: DataFrame, col: str = "token", broadcast_limit: int = BROADCAST_STOP_WORDS
) -> DataFrame:
    """Drop tokens equal to a stop word (exact match, after the list is cleaned).

    A stop-word list is normally a few hundred words, so it is broadcast and
    the token stream is filtered without a shuffle.  The list is counted
    first: beyond ``broadcast_limit`` words the anti-join is left to a
    shuffle, so an unexpectedly long list never floods the executors.
    """
    words = stop_words.select(F.col("word").alias(col))
    if words.count() <= broadcast_limit:
        words = F.broadcast(words)
    return tokens.join(words, col, "left_anti")


def term_frequency(tokens: DataFrame) -> DataFrame:
    """``(business_id, term, count, tf)``: all of a business's reviews form one document.

    ``tf`` is the count divided by the business's highest count.  The maximum
    is an aggregate joined back rather than a window, so a very large business is
    not sorted in one task.  The counts, far fewer than the tokens, are stored, and
    the maxima are sent to them.
    """
    counts = materialize(tokens.groupBy("business_id", F.col("token").alias("term")).agg(F.count(F.lit(1)).alias("count")))
    top = sent_to_tasks(counts.groupBy("business_id").agg(F.max("count").alias("_max")))
    return counts.join(top, "business_id").select(
        "business_id", "term", "count", (F.col("count") / F.col("_max")).alias("tf")
    )


def document_frequency(tf: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(term, df, idf)`` with ``idf = log2(N / df)``, N counting every business given."""
    n_docs = businesses.select("business_id").distinct().agg(F.count(F.lit(1)).alias("_N"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    one = F.lit(1).alias("_k")
    return (
        df.select("*", one)
        .join(F.broadcast(n_docs.select("*", one)), "_k")
        .select("term", "df", F.log2(F.col("_N") / F.col("df")).alias("idf"))
    )


def tfidf(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(business_id, term, weight)`` with ``weight = tf · idf``."""
    return tf.join(sent_to_tasks(idf.select("term", "idf")), "term").select(
        "business_id", "term", (F.col("tf") * F.col("idf")).alias("weight")
    )
