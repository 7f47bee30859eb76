"""Batch jobs over a folder of review tables.

Each job takes a ``SparkSession`` and the folder holding ``reviews.parquet``,
``score_requests.parquet``, ``heldout_ratings.parquet``, ``stop_words.parquet``
and ``review_feed.parquet``, and returns a lazy DataFrame.  Jobs that publish
a model or predictions write them as JSON Lines to a folder of the job under the
session's work folder (see :mod:`affinity.session`), where they replace those of the last run, and
continue from the written copy.  Prediction jobs load the stored model, and
train one only if there is none of the present review files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators import evaluation as ev
from affinity.operators import interactions as ia
from affinity.operators import validate as va
from affinity.operators.minhash import explode_signatures, lsh_buckets
from affinity.plans import collaborative as cf
from affinity.plans import content as ct
from affinity.plans import io
from affinity.plans import similarity as sim
from affinity.plans.backtest import backtest_by_year
from affinity.plans import recommend as rc
from affinity.session import job_dir, materialize
from affinity.sources import tables as src
from affinity.sources import versioned


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.valid_ratings(src.read_reviews(spark, data_dir))


def _text_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.valid_ratings(
        src.read_reviews(spark, data_dir), ("review_id", "user_id", "business_id", "text")
    )


def _review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid reviews' ids without their text, for id-only uses of the content jobs."""
    return va.valid_ratings(src.read_reviews(spark, data_dir), ("review_id", "user_id", "business_id"))


def _replace(spark: SparkSession, job: str, data_dir: str, name: str, write: Callable[[str], None]) -> str:
    """Has ``write`` replace the result ``name`` of a job; returns its folder."""
    return versioned.publish_with(spark, f"{job_dir(spark, job, data_dir)}/{name}", write)


def _stored_model(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...], train: Callable[[str], None]) -> str:
    """Folder of the stored model ``name``; ``train`` writes it if there is none of the present files."""
    root = f"{job_dir(spark, 'models', data_dir)}/{name}"
    state = src.files_state(spark, *[src.table_path(data_dir, table) for table in tables])
    return versioned.current_path(spark, root, state) or versioned.publish_with(spark, root, train, state)


def _store_model(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...], train: Callable[[str], None]) -> str:
    """Has ``train`` write a new model ``name`` in place of the stored one; returns its folder."""
    state = src.files_state(spark, *[src.table_path(data_dir, table) for table in tables])
    return versioned.publish_with(spark, f"{job_dir(spark, 'models', data_dir)}/{name}", train, state)


# ---------------------------------------------------------------- validation

def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current valid version of each review; written as the clean table, with its quarantine."""
    reviews = src.read_reviews(spark, data_dir)
    clean_path = _replace(spark, "clean_reviews", data_dir, "clean", va.clean_reviews(reviews).write.parquet)
    _replace(spark, "clean_reviews", data_dir, "rejected", va.rejected_reviews(reviews).write.parquet)
    return spark.read.schema(src.REVIEWS).parquet(clean_path)


def rejected_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.rejected_reviews(src.read_reviews(spark, data_dir))


def normalize_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return va.normalize_stop_words(src.read_stop_words(spark, data_dir))


# ---------------------------------------------------------------- interactions

def index_business_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.index_ids(_ratings(spark, data_dir), "business_id")


def index_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.index_ids(_ratings(spark, data_dir), "user_id")


def min_support_business_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.filter_min_support(_ratings(spark, data_dir), "business_id", 3)


def min_support_user_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.filter_min_support(_ratings(spark, data_dir), "user_id", 3)


def dedupe_ratings_last(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.dedupe_last(_ratings(spark, data_dir))


def dedupe_ratings_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.dedupe_mean(_ratings(spark, data_dir))


def dedupe_ratings_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.dedupe_distinct(_ratings(spark, data_dir))


def business_users_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.interaction_sets(_ratings(spark, data_dir), "business_id", "user_id", "users")


def user_businesses_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.interaction_sets(_ratings(spark, data_dir), "user_id", "business_id", "businesses")


def business_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.rating_vectors(_ratings(spark, data_dir), "business_id", "user_id")


def user_rating_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.rating_vectors(_ratings(spark, data_dir), "user_id", "business_id")


def business_rating_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each business's raters with their latest stars, in numbered lists of at most a thousand."""
    return ia.in_chunks(ia.dedupe_last(_ratings(spark, data_dir)), "business_id", "user_id", "ratings")


def user_rating_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's rated businesses with their latest stars, in numbered lists of at most a thousand."""
    return ia.in_chunks(ia.dedupe_last(_ratings(spark, data_dir)), "user_id", "business_id", "ratings")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.user_rating_stats(_ratings(spark, data_dir))


def center_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ia.center_ratings(_ratings(spark, data_dir))


# ---------------------------------------------------------------- set similarity

def business_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_signatures(sim.business_signatures(_ratings(spark, data_dir)), "business_id")


def user_minhash_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    return explode_signatures(sim.user_signatures(_ratings(spark, data_dir)), "user_id")


def business_lsh_buckets(spark: SparkSession, data_dir: str, bands: int = 70) -> DataFrame:
    return lsh_buckets(sim.business_signatures(_ratings(spark, data_dir)), "business_id", 70, bands)


def business_lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.business_lsh_candidates(_ratings(spark, data_dir))


def user_lsh_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.user_lsh_candidates(_ratings(spark, data_dir))


def similar_businesses_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business pairs with reviewer Jaccard ≥ 0.05; the edges are written to a folder."""
    edges = sim.similar_businesses_exact(_ratings(spark, data_dir))
    path = _replace(spark, "similar_businesses_exact", data_dir, "edges", lambda path: io.write_similarity_model(edges, path))
    return io.read_json(spark, path, io.ITEM_MODEL)


def similar_businesses_lsh(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash/LSH similar businesses, confirmed exactly; the edges are written to a folder."""
    edges = sim.similar_businesses_lsh(_ratings(spark, data_dir))
    path = _replace(spark, "similar_businesses_lsh", data_dir, "edges", lambda path: io.write_similarity_model(edges, path))
    return io.read_json(spark, path, io.ITEM_MODEL)


def business_lsh_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _ratings(spark, data_dir)
    return ev.precision_recall(
        sim.similar_businesses_lsh(ratings), sim.similar_businesses_exact(ratings), ["b1", "b2"]
    )


def business_lsh_recall_by_bands(spark: SparkSession, data_dir: str, widths: tuple[int, ...] = (1, 2, 3, 5)) -> DataFrame:
    """How many of the similar businesses the banded search finds with bands of each width."""
    entries = materialize(sim.business_entries(_ratings(spark, data_dir)))
    signatures = sim.business_signatures(entries)
    return sim.recall_by_band_width(sim.similar_businesses_exact(entries), signatures, widths)


def co_rated_business_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.co_rated_business_pairs(_ratings(spark, data_dir))


def co_rated_user_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.co_rated_user_pairs(_ratings(spark, data_dir))


def user_pearson_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return sim.user_pearson_pairs(_ratings(spark, data_dir))


# ---------------------------------------------------------------- collaborative filtering

def write_item_model(ratings: DataFrame, path: str) -> None:
    io.write_similarity_model(sim.item_cf_train(ratings), path)


def write_user_model(ratings: DataFrame, path: str) -> None:
    io.write_similarity_model(sim.user_cf_train_exact(ratings), path)


def item_cf_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the item-item model and stores it where prediction jobs find it."""
    path = _store_model(spark, data_dir, "item", ("reviews",), lambda path: write_item_model(_ratings(spark, data_dir), path))
    return io.read_similarity_model(spark, path, "item")


def user_cf_train_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trains the user-user model and stores it where prediction jobs find it."""
    path = _store_model(spark, data_dir, "user", ("reviews",), lambda path: write_user_model(_ratings(spark, data_dir), path))
    return io.read_similarity_model(spark, path, "user")


def item_model_path(spark: SparkSession, data_dir: str) -> str:
    return _stored_model(spark, data_dir, "item", ("reviews",), lambda path: write_item_model(_ratings(spark, data_dir), path))


def user_model_path(spark: SparkSession, data_dir: str) -> str:
    return _stored_model(spark, data_dir, "user", ("reviews",), lambda path: write_user_model(_ratings(spark, data_dir), path))


def _item_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_similarity_model(spark, item_model_path(spark, data_dir), "item")


def _user_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return io.read_similarity_model(spark, user_model_path(spark, data_dir), "user")


def item_neighbors_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _ratings(spark, data_dir)
    pairs = cf.distinct_pairs(src.read_requests(spark, data_dir))
    return cf.item_neighbors(pairs, ia.dedupe_mean(ratings), _item_model(spark, data_dir))


def user_neighbors_for_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings = _ratings(spark, data_dir)
    pairs = cf.distinct_pairs(src.read_requests(spark, data_dir))
    return cf.user_neighbors(pairs, ia.dedupe_distinct(ratings), _user_model(spark, data_dir))


def _publish_predictions(spark: SparkSession, job: str, data_dir: str, scores: DataFrame) -> DataFrame:
    path = _replace(spark, job, data_dir, "predictions", lambda path: io.write_predictions(scores, path))
    return io.read_predictions(spark, path)


def item_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item-based predictions for every request row; the pair predictions are written."""
    requests = src.read_requests(spark, data_dir)
    scores = cf.item_cf_scores(cf.distinct_pairs(requests), _ratings(spark, data_dir), _item_model(spark, data_dir))
    published = _publish_predictions(spark, "item_cf_predict", data_dir, scores)
    return cf.attach_requests(requests, published)


def item_cf_predict_by_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``item_cf_predict``, but where a user rated a business again, only the latest rating counts."""
    requests = src.read_requests(spark, data_dir)
    history = ia.dedupe_last(_ratings(spark, data_dir))
    scores = cf.item_cf_scores(cf.distinct_pairs(requests), history, _item_model(spark, data_dir))
    return cf.attach_requests(requests, _publish_predictions(spark, "item_cf_predict_by_recency", data_dir, scores))


def user_cf_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-based predictions for every request row; the pair predictions are written."""
    requests = src.read_requests(spark, data_dir)
    scores = cf.user_cf_scores(cf.distinct_pairs(requests), _ratings(spark, data_dir), _user_model(spark, data_dir))
    published = _publish_predictions(spark, "user_cf_predict", data_dir, scores)
    return cf.attach_requests(requests, published)


def recommend_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten businesses for every user that they have not rated, best predictions first; the lists are written."""
    history = materialize(ia.dedupe_mean(_ratings(spark, data_dir)))
    lists = rc.recommend_items(history, _item_model(spark, data_dir))
    path = _replace(spark, "recommend_businesses", data_dir, "lists", lambda path: io.write_json(lists, path))
    return io.read_json(spark, path, io.RECOMMENDATIONS)


def score_requests(
    requests: DataFrame, ratings: DataFrame, item_model: str, user_model: str, content_model: str
) -> DataFrame:
    """Every request with what three stored models say of it; nothing is trained.

    ``ratings`` are the valid reviews as of today, from which the predictions take all
    ratings and means; the models' folders give the edges and the word profiles.
    Stars are null where a model has no prediction, ``sim`` is 0 without a profile.
    """
    spark = requests.sparkSession
    pairs = cf.distinct_pairs(requests)
    item = cf.item_cf_scores(pairs, ratings, io.read_similarity_model(spark, item_model, "item"))
    user = cf.user_cf_scores(pairs, ratings, io.read_similarity_model(spark, user_model, "user"))
    content = ct.profile_cosine(requests, *io.read_content_model(spark, content_model))
    key = ["user_id", "business_id"]
    return (
        content.join(item.withColumnRenamed("stars", "item_stars"), key, "left")
        .join(user.withColumnRenamed("stars", "user_stars"), key, "left")
        .select("request_id", *key, "item_stars", "user_stars", "sim")
    )


def score_requests_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores all requests with the stored models of the review table and the ratings after the feed."""
    models = [path(spark, data_dir) for path in (item_model_path, user_model_path, content_model_path)]
    ratings = materialize(merge_feed_into_reviews(spark, data_dir).select("review_id", "user_id", "business_id", "stars"))
    scores = score_requests(src.read_requests(spark, data_dir), ratings, *models)
    path = _replace(spark, "score_requests_stored_models", data_dir, "predictions", scores.write.json)
    return io.read_json(spark, path, io.REQUEST_SCORES)


def cf_train(spark: SparkSession, data_dir: str, cf_type: str = "item_based") -> DataFrame:
    """Train the model named by ``cf_type``: ``'item_based'`` exactly, anything else user-based."""
    if cf_type == "item_based":
        edges = item_cf_train(spark, data_dir)
        return edges.select(F.lit("item").alias("kind"), F.col("b1").alias("id1"), F.col("b2").alias("id2"), "sim")
    edges = user_cf_train_exact(spark, data_dir)
    return edges.select(F.lit("user").alias("kind"), F.col("u1").alias("id1"), F.col("u2").alias("id2"), "sim")


def cf_predict(spark: SparkSession, data_dir: str, cf_type: str = "item_based") -> DataFrame:
    """Predict the requests with the method named by ``cf_type`` (``'item_based'`` or user-based)."""
    if cf_type == "item_based":
        out, kind = item_cf_predict(spark, data_dir), "item"
    else:
        out, kind = user_cf_predict(spark, data_dir), "user"
    return out.select(F.lit(kind).alias("kind"), "request_id", "user_id", "business_id", "stars")


CF_TYPE_CONF = "spark.affinity.cfType"


def cf_train_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the model named by the session setting ``spark.affinity.cfType`` (default item_based)."""
    return cf_train(spark, data_dir, spark.conf.get(CF_TYPE_CONF, "item_based"))


def cf_predict_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the method named by ``spark.affinity.cfType`` (default item_based)."""
    return cf_predict(spark, data_dir, spark.conf.get(CF_TYPE_CONF, "item_based"))


# ---------------------------------------------------------------- evaluation

def _heldout_scores(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    heldout = src.read_heldout(spark, data_dir)
    pairs = cf.distinct_pairs(heldout)
    ratings = _ratings(spark, data_dir)
    if method == "item":
        return cf.item_cf_scores(pairs, ratings, _item_model(spark, data_dir))
    return cf.user_cf_scores(pairs, ratings, _user_model(spark, data_dir))


def item_cf_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prediction_errors(src.read_heldout(spark, data_dir), _heldout_scores(spark, data_dir, "item"))


def user_cf_prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.prediction_errors(src.read_heldout(spark, data_dir), _heldout_scores(spark, data_dir, "user"))


def item_cf_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    errors = item_cf_prediction_errors(spark, data_dir)
    return ev.record_rows(errors, ["rated_at", "user_id", "business_id", "stars"], F.abs(F.col("error")))


def item_cf_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_metrics(item_cf_prediction_errors(spark, data_dir))


def user_cf_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.error_metrics(user_cf_prediction_errors(spark, data_dir))


def _global_mean(ratings: DataFrame) -> DataFrame:
    return ratings.agg(F.avg("stars").alias("mean_stars"))


def _with_constant(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row (a broadcast equi-join)."""
    key = F.lit(1).alias("_k")
    return df.select("*", key).join(F.broadcast(one_row.select("*", key)), "_k").drop("_k")


def global_mean_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    heldout = src.read_heldout(spark, data_dir)
    mean = _global_mean(_ratings(spark, data_dir))
    joined = _with_constant(heldout, mean)
    return joined.select(
        *heldout.columns,
        F.col("mean_stars").alias("predicted"),
        F.col("mean_stars").isNotNull().alias("matched"),
        (F.col("stars") - F.col("mean_stars")).alias("error"),
    )


def global_mean_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    heldout = src.read_heldout(spark, data_dir)
    mean = _global_mean(_ratings(spark, data_dir))
    metrics = ev.error_metrics(global_mean_errors(spark, data_dir)).select("n", "rmse", "max_abs_error")
    return _with_constant(mean, metrics).select("mean_stars", "n", "rmse", "max_abs_error")


def _comparison_row(method: str, errors: DataFrame) -> DataFrame:
    matched_sq = F.when(F.col("matched"), F.col("error") * F.col("error"))
    return errors.agg(
        F.lit(method).alias("method"),
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("matched")).cast("long").alias("n_matched"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse_missing_zero"),
        F.sqrt(F.avg(matched_sq)).alias("rmse_matched"),
    )


def cf_rmse_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _comparison_row("global_mean", global_mean_errors(spark, data_dir))
        .unionByName(_comparison_row("item_cf", item_cf_prediction_errors(spark, data_dir)))
        .unionByName(_comparison_row("user_cf", user_cf_prediction_errors(spark, data_dir)))
    )


def item_cf_backtest_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each year's new reviews could be predicted from what was known when the year began."""
    return backtest_by_year(src.read_reviews(spark, data_dir))


def recommendation_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out businesses the recommendation lists name, against lists of the most reviewed ones."""
    history = materialize(ia.dedupe_mean(_ratings(spark, data_dir)))
    return rc.compare_recommendations(history, _item_model(spark, data_dir), src.read_heldout(spark, data_dir))


# ---------------------------------------------------------------- text and content

def tokenize_reviews_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.tokenize_reviews(_text_reviews(spark, data_dir), "split")


def tokenize_reviews_strip(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.tokenize_reviews(_text_reviews(spark, data_dir), "strip")


def tokenize_reviews_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.tokenize_reviews(_text_reviews(spark, data_dir), "ascii")


def business_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.business_term_frequency(_text_reviews(spark, data_dir), src.read_stop_words(spark, data_dir))


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.term_document_frequency(
        _text_reviews(spark, data_dir), src.read_stop_words(spark, data_dir), ratings=_review_ids(spark, data_dir)
    )


def business_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.business_tfidf(
        _text_reviews(spark, data_dir), src.read_stop_words(spark, data_dir), ratings=_review_ids(spark, data_dir)
    )


def business_word_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.business_word_profiles(business_tfidf(spark, data_dir))


def user_word_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.user_word_profiles(_review_ids(spark, data_dir), business_word_profiles(spark, data_dir))


def user_word_profiles_600(spark: SparkSession, data_dir: str) -> DataFrame:
    """User word lists with a budget of 600 entries instead of 500 (three full business
    profiles of 200 terms), to see how the budget changes user profiles."""
    return ct.user_word_profiles(_review_ids(spark, data_dir), business_word_profiles(spark, data_dir), 600)


def write_content_model(reviews: DataFrame, stop_words: DataFrame, path: str, mode: str = "split") -> None:
    """Builds the word profiles from current valid ``reviews`` and writes them as one tagged folder."""
    business, users = ct.content_model(reviews, stop_words, mode=mode)
    io.write_content_model(business, users, path)


def _train_content(spark: SparkSession, data_dir: str, mode: str) -> Callable[[str], None]:
    def write(path: str) -> None:
        business, users = ct.content_model(
            _text_reviews(spark, data_dir), src.read_stop_words(spark, data_dir), mode=mode, ratings=_review_ids(spark, data_dir)
        )
        io.write_content_model(business, users, path)

    return write


def content_model_path(spark: SparkSession, data_dir: str, mode: str = "split") -> str:
    return _stored_model(spark, data_dir, f"content_{mode}", ("reviews", "stop_words"), _train_content(spark, data_dir, mode))


def _tagged_profiles(spark: SparkSession, path: str) -> DataFrame:
    business, users = io.read_content_model(spark, path)
    return business.select(F.lit("b").alias("t"), F.col("business_id").alias("id"), "words").unionByName(
        users.select(F.lit("u").alias("t"), F.col("user_id").alias("id"), "words")
    )


def content_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the word profiles and stores them where prediction jobs find them."""
    path = _store_model(spark, data_dir, "content_split", ("reviews", "stop_words"), _train_content(spark, data_dir, "split"))
    return _tagged_profiles(spark, path)


def content_train_from_files(spark: SparkSession, reviews_path: str, stop_words_path: str) -> DataFrame:
    """Word profiles of reviews in JSON Lines and stop words in plain text, each a file or a folder of files.

    Fails on a malformed line or a missing field.
    """
    reviews = va.valid_ratings(src.read_json_lines(spark, reviews_path, "reviews"), ("review_id", "user_id", "business_id", "text"))
    words = src.read_stop_words_text(spark, stop_words_path)
    # The lines are parsed once, and what the model needs of them is stored.
    reviews = materialize(reviews)
    path = _replace(spark, "content_train_from_files", reviews_path, "model", lambda path: write_content_model(reviews, words, path))
    return _tagged_profiles(spark, path)


def _content_predictions(spark: SparkSession, data_dir: str, job: str, mode: str) -> DataFrame:
    business, users = io.read_content_model(spark, content_model_path(spark, data_dir, mode))
    requests = src.read_requests(spark, data_dir)
    pairs = ct.content_predict(requests, business, users).select("user_id", "business_id", "sim").distinct()
    path = _replace(spark, job, data_dir, "predictions", lambda path: io.write_predictions(pairs, path, "sim"))
    return cf.attach_requests(requests, io.read_predictions(spark, path, "sim"), "sim")


def content_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose profile cosine reaches 0.01; the pair scores are written."""
    return _content_predictions(spark, data_dir, "content_predict", "split")


def content_predict_ascii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests whose profile cosine reaches 0.01, with profiles built from ASCII-letter words only.

    The ``ascii`` tokenizer deletes punctuation and keeps only tokens made of
    the letters a-z, so accented, Cyrillic, kana and Han words and tokens with
    digits leave the vocabulary; comparing its results with ``content_predict``
    shows how much those words carry.
    """
    return _content_predictions(spark, data_dir, "content_predict_ascii", "ascii")


def content_scores_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    business, users = ct.content_model(
        _text_reviews(spark, data_dir), src.read_stop_words(spark, data_dir), ratings=_review_ids(spark, data_dir)
    )
    return ct.profile_cosine(src.read_requests(spark, data_dir), business, users)


def content_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = src.read_requests(spark, data_dir)
    predicted = content_predict(spark, data_dir)
    heldout = src.read_heldout(spark, data_dir).select("user_id", "business_id")
    expected = heldout.join(requests.select("user_id", "business_id").distinct(), ["user_id", "business_id"], "left_semi")
    return ev.precision_recall(predicted, expected, ["user_id", "business_id"])


# ---------------------------------------------------------------- review feed

def _ingest(spark: SparkSession, data_dir: str) -> str:
    """Run the feed ingestion stream over the available feed; returns its table folder."""
    from affinity.streaming.feed import ingest_feed

    root = job_dir(spark, "feed_ingest", data_dir)
    query = ingest_feed(src.read_feed_stream(spark, data_dir), f"{root}/tables", f"{root}/checkpoint")
    query.awaitTermination()
    return f"{root}/tables"


def feed_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into the accepted-review table; one current row per review_id."""
    from affinity.streaming.feed import current_feed_reviews

    return current_feed_reviews(spark, _ingest(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine that the ingestion stream writes beside the accepted table."""
    from affinity.streaming.feed import rejected_table

    return rejected_table(spark, _ingest(spark, data_dir))


def streaming_user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user count, sum and mean of current feed reviews, kept by a stateful stream."""
    from affinity.streaming.aggregates import start_user_rating_stats, user_rating_stats_view

    root = job_dir(spark, "feed_user_stats", data_dir)
    start_user_rating_stats(src.read_feed_stream(spark, data_dir), f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return user_rating_stats_view(spark, f"{root}/tables")


def streaming_business_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """MinHash signatures of each business's current feed reviewers, kept by a stateful stream."""
    from affinity.streaming.aggregates import business_signatures_view, start_business_signatures

    root = job_dir(spark, "feed_signatures", data_dir)
    start_business_signatures(src.read_feed_stream(spark, data_dir), f"{root}/tables", f"{root}/checkpoint").awaitTermination()
    return business_signatures_view(spark, f"{root}/tables")


def merge_feed(spark: SparkSession, data_dir: str, table_root: str) -> DataFrame:
    """Upsert the ingested feed into the stored review table at ``table_root``.

    Every run publishes the merged table as a new version, so a rerun after a stop
    republishes the same rows.  The first run starts from the clean review table, and
    so does one that finds other review files than the stored table was made from.
    """
    from affinity.operators.feed import merge_updates
    from affinity.streaming.feed import current_feed_reviews

    state = src.files_state(spark, src.table_path(data_dir, "reviews"))
    stored = versioned.current_path(spark, table_root, state)
    base = spark.read.schema(src.REVIEWS).parquet(stored) if stored else va.clean_reviews(src.read_reviews(spark, data_dir))
    updates = current_feed_reviews(spark, _ingest(spark, data_dir))
    path = versioned.publish(merge_updates(base, updates), table_root, label=state)
    return spark.read.schema(src.REVIEWS).parquet(path)


def merge_feed_into_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_feed(spark, data_dir, f"{job_dir(spark, 'review_table', data_dir)}/reviews")


def item_cf_retrain_after_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brings the item model up to the merged review table.

    Starts from the stored model of the review table and works out only those pairs anew
    that the feed touched.  The updated model replaces the last one once it is completely written.
    """
    model = _item_model(spark, data_dir)
    merged = merge_feed_into_reviews(spark, data_dir)
    before, after = (ia.dedupe_last(ratings) for ratings in (_ratings(spark, data_dir), merged))
    updated = sim.updated_item_model(model, before, after)
    path = versioned.publish(updated, f"{job_dir(spark, 'review_table', data_dir)}/item_model", "json")
    return io.read_json(spark, path, io.ITEM_MODEL)


# ---------------------------------------------------------------- learned predictor

def rating_predictor_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """A star prediction for every request from a bias model fitted on valid reviews only."""
    from affinity.plans.learned import fit_bias_model, predict_bias

    mean, users, businesses = fit_bias_model(_ratings(spark, data_dir))
    return predict_bias(src.read_requests(spark, data_dir), mean, users, businesses)
