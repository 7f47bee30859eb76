"""The corpus operators as jobs over a folder of tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import decontamination, languages, main_text, near_copies, ordering, packing, pseudonyms, quality, repeats, sharding, training


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Tokeniser JSON from the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract(pages, main_text.train(pages))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document also stands in the benchmark's items, and in which."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = decontamination.match(docs, _table(spark, data_dir, "benchmark"), keep_text=False)
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    n_hit = decontamination.hit_words(F.col("matches"))
    return marked.select(
        "doc.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def _scores(rows: DataFrame, threshold: float) -> DataFrame:
    held_out = training.fold(F.col("doc.doc_id")) == 1
    return rows.select("doc.doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is of good quality, learnt from the labelled ones."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return _scores(quality.score(docs, quality.train(docs, _table(spark, data_dir, "labels")), keep_text=False), 0.5)


def sequences_in_training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token records of all documents in a shuffled order that a key fixes, read from the shards that it writes."""
    return ordering.stored_training_order(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"), key=20240229)


def documents_with_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with pseudonyms for card and phone numbers, network addresses and dates.

    The key comes from the setting ``spark.affinity.pseudonymKey``; its default only suits trials.
    """
    key = spark.conf.get("spark.affinity.pseudonymKey", "trial")
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays of each group of texts that are equal but for white space."""
    return repeats.equal_texts(_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_copies.link_groups(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight equal shards of the documents, and each document's shard among nine."""
    dealt = sharding.deal(_table(spark, data_dir, "documents"), [1.0] * 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learnt from three quarters of those whose language is given."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = languages.train(docs, ~held_out)
    found = languages.predict(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc.doc_id", "doc.held_out", "lang_pred", "score", "ambiguous")
