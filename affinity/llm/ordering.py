"""Stores packed sequences in a keyed random order for sequential training reads.

A Feistel permutation of the sequence numbers gives each sequence its slot in the
training order without sorting by random numbers or keeping a list.  Shards are
ranges of slots, each a plain file of records in slot order; every record has the
same length, so a reader can resume at any slot by its place in the file.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.llm import packing, textcodes
from affinity.session import work_dir

ROUNDS = 6
# Records in a shard unless the caller says otherwise: files of 8 MB with records of 2048 short ids.
SHARD_SEQUENCES = 2048
# Every record in a shard is followed by one line end.
LINE_END = "\n"


def permute(values: np.ndarray, size: int, key: int, inverse: bool = False) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, or its inverse.

    The rounds permute the next power of four; a result beyond the range is put
    through them again until it falls inside (cycle-walking).
    """
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    low = np.uint64((1 << int(half)) - 1)
    out = np.asarray(values, dtype=np.uint64).copy()
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & low
        for number in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            seed = textcodes.mix(np.full(1, key * ROUNDS + number + 1, dtype=np.uint64))
            if inverse:
                left, right = right ^ (textcodes.mix(left + seed) & low), left
            else:
                left, right = right, left ^ (textcodes.mix(right + seed) & low)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= size]
    return out.astype(np.int64)


def id_bytes(tokenizer_json: str, *other_ids: int) -> int:
    """2 if every id of the vocabulary fits into 16 bits, else 4."""
    vocabulary = json.loads(tokenizer_json)
    ids = [*vocabulary["model"]["vocab"].values(), *(token["id"] for token in vocabulary.get("added_tokens") or []), *other_ids]
    return 2 if max(ids) < 1 << 16 else 4


def training_order(
    docs: DataFrame, tokenizer_json: str, key: int, capacity: int = 2048, end_id: int = 1, pad_id: int = 0, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """All sequences of the packed documents, as records in training order.

    Returns ``slot``, ``shard``, ``byte_offset`` (of the record in its shard), ``sequence_id``,
    ``n_tokens`` and ``record``: ``capacity`` little-endian unsigned ids of
    ``id_bytes`` each, of which the last sequence's missing ones are ``pad_id``.  Rows lie in partitions by range
    of shards and are sorted by slot.  An empty table has no sequence.
    """
    width = id_bytes(tokenizer_json, end_id, pad_id)
    runs = packing.token_runs(docs, tokenizer_json, end_id, id_bytes=width)
    return _ordered(runs, _tokens(runs), key, capacity, pad_id, width, shard_sequences)


def _tokens(runs: DataFrame) -> int:
    return runs.agg(F.sum("length")).first()[0] or 0


def _ordered(runs: DataFrame, tokens: int, key: int, capacity: int, pad_id: int, width: int, shard_sequences: int) -> DataFrame:
    sequences = -(-tokens // capacity)

    @F.pandas_udf("long")
    def slot(sequence_id: pd.Series) -> pd.Series:
        return pd.Series(permute(sequence_id.to_numpy(), sequences, key))

    pieces = packing.cut(packing.placed_runs(runs), capacity, width).select("sequence_id", "offset", "length", "ids")
    pieces = pieces.withColumn("slot", slot("sequence_id")).withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    # A sequence has at most as many pieces as tokens.
    gathered = (
        pieces.repartitionByRange("shard")
        .groupBy("shard", "slot", "sequence_id")
        .agg(F.sum("length").alias("n_tokens"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    )
    ids = F.aggregate("pieces", F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    padding = np.full(capacity, pad_id, dtype=f"<u{width}").tobytes()
    size = capacity * width
    return gathered.select(
        "slot",
        "shard",
        (F.pmod("slot", F.lit(shard_sequences)) * (size + len(LINE_END))).alias("byte_offset"),
        "sequence_id",
        "n_tokens",
        F.substring(F.concat(ids, F.lit(padding)), 1, size).alias("record"),
    ).sortWithinPartitions("slot")


def write(ordered: DataFrame, folder: str) -> None:
    """Writes one file for each shard: its records in slot order, each with a line end after it.

    Readers find records by their length, so a record may hold that byte, too.  Each
    shard must lie in one partition, as ``training_order`` leaves them.
    """
    # Sorted by the folders' columns first, or the writer would sort anew and lose the order of slots.
    lines = ordered.withColumn("record_bytes", F.octet_length("record")).sortWithinPartitions("record_bytes", "shard", "slot").select("record_bytes", "shard", F.col("record").cast("string").alias("value"))
    lines.write.partitionBy("record_bytes", "shard").option("lineSep", LINE_END).option("maxRecordsPerFile", 0).option("compression", "none").text(folder)


def read_from(spark: SparkSession, folder: str, slot: int, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """``slot``, ``shard``, ``byte_offset`` and ``record`` from ``slot`` on, in order within each shard; earlier shards are not opened."""
    files = spark.read.format("binaryFile").load(folder).where(F.col("shard") >= slot // shard_sequences)
    size = F.col("record_bytes")
    stride = size + len(LINE_END)
    first = F.when(F.col("shard") == slot // shard_sequences, slot % shard_sequences).otherwise(0)
    places = F.filter(F.sequence(F.lit(0), (F.octet_length("content") / stride).cast("int") - 1), lambda i: i >= first)
    cut = lambda content: F.transform(places, lambda i: F.struct(i.cast("long").alias("place"), F.substring(content, i * stride + 1, size).alias("record")))
    # As an array's element the file's content is handed on, not copied for every record.
    records = F.transform(F.array("content"), cut)[0]
    rows = files.select(F.col("shard").cast("long").alias("number"), stride.alias("stride"), F.explode(records).alias("found"))
    return rows.select(
        (F.col("number") * shard_sequences + F.col("found.place")).alias("slot"),
        F.col("number").alias("shard"),
        (F.col("found.place") * F.col("stride")).alias("byte_offset"),
        "found.record",
    )


def stored_training_order(
    docs: DataFrame, tokenizer_json: str, key: int, capacity: int = 2048, end_id: int = 1, pad_id: int = 0, shard_sequences: int = SHARD_SEQUENCES
) -> DataFrame:
    """Writes the shards to a new folder under the work folder and reads them back; columns as in ``training_order``."""
    spark = docs.sparkSession
    width = id_bytes(tokenizer_json, end_id, pad_id)
    runs = packing.token_runs(docs, tokenizer_json, end_id, id_bytes=width)
    tokens = _tokens(runs)
    ordered = _ordered(runs, tokens, key, capacity, pad_id, width, shard_sequences)
    if not tokens:
        return ordered
    folder = f"{work_dir(spark)}/shards/{uuid.uuid4().hex}"
    write(ordered, folder)

    @F.pandas_udf("long")
    def sequence(slot: pd.Series) -> pd.Series:
        return pd.Series(permute(slot.to_numpy(), -(-tokens // capacity), key, inverse=True))

    # Only the last sequence can be shorter.
    n_tokens = F.least(F.lit(capacity).cast("long"), F.lit(tokens) - F.col("sequence_id") * capacity)
    return read_from(spark, folder, 0, shard_sequences).withColumn("sequence_id", sequence("slot")).withColumn("n_tokens", n_tokens).select(ordered.columns)
