"""Packs documents into token sequences of a fixed length by concatenating and cutting.

All documents form one long run of ids in table order, each ended by an end id,
and the run is cut every ``capacity`` ids, so only the last sequence has room
left.  A document's place in the run is its partition's place plus its place
within the partition: the first pass notes the latter while it encodes, and a
prefix sum over one total for each partition gives the former.  Nothing is
sorted or shuffled, whatever the length of a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm.token_ids import WordEncoder
from affinity.session import materialize

ID_BYTES = 4
# A longer document is stored as several runs, so that no row grows with a document.
RUN_TOKENS = 1 << 16

_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """The worker's encoder, which keeps the words it has met from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def token_runs(
    docs: DataFrame, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", id_bytes: int = ID_BYTES
) -> DataFrame:
    """Encodes every text once and stores the ids; a null text counts as empty.

    Returns ``doc_id``, ``run_start`` (ids of the document before this run),
    ``ids`` (little-endian unsigned, ``id_bytes`` each, the end id included), ``length``,
    ``doc_tokens``, ``part`` and ``part_start`` (ids of the partition before this
    run).  Rows with a null or repeated id are documents of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    selected = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    id_type = selected.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = _encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            for first, ids, offsets in encoder.encode(batch.column("text")):
                ids = np.insert(ids, offsets[1:], end_id).astype(f"<u{id_bytes}")
                offsets = offsets + np.arange(len(offsets))
                sizes = np.diff(offsets)
                runs = -(-sizes // RUN_TOKENS)
                row = np.repeat(np.arange(len(sizes)), runs)
                run_start = (np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs)) * RUN_TOKENS
                length = np.minimum(RUN_TOKENS, sizes[row] - run_start)
                start = offsets[row] + run_start
                bounds = pa.py_buffer((np.append(start, len(ids)) * id_bytes).astype(np.int32))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").take(pa.array(first + row)),
                        "run_start": run_start,
                        "ids": pa.Array.from_buffers(pa.binary(), len(row), [None, bounds, pa.py_buffer(ids)]),
                        "length": length,
                        "doc_tokens": sizes[row],
                        "part": np.full(len(row), part, dtype=np.int32),
                        "part_start": before + start,
                    }
                )
                before += len(ids)

    schema = f"doc_id {id_type}, run_start long, ids binary, length long, doc_tokens long, part int, part_start long"
    return materialize(selected.mapInArrow(encode, schema), compression="zstd")


def placed_runs(runs: DataFrame) -> DataFrame:
    """Adds ``position``, the place of a run's first id among all ids.

    The prefix sum runs over one row for each partition of the first pass, which
    is also what is broadcast.
    """
    totals = runs.groupBy("part").agg(F.sum("length").alias("total"))
    before = F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    bases = totals.select("part", before.alias("base"))
    return runs.join(F.broadcast(bases), "part").withColumn("position", F.col("base") + F.col("part_start")).drop("base")


def cut(runs: DataFrame, capacity: int, id_bytes: int = ID_BYTES) -> DataFrame:
    """Cuts placed runs into pieces that each lie in one sequence.

    Returns ``doc_id``, ``start`` (ids of its document before the piece),
    ``length``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset`` (place in
    the sequence).
    """
    first, last = F.col("position"), F.col("position") + F.col("length")
    pieces = runs.withColumn("sequence_id", F.explode(F.sequence(F.floor(first / capacity), F.floor((last - 1) / capacity))))
    begin = F.greatest(first, F.col("sequence_id") * capacity)
    end = F.least(last, (F.col("sequence_id") + 1) * capacity)
    skipped = begin - first
    return pieces.select(
        "doc_id",
        (F.col("run_start") + skipped).alias("start"),
        (end - begin).alias("length"),
        F.substring("ids", (skipped * id_bytes + 1).cast("int"), ((end - begin) * id_bytes).cast("int")).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (begin - F.col("sequence_id") * capacity).alias("offset"),
    )


def pack(docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """Packs all documents; an empty table gives no piece."""
    return cut(placed_runs(token_runs(docs, tokenizer_json, end_id)), capacity)
