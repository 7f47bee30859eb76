"""Shared steps of the text classifiers: labelled rows, and counts of fixed size over all of them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm import bloom

SLICES = 64
# Most labels that are sent to every task; more of them meet the documents by a shuffle.
BROADCAST_LABELS = 1_000_000


def fold(key: Column) -> Column:
    """0, 1 or 2 by the id's checksum; fold 1 is held out from training."""
    return F.pmod(F.coalesce(F.crc32(key.cast("string").cast("binary")), F.lit(0)), F.lit(3))


def labelled(docs: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of the training rows: labelled, and not held out.

    Up to ``BROADCAST_LABELS`` labels are sent to where the documents are, so no text
    is shuffled.  Beyond that, only documents that may have a label are shuffled to meet it.
    """
    marks = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(F.col("label").isin(0, 1)).where(fold(F.col("doc_id")) != 1)
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marks = marks.dropDuplicates(["doc_id"])
    if marks.count() <= BROADCAST_LABELS:
        return docs.join(F.broadcast(marks), "doc_id")
    near = bloom.with_hit(docs, F.col("doc_id"), bloom.of_keys(marks, F.col("doc_id")), "hit").where("hit").drop("hit")
    return near.join(marks, "doc_id")


def total_counts(rows: DataFrame, shape: tuple[int, int], add: Callable[[np.ndarray, pa.RecordBatch], None]) -> np.ndarray:
    """Adds up an array of ``shape`` over all rows; ``add`` counts a batch into it.

    Each task sends its array once: the places that aren't zero, in slices that are
    added up in parallel.  The result has a fixed size however many rows there are.
    """
    lines, width = shape

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, dtype=np.int64)
        for batch in batches:
            add(counts, batch)
        if counts.any():
            parts = []
            for part in np.split(counts, SLICES, axis=1):
                place = np.flatnonzero(part)
                parts.append(np.concatenate((place, part.ravel()[place])).astype("<u4").tobytes())
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "counts": pa.array(parts, pa.binary())})

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts")):
                place, new = np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64).reshape(2, -1)
                total = sums.setdefault(number, np.zeros(lines * width // SLICES, dtype=np.int64))
                total[place] += new
        yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "counts": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    schema = "slice int, counts binary"
    out = np.zeros((lines, SLICES, width // SLICES), dtype=np.int64)
    for number, counts in rows.mapInArrow(count, schema).repartition("slice").mapInArrow(join, schema).toLocalIterator():
        out[:, number] = np.frombuffer(counts, np.int64).reshape(lines, -1)
    return out.reshape(shape)


def sample(rows: DataFrame, limit: int) -> DataFrame:
    """At most ``limit`` rows, chosen by the hash of their id."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def scored(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], keep_text: bool = True) -> DataFrame:
    """Scores every row; ``score`` takes a batch of texts and gives a number for each.

    Returns ``doc``, a struct of the columns of ``docs`` (without ``text`` unless
    ``keep_text``), and ``score``.
    """
    names = [c for c in docs.columns if c != "text"]
    # Fields are carried by number, so no name can clash.
    carried = F.struct(F.lit(0).alias("f"), *[docs[c].alias(f"f{i}") for i, c in enumerate(names)])
    rows = docs.select(carried.alias("doc"), docs["text"].cast("string").alias("text"))

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(score(batch.column("text")), pa.float64())
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc")} | ({"text": batch.column("text")} if keep_text else {}) | {"score": scores})

    fields = [f for f in rows.schema.fields if f.name != "text" or keep_text]
    out = rows.mapInArrow(add_score, T.StructType([*fields, T.StructField("score", T.DoubleType())]))
    places = {c: F.col(f"doc.f{i}") for i, c in enumerate(names)} | ({"text": F.col("text")} if keep_text else {})
    return out.select(F.struct(*[places[c].alias(c) for c in docs.columns if c in places]).alias("doc"), "score")
