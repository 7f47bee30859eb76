"""Finds passages of test items in documents with a distributed positional index.

Every task builds the positional inverted index of its own segment of the
documents: for each word of the test items, the sorted list of its positions.  A
phrase is looked up from its rarest word in the segment: that word's list,
shifted by its place in the phrase, gives possible beginnings, and the lists of
the other words, rarest first, are intersected with them.  The test items are
the query set; they are sent to the segments in blocks of bounded size, so
documents are never shuffled and no word or document can be hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm import textcodes

# Runs of ASCII digits and letters and of all characters beyond ASCII.
WORD_BYTES = textcodes.byte_class(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")[textcodes.LOWER]
WINDOW = 10
# Words of test items in one broadcast block.
BLOCK_WORDS = 1 << 18
SEGMENT_BYTES = 4 << 20


@dataclass
class Phrases:
    """Windows of the test items, as places in the sorted list of their terms."""

    terms: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, codes: np.ndarray, rows: np.ndarray, window: int) -> Phrases:
        counts = np.diff(rows)
        each = np.where(counts >= window, counts - window + 1, np.minimum(counts, 1))
        item = np.repeat(np.arange(len(counts)), each)
        begin = np.arange(len(item)) - np.repeat(np.cumsum(each) - each, each) + rows[item]
        lengths = np.minimum(window, counts[item])
        terms, place = np.unique(codes, return_inverse=True)
        at = np.minimum(begin[:, None] + np.arange(window), max(len(codes) - 1, 0))
        return cls(terms, place[at] if len(codes) else at, lengths, item)


def search(found: textcodes.Words, phrases: Phrases, near: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Matches in a segment: row, first word within the row, and phrase number.

    With ``near`` = 0 these are exact phrases; else each word may lie up to ``near``
    words from its place relative to the phrase's rarest word.
    """
    none = (np.zeros(0, dtype=np.int64),) * 3
    window = phrases.windows.shape[1]
    if not len(found.codes) or not len(phrases.terms):
        return none
    # Gaps between rows keep a phrase within one document.
    gap = window + 2 * near + 1
    row = found.row_of_word()
    position = np.arange(len(row)) + row * gap
    span = int(position[-1]) + 2 * gap
    term = np.minimum(np.searchsorted(phrases.terms, found.codes), len(phrases.terms) - 1)
    known = phrases.terms[term] == found.codes
    postings = np.sort(term[known] * span + position[known] + gap)
    counts = np.bincount(term[known], minlength=len(phrases.terms))
    begins = np.concatenate(([0], np.cumsum(counts)))

    frequency = np.where(np.arange(window) < phrases.lengths[:, None], counts[phrases.windows], np.iinfo(np.int64).max)
    phrase = np.flatnonzero(frequency.min(axis=1) > 0)
    if not len(phrase):
        return none
    rarest_first = np.argsort(frequency[phrase], axis=1, kind="stable")
    rare = rarest_first[:, 0]
    rare_term = phrases.windows[phrase, rare]
    repeat = counts[rare_term]
    which = np.repeat(np.arange(len(phrase)), repeat)
    posting = np.arange(len(which)) - np.repeat(np.cumsum(repeat) - repeat, repeat) + begins[rare_term[which]]
    place = postings[posting] - rare_term[which] * span
    start = place - rare[which]
    for k in range(1, window):
        offset = rarest_first[which, k]
        wanted = phrases.windows[phrase[which], offset] * span + start + offset
        at = np.minimum(np.searchsorted(postings, wanted - near), len(postings) - 1)
        there = (postings[at] >= wanted - near) & (postings[at] <= wanted + near)
        there |= offset >= phrases.lengths[phrase[which]]
        which, place, start = which[there], place[there], start[there]
    word = np.searchsorted(position, place - gap)
    first = np.maximum(word - (place - start) - found.rows[row[word]], 0)
    return row[word], first, phrase[which]


def _runs(row: np.ndarray, item: np.ndarray, start: np.ndarray, length: np.ndarray):
    """Joins overlapping matches of one item in one row into one run."""
    order = np.lexsort((start, item, row))
    row, item, start, end = row[order], item[order], start[order], (start + length)[order]
    new = np.ones(len(row), dtype=bool)
    new[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(row)) - 1 if len(row) else first
    return row[first], item[first], start[first], end[last] - start[first]


def _blocks(items: DataFrame) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Item ids, word codes and first word of each item, in blocks of bounded size."""
    ids, codes, size = [], [], 0
    for item_id, text in items.toLocalIterator():
        for block in textcodes.blocks(pa.array([text], pa.string())):
            ids.append(item_id)
            codes.append(textcodes.words(block, WORD_BYTES).codes)
            size += len(codes[-1])
        if size >= BLOCK_WORDS:
            yield ids, np.concatenate(codes), np.cumsum([0, *map(len, codes)])
            ids, codes, size = [], [], 0
    if ids:
        yield ids, np.concatenate(codes), np.cumsum([0, *map(len, codes)])


def match(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    near: int = 0,
    window: int = WINDOW,
    keep_text: bool = True,
) -> DataFrame:
    """Marks the passages of each document that also occur in a test item.

    Returns ``doc`` (a struct of the columns of ``docs``, without the text unless
    ``keep_text``), ``n_words`` and ``matches``, an array of ``item_id``, ``start`` and ``length``
    in words.  A passage is any ``window`` successive words of an item, or a whole
    shorter item; with ``near``, each of its words may be that many places off.  A
    null or empty text has no words and no match; repeated rows are each marked.
    """
    spark = docs.sparkSession
    items = items.select(F.col(item_id).alias("item_id"), F.col(item_text).cast("string").alias("text"))
    id_type = items.schema["item_id"].dataType
    entry = T.StructType().add("item_id", id_type).add("start", "long").add("length", "long")
    others = [c for c in docs.columns if c != text_column]
    # Fields are carried by number, so no name can clash.
    carried = F.struct(F.lit(0).alias("f"), *[docs[c].alias(f"f{i}") for i, c in enumerate(others)])
    out = docs.select(carried.alias("doc"), docs[text_column].cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"))
    found = []
    # Without any item one empty block still counts the words.
    blocks = _blocks(items)
    block = next(blocks, ([], np.zeros(0, np.uint64), np.zeros(1, np.int64)))
    while block:
        following = next(blocks, None)
        found.append(f"matches_{len(found)}")
        fields = [f for f in out.schema.fields if f.name != "text" or keep_text or following]
        schema = T.StructType([*fields, T.StructField(found[-1], T.ArrayType(entry))])
        out = out.mapInArrow(_matcher(spark.sparkContext.broadcast(block), id_type, schema.names, near, window), schema)
        block = following
    kept = {c: F.col(f"doc.f{i}") for i, c in enumerate(others)} | ({text_column: F.col("text")} if keep_text else {})
    doc = F.struct(*[kept[c].alias(c) for c in docs.columns if c in kept])
    return out.select(doc.alias("doc"), "n_words", F.concat(*found).alias("matches"))


def _matcher(shared, id_type: T.DataType, names: list[str], near: int, window: int):
    from pyspark.sql.pandas.types import to_arrow_type

    ids_type = to_arrow_type(id_type)

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes, rows = shared.value
        phrases, ids = Phrases.of(codes, rows, window), pa.array(ids, ids_type)
        for batch in batches:
            for block in textcodes.blocks(batch.column("text"), SEGMENT_BYTES):
                found = textcodes.words(block, WORD_BYTES)
                row, start, phrase = search(found, phrases, near)
                row, item, start, length = _runs(row, phrases.items[phrase], start, phrases.lengths[phrase])
                entries = pa.StructArray.from_arrays([ids.take(pa.array(item)), pa.array(start), pa.array(length)], ["item_id", "start", "length"])
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(block) + 1)), pa.int32()), entries)
                part = batch.slice(block.first, len(block))
                columns = dict(zip(part.schema.names, part.columns)) | {"n_words": pa.array(np.diff(found.rows)), names[-1]: lists}
                yield pa.RecordBatch.from_pydict({name: columns[name] for name in names})

    return mark


def hit_words(matches: Column) -> Column:
    """Number of words that lie in any match."""
    return F.size(F.array_distinct(F.flatten(F.transform(matches, lambda m: F.sequence(m["start"], m["start"] + m["length"] - 1))))).cast("long")


def drop_contaminated(docs: DataFrame, items: DataFrame, text_column: str = "text") -> DataFrame:
    """Documents without any passage of a test item."""
    return match(docs, items, text_column).where(F.size("matches") == 0).select("doc.*")
