"""Finds stretches of text that repeat the same words over and over, and collapses them.

A run is a stretch of words in which words ``period`` apart are equal, at least
four periods and six words long, that no neighbour extends.  Two places of a text
whose following words agree for as long as possible, and whose words before differ,
are a maximal pair; if they agree for at least three times their distance, the
stretch from the first place to the end of what they share is exactly a run.

The pairs come from a suffix array: suffixes that share a beginning stand
together, in intervals that nest like a tree.  Intervals are closed from the
longest beginning to the shortest.  Each keeps the places of its suffixes in text
order, with the word on their left as their class; where two intervals join,
places of different classes that are near enough are the pairs.  Of the places
near a given one, only the first can have another class than the rest, so the work
follows the number of runs, not that of pairs.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm import textcodes

WORD_BYTES = ~textcodes.byte_class(r"[\x20\x09-\x0D]")
MIN_PERIODS = 4
MIN_WORDS = 6
# A run's words from its second period on agree with those a period before: at least so many.
LEAST_SHARED = MIN_WORDS - 1

RUNS = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))
_ARROW_RUN = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])


def suffix_order(word: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """First words of all suffixes, text by text in the order of their words.

    Sorts by the first word, then by twice as many words each time; suffixes that
    are told apart aren't sorted again.  A suffix that ends comes first.
    """
    n = len(word)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    end = rows[row + 1]
    key = row * (int(word.max(initial=0)) + 1) + word
    active = np.argsort(key, kind="stable")
    rank, place = np.zeros(n, dtype=np.int64), np.arange(n)
    first = np.concatenate(([True], np.diff(key[active]) != 0))
    step = 1
    while len(active):
        # A suffix's rank is the place of the first one that looks the same so far.
        rank[active] = np.maximum.accumulate(np.where(first, place, 0))
        alone = first & np.append(first[1:], True)
        active = active[~alone]
        ahead = active + step
        then = np.where(ahead < end[active], rank[np.minimum(ahead, n - 1)], -1)
        now = rank[active]
        order = np.lexsort((then, now))
        active, now, then = active[order], now[order], then[order]
        group = np.concatenate(([True], np.diff(now) != 0))[: len(now)]
        index = np.arange(len(now))
        place = now + index - np.maximum.accumulate(np.where(group, index, 0))
        first = group | np.concatenate(([True], np.diff(then) != 0))[: len(now)]
        step *= 2
    out = np.empty(n, dtype=np.int64)
    out[rank] = np.arange(n)
    return out


def shared_words(codes: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on are equal, ``most`` at the utmost."""
    shared = np.zeros(len(a), dtype=np.int64)
    for bit in reversed(range(int(most.max(initial=0)).bit_length())):
        more = np.flatnonzero(shared + (1 << bit) <= most)
        x, y = a[more] + shared[more], b[more] + shared[more]
        equal = textcodes.span_codes(codes, x, x + (1 << bit)) == textcodes.span_codes(codes, y, y + (1 << bit))
        shared[more[equal]] += 1 << bit
    return shared


def near_maximal_pairs(suffixes: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """Maximal pairs that make a run: its start, length and the pair's distance.

    ``shared[k]`` words are common to the suffixes ``k - 1`` and ``k``, and 0 at the end;
    ``left`` is the class of each place of the text, the word before it.
    """

    def join(places: list[int], others: list[int], depth: int) -> Iterator[tuple[int, int, int]]:
        reach = depth // (MIN_PERIODS - 1)
        for place in others:
            at = bisect_left(places, place - reach)
            while at < len(places) and places[at] <= place + reach and left[places[at]] != left[place]:
                distance = abs(places[at] - place)
                yield min(place, places[at]), depth + distance, distance
                at += 1
        for place in others:
            insort(places, place)

    open_intervals: list[tuple[int, list[int]]] = []
    for k, suffix in enumerate(suffixes):
        places, depth = [suffix], shared[k + 1]
        while open_intervals and open_intervals[-1][0] >= max(depth, 1):
            inner, others = open_intervals.pop()
            if len(others) > len(places):
                places, others = others, places
            yield from join(places, others, inner)
        if depth:
            open_intervals.append((depth, places))


def runs_of(words: textcodes.Words) -> tuple[np.ndarray, np.ndarray]:
    """All runs of a block of texts: their rows, and one line of start, length and period each.

    Starts count from the text's first word; runs are in the order of row, start and period.
    """
    row = words.row_of_word()
    _, word = np.unique(words.codes, return_inverse=True)
    # Only texts in which some words come again in the same order can have a run.
    grams, first = textcodes.grams(words.codes, words.rows, LEAST_SHARED)
    gram_row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    order = np.lexsort((grams, gram_row))
    again = (np.diff(grams[order]) == 0) & (np.diff(gram_row[order]) == 0)
    repeating = np.zeros(len(first) - 1, dtype=bool)
    repeating[gram_row[order[1:][again]]] = True
    kept = np.flatnonzero(repeating[row])
    if not len(kept):
        return np.zeros(0, dtype=np.int64), np.zeros((0, 3), dtype=np.int64)
    rows = np.concatenate(([0], np.cumsum(np.diff(words.rows) * repeating)))
    word, codes, row = word[kept], words.codes[kept], row[kept]

    suffixes = suffix_order(word, rows)
    a, b = suffixes[:-1], suffixes[1:]
    most = np.where(row[a] == row[b], rows[row[a] + 1] - np.maximum(a, b), 0)
    shared = np.zeros(len(suffixes) + 1, dtype=np.int64)
    near = np.flatnonzero(most >= LEAST_SHARED)
    shared[near + 1] = shared_words(codes, a[near], b[near], most[near])
    shared[shared < LEAST_SHARED] = 0
    useful = np.flatnonzero((shared[:-1] > 0) | (shared[1:] > 0))
    left = np.concatenate(([-1], word[:-1]))
    left[rows[:-1][rows[:-1] < len(left)]] = -1

    # The same stretch is found for multiples of its period; the smallest counts.
    period: dict[tuple[int, int], int] = {}
    ends = np.append(shared[useful], 0).tolist()
    for start, length, distance in near_maximal_pairs(suffixes[useful].tolist(), ends, left.tolist()):
        period[start, length] = min(distance, period.get((start, length), distance))
    found = np.array(sorted((s, p, n) for (s, n), p in period.items()), dtype=np.int64).reshape(-1, 3)[:, [0, 2, 1]]
    run_row = row[found[:, 0]]
    found[:, 0] -= rows[run_row]
    return run_row, found


def collapsed(block: textcodes.Block, words: textcodes.Words, run_row: np.ndarray, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of the texts without what runs repeat, their words one space apart."""
    start, length, period = runs.T
    begin = words.rows[run_row] + start
    depth = np.zeros(len(words.starts) + 1, dtype=np.int64)
    np.add.at(depth, begin + period, 1)
    np.add.at(depth, begin + length, -1)
    kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
    row = words.row_of_word()[kept]
    # Each word takes the white space after it along, but for a text's last one.
    followed = np.append(row[1:] == row[:-1], False)[: len(row)]
    data = block.data.copy()
    data[words.ends[kept[followed]]] = 0x20
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[words.starts[kept]] += 1
    inside[words.ends[kept] + followed] -= 1
    inside = np.cumsum(inside[:-2], dtype=np.int8).astype(bool)
    return data[inside], np.concatenate(([0], np.cumsum(inside)))[block.offsets]


def _process(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Collapsed texts and runs of a column of texts."""
    out_texts, out_runs = [], []
    for block in textcodes.blocks(texts):
        words = textcodes.words(block, WORD_BYTES, lower=False)
        run_row, runs = runs_of(words)
        data, offsets = collapsed(block, words, run_row, runs)
        out_texts.append(pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string()))
        fields = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in runs.T], fields=list(_ARROW_RUN))
        bounds = np.searchsorted(run_row, np.arange(len(block) + 1))
        out_runs.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields))
    if not out_texts:
        return pa.array([], pa.string()), pa.array([], pa.list_(_ARROW_RUN))
    return pa.concat_arrays(out_texts), pa.concat_arrays(out_runs)


def collapse(docs: DataFrame) -> DataFrame:
    """Returns ``doc``, ``text`` and ``runs`` for every row of ``docs``.

    ``doc`` is a struct of all columns but ``text``, whatever their names.  ``runs`` has
    ``start``, ``length`` and ``period`` of each run in words, by start and period.
    ``text`` keeps what a run says once, words one space apart.  A null text is like an empty one: no
    runs, and an empty text.  Equal rows are treated alike; an empty table gives none.
    """
    names = [c for c in docs.columns if c != "text"]
    carried = F.struct(F.lit(0).alias("f"), *[docs[c].alias(f"f{i}") for i, c in enumerate(names)])
    rows = docs.select(carried.alias("doc"), docs["text"].cast("string").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs = _process(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc": batch.column("doc"), "text": texts, "runs": runs})

    out = rows.mapInArrow(find, T.StructType([*rows.schema.fields, T.StructField("runs", RUNS)]))
    return out.select(F.struct(*[F.col(f"doc.f{i}").alias(c) for i, c in enumerate(names)]).alias("doc"), "text", "runs")


def report(docs: DataFrame) -> DataFrame:
    """Runs of each document: their number, the longest one, and digests of them all and of the collapsed text.

    Of runs of equal length the first counts, then the one of the smaller period.
    """
    found = collapse(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc.doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.floor(F.col("longest.length") * 1000 / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
