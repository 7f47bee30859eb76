"""Joins documents whose sets of word n-grams have a high Jaccard similarity.

Two sets of similarity t share an n-gram among the first (1 - t) of either set's
n-grams, whatever the common order; with rare n-grams first, that prefix hardly
ever meets an unrelated document.  So the join runs on prefix n-grams only:

1. Count n-grams in a hashed table of fixed size; it gives the order.
2. Equal sets form one class, which takes part once.
3. Find the prefix n-grams that occur again, from four bytes of each; only their
   entries are sent on in full.
4. In each such n-gram's list of classes, pair every class with one hub; drop
   pairs that their lengths, their positions or the make-up of their sets rule
   out; verify each remaining pair once on the whole sets.
5. Classes that are linked by now need no further pair.  In every list, pair one
   member of each component with one of the largest; repeat with other members
   while that still merges components.
6. In every list, pair all that still lie in different components, filter and
   verify likewise.

Steps 4 and 5 keep a group of k copies at about k pairs; step 6 makes the join exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.llm import bloom, textcodes
from affinity.llm.components import connected
from affinity.session import materialize

WORD_BYTES = ~textcodes.byte_class(r"[\x20\x09-\x0D]")
# Size of the hashed table of n-gram counts, and parts in which it is added up.
COUNTERS = 1 << 20
SLICES = 64
# N-grams whose repeats are looked for together, and n-grams that a task gathers before it sends them there.
PART_GRAMS = 1 << 20
GATHERED_GRAMS = 1 << 22
# Most bits of the filter that holds the repeated n-grams (64 MB). Beyond it more entries without a partner are sent; none is lost.
MOST_FILTER_BITS = 29
MOST_PART_BITS = 20
# Parts of the n-gram space in which two sets' sizes are compared.
PARTS = 64
# Columns of 64 bits that hold whether a set has an odd number of n-grams in each of 256 parts.
MARKS = ("mark_0", "mark_1", "mark_2", "mark_3")
# A list of more rows than this is paired in slices, each with a hub of its own.
LIST_ROWS = 100_000
# Bytes of an n-gram's code that are sent to compare two sets; two n-grams of one pair hardly ever agree in them by chance.
SENT_BYTES = 6
# Members of a component that a document is paired with at the most in each round.
TRIES = 8
# Components are merged by single pairs until fewer than one in so many of them is a link.
LEAST_MERGING = 10


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` / 100 of sets of ``n`` successive words."""

    n: int = 5
    percent: int = 75

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Leading n-grams of which a similar set of any size shares one."""
        return np.where(size > 0, size + (-size * self.percent // 100) + 1, 0)

    def overlap(self, a: Column, b: Column) -> Column:
        """Common n-grams that sets of these sizes need."""
        return F.ceil((a.cast("long") + b) * self.percent / (100 + self.percent) - 1e-9)

    def reaches(self, size: Column, at: Column, partner: Column) -> Column:
        """Whether the n-grams from place ``at`` on suffice for a set of size ``partner``."""
        return (size.cast("long") + partner) * self.percent <= (size.cast("long") - at) * (100 + self.percent)


def _sets(block: textcodes.Block, n: int, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each row, rare ones first if ``counts`` are given, and row bounds."""
    found = textcodes.words(block, WORD_BYTES)
    grams, first = textcodes.grams(found.codes, found.rows, n)
    row = np.repeat(np.arange(len(block)), np.diff(first))
    keys = (grams, row) if counts is None else (grams, counts[grams % COUNTERS], row)
    order = np.lexsort(keys)
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.searchsorted(row[new], np.arange(len(block) + 1))


def _class_codes(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One code for each set, whatever the order of its n-grams."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(textcodes.mix(grams ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)))
    return textcodes.mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def _marks(grams: np.ndarray, row: np.ndarray, rows: int) -> dict[str, np.ndarray]:
    part = (grams >> np.uint64(50)).astype(np.int64) % (64 * len(MARKS))
    odd = np.bincount(row * 64 * len(MARKS) + part, minlength=rows * 64 * len(MARKS)) % 2
    words = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(rows, len(MARKS))
    return {name: words[:, i] for i, name in enumerate(MARKS)}


def summarise(docs: DataFrame, n: int) -> tuple[DataFrame, np.ndarray]:
    """Size, class and make-up of each document's set, and the table of n-gram counts."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def summarise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, dtype=np.int64)
        for batch in batches:
            for block in textcodes.blocks(batch.column("text")):
                grams, bounds = _sets(block, n)
                counts += np.bincount(grams % COUNTERS, minlength=COUNTERS) if len(grams) > COUNTERS // 8 else 0
                if len(grams) <= COUNTERS // 8:
                    np.add.at(counts, grams % COUNTERS, 1)
                row = np.repeat(np.arange(len(block)), np.diff(bounds))
                parts = np.bincount(row * PARTS + (grams >> np.uint64(58)).astype(np.int64), minlength=len(block) * PARTS)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch.column("doc_id").slice(block.first, len(block)),
                        "size": np.diff(bounds),
                        "code": _class_codes(grams, bounds),
                        "parts": pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * PARTS, pa.int32()), pa.array(parts.astype(np.int32))),
                        **_marks(grams, row, len(block)),
                        "slice": pa.nulls(len(block), pa.int32()),
                        "counts": pa.nulls(len(block), pa.binary()),
                    }
                )
        slices = [part.astype("<i4").tobytes() for part in np.split(np.minimum(counts, 2**31 - 1), SLICES)]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": pa.nulls(SLICES, out_types["doc_id"]),
                "size": pa.nulls(SLICES, pa.int64()),
                "code": pa.nulls(SLICES, pa.int64()),
                "parts": pa.nulls(SLICES, pa.list_(pa.int32())),
                **{name: pa.nulls(SLICES, pa.int64()) for name in MARKS},
                "slice": pa.array(range(SLICES), pa.int32()),
                "counts": pa.array(slices, pa.binary()),
            }
        )

    from pyspark.sql.pandas.types import to_arrow_type

    out_types = {"doc_id": to_arrow_type(docs.schema["doc_id"].dataType)}
    schema = f"doc_id {id_type}, size long, code long, parts array<int>, {' long, '.join(MARKS)} long, slice int, counts binary"
    both = materialize(docs.mapInArrow(summarise_batches, schema), compression="zstd")

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, counts in zip(batch.column("slice").to_pylist(), batch.column("counts").to_pylist()):
                totals[number] = totals.get(number, 0) + np.frombuffer(counts, "<i4").astype(np.int64)
        yield pa.RecordBatch.from_pydict(
            {"slice": pa.array(totals, pa.int32()), "counts": pa.array([t.tobytes() for t in totals.values()], pa.binary())}
        )

    counts = np.zeros((SLICES, COUNTERS // SLICES), dtype=np.int64)
    slices = both.where("slice is not null").select("slice", "counts").repartition("slice")
    for number, total in slices.mapInArrow(add_up, "slice int, counts binary").collect():  # COUNTERS numbers in all
        counts[number] = np.frombuffer(total, np.int64)
    return both.where("slice is null").select("doc_id", "size", "code", "parts", *MARKS), counts.ravel()


@dataclass(frozen=True)
class Prefixes:
    """The prefix entries of documents.

    ``counts`` orders the n-grams.  ``large`` names one document for each class that
    holds very many; the others of such a class have no entries.
    """

    similarity: Similarity
    counts: np.ndarray
    large: dict[int, object]

    def of_block(self, block: textcodes.Block, doc_ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """N-gram, class, size and place of each entry."""
        grams, bounds = _sets(block, self.similarity.n, self.counts)
        size, code = np.diff(bounds), _class_codes(grams, bounds)
        prefix = self.similarity.prefix(size)
        if self.large:
            for i in np.flatnonzero(np.isin(code, list(self.large))).tolist():
                speaker = self.large[int(code[i])]
                if speaker is not None and doc_ids[block.first + i].as_py() != speaker:
                    prefix[i] = 0
        row = np.repeat(np.arange(len(size)), prefix)
        at = np.arange(len(row)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
        return grams[bounds[row] + at], code[row], size[row], at


@dataclass(frozen=True)
class Repeated:
    """A filter of the n-grams that occur again.

    An n-gram's place is given by its leading bits, so each part of the n-gram space has a stretch of the filter.
    """

    bits: np.ndarray

    def may_hold(self, grams: np.ndarray) -> np.ndarray:
        filter_bits = len(self.bits).bit_length() + 2
        place = (grams >> np.uint64(64 - filter_bits)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def repeated_grams(docs: DataFrame, prefixes: Prefixes, entries: int) -> Repeated:
    """Finds the prefix n-grams that occur more than once among about ``entries``.

    The n-gram space is cut into parts of about ``PART_GRAMS`` entries.  A part
    receives the next 32 bits of each n-gram, so about one in 4,000 lone n-grams is taken for
    a repeated one, however large the input is.  A task sends no n-gram more than twice
    each time, so one that is in every document doesn't fill its part.
    """
    part_bits = min(MOST_PART_BITS, max(3, (entries // PART_GRAMS).bit_length()))
    filter_bits = min(MOST_FILTER_BITS, max(20, (4 * entries).bit_length()))
    stretch_bits = filter_bits - part_bits
    shared = docs.sparkSession.sparkContext.broadcast(prefixes)

    def send(gathered: list[np.ndarray]) -> pa.RecordBatch:
        short = np.sort(np.concatenate(gathered) >> np.uint64(32 - part_bits))
        third = np.zeros(len(short), dtype=bool)
        third[2:] = short[2:] == short[:-2]
        short = short[~third]
        part = (short >> np.uint64(32)).astype(np.int64)
        begin = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else part
        offsets = pa.py_buffer((np.append(begin, len(part)) * 4).astype(np.int32))
        codes = pa.Array.from_buffers(pa.binary(), len(begin), [None, offsets, pa.py_buffer(short.astype("<u4"))])
        return pa.RecordBatch.from_pydict({"part": pa.array(part[begin]), "codes": codes})

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, number = [np.zeros(0, dtype=np.uint64)], 0
        for batch in batches:
            for block in textcodes.blocks(batch.column("text")):
                gathered.append(shared.value.of_block(block, batch.column("doc_id"))[0])
                number += len(gathered[-1])
                if number > GATHERED_GRAMS:
                    yield send(gathered)
                    gathered, number = [], 0
        if number:
            yield send(gathered)

    def find(received: pa.Table) -> pa.Table:
        part = received.column("part")[0].as_py()
        codes = np.sort(np.concatenate([np.frombuffer(c.as_buffer(), "<u4") for c in received.column("codes")]))
        stretch = np.zeros(1 << stretch_bits, dtype=np.uint8)
        stretch[codes[1:][codes[1:] == codes[:-1]] >> np.uint32(32 - stretch_bits)] = 1
        return pa.table({"part": pa.array([part], pa.int64()), "bits": pa.array([np.packbits(stretch, bitorder="little").tobytes()], pa.binary())})

    bits = np.zeros((1 << part_bits, 1 << (stretch_bits - 3)), dtype=np.uint8)
    found = docs.mapInArrow(gather, "part long, codes binary").groupBy("part").applyInArrow(find, "part long, bits binary")
    for part, stretch in found.collect():  # the filter's size in all
        bits[part] = np.frombuffer(stretch, np.uint8)
    return Repeated(bits.ravel())


def prefix_lists(docs: DataFrame, prefixes: Prefixes, repeated: Repeated) -> DataFrame:
    """Rows ``gram``, ``slice``, ``code``, ``size``, ``at`` for the repeated n-grams in the prefix of each document's set.

    ``slice`` is 0 if the list of the n-gram is whole, else the number of one of its parts.
    """
    shared = docs.sparkSession.sparkContext.broadcast((prefixes, repeated))

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefixes, repeated = shared.value
        for batch in batches:
            for block in textcodes.blocks(batch.column("text")):
                entries = prefixes.of_block(block, batch.column("doc_id"))
                held = repeated.may_hold(entries[0])
                gram, code, size, at = (column[held] for column in entries)
                slices = prefixes.counts[gram % COUNTERS] // LIST_ROWS + 1
                yield pa.RecordBatch.from_pydict(
                    {
                        "gram": gram.view(np.int64),
                        "slice": np.where(slices > 1, code.view(np.uint64) % slices.astype(np.uint64) + np.uint64(1), np.uint64(0)).astype(np.int32),
                        "code": code,
                        "size": size.astype(np.int32),
                        "at": at.astype(np.int32),
                    }
                )

    return docs.mapInArrow(emit, "gram long, slice int, code long, size int, at int")


def shared_lists(entries: DataFrame, similarity: Similarity) -> DataFrame:
    """The lists of n-grams that several classes have in their prefix, with a hub for each slice.

    An entry so late in its set that it only serves smaller partners than the
    list holds is left out: a similar pair also meets at an earlier n-gram.
    """
    # One of two fixed orders picks each list's hub, so lists of one group mostly agree on it.
    rank = F.xxhash64("code", F.pmod("gram", F.lit(2)))
    late = ~similarity.reaches(F.col("size"), F.col("at"), F.col("size"))
    whole = Window.partitionBy("gram", "slice").orderBy("late", "rank", "code").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # The order is worked out after the shuffle, so that it isn't sent along.
    led = entries.repartition("gram", "slice").withColumns({"late": late, "rank": rank}).select(
        "gram",
        "code",
        "size",
        "at",
        F.first(F.struct("code", "size", "at")).over(whole).alias("hub"),
        F.last("code").over(whole).alias("last"),
        F.min("size").over(whole).alias("least"),
        "slice",
    )
    useful = (F.col("hub.code") != F.col("last")) & similarity.reaches(F.col("size"), F.col("at"), F.col("least"))
    return materialize(led.where((F.col("slice") > 0) | useful).select("gram", "code", "size", "at", "hub"))


def _open_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The lists whose classes lie in several components, with the component of each class."""
    labelled = (
        lists.select("gram", "code", "size", "at")
        .join(components.select(F.col("node").alias("code"), "component"), "code", "left")
        .withColumn("component", F.coalesce("component", "code"))
    )
    still_open = labelled.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return materialize(labelled.join(still_open.select("gram"), "gram"))


def _met_components(lists: DataFrame, number: int) -> DataFrame:
    """Pairs x, y for each list: a member of each component with one of the component that has the most.

    Which members these are changes with the n-gram and with ``number``, so a
    document gets a few partners each time.
    """
    rank = F.xxhash64("code", F.pmod("gram", F.lit(TRIES)), F.lit(number)).alias("rank")
    ones = lists.groupBy("gram", "component").agg(F.count("*").alias("members"), F.min(F.struct(rank, "code", "size", "at")).alias("one"))
    hubs = ones.groupBy("gram").agg(F.max(F.struct("members", "component", "one")).alias("hub"))
    return ones.join(hubs, "gram").where("component <> hub.component").select(F.col("hub.one").alias("x"), F.col("one").alias("y"))


def _possible(similarity: Similarity) -> Column:
    """Length and positional filters for the members x and y of one n-gram's list.

    A similar pair passes at its first common n-gram, where nothing before is shared.
    """
    x, y = F.col("x.size").cast("long"), F.col("y.size").cast("long")
    alike = F.least(x, y) * 100 >= F.greatest(x, y) * similarity.percent
    return alike & (F.least(x - F.col("x.at"), y - F.col("y.at")) >= similarity.overlap(x, y))


def _pairs(met: DataFrame, similarity: Similarity) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` of classes that pass the filters."""
    possible = met.where("x.code <> y.code").where(_possible(similarity))
    return materialize(possible.select(F.least("x.code", "y.code").alias("a"), F.greatest("x.code", "y.code").alias("b")).distinct())


def _alike_pairs(pairs: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs that pass the suffix filter, with the speakers of both classes.

    Two sets share no more than the smaller count in every part of the n-gram space.
    """
    for end in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("code").alias(end), *(F.col(name).alias(f"{end}_{name}") for name in ("size", "parts", "speaker"))), end)
    shared = F.aggregate(F.zip_with("a_parts", "b_parts", lambda x, y: F.least(x, y)), F.lit(0), lambda total, x: total + x)
    return materialize(pairs.where(shared >= similarity.overlap(F.col("a_size"), F.col("b_size"))).select("a", "b", "a_speaker", "b_speaker"))


def _apart(lists: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """Members x and y of one list that lie in different components and may be similar.

    Each part of the n-gram space in which one set has an odd number of n-grams and
    the other an even one holds at least one n-gram that they don't share.
    """
    lists = materialize(lists.join(classes.select("code", *MARKS), "code"))
    x, y = (lists.select("gram", F.struct("code", "size", "at", "component", *MARKS).alias(end)) for end in "xy")
    differ = sum((F.bit_count(F.col(f"x.{name}").bitwiseXOR(F.col(f"y.{name}"))) for name in MARKS), F.lit(0))
    sizes = F.col("x.size").cast("long") + F.col("y.size")
    alike = differ <= sizes - 2 * similarity.overlap(F.col("x.size"), F.col("y.size"))
    apart = (F.col("x.code") < F.col("y.code")) & (F.col("x.component") != F.col("y.component"))
    return x.join(y, (x["gram"] == y["gram"]) & apart & _possible(similarity) & alike).select("x", "y")


def verify(pairs: DataFrame, docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Keeps the pairs ``a``, ``b`` of classes whose whole sets, read from their speakers' texts, are similar enough."""
    wanted = pairs.select(F.col("a_speaker").alias("doc_id")).distinct().unionByName(pairs.select(F.col("b_speaker").alias("doc_id")).distinct())
    needed = bloom.with_hit(docs, F.col("doc_id"), bloom.of_keys(wanted, F.col("doc_id")), "needed").where("needed").select("text")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textcodes.blocks(batch.column("text")):
                grams, bounds = _sets(block, similarity.n)
                offsets = pa.py_buffer((bounds * SENT_BYTES).astype(np.int32))
                sent = np.ascontiguousarray(grams.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES])
                yield pa.RecordBatch.from_pydict(
                    {"code": _class_codes(grams, bounds), "grams": pa.Array.from_buffers(pa.binary(), len(block), [None, offsets, pa.py_buffer(sent)])}
                )

    def received(grams: pa.Scalar) -> np.ndarray:
        sent = np.frombuffer(grams.as_buffer(), np.uint8).reshape(-1, SENT_BYTES)
        return np.pad(sent, ((0, 0), (0, 8 - SENT_BYTES))).view("<u8").ravel()

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("a_grams"), batch.column("b_grams")):
                x, y = received(x), received(y)
                common = len(x) + len(y) - len(np.union1d(x, y))
                keep.append(100 * common >= similarity.percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sets = materialize(needed.mapInArrow(whole_sets, "code long, grams binary").dropDuplicates(["code"]), compression="lz4")
    both = (
        pairs.select("a", "b")
        .join(sets.select(F.col("code").alias("b"), F.col("grams").alias("b_grams")), "b")
        .join(sets.select(F.col("code").alias("a"), F.col("grams").alias("a_grams")), "a")
    )
    return materialize(both.select("a", "b", "a_grams", "b_grams").mapInArrow(similar, "a long, b long"))


def link_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: Similarity = Similarity()) -> DataFrame:
    """Groups documents that similar sets link, directly or through others.

    Returns ``doc_id``, ``n_shingles`` (size of the set) and ``component_id``, the smallest
    id of the group.  A document of fewer than n words has all of them as its one
    n-gram.  A null, empty or blank text has no n-gram and is linked with nothing.
    A null id stays null and gives its group a name only if it has no other.
    """
    docs = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    summary, counts = summarise(docs, similarity.n)
    classes = materialize(
        summary.where("size > 0").groupBy("code").agg(F.min("size").alias("size"), F.min("parts").alias("parts"), *(F.min(name).alias(name) for name in MARKS), F.min("doc_id").alias("speaker"), F.count("*").alias("rows"))
    )
    # At most a thousand classes can each hold a thousandth of the rows.
    large = classes.where(F.col("rows") > 100 + summary.count() / 1000).select("code", "speaker").collect()

    prefixes = Prefixes(similarity, counts, {r.code: r.speaker for r in large})
    grams = classes.agg(F.sum("size")).first()[0] or 0
    repeated = repeated_grams(docs, prefixes, grams * (100 - similarity.percent) // 100)
    lists = shared_lists(prefix_lists(docs, prefixes, repeated), similarity)
    hub, member = F.col("hub"), F.struct("code", "size", "at")
    tried = _pairs(lists.select(hub.alias("x"), member.alias("y")), similarity)
    links = verify(_alike_pairs(tried, classes, similarity), docs, similarity)
    components = connected(links)
    number, merging = 0, True
    while (lists := _open_lists(lists, components)).take(1):
        met = _met_components(lists, number) if merging else _apart(lists, classes, similarity)
        new = materialize(_pairs(met, similarity).join(tried, ["a", "b"], "left_anti"))
        tried = tried.unionByName(new)
        found = verify(_alike_pairs(new, classes, similarity), docs, similarity)
        links = materialize(links.unionByName(found))
        components = connected(links)
        if not merging:
            break
        number, merging = number + 1, found.count() * LEAST_MERGING >= new.count() > 0

    groups = classes.join(components.withColumnRenamed("node", "code"), "code", "left").withColumn("component", F.coalesce("component", "code"))
    first = groups.groupBy("component").agg(F.min("speaker").alias("component_id"))
    names = materialize(groups.join(first, "component").select("code", "component_id"))
    alone = summary.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id"))
    return summary.where("size > 0").join(names, "code").select("doc_id", F.col("size").alias("n_shingles"), "component_id").unionByName(alone)


def keep_one_of_each_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: Similarity = Similarity()) -> DataFrame:
    """Drops every document that similar sets link to one with a smaller id.

    Rows with a null id stay, and so do repeated rows of an id that stays.
    """
    groups = link_groups(docs, id_column, text_column, similarity)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias(id_column))
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns)
