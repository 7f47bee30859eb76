"""Set-similarity joins: unordered pairs of keys whose member sets overlap.

Pairs are formed by joining on a shared member, which costs the sum of the
squared group sizes.  Two measures keep that work bounded and spread out:

* ``pairs_within_groups`` cuts a large group into slices and joins each slice
  with each, so a task gets two slices at most, whatever the size of the group;
  ``join_in_slices`` does the same for two tables;
* ``overlap_pairs`` looks for pairs that share ``t`` members.  Each set puts up to ``t − 1``
  of its most popular members aside.  Two such sets can't share only members that
  one of them put aside, so a hugely popular one forms hardly any pairs by itself; what a
  found pair shares of the popular ones is read from two lists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.functions.numeric import pearson_from_sums
from affinity.operators.ranking import with_rank
from affinity.session import materialize

# Rows per slice of a large group.
SLICE_ROWS = 2048
# Pairs that a task sums up in memory.
PAIRS_PER_TASK = 500_000
# Most members that overlap searches treat as popular; pairs by all others are formed one by one.
POPULAR_MEMBERS = 1_000


def _slice_of(item_col: str, slices: Column) -> Column:
    return F.pmod(F.xxhash64(item_col), slices).cast("int")


def pairs_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    item_col: str,
    *,
    slice_rows: int = SLICE_ROWS,
    extra_cols: Sequence[str] = (),
    tasks: int = 1,
) -> DataFrame:
    """Every unordered pair ``item1 < item2`` of items in the same group.

    ``df`` holds distinct ``(group..., item)`` rows.  The output has the group
    columns, ``item1`` and ``item2`` (plus ``<col>1``/``<col>2`` for each of
    ``extra_cols``), one row per group and pair.

    A group of ``s`` rows is cut into ``ceil(s / slice_rows)`` slices by a hash
    of the item.  Slices ``a <= b`` meet in a cell of their own, which is what the
    join is dealt by: its input is two slices, and each pair has one cell.  The cells
    are spread over at least ``tasks`` tasks, since few rows can make many pairs.
    """
    group_cols = list(group_cols)
    # A group of one row has no pair; dropping those first keeps them out of both join sides.
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_gsize")).filter(F.col("_gsize") > 1)
    slices = F.ceil(F.col("_gsize") / F.lit(slice_rows))
    sized = df.join(sizes, group_cols).select(
        *group_cols, item_col, *extra_cols, (slices - 1).cast("int").alias("_last"), _slice_of(item_col, slices).alias("_own")
    )

    def side(own: str, other: str, first: Column, last: Column, suffix: str) -> DataFrame:
        return sized.select(
            *group_cols,
            F.col("_own").alias(own),
            F.explode(F.sequence(first, last)).alias(other),
            F.col(item_col).alias(f"_item{suffix}"),
            *[F.col(c).alias(f"_{c}{suffix}") for c in extra_cols],
        )

    l = side("_a", "_b", F.col("_own"), F.col("_last"), "1")
    r = side("_b", "_a", F.lit(0), F.col("_own"), "2")
    if tasks > 1:
        l, r = (side.repartition(tasks, *group_cols, "_a", "_b") for side in (l, r))
    ordered = F.col("_item1") < F.col("_item2")
    joined = l.join(r, [*group_cols, "_a", "_b"]).filter((F.col("_a") < F.col("_b")) | ordered)
    return joined.select(
        *group_cols,
        F.least("_item1", "_item2").alias("item1"),
        F.greatest("_item1", "_item2").alias("item2"),
        *[F.when(ordered, F.col(f"_{c}{x}")).otherwise(F.col(f"_{c}{y}")).alias(f"{c}{x}") for c in extra_cols for x, y in ("12", "21")],
    )


def join_in_slices(
    left: DataFrame, right: DataFrame, key: str, left_id: str, right_id: str, *, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Inner join on ``key`` in which no key's rows have to meet in one task.

    Rows of a key beyond ``slice_rows`` are cut into slices by a hash of ``left_id``
    and ``right_id``, on either side, and each slice meets each of the other side.
    """

    def slices(df: DataFrame, name: str) -> DataFrame:
        counts = df.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / F.lit(slice_rows)).alias(name))
        return counts.filter(F.col(name) > 1)

    large = slices(left, "_ls").join(slices(right, "_rs"), key, "full_outer")
    large = large.select(key, F.coalesce("_ls", F.lit(1)).alias("_ls"), F.coalesce("_rs", F.lit(1)).alias("_rs"))

    def side(df: DataFrame, id_col: str, own: str, own_slices: str, other: str, other_slices: str) -> DataFrame:
        cut = df.join(large, key, "left")
        return cut.select(
            *df.columns,
            F.coalesce(_slice_of(id_col, F.col(own_slices)), F.lit(0)).alias(own),
            F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other_slices).cast("int"), F.lit(1)) - 1)).alias(other),
        )

    l = side(left, left_id, "_a", "_ls", "_b", "_rs")
    r = side(right, right_id, "_b", "_rs", "_a", "_ls")
    return l.join(r, [key, "_a", "_b"]).drop("_a", "_b")


def cooccurrence_counts(entries: DataFrame, key: str, member: str) -> DataFrame:
    """``(id1, id2, n)`` for every pair of keys sharing at least one member.

    The pair rows of each task are counted before the shuffle (partial
    aggregation), so the exchange carries distinct pairs, not co-occurrences.
    """
    entries = materialize(entries.select(member, key).distinct())
    counts = entries.groupBy(member).agg(F.count(F.lit(1)).alias("_n"))
    met = counts.agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0] or 0
    pairs = pairs_within_groups(entries, [member], key, tasks=int(met // PAIRS_PER_TASK) + 1)
    return pairs.groupBy(
        F.col("item1").alias("id1"), F.col("item2").alias("id2")
    ).agg(F.count(F.lit(1)).alias("n"))


def set_sizes(entries: DataFrame, key: str) -> DataFrame:
    return entries.groupBy(key).agg(F.count(F.lit(1)).alias("_size"))


def shared_members(candidates: DataFrame, entries: DataFrame, key: str, member: str, values: Sequence[str] = ()) -> DataFrame:
    """One row for each member that the keys of a candidate pair ``(id1, id2)`` share.

    Returns ``id1, id2, size1, size2`` and both keys' ``values`` for the member, as
    ``<value>1`` and ``<value>2``.  Each pair walks the members of its smaller set
    and probes the larger one by ``(key, member)``, so the work per pair is the smaller size.
    """
    sizes = set_sizes(entries, key)
    s1 = sizes.select(F.col(key).alias("id1"), F.col("_size").alias("size1"))
    s2 = sizes.select(F.col(key).alias("id2"), F.col("_size").alias("size2"))
    cands = candidates.select("id1", "id2").join(s1, "id1").join(s2, "id2")
    first_small = (F.col("size1") < F.col("size2")) | (
        (F.col("size1") == F.col("size2")) & (F.col("id1") <= F.col("id2"))
    )
    cands = cands.select(
        "id1",
        "id2",
        "size1",
        "size2",
        F.when(first_small, F.col("id1")).otherwise(F.col("id2")).alias("_probe"),
        F.when(first_small, F.col("id2")).otherwise(F.col("id1")).alias("_other"),
        first_small.alias("_first_small"),
    )
    probe = entries.select(F.col(key).alias("_probe"), F.col(member).alias("_m"), *[F.col(v).alias(f"_p_{v}") for v in values])
    other = entries.select(F.col(key).alias("_other"), F.col(member).alias("_m"), *[F.col(v).alias(f"_o_{v}") for v in values])
    walked = cands.join(probe, "_probe").join(other, ["_other", "_m"])
    return walked.select(
        "id1",
        "id2",
        "size1",
        "size2",
        *[F.when(F.col("_first_small"), F.col(f"_p_{v}")).otherwise(F.col(f"_o_{v}")).alias(f"{v}1") for v in values],
        *[F.when(F.col("_first_small"), F.col(f"_o_{v}")).otherwise(F.col(f"_p_{v}")).alias(f"{v}2") for v in values],
    )


def _value_sums(x: Column, y: Column) -> dict[str, Column]:
    """What is summed up of the two keys' values for a shared member."""
    return {"sx": x, "sy": y, "sxy": x * y, "sxx": x * x, "syy": y * y}


def _popular_members(counts: DataFrame, more_than: int) -> DataFrame:
    """``(_m, _h)``: the most popular members that more than ``more_than`` keys hold, numbered from 1."""
    popular = counts.filter(F.col("_keys") > more_than).orderBy(F.col("_keys").desc(), F.col("_m")).limit(POPULAR_MEMBERS)
    # A bounded number of rows, so one task can number them.
    return popular.select("_m", F.row_number().over(Window.orderBy(F.col("_keys").desc(), F.col("_m"))).alias("_h"))


def overlap_pairs(
    entries: DataFrame,
    key: str,
    member: str,
    min_overlap: int = 3,
    value: str | None = None,
    hot_rows: int = SLICE_ROWS,
) -> DataFrame:
    """Pairs of keys sharing at least ``min_overlap`` members, exactly.

    ``entries`` holds distinct ``(key, member[, value])`` rows.  Returns ``id1, id2,
    size1, size2, n`` and, with a ``value`` column, the sums ``sx, sy, sxy, sxx, syy`` of
    the two keys' values over the shared members.

    Every ordinary member that two keys share gives one row of two numbers and two values,
    and these are summed up before and after the only shuffle of pairs.  Keys get
    their names back once the pairs with too few members are gone.

    Members of more than ``hot_rows`` keys are popular.  Each key has a list of its own
    ones, and what two keys share of them is read from the two lists.  So a popular member only
    has to find the pairs that share nothing else: it does so among the keys that
    did not put it aside, and only where the lists have ``min_overlap`` members in common.
    """
    x = F.col(value).cast("double") if value else F.lit(1.0)
    entries = materialize(entries.select(key, F.col(member).alias("_m"), x.alias("_v")).filter(F.col(key).isNotNull() & F.col("_m").isNotNull()))
    counts = entries.groupBy("_m").agg(F.count(F.lit(1)).alias("_keys"))
    met, hottest = counts.agg(F.sum(F.col("_keys") * (F.col("_keys") - 1) / 2), F.max("_keys")).first()
    names = with_rank(set_sizes(entries, key), key).withColumnRenamed("rank", "_id")
    listed = min_overlap > 1 and (hottest or 0) > hot_rows
    if listed:
        popular = F.broadcast(materialize(_popular_members(counts, hot_rows)))
        lists = entries.join(popular, "_m").groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("_h", "_v"))).alias("_popular"))
        names = names.join(lists, key, "left")
    names = materialize(names)
    sums = _value_sums(F.col("_v1"), F.col("_v2")) if value else {}

    if not listed:
        numbered = entries.join(names.select(key, "_id"), key).drop(key)
        rows = pairs_within_groups(numbered, ["_m"], "_id", extra_cols=["_v"], tasks=int((met or 0) // PAIRS_PER_TASK) + 1)
        rows = rows.withColumns({"_one": F.lit(1), "_more": F.lit(0)})
    else:
        own = F.coalesce(F.map_keys("_popular"), F.array().cast("array<int>"))
        numbered = entries.join(names.select(key, "_id", own.alias("_has")), key).join(popular, "_m", "left")
        # The first of a key's popular members are put aside.
        kept = F.col("_h").isNull() | (F.size(F.filter("_has", lambda h: h < F.col("_h"))) >= min_overlap - 1)
        numbered = materialize(numbered.filter(kept).select("_m", F.col("_h").isNull().cast("int").alias("_one"), "_id", "_v", "_has"))
        met = numbered.groupBy("_m").agg(F.count(F.lit(1)).alias("_n")).agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0]
        rows = pairs_within_groups(numbered, ["_m", "_one"], "_id", extra_cols=["_v", "_has"], tasks=int((met or 0) // PAIRS_PER_TASK) + 1)
        none = (F.size("_has1") == 0) | (F.size("_has2") == 0)
        rows = rows.withColumn("_more", F.when(none, 0).otherwise(F.size(F.array_intersect("_has1", "_has2"))))
        rows = rows.filter((F.col("_one") == 1) | (F.col("_more") >= min_overlap))

    found = rows.groupBy("item1", "item2").agg(
        F.sum("_one").alias("n"), F.max("_more").alias("_more"), *[F.sum(F.col("_one") * c).alias(name) for name, c in sums.items()]
    ).filter(F.col("n") + F.col("_more") >= min_overlap)
    for end in ("1", "2"):
        renamed = {key: f"id{end}", "_id": f"item{end}", "_size": f"size{end}", "_popular": f"_popular{end}"}
        found = found.join(names.select(*[F.col(c).alias(renamed[c]) for c in names.columns]), f"item{end}")
    if not listed:
        return found.select("id1", "id2", "size1", "size2", "n", *sums)

    # The values of either key for each popular member that both have.
    both = F.array_intersect(F.map_keys("_popular1"), F.map_keys("_popular2"))
    shared = F.transform(both, lambda h: F.struct(F.col("_popular1")[h].alias("x"), F.col("_popular2")[h].alias("y")))
    found = found.withColumn("_shared", F.when(F.col("_more") > 0, shared).otherwise(F.array().cast("array<struct<x:double,y:double>>")))

    def rest(name: str) -> Column:
        return F.aggregate("_shared", F.lit(0.0), lambda total, both: total + _value_sums(both["x"], both["y"])[name])

    return found.select("id1", "id2", "size1", "size2", (F.col("n") + F.col("_more")).alias("n"), *[(F.col(name) + rest(name)).alias(name) for name in sums])


def common_members(entries: DataFrame, key: str, member: str, threshold: float) -> DataFrame:
    """Adds ``_common`` to the entries: whether a pair with this Jaccard similarity is sure to share a rarer member.

    Sets of similarity t share at least t of the larger one's members, so the rarest of
    those is not among the last ``ceil(t * size) - 1`` of either, rare ones first.
    Members that a similar number of keys hold (up to twice as many) count as
    equally rare and are marked together or not at all, so no set has to be sorted.
    """
    frequency = F.floor(F.log2(F.count(F.lit(1)))).cast("int")
    sized = entries.select(key, member).join(entries.groupBy(member).agg(frequency.alias("_f")), member)
    levels = sized.groupBy(key, "_f").agg(F.count(F.lit(1)).alias("_n"))
    each = Window.partitionBy(key)
    spare = F.ceil(F.sum("_n").over(each) * threshold - 1e-9) - 1
    from_top = F.sum("_n").over(each.orderBy(F.col("_f").desc()))
    return sized.join(levels.select(key, "_f", (from_top <= spare).alias("_common")), [key, "_f"]).select(key, member, "_common")


def jaccard_pairs(entries: DataFrame, key: str, member: str, threshold: float, hot_rows: int = SLICE_ROWS) -> DataFrame:
    """``(id1, id2, sim)``: every pair of keys whose member sets reach the Jaccard similarity ``threshold``.

    While no member is in more than ``hot_rows`` sets, all pairs that share one are
    counted.  Beyond that, pairs are formed only by members that are not common to their sets
    (see :func:`common_members`), so one that nearly all large sets hold forms none;
    what the sets share of the common ones is added for the pairs found.
    """

    def with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
        for end in ("1", "2"):
            pairs = pairs.join(sizes.select(F.col(key).alias(f"id{end}"), *[F.col(c).alias(f"{c}{end}") for c in sizes.columns if c != key]), f"id{end}")
        return pairs

    def similar(pairs: DataFrame, n: Column) -> DataFrame:
        scored = pairs.select("id1", "id2", jaccard(n, F.col("size1"), F.col("size2")).alias("sim"))
        return scored.filter(F.col("sim") >= F.lit(threshold))

    size = F.count(F.lit(1)).alias("size")
    hottest = entries.groupBy(member).agg(size).agg(F.max("size")).first()[0]
    if hottest is None or hottest <= hot_rows:
        return similar(with_sizes(cooccurrence_counts(entries, key, member), entries.groupBy(key).agg(size)), F.col("n"))

    marked = materialize(common_members(entries, key, member, threshold))
    found = cooccurrence_counts(marked.filter("not _common"), key, member)
    found = with_sizes(found, marked.groupBy(key).agg(size, F.bool_or("_common").alias("more")))
    # The smaller set can't have less than this share of the larger one's size.
    found = materialize(found.filter(F.least("size1", "size2") >= F.greatest("size1", "size2") * threshold - 1e-9))

    def rest(end: str, other: str, theirs: DataFrame) -> DataFrame:
        """Members that are common to the set ``end`` of a pair, and that the other set has in ``theirs``."""
        mine = marked.filter("_common").select(F.col(key).alias(f"id{end}"), F.col(member).alias("_m"))
        theirs = theirs.select(F.col(key).alias(f"id{other}"), F.col(member).alias("_m"))
        pairs = found.filter(F.col(f"more{end}")).select("id1", "id2")
        return pairs.join(mine, f"id{end}").join(theirs, [f"id{other}", "_m"]).select("id1", "id2")

    more = rest("1", "2", marked).unionByName(rest("2", "1", marked.filter("not _common")))
    more = more.groupBy("id1", "id2").agg(F.count(F.lit(1)).alias("_n"))
    return similar(found.join(more, ["id1", "id2"], "left"), F.col("n") + F.coalesce(F.col("_n"), F.lit(0)))


def jaccard(n: Column, size1: Column, size2: Column) -> Column:
    """``|A∩B| / |A∪B|`` in double precision."""
    return n.cast("double") / (size1 + size2 - n).cast("double")


def positive_pearson(pairs: DataFrame) -> tuple[Column, Column]:
    """Condition and value of Pearson's r over the shared members of a pair.

    A pair qualifies only when numerator and denominator are both positive.
    """
    n = F.col("n").cast("double")
    num, den2 = pearson_from_sums(n, F.col("sx"), F.col("sy"), F.col("sxy"), F.col("sxx"), F.col("syy"))
    cond = (num > 0) & (den2 > 0)
    return cond, num / F.sqrt(den2)
