r"""Replaces personal numbers and dates in texts by pseudonyms of the same format.

Candidates are found by their format and validated: card numbers by their check
digit, dates by the calendar, addresses by their range.  A keyed Feistel network
permutes the values of each format among themselves, so equal values get equal
pseudonyms in all documents, different ones stay different, and whoever holds
the key can turn them back.  Only digits are permuted; spaces, dots, hyphens and
brackets stay where they were, so a number is linked however it is written.
Everything is built from SQL functions.

A phone number shows itself by its country code, its leading zero or its groups of
three, three and four digits; ten digits in a row could be anything and stay.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
GAP = r"[ .-]"
CARD = r"\d{13,19}|3\d{3}[ .-]\d{6}[ .-]\d{4,5}"
ADDRESS = r"\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}"
# Orders of year, month and day with their patterns; years outside 1800 to 2199 are left alone.
DATES = {"y-M-d": r"\d{4}-\d{1,2}-\d{1,2}", "y/M/d": r"\d{4}/\d{1,2}/\d{1,2}", "d.M.y": r"\d{1,2}\.\d{1,2}\.\d{4}", "M/d/y": r"\d{1,2}/\d{1,2}/\d{4}"}
DATE = "|".join(DATES.values())
# Groups of four digits; a card may begin at any of them, after a year for example.
GROUPED = rf"\d{{4}}(?<gap>[ .-])\d{{4}}(?:\k<gap>(?!(?:{DATE})(?!\d))\d{{4}}){{2,}}(?:\k<gap>(?!{DATE}|{ADDRESS})\d{{1,3}})?"


def _spread(least: int, most: int) -> str:
    """So many digits with at most two marks between them; a date or an address that follows isn't part of them."""
    return rf"\(?\d(?:(?:[ ./-](?!(?:{DATE}|{ADDRESS})(?!\d))|[()]|\) |\)-| \()?\d){{{least - 1},{most - 1}}}"


# Country codes by the length of their national numbers, then all of them.
COUNTRIES = {"1|7|44|52|57|63|90|91|92|98": (10, 10), "27|31|33|34|41|48|51|56|61": (9, 9), "86": (11, 11)}
COUNTRIES[r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"] = (6, 12)
ZERO = r"(?:[ .-]?\(0\))?[ .-]?"
# What comes before the national number, and the number itself.
PHONES = [(rf"(?:1{GAP})?", rf"(?:\(\d{{3}}\) ?\d{{3}}{GAP}?|\d{{3}}{GAP}\d{{3}}{GAP})\d{{4}}")]
PHONES += [(rf"(?:\+|00)(?:{codes}){ZERO}", _spread(*sizes)) for codes, sizes in COUNTRIES.items()]
PHONES += [(r"(?=\(?\d+[ )./-])\(?0", rf"(?=[1-9]){_spread(8, 10)}")]
PHONE = "|".join(before + number for before, number in PHONES)
PATTERN = rf"(?<![\d.])(?:{ADDRESS}|{DATE}|{GROUPED}|{CARD}|{PHONE})(?!\d|\.\d)"
# The 400 years of the calendar's cycle have 27 * 5411 days.
FIRST_DAY, DAYS = "1800-01-01", (27, 5411)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it's used."""
    return F.transform(F.array(value), use)[0]


def _permute(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: Column) -> Column:
    """Permutes pairs (left < sizes[0], right < sizes[1]); returns a struct of both."""
    state = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def one_round(pair: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(key), kind, number.cast("string"), pair["r"].cast("string")).cast("binary"), 256)
        shift = F.conv(F.substring(digest, 1, 14), 16, 10).cast("long")
        size = F.when(number % 2 == 0, sizes[0]).otherwise(sizes[1])
        return F.struct(pair["r"].alias("l"), F.pmod(pair["l"] + shift, size.cast("long")).alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), state, one_round)


def _digits(digits: Column, key: str, kind: str) -> Column:
    """Permutes strings of equally many digits (2 to 18); a leading zero stays one, and no other number gets one."""

    def permuted(digits: Column) -> Column:
        half = F.floor(F.length(digits) / 2).cast("int")
        rest = F.length(digits) - half
        tenth = F.rpad(F.lit("1"), half, "0").cast("long")
        least = F.when(digits.startswith("0"), 0).otherwise(tenth)
        sizes = (F.when(digits.startswith("0"), tenth).otherwise(tenth * 9), F.rpad(F.lit("1"), rest + 1, "0").cast("long"))
        halves = digits.substr(F.lit(1), half).cast("long") - least, digits.substr(half + 1, rest)
        new = _permute(*halves, sizes, key, F.concat(F.lit(kind), F.length(digits).cast("string")))
        return _once(new, lambda pair: F.concat(F.lpad((pair["l"] + least).cast("string"), half, "0"), F.lpad(pair["r"].cast("string"), rest, "0")))

    return _once(digits, permuted)


def _bare(written: Column) -> Column:
    return F.regexp_replace(written, r"\D", "")


def _written_like(written: Column, digits: Column) -> Column:
    """Puts ``digits`` in the place of those of ``written``."""
    marks = F.split(written, r"\d")
    return F.array_join(F.zip_with(marks, F.concat(F.split(digits, ""), F.array(F.lit(""))), lambda mark, digit: F.concat(mark, digit)), "")


def _check_digit(digits: Column) -> Column:
    """The digit that completes a card number: every second digit from the right counts double."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.try_to_number(d, F.lit("9")).cast("int") * F.when(i % 2 == 0, 2).otherwise(1))
    total = F.aggregate(each, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(written: Column, key: str) -> Column:
    """The pseudonym of a card number, or null if its check digit is wrong."""

    def checked(digits: Column) -> Column:
        body = digits.substr(F.lit(1), F.length(digits) - 1)
        new = _once(_digits(body, key, "card"), lambda new_body: F.concat(new_body, _check_digit(new_body)))
        return F.when(_check_digit(body) == F.right(digits, F.lit(1)), _written_like(written, new))

    return _once(_bare(written), checked)


def _grouped_cards(found: Column, key: str) -> Column:
    """Replaces the card numbers among groups of four digits; the last group may be shorter."""

    def replaced(groups: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            # The longest valid number that begins here, or the group itself.
            sizes = F.filter(F.array(F.lit(5), F.lit(4)), lambda n: F.length(_bare(F.array_join(F.slice(groups, i, n), ""))) > n * 4 - 4)
            tried = F.transform(sizes, lambda n: F.struct(_card(F.array_join(F.slice(groups, i, n), ""), key).alias("text"), (i + n).alias("next")))
            valid = F.filter(tried, lambda t: t["text"].isNotNull())
            taken = F.concat(valid, F.array(F.struct(F.element_at(groups, i).alias("text"), (i + 1).alias("next"))))[0]
            return F.when(i < done["next"], done).otherwise(_once(taken, lambda t: F.struct(F.concat(done["text"], t["text"]).alias("text"), t["next"].alias("next"))))

        return F.aggregate(F.sequence(F.lit(1), F.size(groups)), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), step)["text"]

    return _once(F.regexp_extract_all(found, F.lit(r"\D?\d+"), F.lit(0)), replaced)


def _national(written: Column, key: str) -> Column:
    """The pseudonym of a phone number without its country code."""
    return _once(written, lambda number: _written_like(number, _digits(_bare(number), key, "phone")))


def _date(found: Column, form: str, key: str) -> Column:
    """The pseudonym of a date, or the text itself if there is no such day."""
    first = F.lit(FIRST_DAY).cast("date")

    def day_of(order: str) -> Column:
        day = F.datediff(F.try_to_timestamp(found, F.lit(order.replace("y", "yyyy"))).cast("date"), first)
        return _once(day, lambda day: F.when(day.between(0, DAYS[0] * DAYS[1] - 1), day))

    def permuted(day: Column) -> Column:
        new = _permute(F.floor(day / DAYS[1]), F.pmod(day, F.lit(DAYS[1])), (F.lit(DAYS[0]), F.lit(DAYS[1])), key, F.lit("date"))
        return _once(new, lambda pair: (pair["l"] * DAYS[1] + pair["r"]).cast("int"))

    def written(day: Column, order: str) -> Column:
        short, full = (order.replace("y", "yyyy"), order.replace("y", "yyyy").replace("M", "MM").replace("d", "dd"))
        return _once(F.date_add(first, day), lambda date: F.when(found.rlike(r"\b\d\b"), F.date_format(date, short)).otherwise(F.date_format(date, full)))

    out = written(_once(day_of(form), permuted), form)
    if form == "M/d/y":
        # Only a day after the twelfth shows that it comes first; it's permuted until it shows that again.
        late = lambda day: F.dayofmonth(F.date_add(first, day)) > 12
        walk = F.aggregate(F.sequence(F.lit(1), F.lit(60)), _once(day_of("d/M/y"), permuted), lambda day, _: F.when(late(day), day).otherwise(permuted(day)))
        out = F.coalesce(out, written(walk, "d/M/y"))
    return F.coalesce(out, found)


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one candidate, or the candidate itself if it isn't valid."""
    parts = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    halves = _permute(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], (F.lit(65536), F.lit(65536)), key, F.lit("address"))
    octets = lambda h: [F.floor(h["l"] / 256), h["l"] % 256, F.floor(h["r"] / 256), h["r"] % 256]
    new = _once(halves, lambda h: F.concat_ws(".", *[o.cast("string") for o in octets(h)]))
    address = F.when(F.forall(parts, lambda p: p < 256), new).otherwise(found)

    out = F.when(found.rlike(f"^{ADDRESS}$"), address)
    for form, pattern in DATES.items():
        out = out.when(found.rlike(f"^{pattern}$"), _date(found, form, key))
    out = out.when(found.rlike(f"^{GROUPED}$"), _grouped_cards(found, key)).when(found.rlike(f"^(?:{CARD})$"), F.coalesce(_card(found, key), found))
    before = F.lit("")
    for start, number in reversed(PHONES):
        before = F.when(found.rlike(f"^{start}{number}$"), F.regexp_extract(found, f"^({start}){number}$", 1)).otherwise(before)
    phone = _once(before, lambda start: F.concat(start, _national(found.substr(F.length(start) + 1, F.length(found)), key)))
    return out.otherwise(phone)


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """Replaces the valid candidates of every text and adds ``n_replaced``, their number.

    Texts without candidates stay as they are; a null text stays null and has none.
    Cards written in one row of four-digit groups count as one candidate.
    """
    text = docs[text_column].cast("string")
    found = F.when(text.rlike(PATTERN), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0)))
    rest = [docs[c] for c in docs.columns if c != text_column]
    rows = docs.select(*rest, text.alias(text_column), found.alias("_found"))
    rows = rows.withColumn("_new", F.transform("_found", lambda f: pseudonym(f, key)))
    pieces = F.zip_with(F.split(text_column, PATTERN), F.concat("_new", F.array(F.lit(""))), lambda a, b: F.concat(a, b))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    return rows.select(
        *[F.when(F.col("_found").isNull(), F.col(c)).otherwise(F.array_join(pieces, "")).alias(c) if c == text_column else F.col(c) for c in docs.columns],
        F.when(F.col("_found").isNull(), 0).otherwise(changed).alias("n_replaced"),
    )
