"""Predicts the language of texts with error-correcting output codes.

Every language has a codeword.  For each of its bits a binary classifier tells the
languages that have the bit from those that haven't, by the n-grams of lower-cased
text.  A text's language is the one whose codeword fits the classifiers' answers
best, each weighed by how sure it is, so a few wrong bits do no harm.  Where a
second codeword fits nearly as well, the text is marked as ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from affinity.llm import textcodes, training

# N-grams of so many bytes; a run of anything but letters counts as one space.
ORDERS = (2, 3, 4)
BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
UNKNOWN = "und"
# Up to so many languages every useful bit is used, else so many bits for each doubling of their number.
EXHAUSTIVE = 5
BITS_PER_DOUBLING = 10
# A text is ambiguous if another language is more than half as likely as the predicted one.
AMBIGUOUS_SHARE = 0.5

LETTERS = textcodes.byte_class(r"[A-Za-z\x80-\xFF]")
_MULTIPLIERS = {2: 0x9E3779B1, 3: 0x85EBCA77, 4: 0xC2B2AE3D}


def codewords(languages: int) -> np.ndarray:
    """One line of bits, 1 or -1, for each language; lines differ in as many places as possible.

    Few languages get every way to part them into two groups.  For more, the best
    of a hundred fixed draws is taken.
    """
    if languages <= EXHAUSTIVE:
        ways = np.arange(1, 1 << max(languages - 1, 0))
        return np.where(ways[None, :] >> np.arange(languages)[:, None] & 1, 1, -1)
    random = np.random.default_rng(0)
    bits = math.ceil(BITS_PER_DOUBLING * math.log2(languages))
    best, widest = None, -1
    for _ in range(100):
        # Each bit halves the languages.
        half = np.where(np.arange(languages) < languages // 2, 1, -1)
        code = np.stack([random.permutation(half) for _ in range(bits)], axis=1)
        distances = (bits - code @ code.T) // 2 + np.eye(languages, dtype=int) * bits
        if distances.min() > widest:
            best, widest = code, distances.min()
    return best


def _grams(block: textcodes.Block) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the buckets of all n-grams of a block and where each row's begin."""
    letter = LETTERS[block.data]
    kept = letter.copy()
    kept[1:] |= letter[:-1]
    begins = block.offsets[:-1][block.offsets[:-1] < len(letter)]
    kept[begins] = letter[begins]
    # Each text is framed by spaces, so that its first and last word have edges too.
    sizes = np.diff(np.concatenate(([0], np.cumsum(kept)))[block.offsets]) + 2
    first = np.concatenate(([0], np.cumsum(sizes)))
    data = np.full(first[-1] + max(ORDERS), 0x20, dtype=np.uint32)
    row = np.repeat(np.arange(len(block)), sizes - 2)
    data[np.arange(len(row)) + 2 * row + 1] = np.where(letter, block.data, 0x20)[kept]
    remaining = np.repeat(first[1:], sizes) - np.arange(first[-1])
    code = data[: first[-1]].copy()
    for n in range(2, max(ORDERS) + 1):
        code |= data[n - 1 : n - 1 + first[-1]] << np.uint32(8 * (n - 1))
        if n in ORDERS:
            buckets = code[remaining >= n] * np.uint32(_MULTIPLIERS[n]) >> np.uint32(32 - BUCKET_BITS)
            yield buckets, np.concatenate(([0], np.cumsum(np.maximum(sizes - n + 1, 0))))


@dataclass
class Model:
    """Languages, their codewords, and each n-gram's weight in each bit's classifier."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def evidence(self, column: pa.Array) -> np.ndarray:
        """Each classifier's answer for each row, in units of what chance would give."""
        answers = [np.zeros((0, self.code.shape[1]))]
        for block in textcodes.blocks(column):
            total, count = np.zeros((len(block), self.code.shape[1])), np.zeros(len(block))
            for buckets, first in _grams(block):
                filled = np.diff(first) > 0
                if filled.any():
                    total[filled] += np.add.reduceat(self.weights[buckets], first[:-1][filled], axis=0)
                count += np.diff(first)
            answers.append(total / np.sqrt(np.maximum(count, 1))[:, None])
        return np.concatenate(answers)

    def decode(self, evidence: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Number of the nearest codeword's language, how likely it is, and whether another is near."""
        # Logistic loss of each bit, summed for each codeword.
        loss = np.stack([np.logaddexp(0, -evidence * word).sum(axis=1) for word in self.code], axis=1)
        share = np.exp(loss.min(axis=1, keepdims=True) - loss)
        best = share.argmax(axis=1)
        runner_up = np.sort(share, axis=1)[:, -2] if len(self.code) > 1 else np.zeros(len(share))
        return best, 1 / share.sum(axis=1), runner_up > AMBIGUOUS_SHARE


def train(docs: DataFrame, learn: Column, text: str = "text", language: str = "lang") -> Model:
    """Counts the n-grams of all rows for which ``learn`` holds and that have a language.

    The counts have a fixed size for each language.  In a classifier every
    language weighs the same, however many texts it has.
    """
    rows = docs.where(learn).select(F.lower(F.col(text).cast("string")).alias("text"), F.col(language).cast("string").alias("language"))
    rows = rows.where("text is not null and language is not null")
    languages = sorted(r[0] for r in rows.select("language").distinct().collect())
    code = codewords(len(languages))

    def add(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        place = {name: i for i, name in enumerate(languages)}
        spoken = np.array([place[name] for name in batch.column("language").to_pylist()], dtype=np.int64)
        for block in textcodes.blocks(batch.column("text")):
            of_row = spoken[block.first : block.first + len(block)]
            for buckets, first in _grams(block):
                of_gram = np.repeat(of_row, np.diff(first))
                for number in np.unique(of_row):
                    counts[number] += np.bincount(buckets[of_gram == number], minlength=BUCKETS)

    if not languages:
        return Model([], code, np.zeros((BUCKETS, 0), dtype=np.float32))
    counts = training.total_counts(rows, (len(languages), BUCKETS), add)
    share = (counts + 0.5) / (counts.sum(axis=1, keepdims=True) + 0.5 * BUCKETS)
    weights = [np.log(share[bit == 1].mean(axis=0) / share[bit == -1].mean(axis=0)) for bit in code.T]
    return Model(languages, code, np.stack(weights, axis=1).astype(np.float32) if weights else np.zeros((BUCKETS, 0), dtype=np.float32))


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """Returns ``doc``, ``lang_pred``, ``score`` and ``ambiguous`` for every row of ``docs``.

    ``doc`` is a struct of all columns but ``text``.  ``score`` is the share of the
    predicted language among all.  A text without any letter, a null one, and every text if no
    language was learnt, is ``und`` with score 0 and not ambiguous.
    """
    names = [c for c in docs.columns if c != "text"]
    carried = F.struct(F.lit(0).alias("f"), *[docs[c].alias(f"f{i}") for i, c in enumerate(names)])
    has_letter = F.coalesce(docs["text"].cast("string").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(carried.alias("doc"), F.when(has_letter, F.lower(docs["text"].cast("string"))).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], dtype=object)
        for batch in batches:
            texts = batch.column("text")
            known = texts.is_valid().to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score, ambiguous = np.full(len(texts), -1), np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
            if known.any():
                best, score, ambiguous = model.decode(model.evidence(texts))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc": batch.column("doc"),
                    "lang_pred": pa.array(names[np.where(known, best, -1)], pa.string()),
                    "score": pa.array(np.where(known, score, 0.0)),
                    "ambiguous": pa.array(ambiguous & known),
                }
            )

    schema = T.StructType([rows.schema["doc"]]).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    out = rows.mapInArrow(decide, schema)
    return out.select(F.struct(*[F.col(f"doc.f{i}").alias(c) for i, c in enumerate(names)]).alias("doc"), "lang_pred", "score", "ambiguous")
