"""Scores documents for quality with naive Bayes features in a support vector machine.

A document is the set of its n-grams of words and of word forms.  A form is how a
word is written (runs of capitals, small letters, digits, each mark) and whether
it repeats the word before; forms carry over to words that no label has covered,
and the words themselves tell plain-spoken junk from prose.  Each n-gram's
indicator is scaled by the log ratio of its frequencies in the two classes,
counted over all labelled rows, and a linear hinge-loss model is fitted to a
bounded sample by dual coordinate descent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from affinity.llm import textcodes, training
from affinity.llm.near_copies import WORD_BYTES

BUCKETS = 1 << 21
FORM_ORDERS, WORD_ORDERS = (1, 2, 3), (1, 2)
SAMPLE_ROWS = 8_000
EPOCHS = 12
PENALTY = 0.1

# Capitals, small letters and characters beyond ASCII, digits; a mark stands for itself.
FORMS = np.arange(256, dtype=np.uint8)
FORMS[ord("A") : ord("Z") + 1] = ord("A")
FORMS[ord("a") : ord("z") + 1] = ord("a")
FORMS[128:] = ord("a")
FORMS[ord("0") : ord("9") + 1] = ord("0")


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the distinct n-grams of each row, and where each row's begin."""
    buckets, counts = [], []
    for block in textcodes.blocks(column):
        found = textcodes.words(block, WORD_BYTES)
        form = FORMS[block.data]
        # A run of one form counts once: "Word" and "We" are written alike.
        kept = np.ones(len(form), dtype=bool)
        kept[1:] = form[1:] != form[:-1]
        kept[found.starts] = True
        place = np.concatenate(([0], np.cumsum(kept)))
        codes = textcodes.span_codes(textcodes.BYTE_CODES[form[kept]], place[found.starts], place[found.ends])
        repeats = np.zeros(len(codes), dtype=bool)
        repeats[1:] = found.codes[1:] == found.codes[:-1]
        forms = codes + repeats.astype(np.uint64)
        keys = []
        for kind, (codes, orders) in enumerate(((forms, FORM_ORDERS), (found.codes, WORD_ORDERS))):
            for n in orders:
                grams, first = textcodes.grams(codes, found.rows, n)
                row = np.repeat(np.arange(len(block)), np.diff(first))
                keys.append(row * BUCKETS + (textcodes.mix(grams + np.uint64(8 * kind + n)) % np.uint64(BUCKETS)).astype(np.int64))
        keys = np.unique(np.concatenate(keys))
        buckets.append(keys % BUCKETS)
        counts.append(np.bincount(keys // BUCKETS, minlength=len(block)))
    if not counts:
        return np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.int64)
    return np.concatenate(buckets), np.concatenate(([0], np.cumsum(np.concatenate(counts))))


def count_batch(counts: np.ndarray, batch: pa.RecordBatch) -> None:
    buckets, bounds = features(batch.column("text"))
    label = np.repeat(batch.column("label").to_numpy(), np.diff(bounds))
    for c in (0, 1):
        counts[c] += np.bincount(buckets[label == c], minlength=BUCKETS)


def fit_hinge(buckets: np.ndarray, bounds: np.ndarray, label: np.ndarray, ratio: np.ndarray) -> np.ndarray:
    """Weights of an L2-regularised hinge-loss model; the last one is the bias.

    Dual coordinate descent: each step solves for one row's multiplier exactly.
    """
    weights, sign = np.zeros(len(ratio) + 1), np.where(label == 1, 1.0, -1.0)
    squares = np.square(ratio)
    norms = [squares[buckets[a:b]].sum() + 1.0 for a, b in zip(bounds[:-1], bounds[1:])]
    # Both classes weigh the same in all.
    share = [PENALTY * len(label) / (2 * max(1, (label == c).sum())) for c in (0, 1)]
    multiplier = np.zeros(len(label))
    random = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for i in random.permutation(len(label)):
            row = buckets[bounds[i] : bounds[i + 1]]
            values = ratio[row]
            slope = sign[i] * (weights[row] @ values + weights[-1]) - 1
            new = min(max(multiplier[i] - slope / norms[i], 0.0), share[int(label[i])])
            if new != multiplier[i]:
                step = (new - multiplier[i]) * sign[i]
                weights[row] += step * values
                weights[-1] += step
                multiplier[i] = new
    return weights


@dataclass
class Model:
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """0 to 1; 0.5 on the separating plane."""
        buckets, bounds = features(column)
        total = np.concatenate(([0.0], np.cumsum(self.weights[buckets])))
        margin = total[bounds[1:]] - total[bounds[:-1]] + self.weights[-1]
        return 1 / (1 + np.exp(-2 * np.clip(margin, -15, 15)))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> Model:
    """Counts all labelled training rows and fits at most ``SAMPLE_ROWS`` of them.

    Without labels every document scores 0.5.
    """
    rows = training.labelled(docs, labels, label)
    counts = training.total_counts(rows, (2, BUCKETS), count_batch) + 1.0
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    def describe(batches):
        for batch in batches:
            buckets, bounds = features(batch.column("text"))
            yield pa.RecordBatch.from_pydict(
                {"label": batch.column("label"), "buckets": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(buckets, pa.int32()))}
            )

    chosen = training.sample(rows.select("doc_id"), SAMPLE_ROWS)
    some = rows.join(chosen, "doc_id", "left_semi").select("label", "text").mapInArrow(describe, "label int, buckets array<int>").toArrow()
    sets = some["buckets"].combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy(zero_copy_only=False)))).astype(np.int64)
    weights = fit_hinge(sets.flatten().to_numpy(zero_copy_only=False), bounds, some["label"].to_numpy(), ratio)
    return Model(weights * np.append(ratio, 1.0))


def score(docs: DataFrame, model: Model, keep_text: bool = True) -> DataFrame:
    """``doc`` and ``score``, near 1 for good texts; a null text is scored like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return training.scored(docs, lambda texts: shared.value.score(texts), keep_text)
