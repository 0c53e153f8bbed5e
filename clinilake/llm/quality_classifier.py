"""A supervised text classifier on averaged subword embeddings.

Every word and every run of three or four bytes of a text has a learned vector,
found by hash; a text is the average of its vectors, and a softmax over two classes
reads the average.  Training is plain stochastic gradient descent in numpy over a
bounded sample of labelled rows.  As the output layer is linear, scoring needs one
number per hash slot, its vector's share of the log-odds, so whole texts are scored
by look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm import textscan

SLOT_BITS, BYTE_RUNS = 16, (3, 4)
#: Labelled rows to learn from at most, and of their text; they are chosen by a hash of the id.
TRAINING_ROWS = 6000
DIMENSIONS, EPOCHS, RATE = 8, 5, 0.5


class TextClassifier(NamedTuple):
    odds: np.ndarray  # feature family x slot: share of the log-odds for class 1
    bias: float


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per feature family, the slots of all features and per text the index of its first one."""
    starts, ends, firsts = textscan.word_bounds(data, offsets)
    yield (textscan.span_hashes(data, starts, ends) >> np.uint64(64 - SLOT_BITS)).astype(np.int64), firsts
    for size in BYTE_RUNS:
        whole = textscan.inside_texts(offsets, size)
        first = np.zeros(len(whole) + 1, dtype=np.int64)
        np.cumsum(whole, out=first[1:])
        yield textscan.ngram_slots(data, size, SLOT_BITS)[whole].astype(np.int64), first[offsets]


def _bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The distinct slots of each text over all families, and their shares of its features."""
    for _, data, offsets in textscan.slices(texts):
        families = list(_features(textscan.lower(data), offsets))
        for i in range(len(offsets) - 1):
            own = [slots[f[i]:f[i + 1]] + (k << SLOT_BITS) for k, (slots, f) in enumerate(families)]
            slots, n = np.unique(np.concatenate(own), return_counts=True)
            yield slots, (n / max(n.sum(), 1)).astype(np.float32)


def train(texts: pa.Array, classes: np.ndarray, seed: int = 7) -> TextClassifier:
    """Fit the vectors and the output layer; both classes weigh the same in sum."""
    draw = np.random.default_rng(seed)
    bags = list(_bags(texts))
    vectors = draw.uniform(-1, 1, ((1 + len(BYTE_RUNS)) << SLOT_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output, bias = np.zeros(DIMENSIONS, dtype=np.float32), 0.0
    share = np.bincount(classes, minlength=2) / max(len(classes), 1)
    weight = 0.5 / np.maximum(share, 1e-3)
    steps, step = EPOCHS * max(len(bags), 1), 0
    for _ in range(EPOCHS):
        for i in draw.permutation(len(bags)):
            slots, part = bags[i]
            rate = RATE * (1 - step / steps)
            step += 1
            mean = part @ vectors[slots]
            # With two classes the softmax is the logistic function of the difference of their outputs.
            error = (classes[i] - 1 / (1 + np.exp(-(mean @ output + bias)))) * weight[classes[i]]
            # Shares are small in long texts; scaled to the largest one, all texts move their vectors alike.
            vectors[slots] += np.outer(part / max(part.max(initial=0), 1e-6), rate * error * output)
            output += rate * error * mean
            bias += 0.1 * rate * error
    return TextClassifier((vectors @ output).reshape(-1, 1 << SLOT_BITS), float(bias))


def fit_classifier(docs: DataFrame, labels: DataFrame, label_col: str = "quality", id_col: str = "doc_id",
                   text_col: str = "text", rows: int = TRAINING_ROWS) -> TextClassifier:
    """Learn from at most ``rows`` labelled documents; rows without a label 0 or 1 don't count."""
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias("_class"))
    chosen = known.orderBy(F.xxhash64(id_col), id_col, "_class").limit(rows)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        if table.num_rows:
            table = table.sort_by([("_order", "ascending"), ("_class", "ascending")])
            model = train(table[text_col], table["_class"].to_numpy().astype(np.int64))
            yield pa.RecordBatch.from_arrays([pa.array([model.odds.astype("<f4").tobytes()], pa.binary()), pa.array([model.bias])],
                                             names=["odds", "bias"])

    found = (docs.select(id_col, text_col).join(F.broadcast(chosen), id_col)
             .select(F.xxhash64(id_col).alias("_order"), text_col, "_class")
             .repartition(1).mapInArrow(run, "odds binary, bias double").collect())
    if not found:
        return TextClassifier(np.zeros((1 + len(BYTE_RUNS), 1 << SLOT_BITS), dtype=np.float32), 0.0)
    return TextClassifier(np.frombuffer(found[0].odds, "<f4").reshape(-1, 1 << SLOT_BITS), found[0].bias)


def classify(docs: DataFrame, model: TextClassifier, threshold: float = 0.3, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """(id, score, predicted) of every row by its whole text.

    NULL and empty texts have no vectors and get the score of the bias alone.
    Equal texts get equal answers; other columns are left out.
    """
    rows = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        odds, bias = shared.value
        for batch in batches:
            for first, data, offsets in textscan.slices(batch.column(1)):
                total, n = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
                for table, (slots, firsts) in zip(odds, _features(textscan.lower(data), offsets), strict=True):
                    total += textscan.text_sums(table[slots], firsts)
                    n += np.diff(firsts)
                score = 1 / (1 + np.exp(-np.clip(total / np.maximum(n, 1) + bias, -500, 500)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(n)), pa.array(score),
                                                  pa.array((score >= threshold).astype(np.int32))],
                                                 names=[id_col, "score", "predicted"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, score double, predicted int")
