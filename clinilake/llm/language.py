"""Language identification by multinomial naive Bayes over hashed byte n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinilake.llm import textscan

SIZES, SLOT_BITS = (1, 2, 3), 15
UNDETERMINED = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    prior: np.ndarray  # log share of the languages
    likelihood: np.ndarray  # language x n-gram size x slot, log


def held_out(id_col: str, folds: int, fold: int) -> F.Column:
    """True for rows whose id, as text, has a CRC-32 that leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of all given documents by language; rows without text or language don't count.

    Tasks send one row per language and used slot, which Spark adds up; the model
    has a fixed number of slots per language.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for first, data, offsets in textscan.slices(batch.column(0)):
                own = langs[first:first + len(offsets) - 1]
                data = textscan.lower(data)
                for k, size in enumerate(SIZES):
                    slots = textscan.ngram_slots(data, size, SLOT_BITS)
                    whole = textscan.inside_texts(offsets, size)
                    for lang in set(own):
                        at = whole & np.repeat(own == lang, np.diff(offsets))
                        found = counts.setdefault(lang, np.zeros((len(SIZES), 1 << SLOT_BITS), dtype=np.int64))
                        found[k] += np.bincount(slots[at], minlength=1 << SLOT_BITS)
        for lang, found in counts.items():
            k, slot = np.nonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(k), pa.string()), pa.array(k), pa.array(slot),
                                              pa.array(found[k, slot])], names=["lang", "size", "slot", "n"])

    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(text_col, lang_col)
    found = (labelled.mapInArrow(run, "lang string, size long, slot long, n long")
             .groupBy("lang", "size", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(found["lang"].unique())
    counts = np.zeros((len(languages), len(SIZES), 1 << SLOT_BITS))
    counts[found["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), found["size"].to_numpy(int),
           found["slot"].to_numpy(int)] = found["n"]
    total = counts[:, 0].sum(axis=1)
    smooth = counts + 0.5
    return LanguageModel(languages, np.log((total + 1) / (total + 1).sum()),
                         np.log(smooth / smooth.sum(axis=2, keepdims=True)).astype(np.float32))


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) of every row; the score is the language's posterior probability.

    NULL texts, texts without a letter, and all texts if no language was learned,
    are ``und`` with score 0.  Equal texts get equal answers; other columns are left out.
    """
    rows = docs.select(id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, prior, likelihood = shared.value
        for batch in batches:
            for first, data, offsets in textscan.slices(batch.column(1)):
                texts = batch.column(1).slice(first, len(offsets) - 1)
                known = np.array([_has_letter(t.as_py()) for t in texts], dtype=bool) & bool(languages)
                names, score = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
                if languages:
                    logs = np.tile(prior[:, None], len(texts))
                    for k, size in enumerate(SIZES):
                        slots = textscan.ngram_slots(textscan.lower(data), size, SLOT_BITS)
                        for i in range(len(languages)):
                            logs[i] += textscan.text_sums(likelihood[i, k][slots], offsets, size)
                    best = logs.argmax(axis=0)
                    names[known] = np.array(languages, dtype=object)[best][known]
                    score[known] = (1 / np.exp(logs - logs.max(axis=0)).sum(axis=0))[known]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(names, pa.string()),
                                                  pa.array(score)], names=[id_col, "lang_pred", "score"])

    return rows.mapInArrow(run, f"`{id_col}` {rows.schema[id_col].dataType.simpleString()}, lang_pred string, score double")
