"""Keeps documents whose text looks more like a trusted target than like the raw corpus.

Two multinomials over hashed byte n-grams are counted: of the whole corpus, and of all
trusted documents.  A document's score is its
log-likelihood ratio between them per n-gram, so length does not matter, and a fixed
threshold decides every document.  Plain rules on length and repetition come first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from clinilake.llm import textscan
from clinilake.llm.bloom import with_passing

NGRAM, SLOT_BITS = 3, 16
THRESHOLD = -0.3
#: N-grams' worth of corpus text that is added to the target, so that rare ones don't decide.
SMOOTHING = 4096
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def ngram_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(slot, n): n-grams per hash slot in all documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, data, offsets in textscan.slices(batch.column(0)):
                slots = textscan.ngram_slots(textscan.lower(data), NGRAM, SLOT_BITS)
                counts += np.bincount(slots[textscan.inside_texts(offsets, NGRAM)], minlength=len(counts))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["slot", "n"])

    return docs.select(text_col).mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def log_ratios(corpus: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Per slot, log target share minus log corpus share; 0 everywhere without trusted text.

    The counts have at most one row per hash slot, whatever the corpus.
    """
    raw, target = np.zeros((2, 1 << SLOT_BITS))
    for counts, rows in ((raw, corpus), (target, trusted)):
        for slot, n in rows.collect():
            counts[slot] = n
    if not target.any():
        return np.zeros(len(raw), dtype=np.float32)
    prior = (raw + 1) / (raw.sum() + len(raw))
    share = (target + prior * SMOOTHING) / (target.sum() + SMOOTHING)
    return (np.log(share) - np.log(prior)).astype(np.float32)


def _repeated_words(words: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window of three words found twice or more in it."""
    out = np.zeros(len(firsts) - 1, dtype=np.int64)
    windows, bounds = textscan.shingle_hashes(words, firsts, 3)
    for i in np.flatnonzero(np.diff(firsts) > 3):
        own = windows[bounds[i]:bounds[i + 1]]
        order = np.argsort(own, kind="stable")
        same = own[order][1:] == own[order][:-1]
        if same.any():
            covered = np.zeros(len(own) + 2, dtype=bool)
            at = np.concatenate([order[1:][same], order[:-1][same]])
            for k in range(3):
                covered[at + k] = True
            out[i] = covered.sum()
    return out


def _repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def score_rules(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD, with_row: bool = False,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its word statistics, ``score``, ``base_failed`` and ``kept``.

    NULL and empty texts have no words and so fail the base rules.  Every row is
    judged by itself: repeated rows and ids get equal answers.  Other columns are
    left out; ``with_row`` adds all columns as the fields of ``row``.
    """
    rows = docs.select(id_col, text_col, *([F.struct("*").alias("row")] if with_row else []))
    names, columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"], rows.columns[2:]
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textscan.slices(batch.column(1)):
                starts, ends, firsts = textscan.word_bounds(data, offsets)
                words = textscan.span_hashes(data, starts, ends)
                # A code point has one byte that doesn't continue another.
                points = textscan.text_sums(((data & 0xC0) != 0x80) & textscan.IS_WORD[data], offsets)
                symbols = textscan.text_sums(_SYMBOL[data], offsets)
                texts = batch.column(1).slice(first, len(offsets) - 1)
                lines = [_repeated_lines(t.as_py() or "") for t in texts]
                slots = textscan.ngram_slots(textscan.lower(data), NGRAM, SLOT_BITS)
                grams = np.maximum(np.diff(offsets) - NGRAM + 1, 1)
                score = textscan.text_sums(shared.value[slots], offsets, NGRAM) / grams
                counts = [np.diff(firsts), points, symbols, lines, _repeated_words(words, firsts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)), *(pa.array(np.asarray(x).astype(np.int64)) for x in counts),
                     pa.array(score), *(c.slice(first, len(texts)) for c in batch.columns[2:])], names=[id_col, *names, "score", *columns])

    schema = StructType([rows.schema[0], *(StructField(n, LongType()) for n in names), StructField("score", DoubleType()), *rows.schema[2:]])
    scored = rows.mapInArrow(run, schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))


def trusted_texts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of the ids that any label row gives quality 1.

    A filter of these ids keeps most other texts from being shuffled.
    """
    good = labels.where((F.col("quality") == 1) & F.col(id_col).isNotNull()).select(F.col(id_col).alias("_good")).distinct()
    rows = with_passing(docs.select(id_col, text_col), id_col, good).where("passes")
    return rows.join(good, F.col(id_col) == F.col("_good"), "left_semi").select(text_col)


def quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD, with_row: bool = False) -> DataFrame:
    """``score_rules`` of all documents, with the ratios counted from them and their labels."""
    return score_rules(docs, log_ratios(ngram_counts(docs), ngram_counts(trusted_texts(docs, labels))), threshold, with_row)
