"""Ranks all documents for each item of a query set by the terms that they share.

A task reads its documents once for all items.  For one item it marks in a bitmap
which of the item's terms each document holds, and groups the documents by that
mask.  The mask alone bounds a document's score, so masks are opened from the
highest bound down, and the search of a batch ends at the first mask that cannot
reach the best documents found so far.  Tasks hand over their best documents only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinilake.llm import textscan

BEST = 50
#: Bytes of item texts that are searched for in one reading of the documents.
BLOCK_BYTES = 1 << 22
#: Bytes of document texts, and term and document pairs of one item, that are ranked at once.
SLICE_BYTES, CELLS = 1 << 22, 1 << 22
#: Groups in which the tasks' best documents meet before they meet over all.
MERGED = 256
_LAST = np.iinfo(np.int64).max  # stands for a NULL id, which comes last among equal scores

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
_IS_TERM = np.zeros(256, dtype=bool)
_IS_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all terms, and per text the index of its first one."""
    data = textscan.lower(data)
    starts, ends, firsts = textscan.word_bounds(data, offsets, _IS_TERM)
    return textscan.span_hashes(data, starts, ends), firsts


def _item_terms(rows: list) -> dict:
    """The distinct terms of each item; rows that share an id are one item."""
    found = {}
    for item, text in rows:
        own = [_terms(data, offsets)[0] for _, data, offsets in textscan.slices(pa.array([text], pa.string()))]
        found[item] = np.unique(np.concatenate([found.get(item, np.zeros(0, dtype=np.uint64)), *own]))
    return found


def _postings(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(ids, number of terms, term, document, occurrences) of runs of documents, in order of term and document."""
    for batch in batches:
        ids = batch.column(0).fill_null(_LAST).to_numpy()
        for first, data, offsets in textscan.slices(batch.column(1), SLICE_BYTES):
            hashes, firsts = _terms(data, offsets)
            n = np.diff(firsts)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            pairs, times = np.unique(at[known] * len(n) + np.repeat(np.arange(len(n)), n)[known], return_counts=True)
            yield ids[first:first + len(n)], n, pairs // len(n), pairs % len(n), times


def term_statistics(rows: DataFrame, vocabulary: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Documents with terms, terms of all documents, and documents per term of the vocabulary."""
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(shared.value) + 2, dtype=np.int64)
        for _, n, term, _, _ in _postings(batches, shared.value):
            counts[:-2] += np.bincount(term, minlength=len(counts) - 2)
            counts[-2:] += (n > 0).sum(), n.sum()
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["place", "n"])

    counts = np.zeros(len(vocabulary) + 2, dtype=np.int64)
    for place, n in rows.mapInArrow(run, "place long, n long").groupBy("place").agg(F.sum("n")).collect():  # a row per term at most
        counts[place] = n
    return int(counts[-2]), int(counts[-1]), counts[:-2]


def _merged(scores: np.ndarray, ids: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:best]
    return scores[order], ids[order]


def _rank(amounts: np.ndarray, ids: np.ndarray, held: tuple[np.ndarray, np.ndarray], best: int) -> tuple[np.ndarray, np.ndarray]:
    """The best documents among those held and the columns of ``amounts``, what each term adds to each document's score."""
    bits = np.packbits(amounts > 0, axis=0)
    masks = np.ascontiguousarray(bits.T).view(np.dtype((np.void, len(bits)))).ravel()
    _, first, group = np.unique(masks, return_index=True, return_inverse=True)
    highest = amounts.max(axis=1) @ (amounts[:, first] > 0)  # per mask
    order = np.argsort(-highest[group], kind="stable")
    reach = highest[group[order]]
    at, step = 0, best
    while at < len(order) and reach[at] >= (held[0][-1] if len(held[0]) == best else 1):
        chosen = order[at:at + step]
        scores = amounts[:, chosen].sum(axis=0)
        held = _merged(np.concatenate([held[0], scores[scores > 0]]), np.concatenate([held[1], ids[chosen[scores > 0]]]), best)
        at, step = at + step, step * 2
    return held


def _search(rows: DataFrame, own: dict, best: int) -> DataFrame:
    """(item, doc, score): each task's best documents for the items whose terms ``own`` holds."""
    items = list(own)
    vocabulary = np.unique(np.concatenate([*own.values(), np.zeros(1, dtype=np.uint64)]))
    n_docs, n_terms, holding = term_statistics(rows, vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in holding], dtype=np.int64)
    shared = rows.sparkSession.sparkContext.broadcast((vocabulary, weights, [np.searchsorted(vocabulary, own[i]) for i in items]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, wanted = shared.value
        found = [(np.zeros(0, dtype=np.int64),) * 2 for _ in wanted]
        for ids, n, term, doc, times in _postings(batches, vocabulary):
            if not len(term):
                continue
            length = np.array([50 + 50 * k * n_docs // n_terms for k in n.tolist()])  # of any size in between
            amount = weights[term] * (10**9 * times // (1000 * times + 20 * length[doc]))
            bounds = np.searchsorted(term, np.arange(len(vocabulary) + 1))
            for i, terms in enumerate(wanted):
                low, count = bounds[terms], bounds[terms + 1] - bounds[terms]
                low, count = low[count > 0], count[count > 0]
                at = np.repeat(low - np.cumsum(np.r_[0, count])[:-1], count) + np.arange(count.sum())
                line = np.repeat(np.arange(len(count)), count)
                width = max(CELLS // max(len(count), 1), 1)
                for start in range(0, len(ids) if len(count) else 0, width):
                    here = (doc[at] >= start) & (doc[at] < start + width)
                    amounts = np.zeros((len(count), min(width, len(ids) - start)), dtype=np.int64)
                    amounts[line[here], doc[at[here]] - start] = amount[at[here]]
                    found[i] = _rank(amounts, ids[start:start + width], found[i], best)
        item = np.repeat(np.arange(len(found)), [len(s) for s, _ in found])
        scores, ids = (np.concatenate([np.zeros(0, dtype=np.int64), *(f[k] for f in found)]) for k in (0, 1))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(ids, mask=ids == _LAST), pa.array(scores)], names=["place", "doc", "score"])

    kind = rows.sparkSession.createDataFrame([(i, item) for i, item in enumerate(items)], f"place long, item {_kind(items)}")
    return rows.mapInArrow(run, "place long, doc long, score long").join(F.broadcast(kind), "place").select("item", "doc", "score")


def _kind(items: list) -> str:
    return "string" if any(isinstance(i, str) for i in items) else "long"


def search(docs: DataFrame, items: DataFrame, best: int = BEST, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id") -> DataFrame:
    """(item id, rank, document id, score): each item's ``best`` documents with a score above 0.

    Rare terms weigh more, repeated ones ever less, and long documents need more of
    them.  Equal scores go by ascending id, a NULL id last.  Rows that repeat an item's
    id are one item with the terms of all; repeated document rows rank one by one.
    NULL and empty texts have no terms, on either side, and are in no result.
    Document ids are whole numbers.  Other columns are left out.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.col(text_col).alias("text"))
    blocks = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES) or 1
    parts = (asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b).collect() for b in range(blocks))
    found = reduce(DataFrame.unionByName, [_search(rows, _item_terms(part), best) for part in parts])
    order = F.desc("score"), F.asc_nulls_last("doc")
    merged = F.row_number().over(Window.partitionBy("item", F.pmod(F.xxhash64("doc"), F.lit(MERGED))).orderBy(*order))
    found = found.withColumn("rank", merged).where(F.col("rank") <= best)
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= best)
    return found.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")
