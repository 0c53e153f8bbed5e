"""Removes passages that occur earlier in the corpus, to the byte.

Every string of ``length`` bytes is a suffix cut off at that length, and strings are
sorted to find those that occur before.  Only a cover of the text is sorted: in each
string one position is sampled, the one where the smallest run of bytes starts, so
equal strings are sampled at the same place, as with a difference cover.  The rank of
a sample is the hash of its run.  Buckets of equal rank are sorted one at a time, by
the hash of the whole stretch of strings that the sample stands for; only where one
rank has different stretches are single strings compared.

A passage that a large part of the corpus holds would fill one bucket.  So each task
marks what already starts earlier among its own texts; such rows are settled and are
dealt out evenly, and a bucket gets one row per task and string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from clinilake.llm import textscan
from clinilake.llm.bloom import with_passing
from clinilake.llm.store import stored

#: Longer runs make more samples; shorter ones leave more single strings to compare.
LENGTH, RUN = 100, 48
#: The last bits of a stretch's hash hold its number of starts, to keep the sorted rows small.
COUNT_BITS = 7


def _unpacked(spans: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The first start and the number of starts of each span; both share one number, as lists of numbers are small."""
    spans = spans.to_numpy(zero_copy_only=False)
    return spans >> COUNT_BITS, spans & ((1 << COUNT_BITS) - 1)


def _samples(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of strings with one sample: rank, hash with the number of starts, and first start."""
    starts = np.flatnonzero(textscan.inside_texts(offsets, length))
    if not len(starts):
        return (starts.astype(np.uint64),) * 2 + (starts,)
    at = np.arange(len(data) - RUN + 1)
    ranks = textscan.span_hashes(data, at, at + RUN)
    value, where, width = ranks, at, 1
    while width < length - RUN + 1:  # the smallest run within ever wider windows, the first of equal ones
        step = min(width, length - RUN + 1 - width)
        later = value[step:] < value[:-step]
        where = np.where(later, where[step:], where[:-step])
        value = np.where(later, value[step:], value[:-step])
        width += step
    sample = where[starts]
    first = np.flatnonzero(np.r_[True, sample[1:] != sample[:-1]])
    low, n = starts[first], np.diff(np.r_[first, len(starts)])
    whole = textscan.span_hashes(data, low, low + n + length - 1)
    hashes = textscan.mix(whole + (sample[first] - low).astype(np.uint64))
    return ranks[sample[first]], hashes >> np.uint64(COUNT_BITS) << np.uint64(COUNT_BITS) | n.astype(np.uint64), low


def _order(batch: pa.RecordBatch, first: int, n: int) -> np.ndarray:
    """The places of a slice's texts in the order of (doc, copy)."""
    doc, copy = (np.array(batch.column(k).slice(first, n).to_pylist()) for k in (0, 1))
    place = np.empty(n, dtype=np.int64)
    place[np.lexsort((copy, doc))] = np.arange(n)
    return place


def _rows(batch: pa.RecordBatch, first: int, offsets: np.ndarray, at: np.ndarray, row: np.ndarray, ranks: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """(bucket, hash, doc, place) of the strings or stretches that start at ``at``.

    ``place`` holds the copy in its upper and the start in its lower half.  Where an equal
    one starts earlier in the same slice, it is negated, and of the hash only the last bits
    go along; only the others go to the bucket of their rank.
    """
    order = np.lexsort((at, _order(batch, first, len(offsets) - 1)[row], hashes))
    again = np.zeros(len(at), dtype=bool)
    again[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    buckets = np.where(again, textscan.mix(hashes + at.astype(np.uint64)) >> np.uint64(40), ranks)  # small numbers take little room
    hashes = np.where(again, hashes & np.uint64((1 << COUNT_BITS) - 1), hashes)
    place = (batch.column(1).to_numpy().astype(np.int64)[row + first] << 32) + at - offsets[row]
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets.view(np.int64)), pa.array(hashes.view(np.int64)), batch.column(0).take(pa.array(row + first)),
         pa.array(np.where(again, ~place, place))], names=["bucket", "hash", "doc", "place"])


def _schema(rows: DataFrame) -> str:
    return f"bucket long, hash long, doc {rows.schema['doc'].dataType.simpleString()}, place long"


def _stretches(rows: DataFrame, length: int) -> DataFrame:
    """Every stretch of every text, as ``_rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textscan.slices(batch.column(2)):
                ranks, hashes, low = _samples(data, offsets, length)
                yield _rows(batch, first, offsets, low, np.searchsorted(offsets, low, side="right") - 1, ranks, hashes)

    return rows.select("doc", "copy", "body").mapInArrow(run, _schema(rows))


def _strings(texts: DataFrame, length: int) -> DataFrame:
    """The single strings of the stretches listed with each text, as ``_rows``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textscan.slices(batch.column(2)):
                lists = batch.column(3).slice(first, len(offsets) - 1)
                n = np.diff(lists.offsets.to_numpy())
                low, count = _unpacked(lists.flatten())
                row = np.repeat(np.arange(len(n)), n)
                at = np.repeat(low + offsets[row] - np.cumsum(np.r_[0, count])[:-1], count) + np.arange(count.sum())
                row = np.repeat(row, count)
                hashes = textscan.span_hashes(data, at, at + length)
                yield _rows(batch, first, offsets, at, row, hashes, hashes)

    return texts.select("doc", "copy", "body", "open").mapInArrow(run, _schema(texts))


def repeated_strings(rows: DataFrame, length: int) -> DataFrame:
    """(doc, copy, span): runs of starts in ``rows`` (doc, copy, text) whose strings start earlier too."""
    bucket = Window.partitionBy("bucket")
    follows = F.lag("hash").over(bucket.orderBy("hash", "doc", "place")) == F.col("hash")
    again = (F.col("place") < 0) | F.coalesce(follows, F.lit(False))
    place = F.greatest("place", F.bitwise_not("place"))
    copy, low = F.shiftright(place, 32).cast("int").alias("copy"), F.shiftleft(place.bitwiseAND(0xFFFFFFFF), COUNT_BITS)
    found = (_stretches(rows, length)
             .withColumn("again", again)
             .withColumn("mixed", F.min("hash").over(bucket) != F.max("hash").over(bucket))
             .where("again or mixed")
             .select("doc", copy, low.bitwiseOR(F.col("hash").bitwiseAND((1 << COUNT_BITS) - 1)).alias("span"), "again"))
    found = stored(found, "stretches")
    open_ = found.where("not again").groupBy("doc", "copy").agg(F.collect_list("span").alias("open"))
    single = _strings(rows.join(open_, ["doc", "copy"]), length)
    single = single.withColumn("again", again).where("again").select("doc", copy, low.bitwiseOR(F.lit(1).cast("long")).alias("span"))
    return found.where("again").select("doc", "copy", "span").unionByName(single)


def _told_apart(rows: DataFrame) -> DataFrame:
    """``rows`` with ``copy``, the place of a row among those with its id, in order of a hash of their texts."""
    shared = rows.groupBy("doc").count().where("count > 1").select("doc")
    if shared.isEmpty():
        # Always 0, but a constant would be taken out of one of the joins by (doc, copy), and the texts shuffled for each.
        return rows.withColumn("copy", F.coalesce(F.pmod(F.hash("doc"), F.lit(1)), F.lit(0)))
    rows = with_passing(rows, "doc", shared)
    copy = F.row_number().over(Window.partitionBy("doc").orderBy(F.xxhash64("body"))) - 1
    return rows.where("passes").withColumn("copy", copy).unionByName(rows.where("not passes").withColumn("copy", F.lit(0))).drop("passes")


def cut_repeats(docs: DataFrame, length: int = LENGTH, as_text: bool = False, with_row: bool = False, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row.

    A byte is removed if it lies in a string of ``length`` bytes that also starts
    earlier: in a row with a smaller id, or before in the same text.  ``kept`` holds
    the other bytes; ``as_text`` makes it a string without the characters that a cut
    broke.  NULL texts are empty, and texts shorter than ``length`` stay whole.  Rows
    that share an id follow each other in an order of their own, so one of equal rows
    keeps its text; rows with a NULL id stay whole.  Other columns are left out;
    ``with_row`` adds them all but the text as the fields of ``row``.
    """
    if not RUN <= length < RUN + (1 << COUNT_BITS) - 1:
        raise ValueError(f"length must lie between {RUN} and {RUN + (1 << COUNT_BITS) - 2}")
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_col)) if with_row else F.struct()
    # Under their own names the columns would differ in the plans of the two joins, and Spark would shuffle the texts twice.
    rows = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("body"), others.alias("row"))
    named = _told_apart(rows.where("doc is not null"))
    cuts = repeated_strings(named, length).groupBy("doc", "copy").agg(F.collect_list("span").alias("cuts"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in textscan.slices(batch.column(1)):
                out = []
                for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True), first):
                    cuts, gone = batch.column(2)[i].values, np.zeros(b - a, dtype=bool)
                    if cuts is not None and b > a:
                        low, n = _unpacked(cuts)
                        edge = np.zeros(b - a + 1, dtype=np.int64)
                        np.add.at(edge, np.minimum(low, b - a), 1)
                        np.add.at(edge, np.minimum(low + n + length - 1, b - a), -1)
                        gone = np.cumsum(edge[:-1]) > 0
                    kept = data[a:b][~gone].tobytes()
                    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                    out.append((b - a, int(gone.sum()), spans, kept.decode(errors="ignore") if as_text else kept))
                sizes, removed, spans, kept = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(out)), *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)),
                     pa.array(kept, pa.string() if as_text else pa.binary()), *(c.slice(first, len(out)) for c in batch.columns[3:])],
                    names=[id_col, "n_bytes", "n_removed", "n_spans", "kept", *columns[3:]])

    # Both joins deal the same rows by id, so Spark shuffles the texts once.
    columns = ["doc", "body", "cuts", "row"][:4 if with_row else 3]
    listed = named.join(cuts, ["doc", "copy"], "left").select("doc", "body", "cuts", "row")
    listed = listed.unionByName(rows.where("doc is null"), allowMissingColumns=True).select(columns)
    schema = StructType([StructField(id_col, rows.schema["doc"].dataType), *(StructField(n, LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
                         StructField("kept", StringType() if as_text else BinaryType()), *(rows.schema[c] for c in columns[3:])])
    return listed.mapInArrow(run, schema)
