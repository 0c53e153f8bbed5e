"""Finds benchmark items inside training documents.

A short item inside a long document has a tiny Jaccard similarity, so one sketch
size for all would miss it.  Documents are partitioned by size, and the number of
MinHash bins grows with the partition: a shared shingle stays visible whatever
surrounds it.  Documents and items that share a minimum are compared exactly.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Two to this power are the bins per shingle of the largest document of a size partition.
#: At 2, a document keeps over 88 % of its shingles, so an item of ten shingles is
#: missed about once in 30 million.
BIN_BITS = 2
#: Item shingles that one broadcast may hold; more items are searched in blocks.
BLOCK_SHINGLES = 1 << 18


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Sorted hashes of all runs of ``size`` lower-case words; empty for shorter texts."""
    words = F.transform(F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != ""), lambda w: F.xxhash64(w))
    # The one-element array binds the words to a name, else they would be split anew for each shingle.
    return F.transform(F.array(words), lambda w: F.when(F.size(w) >= size, F.sort_array(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - size, F.lit(0))),
        lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(size)))))).otherwise(F.array().cast("array<bigint>")))[0]


def minima(hashes: Column, shift: Column) -> Column:
    """The smallest hash of each bin; a bin holds the hashes that agree but for their last ``shift`` bits."""
    bin_of = lambda h: F.call_function("shiftright", h, shift)
    return F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, id_col: str = "doc_id",
               text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """(document id, item id, containment) where a document holds that share of an item's shingles.

    Shingles are runs of five words.  NULL, empty and shorter texts have none, on
    either side, and are in no pair.  Rows that repeat an id give one row per pair,
    with their largest containment.  Other columns are left out.
    """
    known = items.select(F.col(item_col).alias("_item"), F.array_distinct(shingles(F.col(text_col))).alias("_own")).where(F.size("_own") > 0)
    total = known.agg(F.sum(F.size("_own"))).first()[0] or 0
    blocks = -(-total // BLOCK_SHINGLES) or 1
    rows = docs.select(F.col(id_col).alias("_doc"), shingles(F.col(text_col)).alias("_all"))
    # A size partition holds the documents with up to the same power of two of shingles.
    partition = F.ceil(F.log2(F.greatest(F.size("_all"), F.lit(1)).cast("double"))).cast("int")
    rows = rows.withColumn("_shift", F.greatest(64 - BIN_BITS - partition, F.lit(0)))
    rows = rows.select("_doc", "_all", minima(F.col("_all"), F.col("_shift")).alias("_minima"))
    # A plain explode would add a filter on its array, which the optimiser moves below the
    # projections, where the shingles would be computed anew for each of their elements.
    rows = rows.select("_doc", "_all", F.explode_outer("_minima").alias("_hash"))

    def search(block: int) -> DataFrame:
        part = known.where(F.pmod(F.xxhash64("_own"), F.lit(blocks)) == block).select("_item", "_own", F.explode("_own").alias("_hash"))
        share = F.size(F.array_intersect("_own", "_all")) / F.size("_own")
        return rows.join(F.broadcast(part), "_hash").select("_doc", "_item", share.alias("_share")).where(F.col("_share") >= containment)

    found = reduce(DataFrame.unionByName, map(search, range(blocks)))
    return found.groupBy(F.col("_doc").alias(id_col), F.col("_item").alias(item_col)).agg(F.max("_share").alias("containment"))
