"""Turns a table of documents into packed training sequences.

``run`` applies the stages in order; each reads what the one before it wrote, so a
stopped run loses no more than one stage.  All stages but the last return documents
with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm.decontamination import find_leaks
from clinilake.llm.jobs import table, vocabulary
from clinilake.llm.packing import pack
from clinilake.llm.passages import cut_repeats
from clinilake.llm.quality_rules import quality_rules
from clinilake.llm.similar_documents import similar_documents
from clinilake.llm.store import stored


def _matching(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Documents with an id in ``ids`` (left_semi) or without one (left_anti); NULL matches NULL."""
    chosen = ids.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(chosen, docs["doc_id"].eqNullSafe(chosen["_id"]), how)


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; empty and NULL texts do not.  Each row is judged by itself."""
    return quality_rules(docs, table(spark, sf_dir, "labels"), with_row=True).where("kept").select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares four fifths of its five-word runs.

    Empty and NULL texts are alone in their group.  Of equal rows one stays.
    """
    groups = similar_documents(docs, percent=80, size=5)
    return _matching(docs, groups.where("doc_id <=> component_id"), "left_semi").dropDuplicates(["doc_id", "text"])


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that occur earlier; those of which nothing is left go.

    Rows that share an id count as earlier and later ones too.  NULL texts become empty.
    """
    cut = cut_repeats(docs, as_text=True, with_row=True).where("n_removed = 0 or kept <> ''")
    fields = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("kept")}
    if "n_chars" in docs.columns:
        fields["n_chars"] = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return cut.select(*(fields[c].alias(c) for c in docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; of rows that share an id, all go if one holds an item."""
    return _matching(docs, find_leaks(docs, table(spark, sf_dir, "benchmark")), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in sequences of 1024 tokens, with their token ids.

    Empty and NULL texts have the end token alone; rows that share an id are packed one by one.
    """
    return pack(docs, vocabulary())


STAGES = [
    ("quality rules", keep_good_text),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
