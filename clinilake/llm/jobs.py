"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinilake.llm import (decontamination, language, lexical_search, packing, passages, quality_classifier, quality_rules, similar_documents,
                           token_files, tokens, vector_clusters, warc)
from clinilake.llm.store import new_folder

VOCABULARY = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024."""
    return tokens.count_tokens(table(spark, folder, "documents"), vocabulary())


def target_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's word statistics and whether it is kept as training text."""
    return quality_rules.quality_rules(table(spark, folder, "documents"), table(spark, folder, "labels"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences of 1024 tokens."""
    pieces = packing.pack(table(spark, folder, "documents"), vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then read every record back through the index of the archives."""
    path = new_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path)
    warc.index_archives(spark, path).write.parquet(f"{path}-index")
    read = warc.read_records(spark.read.parquet(f"{path}-index"))
    own = F.col("payload").isNotNull()
    return read.select("page_id", F.when(own, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
                       F.when(own, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
                       "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels is held out from learning."""
    docs, out = table(spark, folder, "documents"), language.held_out("doc_id", 5, 0)
    model = quality_classifier.fit_classifier(docs, table(spark, folder, "labels").where(~out))
    return quality_classifier.classify(docs, model).select("doc_id", out.alias("held_out"), "score", "predicted")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as ORC, and report from the files where each document lies."""
    path = new_folder(spark, "tokens")
    token_files.write_tokens(table(spark, folder, "documents"), vocabulary(), path)
    return token_files.token_positions(spark, path)


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out from learning."""
    docs, out = table(spark, folder, "documents"), language.held_out("doc_id", 4, 2)
    model = language.fit_languages(docs.where(~out))
    return language.predict_languages(docs, model).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that it is linked with by near-equal word shingles."""
    return similar_documents.similar_documents(table(spark, folder, "documents"))


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier."""
    cut = passages.cut_repeats(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    return lexical_search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its cluster of eight and its distance to the centroid."""
    return vector_clusters.cluster(table(spark, folder, "embeddings"))
