"""Ranks standard concepts for new terms by what reviewers chose for similar wordings.

A description is split into words and runs of letters, so abbreviations, misspellings
and word order matter little.  Concepts are ranked by how likely a description with these
features is among those that reviewers gave the concept (naive Bayes)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRAM, BEST = 3, 5
#: Descriptions' worth of the overall share of a feature that each concept starts with.
SMOOTHING = 5.0
CUTOFF = dt.date(2025, 1, 1)


def plain(description: Column) -> Column:
    return F.trim(F.lower(description))


def features(description: Column) -> Column:
    """The distinct words of a description and the runs of ``GRAM`` characters of each, with its ends marked."""
    words = F.filter(F.split(plain(description), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    grams = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.length(w) + 3 - GRAM), lambda i: F.substring(F.concat(F.lit("<"), w, F.lit(">")), i, GRAM))))
    return F.array_distinct(F.concat(words, grams))


def votes(training: DataFrame) -> DataFrame:
    """(feature, votes) learned from reviews (description, concept).

    Each vote holds a concept, what the feature adds to its likelihood, what a feature
    that its descriptions lack takes away, and how frequent it is."""
    n = training.count()
    sizes = training.groupBy("concept").agg(F.count(F.lit(1)).alias("size"))
    pairs = training.select(F.explode(features(F.col("description"))).alias("feature"), "concept").groupBy("feature", "concept").agg(F.count(F.lit(1)).alias("n"))
    usual = F.sum("n").over(Window.partitionBy("feature")) / F.lit(n) * SMOOTHING
    told = pairs.withColumn("found", F.log1p(F.col("n") / usual)).join(sizes, "concept")
    return told.groupBy("feature").agg(F.collect_list(F.struct(
        "concept", "found", F.log(SMOOTHING / (F.col("size") + SMOOTHING)).alias("lacking"), F.log("size").alias("frequent"))).alias("votes"))


def suggest(terms: DataFrame, training: DataFrame, best: int = BEST) -> DataFrame:
    """(description, suggested): up to ``best`` concepts for each different description.

    Only concepts that share a feature with it are suggested."""
    asked = terms.select("description").distinct()
    known = asked.select("description", F.explode(features(F.col("description"))).alias("feature")).join(votes(training), "feature")
    known = known.withColumn("n_known", F.count(F.lit(1)).over(Window.partitionBy("description")))
    found = known.select("description", "n_known", F.inline("votes")).groupBy("description", "concept").agg(
        (F.sum("found") + F.first(F.col("n_known") * F.col("lacking") + F.col("frequent"))).alias("score"))
    place = F.row_number().over(Window.partitionBy("description").orderBy(F.desc(F.round("score", 9)), "concept"))
    ranked = found.withColumn("place", place).where(F.col("place") <= best)
    return ranked.groupBy("description").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "concept"))), lambda r: r["concept"]).alias("suggested"))


def suggestion_accuracy(reviews: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """One row per later review of a wording that no earlier one has: what would have been
    suggested from the earlier reviews, and whether the reviewer's choice is among it."""
    usable = reviews.where("source_code_description is not null and target_concept_id is not null").select(
        "review_id", "reviewed_on", "target_concept_id", plain(F.col("source_code_description")).alias("description"))
    training = usable.where(F.col("reviewed_on") < F.lit(cutoff)).select("description", F.col("target_concept_id").alias("concept"))
    held_out = usable.where(F.col("reviewed_on") >= F.lit(cutoff)).join(training, "description", "left_anti")
    none = F.array().cast("array<bigint>")
    answered = held_out.join(suggest(held_out, training), "description", "left").withColumn("suggested", F.coalesce("suggested", none))
    hit = lambda found: F.coalesce(found, F.lit(False))
    return answered.select("review_id", "target_concept_id", "suggested", hit(F.get("suggested", F.lit(0)) == F.col("target_concept_id")).alias("hit_1"),
                           hit(F.array_contains("suggested", F.col("target_concept_id"))).alias("hit_5"))


def hit_shares(accuracy: DataFrame) -> DataFrame:
    """The shares of ``hit_1`` and ``hit_5``; NULL without held-out reviews."""
    return accuracy.agg(F.count(F.lit(1)).alias("n_reviews"), *(F.avg(F.col(c).cast("int")).alias(c) for c in ("hit_1", "hit_5")))
