"""Vocabulary mapping: replacing concept 0 with the standard concept that a
reviewed source-to-concept map (STCM) names for the row's source code.

The map is reduced to one target per source code before it meets a domain table
(the smallest active target), so the join can never multiply rows.  The reduced
map is joined with a plain equi-join: adaptive execution broadcasts it after
measuring it, and falls back to a shuffle join when a large vocabulary makes it
big.  Parquet tables cannot be updated in place, so an application returns a new
DataFrame that the caller stores anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .cdm import DOMAINS

DEFAULT_VOCABULARY = "ICD10_FR"
DOMAIN_NAMES = tuple(d[0] for d in DOMAINS)


def domain_columns(table: str) -> tuple[str, str, str]:
    """(id column, concept column, source value column) of a domain table."""
    for name, id_col, concept, source in DOMAINS:
        if name == table:
            return id_col, concept, source
    raise KeyError(table)


def active_rows(stcm: DataFrame, vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Map rows that may be applied: the vocabulary matches exactly, the row is not
    invalidated, and the target is readable."""
    return stcm.where((F.col("source_vocabulary_id") == vocabulary)
                      & F.col("invalid_reason").isNull()
                      & F.col("target_concept_id").isNotNull())


def code_targets(stcm: DataFrame, vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """One target per source code: the smallest active one; a target of 0 maps nothing."""
    return (active_rows(stcm, vocabulary).where("target_concept_id <> 0").groupBy("source_code")
            .agg(F.min("target_concept_id").alias("_target")))


def _mapped(domain: DataFrame, table: str, targets: DataFrame) -> DataFrame:
    _, concept, source = domain_columns(table)
    return domain.join(targets.withColumnRenamed("source_code", "_code"),
                       F.col(source) == F.col("_code"), "left")


def apply_concept_map(domain: DataFrame, table: str, stcm: DataFrame,
                      vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Every row of ``domain``; a concept of 0 becomes its code's active target.

    Non-zero concepts never change, so applying twice equals applying once."""
    _, concept, _ = domain_columns(table)
    joined = _mapped(domain, table, code_targets(stcm, vocabulary))
    new_concept = F.when((F.col(concept) == 0) & F.col("_target").isNotNull(),
                         F.col("_target")).otherwise(F.col(concept)).cast("int")
    return joined.select(*[new_concept.alias(c) if c == concept else F.col(c)
                           for c in domain.columns])


def update_count(domain: DataFrame, table: str, stcm: DataFrame,
                 vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Rows of one domain that an application would change (one row, one count)."""
    _, concept, source = domain_columns(table)
    codes = code_targets(stcm, vocabulary).select(F.col("source_code").alias(source))
    changed = (domain.select(concept, source).where(F.col(concept) == 0)
               .join(codes, source, "left_semi"))
    return changed.agg(F.count(F.lit(1)).alias("n_updated")).select(
        F.lit(table).alias("table_name"), "n_updated")


def with_total(per_domain: DataFrame, sum_cols: list[str], null_cols: list[str] = ()
               ) -> DataFrame:
    total = per_domain.agg(*[F.sum(c).cast("long").alias(c) for c in sum_cols])
    for c in null_cols:
        total = total.withColumn(c, F.lit(None).cast(per_domain.schema[c].dataType))
    return per_domain.unionByName(total.withColumn("table_name", F.lit("total")))


def concept_map_update_counts(domains: dict[str, DataFrame], stcm: DataFrame,
                              vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    per_domain = None
    for table in DOMAIN_NAMES:
        one = update_count(domains[table], table, stcm, vocabulary)
        per_domain = one if per_domain is None else per_domain.unionByName(one)
    return with_total(per_domain, ["n_updated"])


def coverage(domain: DataFrame, table: str) -> DataFrame:
    _, concept, _ = domain_columns(table)
    counts = domain.agg(F.count(F.lit(1)).alias("n_rows"),
                        F.count_if(F.col(concept) == 0).alias("n_unmapped"))
    return counts.select(
        F.lit(table).alias("table_name"), "n_rows", "n_unmapped",
        F.coalesce(F.try_divide(F.col("n_unmapped") * 100.0, F.col("n_rows")),
                   F.lit(0.0)).alias("unmapped_pct"))


def concept_map_coverage(domains: dict[str, DataFrame]) -> DataFrame:
    out = None
    for table in DOMAIN_NAMES:
        one = coverage(domains[table], table)
        out = one if out is None else out.unionByName(one)
    return out


def unmapped_codes(domains: dict[str, DataFrame],
                   vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Distinct unmapped source codes per domain, in the map's input layout."""
    out = None
    for table in DOMAIN_NAMES:
        _, concept, source = domain_columns(table)
        one = (domains[table].where((F.col(concept) == 0) & F.col(source).isNotNull())
               .select(F.lit(table).alias("domain"), F.col(source).alias("source_code"))
               .distinct())
        out = one if out is None else out.unionByName(one)
    return out.select("domain", "source_code",
                      F.lit(vocabulary).alias("source_vocabulary_id"),
                      F.col("source_code").alias("source_code_description"))


def write_review_csv(codes: DataFrame, out_dir: str) -> None:
    """Write the unmapped-code list as one headed CSV file for the mapping service."""
    (codes.orderBy("domain", "source_code").coalesce(1).write.mode("errorifexists")
     .options(header="true", quote='"', escape='"', ignoreLeadingWhiteSpace="false",
              ignoreTrailingWhiteSpace="false").csv(out_dir))


def unmapped_code_frequency(domains: dict[str, DataFrame]) -> DataFrame:
    """Unmapped codes per domain by rows and distinct persons, ranked for review."""
    out = None
    for table in DOMAIN_NAMES:
        _, concept, source = domain_columns(table)
        one = (domains[table].where((F.col(concept) == 0) & F.col(source).isNotNull())
               .groupBy(F.col(source).alias("source_code"))
               .agg(F.count(F.lit(1)).alias("n_rows"),
                    F.count_distinct("person_id").alias("n_persons"))
               .withColumn("domain", F.lit(table)))
        out = one if out is None else out.unionByName(one)
    rank = F.rank().over(Window.partitionBy("domain").orderBy(F.desc("n_rows")))
    return out.select("domain", "source_code", "n_rows", "n_persons",
                      rank.cast("int").alias("rank_in_domain"))


def concept_map_conflicts(stcm: DataFrame, vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Source codes with more than one distinct active target."""
    return (active_rows(stcm, vocabulary).groupBy("source_code")
            .agg(F.count_distinct("target_concept_id").alias("n_targets"),
                 F.sort_array(F.collect_set("target_concept_id")).alias("targets"))
            .where(F.col("n_targets") > 1))


def mapped_condition_prevalence(condition_occurrence: DataFrame) -> DataFrame:
    return (condition_occurrence.groupBy("condition_concept_id")
            .agg(F.count_distinct("person_id").alias("n_persons"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("condition_source_value").alias("n_source_codes")))


def feedback_rounds(domains: dict[str, DataFrame], stcm: DataFrame,
                    vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Replay the map release by release (releases share a valid_start_date, run in
    date order, NULL last).  A row still at 0 is mapped by the first release with
    an active row for its code and keeps that target afterwards, so every round
    follows from one aggregate: rows per (domain, first mapping round)."""
    releases = (stcm.select(F.col("valid_start_date").alias("_release")).distinct()
                .withColumn("round", F.row_number().over(
                    Window.orderBy(F.asc_nulls_last("_release"))).cast("int")))
    first_round = (active_rows(stcm, vocabulary).where("target_concept_id <> 0")
                   .join(releases, F.col("valid_start_date").eqNullSafe(F.col("_release")))
                   .groupBy("source_code").agg(F.min("round").alias("first_round")))
    per_domain = None
    for table in DOMAIN_NAMES:
        _, concept, source = domain_columns(table)
        zeros = domains[table].select(concept, source).where(F.col(concept) == 0)
        counts = (zeros.join(first_round.withColumnRenamed("source_code", source), source,
                             "left")
                  .groupBy("first_round").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("table_name", F.lit(table)))
        per_domain = counts if per_domain is None else per_domain.unionByName(counts)
    grid = releases.withColumn("table_name",
                               F.explode(F.array(*[F.lit(t) for t in DOMAIN_NAMES])))
    totals = (per_domain.groupBy("table_name")
              .agg(F.sum("n").alias("n_zero")))
    updated = per_domain.where(F.col("first_round").isNotNull()).select(
        "table_name", F.col("first_round").alias("round"), F.col("n").alias("n_updated"))
    result = (grid.join(updated, ["table_name", "round"], "left")
              .join(totals, "table_name", "left")
              .fillna(0, ["n_updated", "n_zero"]))
    cumulative = F.sum("n_updated").over(
        Window.partitionBy("table_name").orderBy("round")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return result.select(
        "round", F.col("_release").alias("valid_start_date"), "table_name",
        F.col("n_updated").cast("long").alias("n_updated"),
        (F.col("n_zero") - cumulative).cast("long").alias("n_unmapped"))


# Raw table holding the labels of each domain's source codes.
DOMAIN_LABEL_SOURCES = {
    "condition_occurrence": "conditions",
    "drug_exposure": "medications",
    "procedure_occurrence": "procedures",
    "measurement": "observations",
    "observation": "observations",
}


def label_key(c) -> "F.Column":
    """A label reduced to its sorted bag of lower-case words, so word order, case,
    punctuation and blanks do not matter."""
    words = F.split(F.trim(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " ")), " ")
    return F.array_join(F.array_sort(F.array_distinct(words)), " ")


def unmapped_labels(domains: dict[str, DataFrame], raw: dict[str, DataFrame]) -> DataFrame:
    """Distinct (domain, source_code, description) of codes still at concept 0,
    labelled from the raw export their domain is built from."""
    out = None
    for table in DOMAIN_NAMES:
        _, concept, source = domain_columns(table)
        codes = (domains[table].where((F.col(concept) == 0) & F.col(source).isNotNull())
                 .select(F.col(source).alias("source_code")).distinct())
        raw_table = raw[DOMAIN_LABEL_SOURCES[table]]
        if "description" not in raw_table.columns:
            continue
        labels = raw_table.select(F.col("code").alias("source_code"), "description").distinct()
        one = codes.join(labels, "source_code").withColumn("domain", F.lit(table))
        out = one if out is None else out.unionByName(one)
    return out.select("domain", "source_code", "description")


def suggest_concepts(unmapped: DataFrame, stcm: DataFrame,
                     vocabulary: str = DEFAULT_VOCABULARY) -> DataFrame:
    """Suggest a standard concept for each unmapped (domain, code, label).

    The reviewed map rows teach which concepts each label key leads to: per key,
    the target chosen most often (ties to the smaller id) with its share of the
    key's reviewed rows as confidence.  A code whose own code has an active map
    row gets that row's target ('reviewed_code'); otherwise a code whose label key
    was reviewed gets the learned target ('label_match').  Codes with neither get
    no suggestion, for the reviewer to map by hand.  Every step is an equi-join
    or an aggregate on the label key, so no label is compared with every other.
    """
    active = active_rows(stcm, vocabulary)
    learned = (active.where(F.col("source_code_description").isNotNull())
               .groupBy(label_key(F.col("source_code_description")).alias("key"),
                        "target_concept_id").agg(F.count(F.lit(1)).alias("n")))
    ranked = learned.withColumn("share", F.col("n") / F.sum("n").over(
        Window.partitionBy("key"))).withColumn("pick", F.row_number().over(
            Window.partitionBy("key").orderBy(F.desc("n"), F.asc("target_concept_id"))))
    by_label = ranked.where(F.col("pick") == 1).select(
        "key", F.col("target_concept_id").alias("label_target"),
        F.col("share").alias("label_share"), F.col("n").alias("label_support"))
    by_code = code_targets(stcm, vocabulary).withColumnRenamed("_target", "code_target")
    keyed = unmapped.withColumn("key", label_key(F.col("description")))
    joined = (keyed.join(by_code, "source_code", "left").join(by_label, "key", "left"))
    method = (F.when(F.col("code_target").isNotNull(), F.lit("reviewed_code"))
              .when(F.col("label_target").isNotNull(), F.lit("label_match")))
    return joined.select(
        "domain", "source_code", "description",
        F.coalesce("code_target", "label_target").alias("suggested_concept_id"),
        method.alias("method"),
        F.when(F.col("code_target").isNotNull(), F.lit(1.0))
        .otherwise(F.col("label_share")).alias("confidence"),
        F.coalesce(F.col("label_support"), F.lit(0)).cast("long").alias("n_support"))
