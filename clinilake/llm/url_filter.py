"""Judges URLs by rules on host and path, and by a list of unwanted URLs.

The list is compared by canonical URL.  Only URLs that pass a blocked Bloom filter of
the list are looked up in the list itself, so a crawl is not shuffled, and false
positives of the filter change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinilake.llm.bloom import with_passing

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, in lower case; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for the URLs of a page; NULL for what has no host.

    Scheme, user, ``www.``, default port, fragment, closing slashes and the parameters
    of campaigns are left out; the other parameters are sorted.
    """
    host = F.regexp_replace(host_of(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    asked = F.split(F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    asked = F.array_join(F.array_sort(F.filter(asked, lambda p: (p != "") & ~p.startswith("utm_"))), "&")
    return F.when(host != "", F.concat(host, F.regexp_replace(path_of(url), "/+$", ""), F.when(asked != "", F.concat(F.lit("?"), asked)).otherwise("")))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of the rules ``host/path`` that fits; NULL if none does.

    A rule fits its host and all hosts below it where the path starts as the rule's does.
    """
    def fits(rule: str) -> Column:
        own, _, start = rule.partition("/")
        return ((host == own) | host.endswith(f".{own}")) & path.startswith(f"/{start}")

    longest = sorted(rules, key=lambda r: (-len(r), -len(r.partition("/")[0])))
    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in longest), F.lit(None).cast("string"))


def judge_urls(pages: DataFrame, rules: dict[str, str], listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(id, host, path, rule, verdict, listed) of every row.

    ``rules`` gives a verdict, ``allow`` or ``block``, per ``host/path``; the longest that
    fits a URL decides.  Where none fits, the URLs of the table ``listed`` are blocked
    and all others allowed.  URLs that are NULL or have no ``://`` have an empty host and
    path, are never listed and so allowed.  Repeated rows, on either side, get one
    verdict each.  Other columns are left out.
    """
    known = listed.select(canonical(F.col(url_col)).alias("_known")).where("_known is not null").distinct()
    url = F.col(url_col)
    rows = pages.select(F.col(id_col).alias("_page"), host_of(url).alias("host"), path_of(url).alias("path"), canonical(url).alias("_url"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), list(rules)))
    rows = with_passing(rows, "_url", known)
    passed = rows.where("passes").join(known, F.col("_url") == F.col("_known"), "left").withColumn("listed", F.col("_known").isNotNull())
    judged = passed.drop("_known").unionByName(rows.where("not passes").withColumn("listed", F.lit(False)))

    verdict = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select(F.col("_page").alias(id_col), "host", "path", "rule", verdict.alias("verdict"), "listed")
