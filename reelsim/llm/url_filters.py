"""Allow and block lists for urls, matched by a sort-merge range join on reversed-host keys.

A rule names a host and a path; it fits that host and its subdomains when the url's path
starts with the rule's path. Every (host, path) becomes one key, host labels reversed and
path behind them, so that all paths under a rule's path form one interval of keys. Rules
and urls are sorted together and swept: entering an interval makes its rule the active
one, leaving it brings back the rule around it. Only Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, ASCII lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """Text between the host and the next ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3))


def _key(host: Column, path: Column) -> Column:
    """Reversed host labels, ``/`` (never part of a host), then the path, as bytes."""
    return F.encode(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("/"), path), "UTF-8")


def _rule_events(rules: DataFrame) -> DataFrame:
    """Two rows per rule: at its interval's start the rule, behind its end the rule around it (0: none)."""
    around = rules.select(F.col("host").alias("outer_host"), F.col("path").alias("outer_path"), F.col("rule_id").alias("outer_id"))
    shorter = rules.where(F.length("path") > 0).select("rule_id", "host", F.explode(F.transform(
        F.sequence(F.lit(0), F.length("path") - 1), lambda n: F.substring("path", F.lit(1), n))).alias("shorter"))
    outer = (shorter.join(around, (F.col("host") == F.col("outer_host")) & (F.col("shorter") == F.col("outer_path")))
             .groupBy("rule_id").agg(F.max_by("outer_id", F.length("shorter")).alias("outer_id")))
    key = _key(F.col("host"), F.col("path"))
    starts = rules.select(key.alias("key"), F.col("rule_id").alias("active"))
    # No UTF-8 text holds the byte FF, so the end sorts behind every longer path.
    ends = rules.join(outer, "rule_id", "left").select(F.concat(key, F.unhex(F.lit("FF"))).alias("key"), F.coalesce("outer_id", F.lit(0).cast("long")).alias("active"))
    return starts.unionByName(ends)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id",
               url_column: str = "url") -> DataFrame:
    """The rule and verdict of every url: the fitting rule with the longest host, then the longest path.

    ``rules`` has host, path and verdict; of repeated (host, path) rows a ``block`` wins
    over an ``allow``. Urls are dealt over the sweep's partitions by row, not by host, and
    every partition sweeps all rules, so a host with most of the urls does no harm.

    Returns the id, host, path, rule (host and path, null if none fits) and verdict, one
    row per input row, repeated and null ids included. A null url, or one without ``://``,
    has an empty host and path and gets ``default``. Other columns of ``pages`` are not read.
    """
    spark = pages.sparkSession
    rules = (rules.where("host is not null and path is not null").groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
             .withColumn("rule_id", F.row_number().over(Window.orderBy(F.size(F.split("host", r"\.")), F.length("path"), "host", "path")).cast("long")))
    deepest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    lanes = int(spark.conf.get("spark.sql.shuffle.partitions"))

    urls = pages.select(F.col(id_column).alias("id"), url_host(F.col(url_column)).alias("host"), url_path(F.col(url_column)).alias("path"),
                        F.monotonically_increasing_id().alias("row"))
    labels = F.split("host", r"\.")
    # A rule fits subdomains too: look the path up under the host and under each of its parent domains.
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.least(F.size(labels), F.lit(deepest)))),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    lookups = (urls.withColumn("domain", F.explode(domains))
               .select(F.pmod(F.xxhash64("row"), F.lit(lanes)).alias("lane"), _key(F.col("domain"), F.col("path")).alias("key"),
                       F.lit(None).cast("long").alias("active"), F.lit(1).alias("kind"), "id", "host", "path", "row"))
    events = (_rule_events(rules).withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
              .withColumns({"kind": F.lit(0), "id": F.lit(None).cast(urls.schema["id"].dataType), "host": F.lit(None).cast("string"),
                            "path": F.lit(None).cast("string"), "row": F.lit(None).cast("long")}))
    sweep = Window.partitionBy("lane").orderBy("key", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Rules are numbered by host depth, then path length, so the highest number is the longest fit.
    judged = (lookups.unionByName(events).withColumn("rule_id", F.last("active", ignorenulls=True).over(sweep)).where("kind = 1")
              .groupBy("lane", "row", "id", "host", "path").agg(F.max("rule_id").alias("rule_id")))
    named = rules.select("rule_id", F.concat("host", "path").alias("rule"), "verdict")
    return (judged.join(named, "rule_id", "left")
            .select(F.col("id").alias(id_column), "host", "path", "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")))
