"""Allow and block rules for urls, by a sort-merge range join.

A host is turned round (``www.example.net`` becomes ``net.example.www.``), so a
rule for a host and all its subdomains covers one interval of the sorted keys.
Such intervals nest or lie apart. Where one begins or ends, the rules that hold
from there on are known: the stack of open rules. The sorted urls then take
the stack of the last boundary before them.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PARTS, 2)


def reversed_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def rule_boundaries(rules: DataFrame) -> DataFrame:
    """Keys at which the set of open rules changes, each with the ``stack`` of rules open from there on.

    ``rules`` has ``rule`` (a host and a path, like ``example.net/en/``) and
    ``verdict``. Repeated rules count once; rules without a host are left out.
    """
    host = F.substring_index("rule", "/", 1)
    rules = (
        rules.where(F.col("rule").isNotNull() & (host != ""))
        .groupBy("rule")
        .agg(F.min("verdict").alias("verdict"))
        .select(
            reversed_labels(host).alias("labels"),
            F.struct(
                F.length("rule").alias("length"),
                F.length(host).alias("host_length"),
                "rule",
                F.expr("substring(rule, length(substring_index(rule, '/', 1)) + 1)").alias("path"),
                "verdict",
            ).alias("open"),
        )
        .withColumn("key", F.concat(F.concat_ws(".", "labels"), F.lit(".")))
    )
    hosts = rules.select("key", "labels").distinct()
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size("labels")),
        lambda n: F.concat(F.concat_ws(".", F.slice("labels", F.lit(1), n)), F.lit(".")),
    )
    around = hosts.select(F.col("key").alias("at"), F.explode(prefixes).alias("key"))
    stacks = (
        around.join(rules.drop("labels"), "key")
        .groupBy("at")
        .agg(F.collect_list("open").alias("inside"), F.collect_list(F.when(F.col("key") != F.col("at"), F.col("open"))).alias("outside"))
    )
    end = F.concat(F.expr("substring(at, 1, length(at) - 1)"), F.lit("/"))  # "/" is the character after "."
    return stacks.select(
        F.explode(
            F.array(
                F.struct(F.col("at").alias("key"), F.col("inside").alias("stack")),
                F.struct(end.alias("key"), F.col("outside").alias("stack")),
            )
        ).alias("b")
    ).select("b.*")


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow", runs: int | None = None) -> DataFrame:
    """Per row of ``pages``: ``page_id``, ``host``, ``path``, the ``rule`` that decides and its ``verdict``.

    A rule fits its host and all subdomains if the path starts with the rule's
    path. The longest fitting rule decides; of equally long ones, that with the
    longer host. Where none fits, ``rule`` is null and ``verdict`` is
    ``otherwise``. A null url, or one without ``://``, has neither host nor path.

    The urls are dealt evenly into ``runs`` sorted runs (default: the session's
    shuffle partitions), whatever their hosts; each run gets all boundaries of the rules.
    """
    runs = runs or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(
        F.pmod(F.xxhash64("page_id", "url"), F.lit(runs)).cast("int").alias("run"),
        F.struct("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).alias("page"),
    ).withColumn("key", F.concat(F.concat_ws(".", reversed_labels(F.col("page.host"))), F.lit(".")))
    boundaries = rule_boundaries(rules).withColumn("run", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))))
    sweep = Window.partitionBy("run").orderBy("key", F.col("page").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    swept = urls.unionByName(boundaries, allowMissingColumns=True).withColumn(
        "open", F.last("stack", ignorenulls=True).over(sweep)
    )
    fitting = F.filter("open", lambda r: F.startswith(F.col("page.path"), r["path"]))
    return (
        swept.where(F.col("page").isNotNull())
        .select("page.*", F.array_max(fitting).alias("best"))
        .select(
            "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
        )
    )
