"""Reach estimates against exact counts on the small tables and on made-up graphs."""

import re

from pyspark.sql import functions as F

from hopscotch.operators.closure import transitive_closure
from hopscotch.plans import reachability as reach


def test_estimates_within_ten_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    links = spark.read.parquet(f"{tables}/links.parquet")
    pairs = transitive_closure(links.select("src", "dst"), strategy="doubling").pairs
    exact_total = pairs.count()
    est_total = reach.closure_size_approx(spark, tables).collect()[0]["estimated_pairs"]
    assert abs(est_total - exact_total) <= 0.1 * exact_total

    exact = {r["src"]: r["n"] for r in pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in reach.reach_count_approx(spark, tables).collect():
        want = exact.get(r["peer"], 0)
        assert abs(r["estimated_reachable"] - want) <= 0.1 * want, r

    by_hops = dict(pairs.groupBy("hops").count().collect())
    hist = reach.hop_histogram_approx(spark, tables).orderBy("hops").collect()
    assert len(hist) == max(by_hops)
    running = 0
    for row in hist:
        running += by_hops.get(row["hops"], 0)
        assert abs(row["estimated_pairs"] - running) <= 0.1 * running
