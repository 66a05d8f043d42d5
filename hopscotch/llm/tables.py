"""Intermediate tables and running totals that hold at any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hopscotch.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the session's shared checkpoint folder and read it back.

    This cuts the lineage, and the table survives lost executors.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def before_each(df: DataFrame, group: Sequence[str], part: str, order: Sequence[Column], value: Column) -> DataFrame:
    """``df`` with ``before``: the total of ``value`` over the earlier rows of the same group.

    Rows are ordered by the column ``part``, then by ``order``. Only the rows of
    one part meet in a task, so a group of any size is spread over many; the
    totals of the parts are added up apart. ``group`` and ``part`` must not be null.
    """
    group = list(group)
    totals = df.groupBy(*group, part).agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group, part, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
    return (
        summed.join(offsets, [*group, part])
        .withColumn("before", F.col("_offset") + F.col("_within"))
        .drop("_offset", "_within")
    )
