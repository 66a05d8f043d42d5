"""Which steps of a stored job count as finished, and tables that joins don't shuffle."""

import pytest
from pyspark.errors import AnalysisException

from hopscotch.operators.stored import BucketedTable, FinishedFolders


def test_steps(spark, scratch):
    folders = FinishedFolders(spark, f"{scratch}/job")
    assert folders.steps() == []
    folders.finish(2, "b", rows=5)
    folders.finish(1, "a")
    assert [(s.step, s.folder, s.rows) for s in folders.steps()] == [(1, "a", 0), (2, "b", 5)]


def test_other_errors_are_raised(spark):
    class Broken:
        @property
        def read(self):
            return spark.sql("SELECT no_such_column")

    with pytest.raises(AnalysisException, match="no_such_column"):
        FinishedFolders(Broken(), "job").steps()


def test_steps_of_a_bucketed_table_are_not_shuffled(spark, scratch):
    rows = spark.range(10).selectExpr("id as src", "id + 1 as dst")
    table = BucketedTable(spark, scratch, rows.schema, ["src", "dst"], 4)
    assert [table.put(table.dealt(rows.where(f"src % 3 = {k}")), k, f"{scratch}/it's step {k}") for k in range(3)] == [4, 3, 3]
    assert table.put(rows.limit(0), 3, f"{scratch}/none") == 0
    asked = table.dealt(rows.selectExpr("src * 2 as src", "dst * 2 - 1 as dst")).hint("shuffle_hash")
    joined = table.steps(0, 3).join(asked, ["src", "dst"], "right")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert table.steps(0, 3).join(asked, ["src", "dst"]).count() == 5 and table.steps(1, 1).count() == 3
    table.close()
    assert not spark.catalog.tableExists(table.name)
    assert spark.read.parquet(f"{scratch}/it's step 0").count() == 4
