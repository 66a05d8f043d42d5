"""Plan shapes: built-in expressions only, broadcasts where promised, pruned scans."""

from hopscotch.operators import relations
from hopscotch.operators.closure import transitive_closure
from hopscotch.plans import crawl_files as files
from hopscotch.plans import reachability as reach


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_parsing_or_closure(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    for df in (files.edges_validate(spark, tables), files.file_validation_report(spark, tables),
               reach.closure_doubling(spark, tables)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_broadcast_composition_plans_a_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        a = spark.createDataFrame([(1, 2)], "src long, dst long")
        b = spark.createDataFrame([(2, 3)], "src long, dst long")
        assert "BroadcastHashJoin" in _plan(relations.compose(a, b, broadcast_right=True))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(reach.edge_table(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<src:bigint,dst:bigint>" in plan
    assert "PushedFilters: [IsNotNull(src), IsNotNull(dst)]" in plan


def test_closure_plan_does_not_grow_with_rounds(spark):
    rows = [(i, i + 1) for i in range(30)]
    c = transitive_closure(spark.createDataFrame(rows, "src long, dst long"), strategy="frontier")
    assert c.rounds == 30
    plan = c.pairs._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 0
