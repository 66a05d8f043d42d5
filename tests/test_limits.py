"""Deep graphs, repeated links, hot keys and interrupted runs."""

import pytest

from hopscotch.operators.closure import transitive_closure
from hopscotch.operators.distance import answer_requests, reach_from
from hopscotch.operators.islands import connected_components
from hopscotch.operators.relations import compose_bag
from hopscotch.operators.sizing import find_hot_keys
from hopscotch.sources.edge_lines import read_edges


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "src long, dst long")


def test_no_round_limit_for_answers(spark):
    chain = edges(spark, [(k, k + 1) for k in range(120)])
    asked = spark.createDataFrame([(1, 0, 120, None), (2, 0, 120, 100)], "request_id long, src long, dst long, max_hops int")
    answers = {r.request_id: r.hops for r in answer_requests(chain, asked).collect()}
    assert answers == {1: 120, 2: None}
    assert reach_from(chain, 10).count() == 110


def test_resume_needs_the_same_run(spark, scratch):
    chain = edges(spark, [(k, k + 1) for k in range(6)])
    run = dict(work_dir=f"{scratch}/run", resumable=True, resume=True, allow_partial=True)
    transitive_closure(chain, strategy="doubling", max_rounds=1, **run)
    with pytest.raises(ValueError, match="another run"):
        transitive_closure(chain, strategy="frontier", **run)
    with pytest.raises(ValueError, match="another run"):
        transitive_closure(edges(spark, [(1, 2)]), strategy="doubling", **run)
    assert transitive_closure(chain, strategy="doubling", **run).pairs.count() == 21


def test_many_copies_of_a_link(spark):
    copies = spark.range(50_000)
    left, right = (copies.selectExpr(f"{a}L src", f"{a + 1}L dst") for a in (1, 2))
    assert compose_bag(left, right).limit(10).count() == 10


def test_heaviest_keys_are_kept(spark):
    rows = edges(spark, [(k, 0) for k in range(5) for _ in range(k + 2)])
    assert {r.src for r in find_hot_keys(rows, ["src"], min_hot_rows=1, max_hot_keys=2).collect()} == {3, 4}


@pytest.mark.parametrize("n", [1, 2, 3, 4])
def test_windows_line_ends(spark, tmp_path, n):
    (tmp_path / "edges.txt").write_bytes(b"".join(b"%d\t%d\r\n" % (k, k + 1) for k in range(n)))
    assert read_edges(spark, str(tmp_path)).count() == n


def test_components(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(50)] + [(70, 71), (90, 90), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {found[k] for k in range(51)} == {0} and found[71] == 70
