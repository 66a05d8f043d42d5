"""Line classification: which lines are data, which parse, and why the rest fail."""

from pyspark.sql import functions as F

from hopscotch.sources import edge_lines as lines_mod

# Made-up edge-list lines covering every outcome, including deliberately broken ones.
CASES = [
    ("1\t2", (1, 2, None)),
    ("", None),
    ("# note", None),
    ("1\t2\tx", (1, 2, None)),
    (" 2 \t+3", (2, 3, None)),
    ("-4\t007", (-4, 7, None)),
    ("1", (None, None, "too_few_fields")),
    (" ", (None, None, "too_few_fields")),
    (" # note", (None, None, "too_few_fields")),
    ("1 2", (None, None, "too_few_fields")),
    ("x\t2", (None, None, "not_an_integer")),
    ("1.0\t2", (None, None, "not_an_integer")),
    ("1\t", (None, None, "not_an_integer")),
    ("5\t6#c", (None, None, "not_an_integer")),
    ("1_000\t2", (None, None, "not_an_integer")),
    ("9223372036854775808\t1", (None, None, "not_an_integer")),
    ("-9223372036854775808\t1", (-9223372036854775808, 1, None)),
    ("\u0661\t2", (None, None, "not_an_integer")),
    ("\uff11\t2", (None, None, "not_an_integer")),
    ("\ufeff# header", (None, None, "too_few_fields")),
    ("1\t2\r", (1, None, "not_an_integer")),
]


def _classified(spark, delimiter="\t"):
    rows = [(1, i, v) for i, (v, _) in enumerate(CASES)]
    df = spark.createDataFrame(rows, "file_id long, line_no long, value string")
    return lines_mod.classify(df, delimiter)


def test_every_case(spark):
    got = {r["line_no"]: r for r in _classified(spark).collect()}
    for i, (value, expected) in enumerate(CASES):
        row = got[i]
        if expected is None:
            assert not row["is_data"], value
            assert row["reason"] is None
        else:
            src, dst, reason = expected
            assert row["is_data"], value
            assert row["reason"] == reason, value
            if reason is None:
                assert (row["src"], row["dst"]) == (src, dst), value


def test_parsed_plus_invalid_equals_data_lines(spark):
    c = _classified(spark)
    data = c.where("is_data").count()
    assert lines_mod.parsed_edges(c).count() + lines_mod.invalid_lines(c).count() == data


def test_comma_delimiter_per_file(spark):
    # Made-up lines of two files: one comma-separated, one with an unknown delimiter.
    lines = spark.createDataFrame(
        [(1, 1, "1,2"), (1, 2, "3\t4"), (2, 1, "5\t6"), (3, 1, "7\t8")],
        "file_id long, line_no long, value string",
    )
    files = spark.createDataFrame([(1, ","), (2, None)], "file_id long, delimiter string")
    c = lines_mod.classify(lines_mod.with_delimiter(lines, files), F.col("delimiter"))
    got = {(r["file_id"], r["line_no"]): (r["src"], r["dst"], r["reason"]) for r in c.collect()}
    assert got[(1, 1)] == (1, 2, None)
    assert got[(1, 2)] == (None, None, "too_few_fields")
    assert got[(2, 1)] == (5, 6, None)
    assert got[(3, 1)] == (7, 8, None)


def test_repeated_deliveries_collapse(spark):
    lines = spark.createDataFrame(
        [(1, 1, "1\t2"), (1, 1, "1\t2"), (1, 2, "1\t2")], "file_id long, line_no long, value string"
    )
    audit = lines_mod.audit_lines(lines_mod.distinct_lines(lines)).collect()
    assert [(r["all_lines"], r["data_lines"]) for r in audit] == [(2, 2)]


def test_read_lines_keeps_bytes(spark, scratch):
    folder = f"{scratch}/file_id=7"
    import os

    os.makedirs(folder)
    # Made-up file content with a byte-order mark, blanks and non-ASCII text.
    content = ["\ufeff# crawl header", "1\t2", "", " ", "\u0661\t2", "3\t4"]
    with open(f"{folder}/part-0.txt", "w", encoding="utf-8") as fh:
        fh.write("\n".join(content) + "\n")
    got = lines_mod.read_lines(spark, scratch).where("file_id = 7").select("value").collect()
    assert sorted(r["value"] for r in got) == sorted(content)
