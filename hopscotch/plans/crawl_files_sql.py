"""Expected-result SQL (DuckDB dialect) for the crawl-file jobs.

A line is a distinct ``(file_id, line_no)``. A data line is non-empty and
does not start with ``#``. Its first two fields, split on the file's
delimiter (a tab when unknown), must each be space-padded, optionally signed
ASCII digits within 64 bits.
"""


def _classified(delimiter: str) -> str:
    """CTEs ``lines`` and ``outcome`` (with is_data, src, dst, reason) for a delimiter expression."""
    return f"""
lines AS (SELECT file_id, line_no, any_value(value) AS value FROM edge_lines GROUP BY file_id, line_no),
cl AS (
  SELECT l.file_id, l.line_no, l.value, {delimiter} AS d
  FROM lines l LEFT JOIN crawl_files f ON f.file_id = l.file_id),
parsed AS (
  SELECT file_id, line_no, value, d,
         value <> '' AND NOT starts_with(value, '#') AS is_data,
         split_part(value, d, 1) AS f1, split_part(value, d, 2) AS f2
  FROM cl),
typed AS (
  SELECT *,
         CASE WHEN regexp_full_match(f1, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f1) AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(f2, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(f2) AS BIGINT) END AS dst
  FROM parsed),
outcome AS (
  SELECT file_id, line_no, value, is_data,
         CASE WHEN NOT is_data THEN NULL
              WHEN NOT contains(value, d) THEN 'too_few_fields'
              WHEN src IS NULL OR dst IS NULL THEN 'not_an_integer' END AS reason,
         src, dst
  FROM typed)
"""


TAB_LINES = _classified("chr(9)")
FILE_DELIMITER_LINES = _classified("coalesce(f.delimiter, chr(9))")

DISTINCT_LINES = """
SELECT file_id, line_no, any_value(value) AS value FROM edge_lines GROUP BY file_id, line_no
"""

DATA_LINES = f"""
WITH {TAB_LINES}
SELECT file_id, line_no, value FROM outcome WHERE is_data
"""

LINE_COUNTS_PER_FILE = f"""
WITH {TAB_LINES}
SELECT file_id, count(*)::BIGINT AS all_lines, count(*) FILTER (WHERE is_data)::BIGINT AS data_lines
FROM outcome GROUP BY file_id
"""

TAB_PARSED_EDGES = f"""
WITH {TAB_LINES}
SELECT file_id, line_no, src, dst FROM outcome WHERE is_data AND reason IS NULL
"""

TAB_INVALID_LINES = f"""
WITH {TAB_LINES}
SELECT file_id, line_no, value, reason FROM outcome WHERE reason IS NOT NULL
"""

FILE_OUTCOME_COUNTS = f"""
WITH {FILE_DELIMITER_LINES},
counts AS (
  SELECT file_id, count(*) AS all_lines, count(*) FILTER (WHERE is_data) AS data_lines,
         count(*) FILTER (WHERE is_data AND reason IS NULL) AS valid_lines,
         count(*) FILTER (WHERE reason = 'too_few_fields') AS too_few_fields,
         count(*) FILTER (WHERE reason = 'not_an_integer') AS not_an_integer
  FROM outcome GROUP BY file_id)
SELECT f.file_id,
       coalesce(c.all_lines, 0)::BIGINT AS all_lines, coalesce(c.data_lines, 0)::BIGINT AS data_lines,
       coalesce(c.valid_lines, 0)::BIGINT AS valid_lines,
       coalesce(c.too_few_fields, 0)::BIGINT AS too_few_fields,
       coalesce(c.not_an_integer, 0)::BIGINT AS not_an_integer,
       coalesce(c.too_few_fields, 0) + coalesce(c.not_an_integer, 0) = 0 AS accepted
FROM crawl_files f LEFT JOIN counts c ON c.file_id = f.file_id
"""

FILE_PARSED_EDGES = f"""
WITH {FILE_DELIMITER_LINES}
SELECT file_id, line_no, src, dst FROM outcome WHERE is_data AND reason IS NULL
"""

_ACCEPTED_FILE_DISTANCES = f"""
WITH RECURSIVE {FILE_DELIMITER_LINES},
rejected AS (SELECT DISTINCT file_id FROM outcome WHERE reason IS NOT NULL),
accepted AS (SELECT DISTINCT file_id FROM lines WHERE file_id NOT IN (SELECT file_id FROM rejected)),
e AS (SELECT DISTINCT file_id, src, dst FROM outcome
      WHERE is_data AND reason IS NULL AND file_id IN (SELECT file_id FROM accepted)),
d(file_id, src, dst, hops) USING KEY (file_id, src, dst) AS (
  SELECT file_id, src, dst, 1 FROM e
  UNION
  SELECT d.file_id, d.src, e.dst, d.hops + 1 FROM d JOIN e ON d.file_id = e.file_id AND d.dst = e.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.d k
                    WHERE k.file_id = d.file_id AND k.src = d.src AND k.dst = e.dst)
)
"""

ACCEPTED_FILE_CLOSURES = _ACCEPTED_FILE_DISTANCES + "SELECT file_id, src, dst FROM d"

ACCEPTED_FILE_TOTALS = (
    _ACCEPTED_FILE_DISTANCES
    + """
SELECT a.file_id,
       count(d.hops) FILTER (WHERE d.hops <= 100)::BIGINT AS total_pairs,
       CAST(least(coalesce(max(d.hops), 1), 99) AS INTEGER) AS rounds,
       coalesce(max(d.hops), 1) <= 99 AS converged
FROM accepted a LEFT JOIN d ON d.file_id = a.file_id
GROUP BY a.file_id
"""
)

_SNAPSHOT_DISTANCES = f"""
WITH RECURSIVE {FILE_DELIMITER_LINES},
e AS (SELECT DISTINCT o.file_id, o.src, o.dst FROM outcome o JOIN crawl_files f ON f.file_id = o.file_id
      WHERE o.is_data AND o.reason IS NULL),
d(file_id, src, dst, hops) USING KEY (file_id, src, dst) AS (
  SELECT file_id, src, dst, 1 FROM e
  UNION
  SELECT d.file_id, d.src, e.dst, d.hops + 1 FROM d JOIN e ON d.file_id = e.file_id AND d.dst = e.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.d k
                    WHERE k.file_id = d.file_id AND k.src = d.src AND k.dst = e.dst)
),
chain AS (
  SELECT file_id, lag(file_id) OVER (PARTITION BY graph_id ORDER BY crawled_at NULLS LAST, file_id) AS prev_file_id
  FROM crawl_files)
"""

SNAPSHOT_PAIR_CHANGES = (
    _SNAPSHOT_DISTANCES
    + """
SELECT c.file_id, c.prev_file_id, x.src, x.dst, 'gained' AS change
FROM chain c JOIN d x ON x.file_id = c.file_id
WHERE c.prev_file_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d y WHERE y.file_id = c.prev_file_id AND y.src = x.src AND y.dst = x.dst)
UNION ALL
SELECT c.file_id, c.prev_file_id, y.src, y.dst, 'lost' AS change
FROM chain c JOIN d y ON y.file_id = c.prev_file_id
WHERE c.prev_file_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM d x WHERE x.file_id = c.file_id AND x.src = y.src AND x.dst = y.dst)
"""
)

GRAPH_CLOSURES_FROM_FILES = f"""
WITH RECURSIVE {FILE_DELIMITER_LINES},
e AS (SELECT DISTINCT f.graph_id, o.src, o.dst FROM outcome o JOIN crawl_files f ON f.file_id = o.file_id
      WHERE o.is_data AND o.reason IS NULL),
tc(graph_id, src, dst) AS (
  SELECT graph_id, src, dst FROM e
  UNION SELECT tc.graph_id, tc.src, e.dst FROM tc JOIN e ON tc.graph_id = e.graph_id AND tc.dst = e.src
)
SELECT graph_id, src, dst FROM tc
"""

FILE_EDGES_THEN_LINKS = f"""
WITH {FILE_DELIMITER_LINES},
f AS (SELECT src, dst FROM outcome WHERE is_data AND reason IS NULL),
l AS (SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT f.src, l.dst FROM f JOIN l ON f.dst = l.src
"""

FILE_EDGES_OR_LINKS = f"""
WITH {FILE_DELIMITER_LINES}
SELECT src, dst FROM outcome WHERE is_data AND reason IS NULL
UNION
SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
"""

LINES_OF_EVERY_FILE = """
SELECT file_id, any_value(value) AS value FROM edge_lines GROUP BY file_id, line_no
"""
