"""Expected-result SQL (DuckDB dialect) for the reachability jobs over ``links``.

Each statement states what a job returns, over tables registered as views
under their own names. Shortest hop counts come from a keyed recursive CTE:
a pair enters once, in the first iteration that reaches it, so its ``hops``
is the breadth-first distance. Tests run these statements and compare.
"""

# The edge set and every reachable pair with its shortest hop count.
EDGE_SET_AND_DISTANCES = """
WITH RECURSIVE
e AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
d(src, dst, hops) USING KEY (src, dst) AS (
  SELECT src, dst, 1 FROM e
  UNION
  SELECT d.src, e.dst, d.hops + 1 FROM d JOIN e ON d.dst = e.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.d k WHERE k.src = d.src AND k.dst = e.dst)
)
"""


def _over_distances(select: str, prefix: str = EDGE_SET_AND_DISTANCES) -> str:
    return prefix + select


LINK_BAG = "SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL"

REVERSED_LINK_BAG = "SELECT dst AS src, src AS dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL"

LINK_OBSERVATIONS = """
SELECT graph_id, src, dst, count(*) AS n_rows, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
GROUP BY graph_id, src, dst
"""

TWO_STEP_LINK_PAIRS = """
WITH l AS (SELECT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT a.src, b.dst FROM l a JOIN l b ON a.dst = b.src
"""

LINKS_THEN_LATEST_BATCH = """
WITH l AS (SELECT src, dst, batch_id FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT a.src, b.dst FROM l a JOIN l b ON a.dst = b.src
WHERE b.batch_id = (SELECT max(batch_id) FROM links)
"""

THREE_LINK_WALK_COUNTS = """
WITH l AS (SELECT src, dst, count(*) AS n FROM links
           WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst)
SELECT a.src, c.dst, sum(a.n * b.n * c.n)::BIGINT AS n_walks
FROM l a JOIN l b ON a.dst = b.src JOIN l c ON b.dst = c.src
GROUP BY a.src, c.dst
"""

REACHABLE_PAIRS = _over_distances("SELECT src, dst FROM d")

PAIRS_WITHIN_THREE_HOPS = _over_distances("SELECT src, dst FROM d WHERE hops <= 3")

PAIRS_WITHIN_FOUR_HOPS = _over_distances("SELECT src, dst FROM d WHERE hops <= 4")

PAIRS_PER_FRONTIER_ROUND = _over_distances(
    """
SELECT r::INTEGER AS round,
       count(d.hops) FILTER (WHERE d.hops = r + 1)::BIGINT AS new_pairs,
       count(d.hops) FILTER (WHERE d.hops <= r + 1)::BIGINT AS total_pairs
FROM range(1, (SELECT coalesce(max(hops), 1) FROM d) + 1) t(r) LEFT JOIN d ON true
GROUP BY r
"""
)

PAIRS_PER_DOUBLING_ROUND = _over_distances(
    """
SELECT r::INTEGER AS round,
       count(d.hops) FILTER (WHERE d.hops > pow(2, r - 1) AND d.hops <= pow(2, r))::BIGINT AS new_pairs,
       count(d.hops) FILTER (WHERE d.hops <= pow(2, r))::BIGINT AS total_pairs
FROM range(1, (SELECT CAST(ceil(log2(coalesce(max(hops), 1))) AS BIGINT) + 2 FROM d)) t(r)
LEFT JOIN d ON true
GROUP BY r
"""
)

FRONTIER_SUMMARY = _over_distances(
    """
SELECT count(*) FILTER (WHERE hops <= 100)::BIGINT AS total_pairs,
       CAST(least(coalesce(max(hops), 1), 99) AS INTEGER) AS rounds,
       coalesce(max(hops), 1) <= 99 AS converged
FROM d
"""
)

FIRST_THOUSAND_PAIRS = _over_distances("SELECT src, dst FROM d ORDER BY src, dst LIMIT 1000")

REVERSED_REACHABLE_PAIRS = _over_distances("SELECT dst AS src, src AS dst FROM d")

PAIRS_SEEN_BY_MID_MARCH = """
WITH RECURSIVE
e AS (SELECT DISTINCT src, dst FROM links
      WHERE src IS NOT NULL AND dst IS NOT NULL AND seen_at IS NOT NULL
        AND seen_at <= TIMESTAMPTZ '2026-03-15 00:00:00+00'),
tc(src, dst) AS (
  SELECT src, dst FROM e
  UNION SELECT tc.src, e.dst FROM tc JOIN e ON tc.dst = e.src
)
SELECT src, dst FROM tc
"""

HOP_DISTANCES = _over_distances("SELECT src, dst, hops::INTEGER AS hops FROM d")

PEERS = "peers AS (SELECT src AS peer FROM e UNION SELECT dst FROM e)"

REACHABLE_PER_PEER = _over_distances(
    f""", {PEERS}
SELECT p.peer, count(d.dst)::BIGINT AS n_reachable
FROM peers p LEFT JOIN d ON d.src = p.peer GROUP BY p.peer
""".lstrip()
)

REACHING_PER_PEER = _over_distances(
    f""", {PEERS}
SELECT p.peer, count(d.src)::BIGINT AS n_reaching
FROM peers p LEFT JOIN d ON d.dst = p.peer GROUP BY p.peer
""".lstrip()
)

PEERS_ON_CYCLES = _over_distances("SELECT src AS peer, hops::INTEGER AS cycle_hops FROM d WHERE src = dst")

_GROUPS = f""", {PEERS},
mutual AS (SELECT a.src, a.dst FROM d a JOIN d b ON a.src = b.dst AND a.dst = b.src WHERE a.src <> a.dst),
groups AS (
  SELECT p.peer, least(p.peer, coalesce(min(m.dst), p.peer)) AS group_id, (count(m.dst) + 1)::BIGINT AS group_size
  FROM peers p LEFT JOIN mutual m ON m.src = p.peer GROUP BY p.peer)
"""

STRONGLY_CONNECTED_GROUPS = _over_distances(_GROUPS.lstrip() + "SELECT peer, group_id, group_size FROM groups")

LINKS_BETWEEN_GROUPS = _over_distances(
    _GROUPS.lstrip()
    + """
SELECT DISTINCT a.group_id AS from_group, b.group_id AS to_group
FROM e JOIN groups a ON e.src = a.peer JOIN groups b ON e.dst = b.peer
WHERE a.group_id <> b.group_id
"""
)

REACHED_FROM_PEER_2 = _over_distances("SELECT dst AS peer, hops::INTEGER AS hops FROM d WHERE src = 2")

REQUEST_ANSWERS = _over_distances(
    """
SELECT r.request_id,
       (d.hops IS NOT NULL AND (r.max_hops IS NULL OR d.hops <= r.max_hops)) AS reachable,
       CASE WHEN d.hops IS NOT NULL AND (r.max_hops IS NULL OR d.hops <= r.max_hops)
            THEN d.hops::INTEGER END AS hops
FROM reach_requests r LEFT JOIN d ON d.src = r.src AND d.dst = r.dst
"""
)

REACHABLE_PAIRS_AS_LINES = _over_distances("SELECT concat(src, chr(9), dst) AS value FROM d")
