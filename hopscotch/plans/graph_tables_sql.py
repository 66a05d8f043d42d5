"""Expected-result SQL (DuckDB dialect) for the per-graph closure jobs."""

# Each graph's edge set and shortest hop counts within the graph.
GRAPH_DISTANCES = """
WITH RECURSIVE
e AS (SELECT DISTINCT graph_id, src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
d(graph_id, src, dst, hops) USING KEY (graph_id, src, dst) AS (
  SELECT graph_id, src, dst, 1 FROM e
  UNION
  SELECT d.graph_id, d.src, e.dst, d.hops + 1 FROM d JOIN e ON d.graph_id = e.graph_id AND d.dst = e.src
  WHERE NOT EXISTS (SELECT 1 FROM recurring.d k
                    WHERE k.graph_id = d.graph_id AND k.src = d.src AND k.dst = e.dst)
)
"""

GRAPH_CLOSURES = GRAPH_DISTANCES + "SELECT graph_id, src, dst FROM d"

# Brute force: the closure of every prefix of load batches, then each
# pair's least batch.
_PREFIX_CLOSURES = """
WITH RECURSIVE
batches AS (SELECT DISTINCT batch_id AS k FROM links),
e AS (SELECT DISTINCT b.k, l.graph_id, l.src, l.dst FROM links l JOIN batches b ON l.batch_id <= b.k
      WHERE l.src IS NOT NULL AND l.dst IS NOT NULL),
tc(k, graph_id, src, dst) AS (
  SELECT k, graph_id, src, dst FROM e
  UNION SELECT tc.k, tc.graph_id, tc.src, e.dst FROM tc
        JOIN e ON tc.k = e.k AND tc.graph_id = e.graph_id AND tc.dst = e.src
),
first AS (SELECT graph_id, src, dst, min(k)::INTEGER AS first_batch FROM tc GROUP BY graph_id, src, dst)
"""

FIRST_BATCH_PER_PAIR = _PREFIX_CLOSURES + "SELECT graph_id, src, dst, first_batch FROM first"

PAIRS_ADDED_PER_BATCH = (
    _PREFIX_CLOSURES
    + """,
present AS (SELECT DISTINCT graph_id, batch_id FROM links WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT p.graph_id, p.batch_id::INTEGER AS batch_id,
       (SELECT count(*) FROM first f WHERE f.graph_id = p.graph_id AND f.first_batch = p.batch_id)::BIGINT AS new_pairs,
       (SELECT count(*) FROM first f WHERE f.graph_id = p.graph_id AND f.first_batch <= p.batch_id)::BIGINT AS total_pairs
FROM present p
"""
)

# Brute force: the closure of the links live after each batch, then for each
# pair of the last closure the first batch after the last one without it.
LIVE_PAIRS_SINCE_BATCH = """
WITH RECURSIVE
batches AS (SELECT batch_id AS k FROM links UNION SELECT batch_id FROM link_withdrawals),
events AS (SELECT DISTINCT graph_id, src, dst, batch_id, true AS added FROM links
           UNION SELECT graph_id, src, dst, batch_id, false FROM link_withdrawals),
e AS (SELECT k, graph_id, src, dst FROM events JOIN batches ON batch_id <= k
      WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY k, graph_id, src, dst
      HAVING max(batch_id) FILTER (WHERE added) > coalesce(max(batch_id) FILTER (WHERE NOT added), -1)),
tc(k, graph_id, src, dst) AS (
  SELECT k, graph_id, src, dst FROM e
  UNION SELECT tc.k, tc.graph_id, tc.src, e.dst FROM tc
        JOIN e ON tc.k = e.k AND tc.graph_id = e.graph_id AND tc.dst = e.src
),
last AS (SELECT graph_id, src, dst FROM tc WHERE k = (SELECT max(k) FROM batches)),
without AS (SELECT graph_id, src, dst, max(k) AS k FROM
              (SELECT graph_id, src, dst, b.k FROM last, batches b
               EXCEPT SELECT graph_id, src, dst, k FROM tc) GROUP BY graph_id, src, dst)
SELECT graph_id, src, dst, (SELECT min(b.k) FROM batches b WHERE b.k > coalesce(w.k, -1))::INTEGER AS since_batch
FROM last LEFT JOIN without w USING (graph_id, src, dst)
"""

GRAPH_REACH_STATS = (
    GRAPH_DISTANCES
    + """,
peers AS (SELECT graph_id, count(*) AS peers FROM (SELECT graph_id, src AS p FROM e UNION SELECT graph_id, dst FROM e)
          GROUP BY graph_id),
links_n AS (SELECT graph_id, count(*) AS links FROM e GROUP BY graph_id),
reach AS (SELECT graph_id, count(*) AS closure_pairs, count(*) FILTER (WHERE src = dst) AS cyclic_peers,
                 max(hops) AS max_hops FROM d GROUP BY graph_id)
SELECT g.graph_id, coalesce(p.peers, 0)::BIGINT AS peers, coalesce(l.links, 0)::BIGINT AS links,
       coalesce(r.closure_pairs, 0)::BIGINT AS closure_pairs, coalesce(r.cyclic_peers, 0)::BIGINT AS cyclic_peers,
       r.max_hops::INTEGER AS max_hops
FROM graphs g LEFT JOIN peers p ON p.graph_id = g.graph_id LEFT JOIN links_n l ON l.graph_id = g.graph_id
LEFT JOIN reach r ON r.graph_id = g.graph_id
"""
)

FRONTIER_GROWTH_PER_GRAPH = (
    GRAPH_DISTANCES
    + """,
longest AS (SELECT graph_id, max(hops) AS dmax FROM d GROUP BY graph_id),
grid AS (SELECT graph_id, r FROM longest, range(1, dmax + 1) t(r))
SELECT g.graph_id, g.r::INTEGER AS round,
       count(d.hops) FILTER (WHERE d.hops = g.r + 1)::BIGINT AS new_pairs,
       count(d.hops) FILTER (WHERE d.hops <= g.r + 1)::BIGINT AS total_pairs
FROM grid g JOIN d ON d.graph_id = g.graph_id
GROUP BY g.graph_id, g.r
"""
)
