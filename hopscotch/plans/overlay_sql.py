"""Expected-result SQL (DuckDB dialect) for the jobs about the overlay's shape and history.

The statements follow every path or take out every peer in turn, so they suit small tables.
"""

from hopscotch.plans.reachability_sql import EDGE_SET_AND_DISTANCES

NEWS_FROM_PEER_2 = """
WITH RECURSIVE
c AS (SELECT DISTINCT src, dst, seen_at FROM links WHERE src IS NOT NULL AND dst <> 2 AND seen_at IS NOT NULL),
news(peer, held_from) AS (
  SELECT dst, seen_at FROM c WHERE src = 2
  UNION
  SELECT c.dst, c.seen_at FROM news JOIN c ON c.src = news.peer AND c.seen_at >= news.held_from
)
SELECT peer, min(held_from) AS arrived_at FROM news GROUP BY peer
"""

# For every peer that is taken out (``gone``), the peers that 2 still reaches.
GATEWAYS_FROM_PEER_2 = """
WITH RECURSIVE
e AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst AND dst <> 2),
reached(peer) AS (SELECT dst FROM e WHERE src = 2 UNION SELECT e.dst FROM reached JOIN e ON e.src = reached.peer),
without(gone, peer) AS (
  SELECT peer, 2::BIGINT FROM reached
  UNION
  SELECT w.gone, e.dst FROM without w JOIN e ON e.src = w.peer WHERE e.dst <> w.gone
),
gates AS (
  SELECT g.peer AS gate, p.peer FROM reached g JOIN reached p ON g.peer <> p.peer ANTI JOIN without w ON w.gone = g.peer AND w.peer = p.peer
  UNION ALL
  SELECT 2::BIGINT, peer FROM reached
),
behind AS (SELECT gate, count(*) AS n FROM gates GROUP BY gate),
before AS (SELECT peer, count(*) AS n FROM gates GROUP BY peer)
SELECT g.peer, arg_max(g.gate, coalesce(b.n, 0)) AS gateway, coalesce(any_value(behind.n), 0)::BIGINT AS n_behind
FROM gates g LEFT JOIN before b ON b.peer = g.gate LEFT JOIN behind ON behind.gate = g.peer
GROUP BY g.peer
"""

LINKS_WITHOUT_SURPLUS = EDGE_SET_AND_DISTANCES + """,
peers AS (SELECT src AS peer FROM e UNION SELECT dst FROM e),
groups AS (
  SELECT p.peer, least(p.peer, coalesce(min(a.dst), p.peer)) AS least_peer, count(a.dst) AS others
  FROM peers p LEFT JOIN (SELECT a.src, a.dst FROM d a JOIN d b ON a.src = b.dst AND a.dst = b.src AND a.src <> a.dst) a ON a.src = p.peer
  GROUP BY p.peer),
above AS (
  SELECT d.src AS a, d.dst AS b FROM d
  JOIN groups g ON g.peer = d.src AND g.least_peer = d.src JOIN groups h ON h.peer = d.dst AND h.least_peer = d.dst
  WHERE d.src <> d.dst)
SELECT peer AS src, coalesce(lead(peer) OVER (PARTITION BY least_peer ORDER BY peer), least_peer) AS dst FROM groups WHERE others > 0
UNION ALL
SELECT e.src, e.dst FROM e JOIN groups g ON g.peer = e.src WHERE e.src = e.dst AND g.others = 0
UNION ALL
SELECT a, b FROM above x WHERE NOT EXISTS (SELECT 1 FROM above y JOIN above z ON y.b = z.a WHERE y.a = x.a AND z.b = x.b)
"""

PAIRS_BY_PING_THEN_PONGS = """
WITH RECURSIVE
s AS (SELECT DISTINCT src, dst, via FROM links WHERE src IS NOT NULL AND dst IS NOT NULL AND via IN ('ping', 'pong')),
p(src, dst) AS (
  SELECT src, dst FROM s WHERE via = 'ping'
  UNION
  SELECT p.src, s.dst FROM p JOIN s ON s.src = p.dst AND s.via = 'pong'
)
SELECT src, dst FROM p
"""

NEIGHBOURS_AND_TRIANGLES = """
WITH e AS (SELECT DISTINCT src, dst FROM links WHERE src IS NOT NULL AND dst IS NOT NULL),
n AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
t AS (SELECT x.a AS peer, count(*) AS n FROM n x JOIN n y ON x.b = y.a JOIN n z ON y.b = z.a AND z.b = x.a WHERE x.b < y.b GROUP BY x.a)
SELECT p.peer, (SELECT count(*) FROM n WHERE n.a = p.peer)::BIGINT AS n_neighbours, coalesce(t.n, 0)::BIGINT AS n_triangles
FROM (SELECT src AS peer FROM e UNION SELECT dst FROM e) p LEFT JOIN t ON t.peer = p.peer
"""

# A link is live after a batch if its last notice up to then is a sighting; withdrawals come last in their batch.
LIVE_SPANS = """
WITH n AS (
  SELECT graph_id, src, dst, batch_id, true AS live FROM links WHERE src IS NOT NULL AND dst IS NOT NULL
  UNION ALL
  SELECT graph_id, src, dst, batch_id, false FROM link_withdrawals WHERE src IS NOT NULL AND dst IS NOT NULL),
b AS (SELECT graph_id, src, dst, batch_id, bool_and(live) AS live FROM n GROUP BY ALL),
starts AS (
  SELECT * FROM b WHERE live AND NOT coalesce((
    SELECT arg_max(o.live, o.batch_id) FROM b o
    WHERE o.graph_id = b.graph_id AND o.src = b.src AND o.dst = b.dst AND o.batch_id < b.batch_id), false))
SELECT s.graph_id, s.src, s.dst, s.batch_id AS from_batch, min(o.batch_id) AS to_batch
FROM starts s LEFT JOIN b o ON o.graph_id = s.graph_id AND o.src = s.src AND o.dst = s.dst AND o.batch_id > s.batch_id AND NOT o.live
GROUP BY ALL
"""
