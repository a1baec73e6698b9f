"""Reference SQL for the graph queries, in DuckDB's dialect.

Each constant states, over a view ``edge_lines``, what one query returns.  The
tests run them in DuckDB and compare with the Spark results.  They are plain,
slow restatements (a recursive reachability closure, an unrolled rank
recursion), kept for checking, not for production use.
"""

# Parsed edges of graphs without a bad line.
EDGES = r"""
WITH t AS (
  SELECT line_id, graph, file, line_no, value,
         regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text
  FROM edge_lines),
d AS (SELECT *, regexp_split_to_array(text, '[ \t\r\n\x0B\x0C]+') AS tok
      FROM t WHERE text <> '' AND NOT starts_with(text, '#')),
p AS (SELECT *,
        CASE WHEN regexp_full_match(tok[1], '[+-]?[0-9]+') THEN TRY_CAST(tok[1] AS BIGINT) END AS src,
        CASE WHEN len(tok) >= 2 AND regexp_full_match(tok[2], '[+-]?[0-9]+')
             THEN TRY_CAST(tok[2] AS BIGINT) END AS dst
      FROM d),
b AS (SELECT *, CASE WHEN len(tok) < 2 THEN 'too_few_tokens'
                     WHEN src IS NULL OR dst IS NULL THEN 'not_a_long' END AS reason FROM p)
SELECT graph, line_id, src, dst FROM b
WHERE reason IS NULL AND graph NOT IN (SELECT graph FROM b WHERE reason IS NOT NULL)
"""

BAD_EDGE_LINES = EDGES.replace(
    "SELECT graph, line_id, src, dst FROM b\nWHERE reason IS NULL AND graph NOT IN (SELECT graph FROM b WHERE reason IS NOT NULL)",
    "SELECT line_id, graph, file, line_no, value, reason FROM b WHERE reason IS NOT NULL",
)

GRAPH_VERTICES = f"""
WITH e AS ({EDGES})
SELECT DISTINCT graph, unnest([src, dst]) AS "vertexId" FROM e
"""

# Reachability closure from every vertex that is the smallest of its
# neighbourhood; the smallest reaching root is the label.
CONNECTED_COMPONENTS = f"""
WITH RECURSIVE e AS ({EDGES}),
u AS (SELECT graph, src AS a, dst AS b FROM e UNION SELECT graph, dst, src FROM e),
reach(graph, id, root) AS (
  SELECT graph, a, a FROM u GROUP BY graph, a HAVING a <= min(b)
  UNION
  SELECT u.graph, u.b, r.root FROM reach r JOIN u ON u.graph = r.graph AND u.a = r.id WHERE r.root < u.b)
SELECT graph, id AS "vertexId", min(root) AS "componentId" FROM reach GROUP BY graph, id
"""

VERTEX_DEGREES = f"""
WITH e AS ({EDGES}),
v AS (SELECT DISTINCT graph, unnest([src, dst]) AS vid FROM e)
SELECT v.graph, v.vid AS "vertexId",
  (SELECT count(*) FROM e WHERE e.graph = v.graph AND e.dst = v.vid)::BIGINT AS "inDegree",
  (SELECT count(*) FROM e WHERE e.graph = v.graph AND e.src = v.vid)::BIGINT AS "outDegree",
  (SELECT count(*) FROM e WHERE e.graph = v.graph AND e.src = v.vid AND e.dst = v.vid)::BIGINT AS "selfLoops"
FROM v
"""

EDGE_WEIGHTS = f"""
WITH e AS ({EDGES})
SELECT graph, line_id, src, dst, 1.0e0 / count(*) OVER (PARTITION BY graph, src) AS weight FROM e
"""


def pagerank_sql(num_iter: int = 20, reset_prob: float = 0.15) -> str:
    """The rank recursion unrolled into one materialised step per round."""
    p = repr(float(reset_prob)) + "e0" if "e" not in repr(float(reset_prob)) else repr(float(reset_prob))
    q = f"(1.0e0 - {p})"
    steps = [
        f"e AS ({EDGES})",
        "v AS (SELECT DISTINCT graph, unnest([src, dst]) AS vid FROM e)",
        "w AS (SELECT graph, src, dst, 1.0e0 / count(*) OVER (PARTITION BY graph, src) AS w FROM e)",
        "r0 AS MATERIALIZED (SELECT graph, vid, 1.0e0 AS r FROM v)",
    ]
    for i in range(1, num_iter + 1):
        steps.append(
            f"r{i} AS MATERIALIZED (SELECT v.graph, v.vid, {p} + {q} * coalesce(s.c, 0.0e0) AS r FROM v "
            f"LEFT JOIN (SELECT w.graph, w.dst, sum(w.w * r.r) AS c FROM w JOIN r{i - 1} r "
            f"ON r.graph = w.graph AND r.vid = w.src GROUP BY w.graph, w.dst) s "
            f"ON s.graph = v.graph AND s.dst = v.vid)"
        )
    last = f"r{num_iter}"
    return (
        "WITH " + ",\n".join(steps) + "\n"
        f"SELECT graph, vid AS \"vertexId\", r * count(*) OVER (PARTITION BY graph) / "
        f"sum(r) OVER (PARTITION BY graph) AS rank FROM {last}"
    )


PAGERANK = pagerank_sql()

EDGE_LINE_FILTER = r"""
WITH t AS (SELECT line_id, graph, regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS text FROM edge_lines)
SELECT line_id, graph, text FROM t WHERE text <> '' AND NOT starts_with(text, '#')
"""

_GOOD_GRAPHS = f"""
good AS (SELECT DISTINCT graph FROM edge_lines
         WHERE graph NOT IN (SELECT graph FROM ({BAD_EDGE_LINES}) bad_lines))
"""

COMPONENT_SIZES = f"""
WITH labels AS ({CONNECTED_COMPONENTS})
SELECT graph, "componentId", count(*)::BIGINT AS size FROM labels GROUP BY graph, "componentId"
"""

COMPONENT_COUNT = f"""
WITH labels AS ({CONNECTED_COMPONENTS}), {_GOOD_GRAPHS},
c AS (SELECT graph, count(DISTINCT "componentId")::BIGINT AS n FROM labels GROUP BY graph)
SELECT good.graph, coalesce(c.n, 0)::BIGINT AS "componentCount" FROM good LEFT JOIN c USING (graph)
"""

COMPONENT_COUNT_CHECK = f"""
WITH counts AS ({COMPONENT_COUNT})
SELECT graph, 1::BIGINT AS expected, "componentCount" AS found, "componentCount" = 1 AS ok FROM counts
"""

COMPONENTS_BY_SIZE = f"""
WITH sizes AS ({COMPONENT_SIZES})
SELECT graph, "componentId", size,
       row_number() OVER (PARTITION BY graph ORDER BY size DESC, "componentId")::BIGINT AS position
FROM sizes
"""

COMPONENT_SIZE_HISTOGRAM = f"""
WITH sizes AS ({COMPONENT_SIZES})
SELECT graph, size, count(*)::BIGINT AS components FROM sizes GROUP BY graph, size
"""

DEGREE_DISTRIBUTION = f"""
WITH d AS ({VERTEX_DEGREES}),
u AS (SELECT graph, 'in' AS direction, "inDegree" AS degree FROM d
      UNION ALL SELECT graph, 'out', "outDegree" FROM d
      UNION ALL SELECT graph, 'total', "inDegree" + "outDegree" FROM d)
SELECT graph, direction, degree::BIGINT AS degree, count(*)::BIGINT AS vertices FROM u GROUP BY ALL
"""

HUB_VERTICES = f"""
WITH e AS ({EDGES}),
ends AS (SELECT graph, src AS v FROM e UNION ALL SELECT graph, dst FROM e),
deg AS (SELECT graph, v, count(*) AS degree FROM ends GROUP BY ALL),
ec AS (SELECT graph, count(*) AS edges FROM e GROUP BY graph),
ranked AS (SELECT graph, v, degree, row_number() OVER (PARTITION BY graph ORDER BY degree DESC, v) AS position FROM deg)
SELECT ranked.graph, position::BIGINT AS position, v AS "vertexId", degree::BIGINT AS degree,
       degree::DOUBLE / (2 * edges) AS "edgeShare"
FROM ranked JOIN ec USING (graph) WHERE position <= 20
"""

RANK_SUMMARY = f"""
WITH r AS ({PAGERANK}), {_GOOD_GRAPHS},
s AS (SELECT graph, count(*)::BIGINT AS vertices, sum(rank) AS "sumRank" FROM r GROUP BY graph)
SELECT good.graph, coalesce(vertices, 0)::BIGINT AS vertices, coalesce("sumRank", 0.0e0) AS "sumRank"
FROM good LEFT JOIN s USING (graph)
"""


GRAPH_PROFILE = f"""
WITH e AS ({EDGES}),
lines AS (SELECT graph, count(*)::BIGINT AS n FROM edge_lines GROUP BY graph),
data AS (SELECT graph, count(*)::BIGINT AS n FROM ({EDGE_LINE_FILTER}) d GROUP BY graph),
bad AS (SELECT graph, count(*)::BIGINT AS n FROM ({BAD_EDGE_LINES}) b GROUP BY graph),
es AS (SELECT graph, count(*)::BIGINT AS edges, count(*) FILTER (src = dst)::BIGINT AS loops,
              (count(*) - count(DISTINCT (src, dst)))::BIGINT AS repeats FROM e GROUP BY graph),
deg AS (SELECT graph, count(*)::BIGINT AS vertices, count(*) FILTER ("inDegree" = 0)::BIGINT AS sources,
               count(*) FILTER ("outDegree" = 0)::BIGINT AS sinks FROM ({VERTEX_DEGREES}) d GROUP BY graph),
comp AS (SELECT graph, count(*)::BIGINT AS components, max(size)::BIGINT AS largest
         FROM ({COMPONENT_SIZES}) s GROUP BY graph)
SELECT lines.graph, lines.n AS lines, coalesce(data.n, 0)::BIGINT AS "dataLines", coalesce(bad.n, 0)::BIGINT AS "badLines",
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(edges, 0) END::BIGINT AS edges,
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(loops, 0) END::BIGINT AS "selfLoops",
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(repeats, 0) END::BIGINT AS "repeatedEdges",
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(vertices, 0) END::BIGINT AS vertices,
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(sources, 0) END::BIGINT AS sources,
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(sinks, 0) END::BIGINT AS sinks,
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(components, 0) END::BIGINT AS components,
  CASE WHEN coalesce(bad.n, 0) = 0 THEN coalesce(largest, 0) END::BIGINT AS "largestComponent"
FROM lines LEFT JOIN data USING (graph) LEFT JOIN bad USING (graph) LEFT JOIN es USING (graph)
  LEFT JOIN deg USING (graph) LEFT JOIN comp USING (graph)
"""

TRIANGLE_COUNT = f"""
WITH e AS ({EDGES}),
v AS (SELECT DISTINCT graph, unnest([src, dst]) AS x FROM e),
n AS (SELECT DISTINCT graph, src AS x, dst AS y FROM e WHERE src <> dst UNION SELECT DISTINCT graph, dst, src FROM e WHERE src <> dst),
deg AS (SELECT graph, x, count(*) AS k FROM n GROUP BY ALL),
tri AS (SELECT a.graph, a.x, count(*) AS t FROM n a JOIN n b ON a.graph = b.graph AND a.y = b.x
        JOIN n c ON c.graph = a.graph AND c.x = a.x AND c.y = b.y WHERE a.y < b.y GROUP BY ALL)
SELECT v.graph, v.x AS "vertexId", coalesce(k, 0)::BIGINT AS neighbours, coalesce(t, 0)::BIGINT AS triangles,
  CASE WHEN k > 1 THEN 2.0e0 * coalesce(t, 0) / (k * (k - 1)) END AS clustering
FROM v LEFT JOIN deg USING (graph, x) LEFT JOIN tri USING (graph, x)
"""

GRAPH_IMPORT = EDGES.replace(
    "SELECT graph, line_id, src, dst FROM b\nWHERE reason IS NULL AND graph NOT IN (SELECT graph FROM b WHERE reason IS NOT NULL)",
    "SELECT graph, src, dst, count(*) AS copies FROM b WHERE reason IS NULL GROUP BY graph, src, dst",
)
