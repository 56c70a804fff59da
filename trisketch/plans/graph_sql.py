"""SQL statements of the graph jobs' results, over the tables registered as views under their names.

The triangle statements use a plain three-way self-join, an algorithm
independent of the adjacency-intersection plan they check. Parameters are the
defaults of :mod:`trisketch.plans.defaults`.
"""

from trisketch.plans.defaults import COLORS, EXACT_COLORS, HASH_ROW, RUNS, SEED, SHARED_NEIGHBOURS, SUGGESTIONS, TOP_DEGREES


def modular_hash_sql(x: str, a: str, b: str, m, p: str = "p") -> str:
    """h(x; a, b, m) = ((a*x + b) mod p) mod m with non-negative remainders."""
    return f"(((({a}) * ((({x}) % ({p}) + ({p})) % ({p})) + ({b})) % ({p})) % ({m}))"


SIMPLE_GRAPH_CTE = """simple AS (
    SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
    FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)"""

TRIANGLES_CTE = """tri AS (
    SELECT e1.graph_id, e1.u AS x, e1.v AS y, e2.v AS z
    FROM simple e1
    JOIN simple e2 ON e2.graph_id = e1.graph_id AND e2.u = e1.v
    JOIN simple e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v)"""

DEGREES_CTE = """inc AS (SELECT graph_id, u AS vertex FROM simple UNION ALL SELECT graph_id, v FROM simple),
deg AS (SELECT graph_id, vertex, count(*) AS degree FROM inc GROUP BY graph_id, vertex)"""

SIMPLE_GRAPH_SQL = f"WITH {SIMPLE_GRAPH_CTE} SELECT graph_id, u, v FROM simple"

EDGE_COUNT_SQL = """
SELECT g.graph_id, CAST(count(e.graph_id) AS BIGINT) AS n_edges
FROM graphs g LEFT JOIN edges e ON e.graph_id = g.graph_id AND e.src IS NOT NULL AND e.dst IS NOT NULL
GROUP BY g.graph_id"""

TRIANGLE_COUNT_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}
SELECT g.graph_id, CAST(count(t.graph_id) AS BIGINT) AS triangles
FROM graphs g LEFT JOIN tri t ON t.graph_id = g.graph_id GROUP BY g.graph_id"""

TRIANGLE_LIST_SQL = f"WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE} SELECT graph_id, x, y, z FROM tri"

VERTEX_DEGREES_SQL = f"WITH {SIMPLE_GRAPH_CTE}, {DEGREES_CTE} SELECT graph_id, vertex, CAST(degree AS BIGINT) AS degree FROM deg"

DEGREE_DISTRIBUTION_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {DEGREES_CTE}
SELECT graph_id, CAST(degree AS BIGINT) AS degree, CAST(count(*) AS BIGINT) AS n_vertices FROM deg GROUP BY graph_id, degree"""

TOP_DEGREE_VERTICES_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {DEGREES_CTE},
ranked AS (SELECT graph_id, vertex, degree, rank() OVER (PARTITION BY graph_id ORDER BY degree DESC) AS rnk FROM deg)
SELECT graph_id, vertex, CAST(degree AS BIGINT) AS degree, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= {TOP_DEGREES}"""

HUB_TRIANGLE_SHARE_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {DEGREES_CTE},
ranked AS (SELECT graph_id, vertex, rank() OVER (PARTITION BY graph_id ORDER BY degree DESC) AS rnk FROM deg),
hubs AS (SELECT graph_id, vertex FROM ranked WHERE rnk <= {TOP_DEGREES}),
nh AS (SELECT graph_id, count(*) AS n FROM hubs GROUP BY graph_id),
nt AS (SELECT t.graph_id, count(*) AS n,
              count(*) FILTER (WHERE hx.vertex IS NOT NULL OR hy.vertex IS NOT NULL OR hz.vertex IS NOT NULL) AS touching
       FROM tri t
       LEFT JOIN hubs hx ON hx.graph_id = t.graph_id AND hx.vertex = t.x
       LEFT JOIN hubs hy ON hy.graph_id = t.graph_id AND hy.vertex = t.y
       LEFT JOIN hubs hz ON hz.graph_id = t.graph_id AND hz.vertex = t.z
       GROUP BY t.graph_id)
SELECT g.graph_id, CAST(coalesce(nh.n, 0) AS BIGINT) AS n_hubs, CAST(coalesce(nt.n, 0) AS BIGINT) AS triangles,
       CAST(coalesce(nt.touching, 0) AS BIGINT) AS hub_triangles, CAST(nt.touching AS DOUBLE) / nt.n AS share
FROM graphs g LEFT JOIN nh USING (graph_id) LEFT JOIN nt USING (graph_id)"""

GRAPH_STATS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {DEGREES_CTE},
raw AS (SELECT graph_id, count(*) AS n_edges FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY graph_id),
ns AS (SELECT graph_id, count(*) AS n_simple FROM simple GROUP BY graph_id),
dv AS (SELECT graph_id, count(*) AS n_vertices, max(degree) AS max_degree FROM deg GROUP BY graph_id)
SELECT g.graph_id, g.name, CAST(coalesce(raw.n_edges, 0) AS BIGINT) AS n_edges,
       CAST(coalesce(ns.n_simple, 0) AS BIGINT) AS n_simple, CAST(coalesce(dv.n_vertices, 0) AS BIGINT) AS n_vertices,
       CAST(coalesce(dv.max_degree, 0) AS BIGINT) AS max_degree
FROM graphs g LEFT JOIN raw USING (graph_id) LEFT JOIN ns USING (graph_id) LEFT JOIN dv USING (graph_id)"""

EDGE_QUALITY_PROFILE_SQL = f"""
WITH {SIMPLE_GRAPH_CTE},
raw AS (SELECT graph_id, count(*) AS n_rows,
               count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS n_null,
               count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL AND src = dst) AS n_self_loops,
               count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL) AS n_set
        FROM edges GROUP BY graph_id),
ordered AS (SELECT DISTINCT graph_id, src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL),
nd AS (SELECT graph_id, count(*) AS n_distinct FROM ordered GROUP BY graph_id),
bw AS (SELECT o.graph_id, count(*) AS n_both_ways FROM ordered o
       JOIN ordered r ON r.graph_id = o.graph_id AND r.src = o.dst AND r.dst = o.src
       WHERE o.src <> o.dst GROUP BY o.graph_id),
ns AS (SELECT graph_id, count(*) AS n_simple FROM simple GROUP BY graph_id)
SELECT g.graph_id, CAST(coalesce(n_rows, 0) AS BIGINT) AS n_rows, CAST(coalesce(n_null, 0) AS BIGINT) AS n_null,
       CAST(coalesce(n_self_loops, 0) AS BIGINT) AS n_self_loops,
       CAST(coalesce(n_set, 0) - coalesce(n_distinct, 0) AS BIGINT) AS n_repeated,
       CAST(coalesce(n_both_ways, 0) AS BIGINT) AS n_both_ways, CAST(coalesce(n_simple, 0) AS BIGINT) AS n_simple
FROM graphs g LEFT JOIN raw USING (graph_id) LEFT JOIN nd USING (graph_id) LEFT JOIN bw USING (graph_id)
LEFT JOIN ns USING (graph_id)"""

_ROW_HP = f"hp AS (SELECT p, a, b FROM hash_params WHERE hash_id = {HASH_ROW})"
_RUNS = f"runs AS (SELECT hash_id AS run, p, a, b FROM hash_params WHERE hash_id < {RUNS})"

VERTEX_COLORS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {_ROW_HP},
verts AS (SELECT graph_id, u AS vertex FROM simple UNION SELECT graph_id, v FROM simple)
SELECT graph_id, vertex, CAST({modular_hash_sql('vertex', 'a', 'b', COLORS)} AS INTEGER) AS color FROM verts, hp"""

MONOCHROME_EDGES_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {_ROW_HP}
SELECT graph_id, CAST({modular_hash_sql('u', 'a', 'b', COLORS)} AS INTEGER) AS color, u, v FROM simple, hp
WHERE {modular_hash_sql('u', 'a', 'b', COLORS)} = {modular_hash_sql('v', 'a', 'b', COLORS)}"""


def _mono(cond_table: str) -> str:
    cx = modular_hash_sql("t.x", f"{cond_table}.a", f"{cond_table}.b", COLORS, f"{cond_table}.p")
    cy = modular_hash_sql("t.y", f"{cond_table}.a", f"{cond_table}.b", COLORS, f"{cond_table}.p")
    cz = modular_hash_sql("t.z", f"{cond_table}.a", f"{cond_table}.b", COLORS, f"{cond_table}.p")
    return cx, f"{cx} = {cy} AND {cy} = {cz}"


_CX, _MONO_ROW = _mono("hp")
_RX, _MONO_RUN = _mono("r")

TRIANGLES_BY_COLOR_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {_ROW_HP}
SELECT t.graph_id, CAST({_CX} AS INTEGER) AS color, CAST(count(*) AS BIGINT) AS triangles
FROM tri t, hp WHERE {_MONO_ROW} GROUP BY ALL"""

TRIANGLE_ESTIMATE_COLORS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {_ROW_HP},
mono AS (SELECT t.graph_id, count(*) AS n FROM tri t, hp WHERE {_MONO_ROW} GROUP BY t.graph_id)
SELECT g.graph_id, CAST(coalesce(mono.n, 0) * {COLORS * COLORS} AS BIGINT) AS estimate
FROM graphs g LEFT JOIN mono USING (graph_id)"""

COLOR_ESTIMATE_RUNS_CTE = f"""{_RUNS},
mono AS (SELECT t.graph_id, r.run, count(*) AS n FROM tri t, runs r WHERE {_MONO_RUN} GROUP BY t.graph_id, r.run),
est AS (SELECT g.graph_id, r.run, CAST(coalesce(mono.n, 0) * {COLORS * COLORS} AS BIGINT) AS estimate
        FROM graphs g CROSS JOIN runs r LEFT JOIN mono ON mono.graph_id = g.graph_id AND mono.run = r.run)"""

COLOR_ESTIMATE_RUNS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {COLOR_ESTIMATE_RUNS_CTE}
SELECT graph_id, CAST(run AS INTEGER) AS run, estimate FROM est"""

TRIANGLE_ESTIMATE_MEDIAN_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {COLOR_ESTIMATE_RUNS_CTE}
SELECT graph_id, CAST(trunc(median(CAST(estimate AS DOUBLE))) AS BIGINT) AS estimate FROM est GROUP BY graph_id"""

COLOR_CLASS_SIZES_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {_RUNS},
verts AS (SELECT graph_id, u AS vertex FROM simple UNION SELECT graph_id, v FROM simple),
present AS (SELECT DISTINCT graph_id FROM simple),
colours AS (SELECT CAST(range AS INTEGER) AS color FROM range({COLORS})),
nv AS (SELECT graph_id, run, {modular_hash_sql('vertex', 'a', 'b', COLORS)} AS color, count(*) AS n
       FROM verts, runs GROUP BY ALL),
ne AS (SELECT graph_id, run, {modular_hash_sql('u', 'a', 'b', COLORS)} AS color, count(*) AS n
       FROM simple, runs WHERE {modular_hash_sql('u', 'a', 'b', COLORS)} = {modular_hash_sql('v', 'a', 'b', COLORS)} GROUP BY ALL)
SELECT p.graph_id, CAST(r.run AS INTEGER) AS run, c.color, CAST(coalesce(nv.n, 0) AS BIGINT) AS n_vertices,
       CAST(coalesce(ne.n, 0) AS BIGINT) AS n_edges
FROM present p CROSS JOIN runs r CROSS JOIN colours c
LEFT JOIN nv ON nv.graph_id = p.graph_id AND nv.run = r.run AND nv.color = c.color
LEFT JOIN ne ON ne.graph_id = p.graph_id AND ne.run = r.run AND ne.color = c.color"""

EDGE_BUCKET_SQL_EXPR = f"(('0x' || substr(md5(concat_ws(':', {SEED}, u, v)), 1, 8))::BIGINT % {COLORS})"

EDGE_BUCKETS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}
SELECT graph_id, u, v, CAST({EDGE_BUCKET_SQL_EXPR} AS INTEGER) AS bucket FROM simple"""

_BUCKETED = f"""bucketed AS (SELECT graph_id, u, v, {EDGE_BUCKET_SQL_EXPR} AS bucket FROM simple),
bt AS (SELECT t.graph_id, e1.bucket FROM tri t
       JOIN bucketed e1 ON e1.graph_id = t.graph_id AND e1.u = t.x AND e1.v = t.y
       JOIN bucketed e2 ON e2.graph_id = t.graph_id AND e2.u = t.y AND e2.v = t.z
       JOIN bucketed e3 ON e3.graph_id = t.graph_id AND e3.u = t.x AND e3.v = t.z
       WHERE e1.bucket = e2.bucket AND e2.bucket = e3.bucket)"""

TRIANGLES_BY_BUCKET_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {_BUCKETED}
SELECT graph_id, CAST(bucket AS INTEGER) AS bucket, CAST(count(*) AS BIGINT) AS triangles FROM bt GROUP BY ALL"""

TRIANGLE_ESTIMATE_BUCKETS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {_BUCKETED},
n AS (SELECT graph_id, count(*) AS n FROM bt GROUP BY graph_id)
SELECT g.graph_id, CAST(coalesce(n.n, 0) * {COLORS * COLORS} AS BIGINT) AS estimate FROM graphs g LEFT JOIN n USING (graph_id)"""

_EXACT_HP = f"hp AS (SELECT p, a, b FROM hash_params WHERE hash_id = {HASH_ROW})"


def _sorted_triple(c1: str, c2: str, c3: str) -> tuple[str, str, str]:
    lo = f"least({c1}, {c2}, {c3})"
    hi = f"greatest({c1}, {c2}, {c3})"
    return lo, f"({c1} + {c2} + {c3} - {lo} - {hi})", hi


_E_CU = modular_hash_sql("u", "a", "b", EXACT_COLORS)
_E_CV = modular_hash_sql("v", "a", "b", EXACT_COLORS)
_E_T0, _E_T1, _E_T2 = _sorted_triple(_E_CU, _E_CV, "i")

COLOR_TRIPLE_EDGES_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {_EXACT_HP},
rep AS (SELECT graph_id, u, v, CAST(range AS BIGINT) AS i, a, b, p FROM simple, hp, range({EXACT_COLORS}))
SELECT graph_id, u, v, CAST(i AS INTEGER) AS i, CAST({_E_T0} AS INTEGER) AS c0, CAST({_E_T1} AS INTEGER) AS c1,
       CAST({_E_T2} AS INTEGER) AS c2
FROM rep"""

_T_CX = modular_hash_sql("t.x", "a", "b", EXACT_COLORS)
_T_CY = modular_hash_sql("t.y", "a", "b", EXACT_COLORS)
_T_CZ = modular_hash_sql("t.z", "a", "b", EXACT_COLORS)
_T0, _T1, _T2 = _sorted_triple(_T_CX, _T_CY, _T_CZ)

TRIANGLES_BY_COLOR_TRIPLE_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {_EXACT_HP}
SELECT t.graph_id, CAST({_T0} AS INTEGER) AS c0, CAST({_T1} AS INTEGER) AS c1, CAST({_T2} AS INTEGER) AS c2,
       CAST(count(*) AS BIGINT) AS triangles
FROM tri t, hp GROUP BY ALL"""

TRIANGLE_COUNT_COLORED_SQL = TRIANGLE_COUNT_SQL

COLOR_TRIPLE_LOAD_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {_EXACT_HP},
rep AS (SELECT graph_id, u, v, CAST(range AS BIGINT) AS i, a, b, p FROM simple, hp, range({EXACT_COLORS})),
keyed AS (SELECT graph_id, {_E_T0} AS c0, {_E_T1} AS c1, {_E_T2} AS c2 FROM rep),
counts AS (SELECT graph_id, c0, c1, c2, count(*) AS n FROM keyed GROUP BY ALL),
c AS (SELECT range AS c FROM range({EXACT_COLORS})),
triples AS (SELECT x.c AS c0, y.c AS c1, z.c AS c2 FROM c x, c y, c z WHERE x.c <= y.c AND y.c <= z.c),
present AS (SELECT DISTINCT graph_id FROM simple)
SELECT p.graph_id, CAST(t.c0 AS INTEGER) AS c0, CAST(t.c1 AS INTEGER) AS c1, CAST(t.c2 AS INTEGER) AS c2,
       CAST(coalesce(counts.n, 0) AS BIGINT) AS n_edges
FROM present p CROSS JOIN triples t
LEFT JOIN counts ON counts.graph_id = p.graph_id AND counts.c0 = t.c0 AND counts.c1 = t.c1 AND counts.c2 = t.c2"""

VERTEX_TRIANGLE_COUNTS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE},
member AS (SELECT graph_id, x AS vertex FROM tri UNION ALL SELECT graph_id, y FROM tri UNION ALL SELECT graph_id, z FROM tri)
SELECT graph_id, vertex, CAST(count(*) AS BIGINT) AS triangles FROM member GROUP BY ALL"""

EDGE_TRIANGLE_SUPPORT_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE},
sides AS (SELECT graph_id, x AS u, y AS v FROM tri UNION ALL SELECT graph_id, y, z FROM tri
          UNION ALL SELECT graph_id, x, z FROM tri),
n AS (SELECT graph_id, u, v, count(*) AS n FROM sides GROUP BY ALL)
SELECT s.graph_id, s.u, s.v, CAST(coalesce(n.n, 0) AS BIGINT) AS support
FROM simple s LEFT JOIN n USING (graph_id, u, v)"""

CLUSTERING_COEFFICIENTS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {DEGREES_CTE},
member AS (SELECT graph_id, x AS vertex FROM tri UNION ALL SELECT graph_id, y FROM tri UNION ALL SELECT graph_id, z FROM tri),
vt AS (SELECT graph_id, vertex, count(*) AS n FROM member GROUP BY ALL)
SELECT d.graph_id, d.vertex, CAST(d.degree AS BIGINT) AS degree, CAST(coalesce(vt.n, 0) AS BIGINT) AS triangles,
       2.0 * coalesce(vt.n, 0) / (d.degree * (d.degree - 1.0)) AS coefficient
FROM deg d LEFT JOIN vt USING (graph_id, vertex) WHERE d.degree >= 2"""

GRAPH_TRANSITIVITY_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {DEGREES_CTE},
tc AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY graph_id),
w AS (SELECT graph_id, sum(degree * (degree - 1) // 2) AS wedges FROM deg GROUP BY graph_id)
SELECT g.graph_id, CAST(coalesce(tc.n, 0) AS BIGINT) AS triangles, CAST(coalesce(w.wedges, 0) AS BIGINT) AS wedges,
       CASE WHEN coalesce(w.wedges, 0) > 0 THEN 3.0 * coalesce(tc.n, 0) / w.wedges END AS transitivity
FROM graphs g LEFT JOIN tc USING (graph_id) LEFT JOIN w USING (graph_id)"""


def graph_estimates_cte(colors: int, runs: int, seed: int, suffix: str) -> str:
    """Per-graph colouring median and bucket estimate for one colour count, over ``tri`` and ``simple``."""
    cx = modular_hash_sql("t.x", "r.a", "r.b", colors, "r.p")
    cy = modular_hash_sql("t.y", "r.a", "r.b", colors, "r.p")
    cz = modular_hash_sql("t.z", "r.a", "r.b", colors, "r.p")
    bucket = f"(('0x' || substr(md5(concat_ws(':', {seed}, u, v)), 1, 8))::BIGINT % {colors})"
    s = suffix
    return f"""runs{s} AS (SELECT hash_id AS run, p, a, b FROM hash_params WHERE hash_id < {runs}),
mono{s} AS (SELECT t.graph_id, r.run, count(*) AS n FROM tri t, runs{s} r WHERE {cx} = {cy} AND {cy} = {cz} GROUP BY ALL),
est{s} AS (SELECT g.graph_id, r.run, coalesce(mono{s}.n, 0) * {colors * colors} AS e FROM graphs g CROSS JOIN runs{s} r
           LEFT JOIN mono{s} ON mono{s}.graph_id = g.graph_id AND mono{s}.run = r.run),
med{s} AS (SELECT graph_id, CAST(trunc(median(CAST(e AS DOUBLE))) AS BIGINT) AS color_estimate FROM est{s} GROUP BY graph_id),
bk{s} AS (SELECT graph_id, u, v, {bucket} AS bucket FROM simple),
bt{s} AS (SELECT t.graph_id, count(*) AS n FROM tri t
          JOIN bk{s} e1 ON e1.graph_id = t.graph_id AND e1.u = t.x AND e1.v = t.y
          JOIN bk{s} e2 ON e2.graph_id = t.graph_id AND e2.u = t.y AND e2.v = t.z
          JOIN bk{s} e3 ON e3.graph_id = t.graph_id AND e3.u = t.x AND e3.v = t.z
          WHERE e1.bucket = e2.bucket AND e2.bucket = e3.bucket GROUP BY t.graph_id),
res{s} AS (SELECT g.graph_id, {colors} AS colors, med{s}.color_estimate,
                  CAST(coalesce(bt{s}.n, 0) * {colors * colors} AS BIGINT) AS bucket_estimate
           FROM graphs g LEFT JOIN med{s} USING (graph_id) LEFT JOIN bt{s} USING (graph_id))"""


_EXACT = "ex AS (SELECT g.graph_id, CAST(count(t.graph_id) AS BIGINT) AS exact FROM graphs g LEFT JOIN tri t USING (graph_id) GROUP BY g.graph_id)"
_RAW = "raw AS (SELECT g.graph_id, CAST(count(e.graph_id) AS BIGINT) AS n_edges FROM graphs g LEFT JOIN edges e ON e.graph_id = g.graph_id AND e.src IS NOT NULL AND e.dst IS NOT NULL GROUP BY g.graph_id)"

TRIANGLE_REPORT_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {graph_estimates_cte(COLORS, RUNS, SEED, '0')}, {_EXACT}, {_RAW}
SELECT graph_id, 'color' AS method, n_edges, CAST({COLORS} AS INTEGER) AS colors, CAST({RUNS} AS INTEGER) AS runs,
       color_estimate AS triangles FROM res0 JOIN raw USING (graph_id)
UNION ALL
SELECT graph_id, 'bucket', n_edges, CAST({COLORS} AS INTEGER), CAST(1 AS INTEGER), bucket_estimate FROM res0 JOIN raw USING (graph_id)
UNION ALL
SELECT graph_id, 'exact', n_edges, CAST({COLORS} AS INTEGER), CAST(1 AS INTEGER), exact FROM ex JOIN raw USING (graph_id)"""


def _sweep_sql() -> str:
    from trisketch.plans.defaults import SWEEP_COLORS

    ctes = ", ".join(graph_estimates_cte(c, RUNS, SEED, str(i)) for i, c in enumerate(SWEEP_COLORS))
    union = "\nUNION ALL\n".join(f"SELECT * FROM res{i}" for i in range(len(SWEEP_COLORS)))
    return f"""
WITH {SIMPLE_GRAPH_CTE}, {TRIANGLES_CTE}, {ctes}, {_EXACT}, allres AS ({union})
SELECT graph_id, CAST(colors AS INTEGER) AS colors, exact, color_estimate,
       CASE WHEN exact <> 0 THEN (color_estimate - exact) / CAST(exact AS DOUBLE) END AS color_error,
       bucket_estimate, CASE WHEN exact <> 0 THEN (bucket_estimate - exact) / CAST(exact AS DOUBLE) END AS bucket_error
FROM allres JOIN ex USING (graph_id)"""


ESTIMATE_ACCURACY_SWEEP_SQL = _sweep_sql()

LINK_SUGGESTIONS_SQL = f"""
WITH {SIMPLE_GRAPH_CTE}, near AS (SELECT graph_id, u AS a, v AS b FROM simple UNION ALL SELECT graph_id, v, u FROM simple),
shared AS (SELECT n1.graph_id, n1.a AS vertex, n2.b AS suggested, count(*) AS common FROM near n1
           JOIN near n2 ON n2.graph_id = n1.graph_id AND n2.a = n1.b AND n2.b <> n1.a GROUP BY ALL HAVING count(*) >= {SHARED_NEIGHBOURS}),
apart AS (SELECT s.* FROM shared s ANTI JOIN near n ON n.graph_id = s.graph_id AND n.a = s.vertex AND n.b = s.suggested),
ranked AS (SELECT *, row_number() OVER (PARTITION BY graph_id, vertex ORDER BY common DESC, suggested) AS rnk FROM apart)
SELECT graph_id, vertex, suggested, CAST(common AS BIGINT) AS common, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= {SUGGESTIONS}"""
