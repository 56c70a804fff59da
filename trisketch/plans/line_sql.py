"""SQL statements of the edge-line jobs' results, over the tables registered as views under their names."""

from trisketch.plans.defaults import COLORS, EXACT_COLORS, JOB_COLORS, JOB_RUNS, RUNS, SEED
from trisketch.plans.graph_sql import modular_hash_sql

# Strip spaces, tabs, carriage returns and line feeds from both ends.
_STRIP = "'^[ \\t\\r\\n]+|[ \\t\\r\\n]+$'"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, {_STRIP}, '', 'g')"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN try_cast({x} AS BIGINT) END"


PARSED_LINES_CTE = f"""f AS (
    SELECT line_id, graph_id, value, string_split(value, ',') AS fields,
           {_strip('string_split(value, \',\')[1]')} AS f1, {_strip('string_split(value, \',\')[2]')} AS f2
    FROM edge_lines),
parsed AS (
    SELECT line_id, graph_id, value, len(fields) AS n_fields, {_int('f1')} AS src, {_int('f2')} AS dst,
           CASE WHEN {_strip('value')} = '' THEN 'blank'
                WHEN strpos(value, ',') = 0 THEN 'one_field'
                WHEN {_int('f1')} IS NOT NULL AND {_int('f2')} IS NOT NULL THEN NULL
                WHEN regexp_full_match(f1, '[+-]?[0-9]+') AND regexp_full_match(f2, '[+-]?[0-9]+') THEN 'out_of_range'
                ELSE 'not_integer' END AS reason
    FROM f),
edges AS (SELECT graph_id, src, dst FROM parsed WHERE reason IS NULL)"""

READ_EDGE_LINES_SQL = f"WITH {PARSED_LINES_CTE} SELECT line_id, graph_id, src, dst FROM parsed WHERE reason IS NULL"

EDGE_LINE_QUARANTINE_SQL = f"WITH {PARSED_LINES_CTE} SELECT line_id, graph_id, value, reason FROM parsed WHERE reason IS NOT NULL"

LOAD_EDGE_FILES_SQL = f"WITH {PARSED_LINES_CTE} SELECT graph_id, line_id, src, dst FROM parsed WHERE reason IS NULL"

EDGE_FILE_SUMMARY_SQL = f"""
WITH {PARSED_LINES_CTE},
c AS (SELECT graph_id, count(*) AS n_lines, count(*) FILTER (WHERE reason IS NULL) AS n_valid,
             count(*) FILTER (WHERE reason = 'blank') AS n_blank, count(*) FILTER (WHERE reason = 'one_field') AS n_one_field,
             count(*) FILTER (WHERE reason = 'out_of_range') AS n_out_of_range,
             count(*) FILTER (WHERE reason = 'not_integer') AS n_not_integer,
             count(*) FILTER (WHERE reason IS NULL AND n_fields > 2) AS n_extra_fields
      FROM parsed GROUP BY graph_id)
SELECT g.graph_id, {', '.join(f'CAST(coalesce({c}, 0) AS BIGINT) AS {c}' for c in ('n_lines', 'n_valid', 'n_blank', 'n_one_field', 'n_out_of_range', 'n_not_integer', 'n_extra_fields'))}
FROM graphs g LEFT JOIN c USING (graph_id)"""

_SIMPLE = """simple AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
    FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)"""
_TRI = """tri AS (SELECT e1.graph_id, e1.u AS x, e1.v AS y, e2.v AS z FROM simple e1
    JOIN simple e2 ON e2.graph_id = e1.graph_id AND e2.u = e1.v
    JOIN simple e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v)"""
_COUNTS = "cnt AS (SELECT graph_id, count(*) AS n FROM edges GROUP BY graph_id)"


def _median_cte(colors: int, runs: int) -> str:
    cx = modular_hash_sql("t.x", "r.a", "r.b", colors, "r.p")
    cy = modular_hash_sql("t.y", "r.a", "r.b", colors, "r.p")
    cz = modular_hash_sql("t.z", "r.a", "r.b", colors, "r.p")
    return f"""runs AS (SELECT hash_id AS run, p, a, b FROM hash_params WHERE hash_id < {runs}),
mono AS (SELECT t.graph_id, r.run, count(*) AS n FROM tri t, runs r WHERE {cx} = {cy} AND {cy} = {cz} GROUP BY ALL),
est AS (SELECT g.graph_id, r.run, coalesce(mono.n, 0) * {colors * colors} AS e FROM graphs g CROSS JOIN runs r
        LEFT JOIN mono ON mono.graph_id = g.graph_id AND mono.run = r.run),
med AS (SELECT graph_id, CAST(trunc(median(CAST(e AS DOUBLE))) AS BIGINT) AS estimate FROM est GROUP BY graph_id)"""


_BUCKETS = f"""bucketed AS (SELECT graph_id, u, v, ('0x' || substr(md5(concat_ws(':', {SEED}, u, v)), 1, 8))::BIGINT % {COLORS} AS bucket FROM simple),
bt AS (SELECT t.graph_id, count(*) AS n FROM tri t
       JOIN bucketed e1 ON e1.graph_id = t.graph_id AND e1.u = t.x AND e1.v = t.y
       JOIN bucketed e2 ON e2.graph_id = t.graph_id AND e2.u = t.y AND e2.v = t.z
       JOIN bucketed e3 ON e3.graph_id = t.graph_id AND e3.u = t.x AND e3.v = t.z
       WHERE e1.bucket = e2.bucket AND e2.bucket = e3.bucket GROUP BY t.graph_id)"""

TRIANGLE_ESTIMATE_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, {_SIMPLE}, {_TRI}, {_COUNTS}, {_median_cte(COLORS, RUNS)}, {_BUCKETS}
SELECT g.graph_id, g.name, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n_edges, CAST({COLORS} AS INTEGER) AS colors,
       CAST({RUNS} AS INTEGER) AS runs, med.estimate AS color_estimate,
       CAST(coalesce(bt.n, 0) * {COLORS * COLORS} AS BIGINT) AS bucket_estimate
FROM graphs g LEFT JOIN cnt USING (graph_id) LEFT JOIN med USING (graph_id) LEFT JOIN bt USING (graph_id)"""

EXACT_TRIANGLE_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, {_SIMPLE}, {_TRI}, {_COUNTS},
tc AS (SELECT graph_id, count(*) AS n FROM tri GROUP BY graph_id)
SELECT g.graph_id, g.name, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n_edges, CAST({EXACT_COLORS} AS INTEGER) AS colors,
       CAST(coalesce(tc.n, 0) AS BIGINT) AS triangles
FROM graphs g LEFT JOIN cnt USING (graph_id) LEFT JOIN tc USING (graph_id)"""

COLOR_ESTIMATE_JOB_SQL = f"""
WITH {PARSED_LINES_CTE}, {_SIMPLE}, {_TRI}, {_COUNTS}, {_median_cte(JOB_COLORS, JOB_RUNS)}
SELECT g.graph_id, g.name, CAST(coalesce(cnt.n, 0) AS BIGINT) AS n_edges, CAST({JOB_COLORS} AS INTEGER) AS colors,
       CAST({JOB_RUNS} AS INTEGER) AS runs, med.estimate AS estimate
FROM graphs g LEFT JOIN cnt USING (graph_id) LEFT JOIN med USING (graph_id)"""

WRITE_SIMPLE_GRAPH_TEXT_SQL = """
WITH simple AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v
    FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT graph_id, CAST(u AS VARCHAR) || ',' || CAST(v AS VARCHAR) AS value FROM simple"""

MERGE_EDGES_INTO_GRAPH_SQL = f"""
WITH {PARSED_LINES_CTE},
raw AS (SELECT graph_id, src, dst FROM edges UNION ALL SELECT graph_id, src, dst FROM main.edges)
SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM raw
WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst"""

TRIANGLE_COUNT_UPDATE_SQL = f"""
WITH {PARSED_LINES_CTE},
stored AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM main.edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
arrived AS (SELECT DISTINCT graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM edges WHERE src <> dst),
merged AS (SELECT *, false AS new FROM stored UNION ALL (SELECT *, true FROM (SELECT * FROM arrived EXCEPT SELECT * FROM stored))),
tri AS (SELECT e1.graph_id, e1.new OR e2.new OR e3.new AS new FROM merged e1
        JOIN merged e2 ON e2.graph_id = e1.graph_id AND e2.u = e1.v
        JOIN merged e3 ON e3.graph_id = e1.graph_id AND e3.u = e1.u AND e3.v = e2.v),
ne AS (SELECT graph_id, count(*) AS n FROM merged WHERE new GROUP BY graph_id),
nt AS (SELECT graph_id, count(*) FILTER (WHERE NOT new) AS before, count(*) FILTER (WHERE new) AS added FROM tri GROUP BY graph_id)
SELECT g.graph_id, CAST(coalesce(ne.n, 0) AS BIGINT) AS n_new_edges, CAST(coalesce(before, 0) AS BIGINT) AS triangles_before,
       CAST(coalesce(added, 0) AS BIGINT) AS triangles_added, CAST(coalesce(before, 0) + coalesce(added, 0) AS BIGINT) AS triangles_after
FROM graphs g LEFT JOIN ne USING (graph_id) LEFT JOIN nt USING (graph_id)"""
