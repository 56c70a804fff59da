"""SQL statements of the item-stream jobs' results, over the tables registered as views under their names."""

from trisketch.plans.defaults import DEPTH, LEFT, PHI, REPORT_THRESHOLD, RIGHT, STEP_SECONDS, SWEEP_SHAPES, TOP_K, WIDTH, WINDOW_SECONDS
from trisketch.plans.graph_sql import modular_hash_sql

_STRIP = "regexp_replace(value, '^[ \\t\\r\\n]+|[ \\t\\r\\n]+$', '', 'g')"

PARSED_ITEMS_CTE = f"""dl AS (SELECT DISTINCT line_id, port, arrived_at, value FROM item_lines),
pl AS (SELECT CAST(port AS INTEGER) AS port, line_id, date_trunc('second', arrived_at) AS batch_start, value,
              {_STRIP} AS s FROM dl),
parsed AS (SELECT port, line_id, batch_start, value,
                  CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END AS item,
                  CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') AND try_cast(s AS BIGINT) IS NOT NULL THEN NULL
                       WHEN s = '' THEN 'blank'
                       WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN 'out_of_range'
                       ELSE 'not_integer' END AS reason
           FROM pl),
items AS (SELECT port, line_id, batch_start, item FROM parsed WHERE reason IS NULL)"""

_IN_RANGE = f"inr AS (SELECT port, line_id, item FROM items WHERE item BETWEEN {LEFT} AND {RIGHT})"
_FREQS = f"{_IN_RANGE}, fr AS (SELECT port, item, count(*) AS freq FROM inr GROUP BY ALL)"
_PORTS = "ports AS (SELECT DISTINCT port FROM items)"

READ_ITEM_LINES_SQL = f"WITH {PARSED_ITEMS_CTE} SELECT port, line_id, batch_start, item FROM items"

ITEM_LINE_QUARANTINE_SQL = f"WITH {PARSED_ITEMS_CTE} SELECT port, line_id, batch_start, value, reason FROM parsed WHERE reason IS NOT NULL"

ITEM_BATCHES_SQL = f"""
WITH {PARSED_ITEMS_CTE},
raw AS (SELECT CAST(port AS INTEGER) AS port, date_trunc('second', arrived_at) AS batch_start, count(*) AS n_rows,
               count(DISTINCT line_id) AS n_lines FROM item_lines GROUP BY ALL),
it AS (SELECT port, batch_start, count(*) AS n_items FROM items GROUP BY ALL)
SELECT raw.port, raw.batch_start, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_lines AS BIGINT) AS n_lines,
       CAST(n_rows - n_lines AS BIGINT) AS n_redelivered, CAST(coalesce(n_items, 0) AS BIGINT) AS n_items,
       CAST(n_lines - coalesce(n_items, 0) AS BIGINT) AS n_malformed
FROM raw LEFT JOIN it USING (port, batch_start)"""

STREAM_LENGTH_SQL = f"WITH {PARSED_ITEMS_CTE} SELECT port, CAST(count(*) AS BIGINT) AS n_items FROM items GROUP BY port"

ACCEPTED_BATCHES_SQL = f"""
WITH {PARSED_ITEMS_CTE},
b AS (SELECT port, batch_start, count(*) AS n_items FROM items GROUP BY ALL),
c AS (SELECT port, batch_start, n_items,
             coalesce(sum(n_items) OVER (PARTITION BY port ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_before
      FROM b)
SELECT port, batch_start, CAST(n_items AS BIGINT) AS n_items, CAST(n_before AS BIGINT) AS n_before
FROM c WHERE n_before < {REPORT_THRESHOLD}"""

ITEMS_IN_RANGE_SQL = f"WITH {PARSED_ITEMS_CTE}, {_IN_RANGE} SELECT port, line_id, item FROM inr"

ITEM_FREQUENCIES_SQL = f"WITH {PARSED_ITEMS_CTE}, {_FREQS} SELECT port, item, CAST(freq AS BIGINT) AS freq FROM fr"

DISTINCT_ITEMS_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_PORTS}, nd AS (SELECT port, count(*) AS n FROM fr GROUP BY port)
SELECT port, CAST(coalesce(n, 0) AS BIGINT) AS n_distinct FROM ports LEFT JOIN nd USING (port)"""

SECOND_MOMENT_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_PORTS},
n AS (SELECT port, count(*) AS n FROM inr GROUP BY port),
sq AS (SELECT port, sum(CAST(freq AS HUGEINT) * freq) AS sum_sq FROM fr GROUP BY port)
SELECT port, CAST(coalesce(n, 0) AS BIGINT) AS n, CAST(coalesce(sum_sq, 0) AS DECIMAL(38, 0)) AS sum_sq,
       CASE WHEN coalesce(n, 0) > 0 THEN CAST(sum_sq AS DOUBLE) / (CAST(n AS DOUBLE) * n) END AS f2
FROM ports LEFT JOIN n USING (port) LEFT JOIN sq USING (port)"""

_TOPK = f"""tk AS (SELECT port, item, freq, rank() OVER (PARTITION BY port ORDER BY freq DESC) AS rnk FROM fr),
top AS (SELECT port, item, freq, rnk FROM tk WHERE rnk <= {TOP_K})"""

TOP_K_ITEMS_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_TOPK}
SELECT port, item, CAST(freq AS BIGINT) AS freq, CAST(rnk AS INTEGER) AS rank FROM top"""

FREQUENCY_SPECTRUM_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}
SELECT port, CAST(freq AS BIGINT) AS freq, CAST(count(*) AS BIGINT) AS n_items FROM fr GROUP BY ALL"""


def _sketch_ctes(depth: int, width: int) -> str:
    col = modular_hash_sql("fr.item", "h.a", "h.b", width, "h.p")
    sign = f"CASE WHEN {modular_hash_sql('fr.item', 'h.sign_a', 'h.sign_b', 2, 'h.p')} = 0 THEN -1 ELSE 1 END"
    return f"""hashed AS (SELECT fr.port, fr.item, fr.freq, h.hash_id AS row, {col} AS col, {sign} AS sign
                   FROM fr, hash_params h WHERE h.hash_id < {depth}),
cells AS (SELECT port, row, col, sum(sign * freq) AS counter FROM hashed GROUP BY ALL),
est AS (SELECT h.port, h.item, h.freq, median(h.sign * c.counter) AS estimate FROM hashed h
        JOIN cells c ON c.port = h.port AND c.row = h.row AND c.col = h.col GROUP BY ALL),
rowsq AS (SELECT port, row, sum(CAST(counter AS HUGEINT) * counter) AS sq FROM cells GROUP BY ALL),
msq AS (SELECT port, median(CAST(sq AS DOUBLE)) AS m FROM rowsq GROUP BY port)"""


_SKETCH = _sketch_ctes(DEPTH, WIDTH)

ITEM_HASHES_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}
SELECT port, item, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, CAST(sign AS INTEGER) AS sign FROM hashed"""

COUNT_SKETCH_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}
SELECT port, CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, CAST(counter AS BIGINT) AS counter FROM cells"""

MERGED_COUNT_SKETCH_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}
SELECT CAST(row AS INTEGER) AS row, CAST(col AS INTEGER) AS col, CAST(sum(counter) AS BIGINT) AS counter FROM cells GROUP BY ALL"""

SKETCH_ESTIMATES_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}
SELECT port, item, CAST(estimate AS DOUBLE) AS estimate FROM est"""

SECOND_MOMENT_ESTIMATE_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}, {_PORTS}, n AS (SELECT port, count(*) AS n FROM inr GROUP BY port)
SELECT port, CAST(coalesce(n, 0) AS BIGINT) AS n,
       CASE WHEN coalesce(n, 0) > 0 THEN m / (CAST(n AS DOUBLE) * n) END AS f2_estimate
FROM ports LEFT JOIN n USING (port) LEFT JOIN msq USING (port)"""

_ERRORS = """errs AS (SELECT t.port, t.item, t.freq, CAST(e.estimate AS DOUBLE) AS estimate,
                 abs(e.estimate - t.freq) / t.freq AS rel_error
          FROM top t JOIN est e ON e.port = t.port AND e.item = t.item)"""

TOP_K_ERRORS_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}, {_TOPK}, {_ERRORS}
SELECT port, item, CAST(freq AS BIGINT) AS freq, estimate, rel_error FROM errs"""

FREQUENCY_REPORT_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}, {_TOPK}, {_ERRORS}, {_PORTS},
len AS (SELECT port, count(*) AS n_items FROM items GROUP BY port),
n AS (SELECT port, count(*) AS n FROM inr GROUP BY port),
nd AS (SELECT port, count(*) AS nd FROM fr GROUP BY port),
sq AS (SELECT port, sum(CAST(freq AS HUGEINT) * freq) AS sum_sq FROM fr GROUP BY port),
ae AS (SELECT port, avg(rel_error) AS a FROM errs GROUP BY port)
SELECT port, CAST(len.n_items AS BIGINT) AS n_items, CAST(coalesce(n.n, 0) AS BIGINT) AS n_in_range,
       CAST(coalesce(nd.nd, 0) AS BIGINT) AS n_distinct,
       CASE WHEN coalesce(n.n, 0) > 0 THEN ae.a END AS avg_rel_error,
       CASE WHEN coalesce(n.n, 0) > 0 THEN CAST(sq.sum_sq AS DOUBLE) / (CAST(n.n AS DOUBLE) * n.n) END AS f2,
       CASE WHEN coalesce(n.n, 0) > 0 THEN msq.m / (CAST(n.n AS DOUBLE) * n.n) END AS f2_estimate
FROM ports JOIN len USING (port) LEFT JOIN n USING (port) LEFT JOIN nd USING (port) LEFT JOIN sq USING (port)
LEFT JOIN ae USING (port) LEFT JOIN msq USING (port)"""

SKETCH_HEAVY_HITTERS_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}, n AS (SELECT port, count(*) AS n FROM inr GROUP BY port)
SELECT e.port, e.item, CAST(e.estimate AS DOUBLE) AS estimate, CAST(e.freq AS BIGINT) AS freq
FROM est e JOIN n USING (port) WHERE e.estimate >= {PHI} * n.n"""

SKETCH_TOP_K_ITEMS_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH},
r AS (SELECT port, item, estimate, rank() OVER (PARTITION BY port ORDER BY estimate DESC) AS rnk FROM est)
SELECT port, item, CAST(estimate AS DOUBLE) AS estimate, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= {TOP_K}"""

SKETCH_ERROR_ALL_ITEMS_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_SKETCH}
SELECT port, CAST(count(*) AS BIGINT) AS n_distinct, avg(abs(estimate - freq) / freq) AS avg_rel_error,
       max(abs(estimate - freq) / freq) AS max_rel_error, CAST(count(*) FILTER (WHERE estimate = freq) AS BIGINT) AS n_exact
FROM est GROUP BY port"""


def _sweep_part(depth: int, width: int) -> str:
    return f"""SELECT port, CAST({depth} AS INTEGER) AS depth, CAST({width} AS INTEGER) AS width, avg_rel_error, f2_estimate, f2
FROM (WITH {PARSED_ITEMS_CTE}, {_FREQS}, {_sketch_ctes(depth, width)}, {_TOPK}, {_ERRORS}, {_PORTS},
      n AS (SELECT port, count(*) AS n FROM inr GROUP BY port),
      sq AS (SELECT port, sum(CAST(freq AS HUGEINT) * freq) AS sum_sq FROM fr GROUP BY port),
      ae AS (SELECT port, avg(rel_error) AS a FROM errs GROUP BY port)
      SELECT port, CASE WHEN coalesce(n.n, 0) > 0 THEN ae.a END AS avg_rel_error,
             CASE WHEN coalesce(n.n, 0) > 0 THEN msq.m / (CAST(n.n AS DOUBLE) * n.n) END AS f2_estimate,
             CASE WHEN coalesce(n.n, 0) > 0 THEN CAST(sq.sum_sq AS DOUBLE) / (CAST(n.n AS DOUBLE) * n.n) END AS f2
      FROM ports LEFT JOIN n USING (port) LEFT JOIN sq USING (port) LEFT JOIN ae USING (port) LEFT JOIN msq USING (port))"""


SKETCH_ACCURACY_SWEEP_SQL = "\nUNION ALL\n".join(_sweep_part(d_, w_) for d_, w_ in SWEEP_SHAPES)

HOURLY_TRENDING_ITEMS_SQL = f"""
WITH {PARSED_ITEMS_CTE},
hf AS (SELECT port, date_trunc('hour', batch_start) AS h, item, count(*) AS n FROM items WHERE item BETWEEN {LEFT} AND {RIGHT} GROUP BY ALL),
ends AS (SELECT port, min(h) AS first, max(h) AS last FROM hf GROUP BY port),
both_hours AS (SELECT port, h, item, n AS freq, 0 AS freq_before FROM hf UNION ALL SELECT port, h + INTERVAL 1 HOUR, item, 0, n FROM hf),
ch AS (SELECT port, h, item, sum(freq) AS freq, sum(freq_before) AS freq_before, sum(freq) - sum(freq_before) AS change
       FROM both_hours JOIN ends USING (port) WHERE h > first AND h <= last GROUP BY ALL HAVING sum(freq) <> sum(freq_before)),
hashed AS (SELECT ch.*, p.hash_id AS row, {modular_hash_sql('ch.item', 'p.a', 'p.b', WIDTH, 'p.p')} AS col,
                  CASE WHEN {modular_hash_sql('ch.item', 'p.sign_a', 'p.sign_b', 2, 'p.p')} = 0 THEN -1 ELSE 1 END AS sign
           FROM ch, hash_params p WHERE p.hash_id < {DEPTH}),
cells AS (SELECT port, h, row, col, sum(sign * change) AS counter FROM hashed GROUP BY ALL),
est AS (SELECT a.port, a.h, a.item, median(a.sign * c.counter) AS estimate FROM hashed a
        JOIN cells c ON c.port = a.port AND c.h = a.h AND c.row = a.row AND c.col = a.col GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY port, h ORDER BY abs(change) DESC) AS rnk FROM ch)
SELECT r.port, r.h AS hour_start, r.item, CAST(r.freq AS BIGINT) AS freq, CAST(r.freq_before AS BIGINT) AS freq_before,
       CAST(r.change AS BIGINT) AS change, CAST(e.estimate AS DOUBLE) AS change_estimate, CAST(r.rnk AS INTEGER) AS rank
FROM ranked r JOIN est e USING (port, h, item) WHERE r.rnk <= {TOP_K}"""

STREAM_UNTIL_THRESHOLD_SQL = f"""
WITH {PARSED_ITEMS_CTE},
b AS (SELECT port, batch_start, count(*) AS n FROM items GROUP BY ALL),
c AS (SELECT port, batch_start, n, coalesce(sum(n) OVER (PARTITION BY port ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n_before FROM b),
a AS (SELECT port, count(*) AS n_batches, sum(n) AS n_items, max(batch_start) AS last FROM c WHERE n_before < {REPORT_THRESHOLD} GROUP BY port)
SELECT p.port, CAST({REPORT_THRESHOLD} AS BIGINT) AS threshold, CAST(coalesce(n_batches, 0) AS BIGINT) AS n_batches,
       CAST(coalesce(n_items, 0) AS BIGINT) AS n_items, coalesce(n_items, 0) >= {REPORT_THRESHOLD} AS reached,
       CASE WHEN n_items >= {REPORT_THRESHOLD} THEN last END AS reached_at
FROM (SELECT DISTINCT CAST(port AS INTEGER) AS port FROM item_lines) p LEFT JOIN a USING (port)"""

SLIDING_SECOND_MOMENT_SQL = f"""
WITH {PARSED_ITEMS_CTE},
sent AS (SELECT DISTINCT line_id, CAST(floor(epoch(coalesce(sent_at, arrived_at)) / {STEP_SECONDS}) AS BIGINT) AS pane FROM item_lines),
fr AS (SELECT i.port, s.pane - w.i AS w, i.item, count(*) AS freq FROM items i JOIN sent s USING (line_id),
              range({WINDOW_SECONDS // STEP_SECONDS}) w(i) WHERE i.item BETWEEN {LEFT} AND {RIGHT} GROUP BY ALL),
hashed AS (SELECT fr.*, p.hash_id AS row, {modular_hash_sql('fr.item', 'p.a', 'p.b', WIDTH, 'p.p')} AS col,
                  CASE WHEN {modular_hash_sql('fr.item', 'p.sign_a', 'p.sign_b', 2, 'p.p')} = 0 THEN -1 ELSE 1 END AS sign
           FROM fr, hash_params p WHERE p.hash_id < {DEPTH}),
cells AS (SELECT port, w, row, col, sum(sign * freq) AS counter FROM hashed GROUP BY ALL),
rowsq AS (SELECT port, w, row, sum(counter * counter) AS sq FROM cells GROUP BY ALL),
msq AS (SELECT port, w, median(CAST(sq AS DOUBLE)) AS m FROM rowsq GROUP BY ALL),
ex AS (SELECT port, w, sum(freq) AS n, sum(freq * freq) AS sq FROM fr GROUP BY ALL)
SELECT port, to_timestamp(w * {STEP_SECONDS}) AS window_start, CAST(n AS BIGINT) AS n,
       CAST(sq AS DOUBLE) / (CAST(n AS DOUBLE) * n) AS f2, m / (CAST(n AS DOUBLE) * n) AS f2_estimate
FROM ex JOIN msq USING (port, w)"""


PORT_OVERLAP_SQL = f"""
WITH {PARSED_ITEMS_CTE}, {_FREQS},
n AS (SELECT port, count(*) AS n FROM inr GROUP BY port),
pairs AS (SELECT a.port AS port_a, b.port AS port_b, CAST(a.n AS DOUBLE) * b.n AS draws FROM n a JOIN n b ON a.port < b.port),
common AS (SELECT a.port AS port_a, b.port AS port_b, count(*) AS n_common, sum(CAST(a.freq AS HUGEINT) * b.freq) AS s
           FROM fr a JOIN fr b ON a.item = b.item AND a.port < b.port GROUP BY ALL),
hashed AS (SELECT fr.*, p.hash_id AS row, {modular_hash_sql('fr.item', 'p.a', 'p.b', WIDTH, 'p.p')} AS col,
                  CASE WHEN {modular_hash_sql('fr.item', 'p.sign_a', 'p.sign_b', 2, 'p.p')} = 0 THEN -1 ELSE 1 END AS sign
           FROM fr, hash_params p WHERE p.hash_id < {DEPTH}),
cells AS (SELECT port, row, col, sum(sign * freq) AS counter FROM hashed GROUP BY ALL),
products AS (SELECT a.port AS port_a, b.port AS port_b, a.row, sum(a.counter * b.counter) AS s
             FROM cells a JOIN cells b ON a.row = b.row AND a.col = b.col AND a.port < b.port GROUP BY ALL),
med AS (SELECT port_a, port_b, median(CAST(coalesce(s, 0) AS DOUBLE)) AS m
        FROM (SELECT port_a, port_b, r.i AS row FROM pairs, range({DEPTH}) r(i)) LEFT JOIN products USING (port_a, port_b, row) GROUP BY ALL)
SELECT port_a, port_b, CAST(coalesce(n_common, 0) AS BIGINT) AS n_common, CAST(coalesce(s, 0) AS DOUBLE) / draws AS overlap, m / draws AS overlap_estimate
FROM pairs LEFT JOIN common USING (port_a, port_b) JOIN med USING (port_a, port_b)"""
