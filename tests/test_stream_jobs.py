"""Item-stream batch jobs against their SQL statements on the stored tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from trisketch.plans import stream_jobs as jobs
from trisketch.plans import stream_sql as sql

CASES = [
    ("read_item_lines", jobs.read_item_lines, sql.READ_ITEM_LINES_SQL),
    ("item_line_quarantine", jobs.item_line_quarantine, sql.ITEM_LINE_QUARANTINE_SQL),
    ("item_batches", jobs.item_batches, sql.ITEM_BATCHES_SQL),
    ("stream_length", jobs.stream_length, sql.STREAM_LENGTH_SQL),
    ("accepted_batches", jobs.accepted_batches, sql.ACCEPTED_BATCHES_SQL),
    ("items_in_range", jobs.items_in_range, sql.ITEMS_IN_RANGE_SQL),
    ("item_frequencies", jobs.item_frequencies, sql.ITEM_FREQUENCIES_SQL),
    ("distinct_items", jobs.distinct_items, sql.DISTINCT_ITEMS_SQL),
    ("second_moment", jobs.second_moment, sql.SECOND_MOMENT_SQL),
    ("top_k_items", jobs.top_k_items, sql.TOP_K_ITEMS_SQL),
    ("frequency_spectrum", jobs.frequency_spectrum, sql.FREQUENCY_SPECTRUM_SQL),
    ("item_hashes", jobs.item_hashes, sql.ITEM_HASHES_SQL),
    ("count_sketch", jobs.count_sketch, sql.COUNT_SKETCH_SQL),
    ("merged_count_sketch", jobs.merged_count_sketch, sql.MERGED_COUNT_SKETCH_SQL),
    ("sketch_estimates", jobs.sketch_estimates, sql.SKETCH_ESTIMATES_SQL),
    ("second_moment_estimate", jobs.second_moment_estimate, sql.SECOND_MOMENT_ESTIMATE_SQL),
    ("top_k_errors", jobs.top_k_errors, sql.TOP_K_ERRORS_SQL),
    ("frequency_report", jobs.frequency_report, sql.FREQUENCY_REPORT_SQL),
    ("sketch_heavy_hitters", jobs.sketch_heavy_hitters, sql.SKETCH_HEAVY_HITTERS_SQL),
    ("sketch_top_k_items", jobs.sketch_top_k_items, sql.SKETCH_TOP_K_ITEMS_SQL),
    ("sketch_error_all_items", jobs.sketch_error_all_items, sql.SKETCH_ERROR_ALL_ITEMS_SQL),
    ("hourly_trending_items", jobs.hourly_trending_items, sql.HOURLY_TRENDING_ITEMS_SQL),
    ("port_overlap", jobs.port_overlap, sql.PORT_OVERLAP_SQL),
    ("sketch_accuracy_sweep", jobs.sketch_accuracy_sweep, sql.SKETCH_ACCURACY_SWEEP_SQL),
]


@pytest.mark.parametrize("name,job,statement", CASES, ids=[c[0] for c in CASES])
def test_stream_job_matches_sql(spark, small_dir, name, job, statement):
    assert_same(job(spark, small_dir), small_dir, statement)
