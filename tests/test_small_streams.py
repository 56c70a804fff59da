"""Frequency and sketch operators on small hand-built item lists with known answers."""

from __future__ import annotations

import pytest

from trisketch.functions.hashing import PRIME
from trisketch.operators import frequency as freq
from trisketch.operators import overlap, sketch
from trisketch.plans import stream_jobs

BASE = [1, 1, 1, 2, 2, 3, 3, 5, 9]


def items_of(spark, values, port=1):
    return spark.createDataFrame([(port, v) for v in values], "port int, item bigint")


def params_of(spark, rows):
    # Hash rows for the tests as (a, b, sign_a, sign_b), numbered from 0.
    data = [(i, PRIME, a, b, sa, sb) for i, (a, b, sa, sb) in enumerate(rows)]
    return spark.createDataFrame(data, "hash_id int, p bigint, a bigint, b bigint, sign_a bigint, sign_b bigint")


def cells(df):
    return {(r.row, r.col): r.counter for r in df.collect()}


def test_exact_statistics(spark):
    items = items_of(spark, BASE)
    assert freq.stream_length(items).collect()[0].n_items == 9
    m = freq.second_moment(items, 1, 5).collect()[0]
    assert m.n == 8 and int(m.sum_sq) == 18 and m.f2 == pytest.approx(18 / 64)
    assert freq.distinct_items(items, 1, 5).collect()[0].n_distinct == 4
    top = {(r.item, r.rank) for r in freq.top_k_items(items, 1, 5, 2).collect()}
    assert top == {(1, 1), (2, 2), (3, 2)}
    assert {r.item for r in freq.top_k_items(items, 1, 5, 10).collect()} == {1, 2, 3, 5}


def test_sketch_with_collisions(spark):
    p = params_of(spark, [(1, 0, 1, 0), (1, 1, 2, 1)])
    items = items_of(spark, BASE)
    assert cells(sketch.count_sketch(items, p, 1, 5, 2, 2)) == {(0, 0): -2, (0, 1): 6, (1, 0): 6, (1, 1): 2}
    est = {r.item: r.estimate for r in sketch.sketch_estimates(items, p, 1, 5, 2, 2).collect()}
    assert est[1] == 6 and est[2] == 2 and est[3] == 6
    report = sketch.frequency_report(items, p, 1, 5, 2, 2, 2).collect()[0]
    assert report.avg_rel_error == pytest.approx(1.0)
    assert report.f2_estimate == pytest.approx(40 / 64)


def test_even_depth_takes_the_mean_of_the_middle_two(spark):
    p = params_of(spark, [(1, 0, 1, 0), (2, 1, 2, 1)])
    items = items_of(spark, BASE)
    got = cells(sketch.count_sketch(items, p, 1, 5, 2, 3))
    assert got == {(0, 0): 2, (0, 1): 3, (0, 2): -1, (1, 0): 3, (1, 1): 2, (1, 2): 3}
    report = sketch.frequency_report(items, p, 1, 5, 2, 3, 2).collect()[0]
    assert report.f2_estimate == pytest.approx(18 / 64)
    assert report.avg_rel_error == pytest.approx(0.0)


def test_empty_range_gives_null_ratios(spark):
    p = params_of(spark, [(1, 0, 1, 0)])
    report = sketch.frequency_report(items_of(spark, BASE), p, 100, 200, 1, 4, 2).collect()[0]
    assert report.n_items == 9 and report.n_in_range == 0 and report.n_distinct == 0
    assert report.f2 is None and report.f2_estimate is None and report.avg_rel_error is None


def test_items_equal_modulo_p_share_cells(spark):
    p = params_of(spark, [(5, 3, 7, 1), (11, 2, 13, 4)])
    items = items_of(spark, [1, 1, 8192])
    est = {r.item: r.estimate for r in sketch.sketch_estimates(items, p, 1, 9000, 2, 16).collect()}
    assert est == {1: 3.0, 8192: 3.0}
    report = sketch.frequency_report(items, p, 1, 9000, 2, 16, 2).collect()[0]
    assert report.f2 == pytest.approx(5 / 9) and report.f2_estimate == pytest.approx(1.0)


def test_sketch_is_linear(spark):
    p = params_of(spark, [(3, 1, 5, 2), (7, 4, 9, 8), (2, 2, 3, 3)])
    a, b = items_of(spark, [1, 2, 3, 3, 40]), items_of(spark, [3, 4, 40, 41])
    whole = cells(sketch.count_sketch(a.unionByName(b), p, 0, 100, 3, 8))
    parts = sketch.merge_sketches(sketch.count_sketch(a, p, 0, 100, 3, 8).unionByName(sketch.count_sketch(b, p, 0, 100, 3, 8)))
    assert {k: v for k, v in cells(parts).items()} == whole


def test_threshold_accepts_whole_batches(spark):
    rows = [(1, b, v) for b in range(3) for v in (1, 2, 3)]
    items = spark.createDataFrame(rows, "port int, batch bigint, item bigint")
    accepted = freq.accepted_batches(items, 4, "batch")
    assert sum(r.n_items for r in accepted.collect()) == 6
    accepted = freq.accepted_batches(items, 3, "batch")
    assert sum(r.n_items for r in accepted.collect()) == 3


def test_single_stream_report_matches_grouped(spark):
    p = params_of(spark, [(1, 0, 1, 0), (1, 1, 2, 1)])
    one = stream_jobs.single_stream_report(items_of(spark, BASE).drop("port"), p, 1, 5, 2, 2, 2).collect()[0]
    grouped = sketch.frequency_report(items_of(spark, BASE), p, 1, 5, 2, 2, 2).collect()[0]
    assert one.asDict() == {k: v for k, v in grouped.asDict().items() if k != "port"}


def test_bad_parameters_are_refused(spark):
    items = items_of(spark, BASE)
    with pytest.raises(ValueError):
        freq.items_in_range(items, 5, 1)
    with pytest.raises(ValueError):
        freq.top_k_items(items, 1, 5, 0)
    with pytest.raises(ValueError):
        sketch.count_sketch(items, params_of(spark, [(1, 0, 1, 0)]), 1, 5, 33, 4)


def test_top_k_keeps_all_ties(spark):
    from trisketch.operators.frequency import top_k_by

    rows = [(1, i, 5) for i in range(50)] + [(2, 0, 9), (2, 1, 7), (2, 2, 7), (2, 3, 1)]
    got = top_k_by(spark.createDataFrame(rows, "port int, item bigint, freq bigint"), "freq", 2).collect()
    assert sorted(tuple(r) for r in got) == [(1, i, 5, 1) for i in range(50)] + [(2, 0, 9, 1), (2, 1, 7, 2), (2, 2, 7, 2)]


@pytest.mark.parametrize("depth,estimates", [(1, (1 / 2, 1 / 3, 1 / 2)), (2, (1 / 4, 0, 1 / 4))])
def test_overlap_of_ports(spark, depth, estimates):
    # Row 0 tells odd from even items, row 1 puts all into one column.
    p = params_of(spark, [(1, 0, 1, 0), (2, 0, 1, 1)])
    items = items_of(spark, [1, 1, 2]).union(items_of(spark, [2, 7], 2)).union(items_of(spark, [4], 3)).union(items_of(spark, [99], 4))
    got = sorted(map(tuple, overlap.port_overlap(items, p, 1, 9, depth, 2).collect()))
    assert [r[:3] for r in got] == [(1, 2, 1), (1, 3, 0), (2, 3, 0)]
    assert [r[3] for r in got] == pytest.approx([1 / 6, 0, 0]) and [r[4] for r in got] == pytest.approx(estimates)
