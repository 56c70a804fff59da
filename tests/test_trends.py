"""Hourly changes: hours without items, ties and an even number of sketch rows."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from statistics import median

import pytest

from trisketch.functions.hashing import PRIME
from trisketch.operators.trends import trending_items

PARAMS = [(r, PRIME, 17 + r, 5 * r, 31 + r, 3 + r) for r in range(4)]


@pytest.mark.parametrize("depth", [1, 3, 4])
def test_changes_with_gaps_and_ties(spark, depth):
    start = datetime(2024, 5, 1, 10, 59, 59, tzinfo=timezone.utc)
    hours = {0: {1: 5, 2: 1}, 1: {1: 2, 3: 3, 4: 3}, 4: {1: 2, 99: 7}, 5: {1: 2}}
    items = [(1, start + timedelta(hours=h), i) for h, found in hours.items() for i, n in found.items() for _ in range(n)]
    items += [(2, start, 1), (3, start - timedelta(hours=3), 99)]  # one hour each, or nothing in range
    params = spark.createDataFrame(PARAMS, "hash_id int, p bigint, a bigint, b bigint, sign_a bigint, sign_b bigint")
    found = trending_items(spark.createDataFrame(items, "port int, batch_start timestamp, item bigint"), params, 0, 50, depth, 3, 2)

    def estimate(changes, item):
        def hashed(x, a, b, m):
            return (a * x + b) % PRIME % m
        rows = []
        for _, _, a, b, sa, sb in PARAMS[:depth]:
            cell = sum((1 if hashed(x, sa, sb, 2) else -1) * c for x, c in changes.items() if hashed(x, a, b, 3) == hashed(item, a, b, 3))
            rows.append((1 if hashed(item, sa, sb, 2) else -1) * cell)
        return float(median(rows))

    want = []
    for h in range(1, 6):
        now, before = ({i: n for i, n in hours.get(at, {}).items() if i <= 50} for at in (h, h - 1))
        changes = {i: now.get(i, 0) - before.get(i, 0) for i in {*now, *before} if now.get(i, 0) != before.get(i, 0)}
        for item, change in changes.items():
            rank = 1 + sum(abs(c) > abs(change) for c in changes.values())
            if rank <= 2:
                hour = (start + timedelta(hours=h)).replace(minute=0, second=0, tzinfo=None)
                want.append((1, hour, item, now.get(item, 0), before.get(item, 0), change, estimate(changes, item), rank))
    assert sorted(map(tuple, found.collect())) == sorted(want)
