"""Holdings of overlapping intervals against a search through all of them."""

from __future__ import annotations

import random

import pytest

from tenantlab.operators import holdings


def plain_holding(intervals, key, at):
    live = [(s, i, v) for k, i, v, s, e in intervals if k == key and s <= at and (e is None or at < e)]
    return max(live)[1:] if live else (None, None)


@pytest.mark.parametrize("seed", range(3))
def test_holdings_equal_a_search_through_all_intervals(spark, seed):
    rng = random.Random(seed)
    moment = lambda: rng.choice([rng.randrange(200), 10 * rng.randrange(20)])
    # One key has a third of all intervals.
    intervals = []
    for i in range(150):
        start = moment()
        end = rng.choice([None, start + rng.choice([1, 5, 10, 50, 300]), moment()])
        intervals.append((rng.choice([0, 0, *range(1, 6)]), i, rng.choice("abc"), start, end))
    table = spark.createDataFrame(intervals, "key long, id long, value string, start long, end long")
    held = holdings.held_intervals(table, 450, 10)
    events = [(n, rng.choice([0, *range(8)]), rng.randrange(-20, 450)) for n in range(600)] + [(-1, None, 5), (-2, 1, None)]
    frame = spark.createDataFrame(events, "n long, key long, at long")
    got = {r.n: (r.id, r.value) for r in holdings.held_at(frame, held, 10).collect()}
    assert got == {n: (None, None) if None in (k, t) else plain_holding(intervals, k, t) for n, k, t in events}
    expected = []
    for key in range(6):
        values = [plain_holding(intervals, key, t)[1] for t in range(700)]
        changes = [t for t in range(700) if values[t] != (values[t - 1] if t else None)]
        expected += [(key, t, end, values[t]) for t, end in zip(changes, [*changes[1:], None])]
    order = lambda r: r[:2]
    periods = holdings.held_periods(holdings.held_intervals(table, span_seconds=10))
    assert sorted(map(tuple, periods.collect()), key=order) == sorted(expected, key=order)


def test_no_intervals(spark):
    table = spark.createDataFrame([], "key long, id long, value string, start long, end long")
    held = holdings.held_intervals(table)
    assert holdings.held_periods(held).count() == 0
    events = spark.createDataFrame([(1, 2, 3)], "n long, key long, at long")
    assert [tuple(r) for r in holdings.held_at(events, held).collect()] == [(1, 2, 3, None, None)]
