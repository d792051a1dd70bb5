"""Session numbering across time buckets, checked against a sequential scan."""

from __future__ import annotations

import random

import pytest

from tenantlab.operators.sessions import assign_sessions


def _sequential(rows, gap):
    """Session number per (key, tie) by walking each key's events in order."""
    out, by_key = {}, {}
    for key, epoch, tie in rows:
        by_key.setdefault(key, []).append((epoch, tie))
    for key, evs in by_key.items():
        seq, prev = 0, None
        for epoch, tie in sorted(evs):
            if prev is None or epoch - prev > gap:
                seq += 1
            out[(key, tie)] = seq
            prev = epoch
    return out


@pytest.mark.parametrize("bucket_seconds", [7, 60, 86400, None])
def test_sessions_match_sequential_scan(spark, bucket_seconds):
    rnd = random.Random(bucket_seconds)
    rows, tie = [], 0
    # One key holds most events; equal times, bucket edges and long silences are all present.
    for key, n in ((1, 400), (2, 40), (3, 1), (4, 5)):
        t = rnd.randrange(0, 50)
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 5, 9, 10, 11, 30, 200, 1000])
            tie += 1
            rows.append((key, t, tie))
    df = spark.createDataFrame(rows, "k bigint, e bigint, tie bigint")
    got = {(r.k, r.tie): r.session_seq for r in assign_sessions(df, "k", "e", "tie", 10, bucket_seconds).collect()}
    assert got == _sequential(rows, 10)
