"""Estimates checked against brute-force answers computed by DuckDB over the same tables."""

import math
import os

import pytest

from candyflow.plans import batch
from compare import duck
from data_folders import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(data_root(), request.param)


def test_distinct_users_per_city_within_error(spark, folder):
    exact = dict(duck(folder).execute(
        'SELECT h.city, count(DISTINCT c."user") FROM crush_log c '
        'LEFT JOIN home_cities h ON c."user" = h."user" WHERE c."user" IS NOT NULL GROUP BY 1'
    ).fetchall())
    got = {r["city"]: r["users_est"] for r in batch.approx_distinct_users_per_city(spark, folder).collect()}
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= (1 if n < 20 else 0.05 * n), city


def test_minute_quantiles_are_within_fifteen_ranks(spark, folder):
    counts = duck(folder).execute(
        "SELECT candy.color, time_us // 60000000 AS m, count(*) FROM crush_log "
        "WHERE candy.color IN ('RED','PURPLE','ORANGE','YELLOW','BLUE','GREEN') GROUP BY 1, 2"
    ).fetchall()
    per_color: dict[str, list[int]] = {}
    for color, _, c in counts:
        per_color.setdefault(color, []).append(c)
    got = {r["color"]: r for r in batch.approx_minute_quantiles(spark, folder).collect()}
    assert set(got) == set(per_color)
    for color, cs in per_color.items():
        values = sorted(cs + [0] * (1440 - len(cs)))
        for q, name in ((0.5, "p50"), (0.95, "p95")):
            rank = math.ceil(q * 1440)
            allowed = set(values[max(0, rank - 16): rank + 15])
            assert got[color][name] in allowed, (color, name)


def test_lag_quantiles_are_within_one_percent_of_ranks(spark, folder):
    decoded = batch.decode_json(spark, folder).select("kafka_partition", "kafka_offset", "ts")
    records = {(r[0], r[1]): r[2] for r in decoded.collect()}
    lags: dict = {}
    for (p, o, msg_ts) in duck(folder).execute(
        "SELECT kafka_partition, kafka_offset, msg_ts FROM crush_messages"
    ).fetchall():
        ts = records[(p, o)]
        if ts is None:
            continue
        msg = msg_ts.replace(tzinfo=None)
        hour = msg.replace(minute=0, second=0, microsecond=0)
        lags.setdefault(hour, []).append((msg - ts).total_seconds())
    got = {r["hour"]: r for r in batch.message_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(lags)
    for hour, values in lags.items():
        values.sort()
        n = len(values)
        assert got[hour]["n"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, name in ((0.5, "p50"), (0.99, "p99")):
            rank = math.ceil(q * n)
            allowed = values[max(0, rank - 1 - slack): rank + slack]
            assert min(abs(got[hour][name] - v) for v in allowed) < 1e-6, (hour, name)
