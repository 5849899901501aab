"""Profiles and sessions that a stream keeps: the same for any cut into micro-batches, any order and any stops."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from candyflow.operators import activity
from candyflow.schema import CRUSH_LOG
from candyflow.streaming import keyed, sinks, sources
from stream_input import add_batch, land_batches

SCHEMA = "event_id bigint, ts timestamp, user string, candy struct<color:string,deco:string>, time_us bigint, batch_id bigint"
START = dt.datetime(2026, 3, 2)


def crushes():
    """Five arrivals with late rows, rows without player, time or candy, and ids that are delivered again with other values."""
    draw, batches = random.Random(8), [[] for _ in range(5)]
    for event_id in range(150):
        first = draw.randrange(5)
        for batch in {first, draw.randrange(first, 5)}:
            ts = draw.choice([None, *(START + dt.timedelta(minutes=draw.randrange(2000)) for _ in range(8))])
            candy = draw.choice([None, (None, "PLAIN"), ("RED", "PLAIN"), ("BLUE", None)])
            batches[batch].append((event_id * 30_000, ts, draw.choice([None, "a", "b", "é", "A"]), candy, 0, batch))
    return batches


def kept(spark, tmp_path, batches, cut, stop_after, start, name):
    landing = land_batches(spark, str(tmp_path), batches[:stop_after], SCHEMA)
    for i in range(stop_after, len(batches) + 1):
        sinks.finish(start(sources.file_stream(spark, landing, CRUSH_LOG, cut), str(tmp_path / "run")))
        if i < len(batches):
            add_batch(spark, str(tmp_path), i, batches[i], SCHEMA)
    return keyed.latest(spark, str(tmp_path / "run"), name)


@pytest.mark.parametrize("cut, stop_after", [(1, 5), (2, 4), (None, 2)])
def test_profiles_count_each_crush_once(spark, tmp_path, cut, stop_after):
    batches, first = crushes(), {}
    for event_id, ts, user, candy, _, _ in (row for rows in batches for row in rows):
        first.setdefault(event_id, (user, ts, candy and candy[0]))
    expected = defaultdict(list)
    for user, ts, color in first.values():
        expected[user].append((ts, color))
    rows = kept(spark, tmp_path, batches, cut, stop_after, keyed.start_profiles, "profiles").collect()
    assert len(rows) == len(expected) - 1
    for r in rows:
        times = [t for t, _ in expected[r.user] if t]
        colors = Counter(c for _, c in expected[r.user] if c)
        assert (r.crushes, r.first_ts, r.last_ts, r.colors) == (len(expected[r.user]), min(times), max(times), dict(colors))


@pytest.mark.parametrize("cut, stop_after, turned", [(1, 5, True), (2, 3, False), (None, 4, True)])
def test_late_rows_extend_and_join_sessions(spark, tmp_path, cut, stop_after, turned):
    batches, times = crushes(), defaultdict(list)
    for _, ts, user, *_ in (row for rows in batches for row in rows):
        if user and ts:
            times[user].append(ts)
    expected = []
    for user, own in times.items():
        sessions = []
        for t in sorted(own):
            if not sessions or t - sessions[-1][-1] > dt.timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(t)
        expected += [(user, s[0], s[-1], int((s[-1] - s[0]).total_seconds()), len(s)) for s in sessions]
    if turned:
        batches = batches[::-1]
    rows = activity.session_report(kept(spark, tmp_path, batches, cut, stop_after, keyed.start_sessions, "sessions"))
    assert sorted(map(tuple, rows.collect())) == sorted(expected)


def test_counted_ids_take_one_file_a_block(spark, tmp_path):
    landing = land_batches(spark, str(tmp_path), crushes()[:2], SCHEMA)
    sinks.finish(keyed.start_profiles(sources.file_stream(spark, landing, CRUSH_LOG, 1), str(tmp_path / "run")))
    blocks = list((tmp_path / "run/events").glob("epoch=*/block=*"))
    assert len(blocks) > 2 and all(len(list(block.glob("*.parquet"))) == 1 for block in blocks)
