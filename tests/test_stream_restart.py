"""Streams stopped and restarted from their checkpoint lose no row and repeat none."""

import datetime as dt
from candyflow.schema import CRUSH_LOG
from candyflow.streaming import sinks, sources
from stream_input import add_batch, land_batches

SCHEMA = "event_id bigint, ts timestamp, user string, candy struct<color:string,deco:string>, time_us bigint, batch_id bigint"


def rows_for(batch_id: int, n: int):
    t = dt.datetime(2026, 3, 2) + dt.timedelta(minutes=5 * batch_id)
    return [(batch_id * 100 + i, t, f"p{i % 3}", ("RED" if i % 2 else "BLUE", "PLAIN"), 0, batch_id) for i in range(n)]


def test_archive_lands_each_row_once_across_restarts(spark, tmp_path):
    land_batches(spark, str(tmp_path), [rows_for(b, 4) for b in range(3)], SCHEMA)
    landing = str(tmp_path / "landing")
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    sinks.finish(sinks.append_parquet(sources.file_stream(spark, landing, CRUSH_LOG, 1), out, ck))
    add_batch(spark, str(tmp_path), 3, rows_for(3, 4), SCHEMA)
    add_batch(spark, str(tmp_path), 4, rows_for(4, 4) + rows_for(4, 1), SCHEMA)
    sinks.finish(sinks.append_parquet(sources.file_stream(spark, landing, CRUSH_LOG, 1), out, ck))
    sinks.finish(sinks.append_parquet(sources.file_stream(spark, landing, CRUSH_LOG, 1), out, ck))
    stored = sinks.read_appended(spark, out, CRUSH_LOG)
    assert stored.count() == 21
    assert stored.groupBy("event_id").count().where("count > 1").count() == 1
