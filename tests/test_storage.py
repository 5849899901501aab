"""Parquet storage: save modes, file counts, typed reads, pushed conditions, round trips."""

import glob
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from candyflow import plans
from candyflow.plans import storage
from candyflow.schema import CRUSH_LOG
from candyflow.sources import parquet_store as P
from candyflow.sources import tables
from compare import assert_same, duck
from data_folders import sf_dir


@pytest.fixture(scope="module")
def events(spark):
    return tables.crush_log(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))


def test_new_folder_reads_back_every_row(spark, events, tmp_path):
    target = str(tmp_path / "t")
    P.write_parquet(events, target)
    assert P.same_rows(events, P.read_parquet(spark, target))


def test_save_modes_on_an_existing_folder(spark, events, tmp_path):
    target = str(tmp_path / "t")
    P.write_parquet(events, target)
    n = events.count()
    with pytest.raises(AnalysisException):
        P.write_parquet(events, target, "error")
    assert P.read_parquet(spark, target).count() == n
    P.write_parquet(events.limit(5), target, "ignore")
    assert P.read_parquet(spark, target).count() == n
    P.write_parquet(events, target, "append")
    assert P.same_rows(events.unionAll(events), P.read_parquet(spark, target))
    P.write_parquet(events, target, "overwrite")
    assert P.same_rows(events, P.read_parquet(spark, target))


def test_bad_save_mode_is_refused(events, tmp_path):
    with pytest.raises(ValueError):
        P.write_parquet(events, str(tmp_path / "t"), "upsert")


@pytest.mark.parametrize("files", [1, 3])
def test_compact_write_makes_exactly_k_files(spark, events, tmp_path, files):
    target = str(tmp_path / "t")
    P.write_parquet_files(events, target, files)
    parts = [f for f in os.listdir(target) if f.endswith(".parquet")]
    assert len(parts) == files
    assert P.same_rows(events, P.read_parquet(spark, target))


def test_declared_column_missing_from_files_reads_as_null(spark, tmp_path):
    target = str(tmp_path / "t")
    spark.createDataFrame([(1, "ann")], "event_id bigint, user string").write.parquet(target)
    row = P.read_parquet(spark, target, CRUSH_LOG).first()
    assert row["user"] == "ann" and row["candy"] is None and row["batch_id"] is None


def test_condition_runs_inside_the_scan(spark):
    path = tables.table_path(sf_dir("0.01"), "crush_log")
    df = P.read_parquet_where(spark, path, "`user` = 'cosmicmeteor' AND candy.color = 'RED'")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(user), IsNotNull(candy.color), EqualTo(user,cosmicmeteor)" in plan
    whole = P.read_parquet(spark, path).where((F.col("user") == "cosmicmeteor") & (F.col("candy.color") == "RED"))
    assert P.same_rows(df, whole)


def test_same_rows_sees_a_missing_copy(events):
    assert not P.same_rows(events, events.dropDuplicates())


def test_roundtrip_check_deletes_its_folder(spark, events, tmp_path):
    target = str(tmp_path / "rt")
    row = P.roundtrip_check(spark, events, target).first()
    assert row["same"] and row["rows_written"] == row["rows_read"] == events.count()
    assert not os.path.exists(target)


def test_materialize_keeps_the_table_cached(spark, events):
    cached, rows, parts = P.materialize(events)
    try:
        assert rows == events.count() and parts >= 1
        assert cached.storageLevel.useMemory or cached.storageLevel.useDisk
    finally:
        cached.unpersist()


@pytest.mark.parametrize("copy", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "name", [n for n in plans.sql_names() if hasattr(storage, n)]
)
def test_storage_job_matches_result_sql(spark, name, copy):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], copy)
    assert_same(getattr(storage, name)(spark, folder), duck(folder), plans.sql_text(name))


@pytest.mark.parametrize("files", [2, 7, 12, 15])
def test_every_file_gets_rows_up_to_the_row_count(spark, tmp_path, files):
    rows = spark.range(12).withColumn("same", F.lit("x"))
    target = str(tmp_path / "files")
    P.write_parquet_files(rows, target, files)
    assert len(glob.glob(f"{target}/*.parquet")) == P.data_file_count(spark, target) == min(files, 12)
    assert P.same_rows(rows, spark.read.parquet(target))


def test_clean_and_rejected_crushes_hold_every_id_once(spark, events, tmp_path):
    target = str(tmp_path / "clean")
    clean = storage.clean_crush_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), target)
    stored = spark.read.parquet(target)
    rejected = stored.where("rejected = 'true'")
    assert rejected.count() and rejected.where("reason is null").count() == 0
    assert clean.count() + rejected.count() == stored.select("event_id").distinct().count() == events.select("event_id").distinct().count()
    assert any(name.startswith("day=") for name in os.listdir(f"{target}/rejected=false"))
