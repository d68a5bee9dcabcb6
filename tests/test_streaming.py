"""Continuous ingest: files landing in two rounds, with a stop in between,
give the same tables as the batch job, and no alert is raised twice."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from squall.operators import clean as CLN
from squall.plans.reference_sql import CLEAN_OBSERVATIONS, DAILY_PEAK_GUSTS, STORM_ALERTS
from squall.sources import sinks as SK
from squall.sources import storage
from squall.sources.storage import materialize
from squall.sources.tables import Tables
from squall.streaming import ingest as IN
from tests.compare import assert_same
from tests.conftest import data_dir


@pytest.mark.parametrize("period", ["year", "month"])
def test_restart_resumes_without_loss_or_repeats(spark, period):
    d = data_dir("odd")
    t = Tables(spark, d)
    obs = t.minute_obs
    root = tempfile.mkdtemp(prefix="squall-stream-")
    paths = IN.IngestPaths(landing=f"{root}/landing", root=root, period=period)
    # land the files in two rounds: first those received before the median
    # receipt time, then the rest (including the redelivered, corrected files)
    cut = obs.agg(F.percentile(F.unix_timestamp("received_at"), 0.5)).first()[0]
    early = obs.filter(F.unix_timestamp("received_at") <= cut)
    late = obs.filter(F.unix_timestamp("received_at") > cut)
    early.repartition(4, "source_file").write.mode("append").parquet(paths.landing)
    IN.run_ingest(spark, paths, obs.schema, t.stations, peaks=True, alerts=True, files_per_batch=2)
    late.repartition(4, "source_file").write.mode("append").parquet(paths.landing)
    IN.run_ingest(spark, paths, obs.schema, t.stations, peaks=True, alerts=True, files_per_batch=2)
    # a third start finds nothing new and changes nothing
    IN.run_ingest(spark, paths, obs.schema, t.stations, peaks=True, alerts=True, files_per_batch=2)

    assert_same(IN.read_clean(spark, paths), CLEAN_OBSERVATIONS, d)
    assert_same(IN.read_peaks(spark, paths), DAILY_PEAK_GUSTS, d)
    assert_same(IN.read_alerts(spark, paths), STORM_ALERTS, d)
    log = IN.read_alert_log(spark, paths)
    assert log.count() == log.select("station_id", "date").distinct().count()


def test_continuous_query_picks_up_new_files(spark):
    d = data_dir("sf0.001")
    t = Tables(spark, d)
    obs = t.minute_obs
    root = tempfile.mkdtemp(prefix="squall-stream-")
    paths = IN.IngestPaths(landing=f"{root}/landing", root=root)
    obs.repartition(2).write.parquet(paths.landing)
    q = IN.start_ingest(spark, paths, obs.schema, t.stations, every="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    assert_same(IN.read_clean(spark, paths), CLEAN_OBSERVATIONS, d)


def _merge_repeats(spark, root):
    """Merges 1000 minutes, each twice, into a new table; the later copy has the gust 2."""
    rows = spark.range(2000).selectExpr(
        "1 AS station_id", "timestampadd(MINUTE, id % 1000, timestamp_ntz'2020-01-01 00:00:00') AS ts",
        "1.0D + id div 1000 AS windgust", "id div 1000 AS received").withColumn("date", F.to_date("ts"))
    SK.upsert_partitions(spark, f"{root}/table", materialize(rows, f"{root}/rows"), ["station_id", "ts"], "received",
                         rows.columns, staging=f"{root}/staging", year_of="date")
    return SK.read_dataset(spark, f"{root}/table", rows.columns)


def test_first_merge_takes_repeated_rows_and_writes_them_once(spark, tmp_path):
    table = _merge_repeats(spark, tmp_path)
    assert table.count() == 1000 and table.where("windgust <> 2").count() == 0
    assert not (tmp_path / "staging").exists()


def test_ranges_of_a_merge_do_not_grow_with_the_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_RANGE", 100, raising=False)
    assert len(_merge_repeats(spark, tmp_path).inputFiles()) > 10


def test_ranges_of_the_clean_table_do_not_grow_with_the_input(spark, monkeypatch):
    t = Tables(spark, data_dir("sf0.001"))
    monkeypatch.setattr(storage, "ROWS_PER_RANGE", t.minute_obs.count() // 20, raising=False)
    assert CLN.clean_observations(t.minute_obs, t.stations).rdd.getNumPartitions() >= 20


def test_no_quality_flag_is_shuffled_into_the_clean_table(spark):
    t = Tables(spark, data_dir("sf0.001"))
    plan = CLN.clean_observations(t.minute_obs, t.stations)._jdf.queryExecution().optimizedPlan().toString()
    after, shuffle, before = plan.partition("RepartitionByExpression")
    assert shuffle and "windgustq" in before and "windgustq" not in after
