"""Physical plans as they would run on large tables: broadcasting is turned
off, so joins plan as they do when both sides are big."""

from __future__ import annotations

import pytest

from squall.operators import clean as CLN
from squall.operators import events as EV
from squall.operators import peaks as PK
from squall.plans.jobs import Run
from squall.sources import sinks as SK
from tests.conftest import data_dir


@pytest.fixture
def no_broadcast(spark):
    prev = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", prev)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_interval_join_is_an_equi_join_on_station_and_date(no_broadcast):
    r = Run(no_broadcast, data_dir("sf0.001"), job="plans")
    w = PK.peak_windows(r.clean, r.peaks, 60, 60, ["windgust"])
    plan = _plan(w)
    assert "SortMergeJoin" in plan and "NestedLoop" not in plan and "Cartesian" not in plan
    assert "obs_date" in plan.split("SortMergeJoin")[1].split("\n")[0]


def test_event_features_reuse_one_exchange(no_broadcast):
    r = Run(no_broadcast, data_dir("sf0.001"), job="plans")
    d = PK.peak_descriptions(r.clean, r.peaks)
    plan = d._jdf.queryExecution().executedPlan().toString()
    # four exchanges: both sides of the interval join, one repartition by
    # (station, peak date) that every window and aggregate then reuses, and
    # the peaks side of the final join to the aggregates
    assert plan.count("Exchange") == 4
    assert plan.count("REPARTITION_BY_COL") == 1


def test_clean_table_reads_prune_columns_and_partitions(spark):
    r = Run(spark, data_dir("sf0.001"), job="plans")
    path = r.dir + "/clean_observations"
    r.clean  # written by station and year
    df = SK.read_dataset(spark, path, ["station_id", "ts", "windgust"], stations=[1])
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "station_id" in partition_filters
    assert "ReadSchema: struct<ts:timestamp_ntz,windgust:double>" in plan


def test_clean_table_is_built_and_laid_out_in_one_shuffle(spark):
    t_obs = spark.read.parquet(data_dir("sf0.001") + "/minute_obs.parquet")
    st = spark.read.parquet(data_dir("sf0.001") + "/stations.parquet")
    plan = _plan(CLN.clean_observations(t_obs, st).sortWithinPartitions("station_id", "date", "ts"))
    shuffles = [line for line in plan.splitlines() if "Exchange" in line and "BroadcastExchange" not in line]
    assert len(shuffles) == 1 and "rangepartitioning(stnNum" in shuffles[0]


def test_strong_peaks_are_filtered_before_the_join(no_broadcast):
    r = Run(no_broadcast, data_dir("sf0.001"), job="plans")
    plan = _plan(EV.event_series(r.clean, r.peaks))
    join_side = plan.split("SortMergeJoin")[1]
    assert "(windgust" in join_side and "> 60.0" in join_side


def test_gaps_are_filled_without_frames_that_are_read_again_for_each_row(spark):
    series = spark.createDataFrame([], "station_id int, date date, tdiff int, windgust double")
    for fill in (EV.fill_within_events, EV.fill_along_stations):
        plan = fill(series, ["windgust"])._jdf.queryExecution().analyzed().toString()
        assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_the_mean_of_an_archived_event_is_not_taken_for_every_minute(spark):
    lists = ", ".join(f"{c} array<double>" for c in ("windgust", "temp", "stnp", "dewpoint"))
    archive = spark.createDataFrame([], f"stnNum int, date date, stormType string, {lists}")
    plan = EV.archive_series(archive)._jdf.queryExecution().optimizedPlan().toString()
    rows, events = plan.split("Generate", 1)
    assert "aggregate(" in events and "transform(" not in plan and "aggregate(" not in rows
