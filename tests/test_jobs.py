"""Query-level jobs: run twice under the same work folder they end with the
same tables, each run in a folder of its own, and the ingest ledger records
the processed files once per run; jobs running in parallel threads share one
build of each step; the command line writes a job's result."""

from __future__ import annotations

import glob
import os
import tempfile
from concurrent.futures import ThreadPoolExecutor

from squall.__main__ import job_names, main
from squall.plans import jobs
from squall.sources.tables import TABLES, Tables
from tests.conftest import data_dir


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_lasting_ledger_leaves_no_file_to_process(spark):
    d = data_dir("odd")
    ledger = tempfile.mkdtemp(prefix="squall-ledger-") + "/ledger"
    due = jobs.unprocessed_files(spark, d, ledger).count()
    assert due > 0
    jobs.clean_observations(spark, d, ledger=ledger)
    n = spark.read.parquet(ledger).count()
    assert jobs.unprocessed_files(spark, d, ledger).count() == 0
    jobs.clean_observations(spark, d, ledger=ledger)
    assert spark.read.parquet(ledger).count() == n == due + Tables(spark, d).ingest_ledger.count()


def test_merge_job_rerun_changes_nothing(spark):
    d = data_dir("odd")
    work = tempfile.mkdtemp(prefix="squall-job-")
    first = _rows(jobs.merge_late_files(spark, d, work_dir=work))
    assert _rows(jobs.merge_late_files(spark, d, work_dir=work)) == first


def test_command_line_writes_a_job_result(spark):
    assert "storm_catalogue" in job_names() and "flagship" in job_names()
    out = tempfile.mkdtemp(prefix="squall-cli-") + "/daily_statistics"
    main(["daily_statistics", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == jobs.daily_statistics(spark, data_dir("sf0.001")).count()


def test_concurrent_jobs_share_one_build(spark):
    folder = tempfile.mkdtemp(prefix="squall-threads-")
    for t in TABLES:
        os.symlink(os.path.join(data_dir("sf0.001"), f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    names = ["daily_peaks", "daily_statistics", "gust_ratio_classes", "event_series"]
    with ThreadPoolExecutor(4) as pool:
        counts = list(pool.map(lambda n: getattr(jobs, n)(spark, folder).count(), names))
    assert counts == [getattr(jobs, n)(spark, data_dir("sf0.001")).count() for n in names]
    run = jobs.Run.open(spark, folder)
    assert {"clean", "peaks"} <= set(run._built)
    assert len(glob.glob(f"{run.dir}/clean_observations/*")) == 1  # one attempt, built once
    assert glob.glob(f"{run.dir}/clean_observations/*/station_id=*")
