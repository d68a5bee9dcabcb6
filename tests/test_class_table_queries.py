"""The catalogue and climatology queries are exact given a class table.
Here the class table is a made-up set of hand labels covering every daily
peak of the sf0.1 tables and of the tables with nulls and repeats, and each
query is compared with its reference SQL over the same labels."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd
import pytest

from squall.operators import catalogue as CAT
from squall.operators import climatology as CLIM
from squall.operators import extremes as EX
from squall.plans.jobs import Run
from squall.plans.reference_sql import DAILY_PEAKS, reference_sql_over_labels
from squall.sources import sinks as SK
from squall.sources.tables import TABLES
from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir

CLASSES = ["Synoptic storm", "Synoptic front", "Storm-burst", "Thunderstorm", "Front up",
           "Front down", "Spike", "Unclassified"]


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def labelled_folder(request):
    src = data_dir(request.param)
    folder = tempfile.mkdtemp(prefix="squall-labels-")
    for t in TABLES:
        if t != "storm_labels":
            os.symlink(os.path.join(src, f"{t}.parquet"), os.path.join(folder, f"{t}.parquet"))
    # made-up labels: every daily peak gets a class by a fixed rule; some
    # rows are repeated and one label names a day without a peak
    _, peaks = duckdb_rows(DAILY_PEAKS, src)
    rows = [(sid, d, CLASSES[(sid * 31 + d.day * 7 + d.month) % 8]) for sid, d, *_ in peaks]
    rows += rows[:5] + [(rows[0][0], rows[0][1].replace(year=1900), "Spike")]
    con = duckdb.connect()
    con.execute("CREATE TABLE l (stnNum INTEGER, date DATE, stormType VARCHAR)")
    con.executemany("INSERT INTO l VALUES (?, ?, ?)", rows)
    con.execute(f"COPY l TO '{os.path.join(folder, 'storm_labels.parquet')}' (FORMAT parquet)")
    return folder


@pytest.fixture(scope="module")
def run(spark, labelled_folder):
    return Run(spark, labelled_folder, job="class_table_queries", class_source="labels")


def _query(run, name):
    return {
        "storm_catalogue": lambda: run.catalogue,
        "catalogue_with_weather": lambda: run.catalogue_weather,
        "weather_crosstabs": lambda: CAT.weather_crosstabs(run.catalogue_weather),
        "classified_peaks": lambda: run.classified,
        "gust_quantiles": lambda: CLIM.gust_quantiles(run.classified),
        "seasonal_counts": lambda: CLIM.seasonal_counts(run.classified),
        "gust_histogram": lambda: CLIM.gust_histogram(run.classified),
        "gust_density": lambda: run.kde,
        "station_class_counts": lambda: run.class_counts,
        "station_storm_rates": lambda: run.rates,
        "station_storm_shares": lambda: run.shares,
        "map_quantile_classes": lambda: CLIM.quantile_classes(run.shares, "share_convective"),
    }[name]()


@pytest.mark.parametrize("name", sorted(reference_sql_over_labels()))
def test_matches_reference_sql_over_labels(run, labelled_folder, name):
    n = assert_same(_query(run, name), reference_sql_over_labels()[name], labelled_folder)
    assert n > 0


def _mle_sigma(x: np.ndarray, xi: float) -> float:
    """Brute force: the scale maximising the Pareto log-likelihood with the
    location at the smallest sample, by a dense scan then golden-section."""
    y = x - x.min()

    def nll(s):
        z = 1 + xi * y / s
        if s <= 0 or np.any(z <= 0):
            return np.inf
        return len(y) * np.log(s) + (1 / xi + 1) * np.log(z).sum()

    grid = np.geomspace(1e-3, 1e4, 20001)
    vals = np.array([nll(s) for s in grid])
    k = int(np.argmin(vals))
    lo, hi = grid[max(k - 1, 0)], grid[min(k + 1, len(grid) - 1)]
    g = (np.sqrt(5) - 1) / 2
    for _ in range(200):
        a, b = hi - g * (hi - lo), lo + g * (hi - lo)
        if nll(a) < nll(b):
            hi = b
        else:
            lo = a
    return (lo + hi) / 2


def test_tail_fits_and_derived_tables_match_brute_force(run):
    cp = run.classified.toPandas()
    cp = cp[cp.storm_group.notna()]
    years = {r["station_id"]: r["record_years"] for r in run.rates.collect()}
    fits = run.fits.toPandas()
    assert len(fits) == cp.groupby(["station_id", "storm_group"]).ngroups
    for _, f in fits.iterrows():
        x = cp[(cp.station_id == f.station_id) & (cp.storm_group == f.storm_group)].windgust.to_numpy()
        assert f.n == len(x) and f.mu == x.min()
        want_years = years.get(f.station_id)
        assert (pd.isna(f.years) and want_years is None) or f.years == want_years
        if len(np.unique(x)) < 2:
            assert pd.isna(f.sigma)
        else:
            assert f.sigma == pytest.approx(_mle_sigma(x, f.xi), rel=1e-6)
    levels = run.levels.toPandas().merge(fits, on=["station_id", "storm_group"])
    want = levels.mu + levels.sigma / levels.xi * ((levels.period * levels.n / levels.years) ** levels.xi - 1)
    assert np.allclose(levels.level, want)
    dens = EX.gpd_density(run.fits).toPandas().merge(fits, on=["station_id", "storm_group"])
    z = 1 + dens.xi * (dens.x - dens.mu) / dens.sigma
    want = np.where((dens.x >= dens.mu) & (z > 0), np.abs(z) ** (-1 / dens.xi - 1) / dens.sigma, 0.0)
    assert np.allclose(dens.density, want)
    aep = EX.annual_exceedance(run.fits).toPandas()
    per = aep[aep.storm_group != "combined"].merge(fits, on=["station_id", "storm_group"])
    z = 1 + per.xi * (per.speed - per.mu) / per.sigma
    surv = np.where(per.speed < per.mu, 1.0, np.where(z > 0, np.abs(z) ** (-1 / per.xi), 0.0))
    assert np.allclose(per.rate, per.n / per.years * surv)
    comb = aep[aep.storm_group == "combined"].set_index(["station_id", "speed"]).rate
    assert np.allclose(comb.sort_index(), per.groupby(["station_id", "speed"]).rate.sum().sort_index())
    assert np.allclose(aep.aep, 1 - np.exp(-aep.rate))


def test_station_hazard_from_frequency(run):
    freq = run.frequency.toPandas().set_index("station_id")
    levels = run.levels.toPandas()
    l100 = levels[levels.period == 100]
    for (sid, group), lv in l100.set_index(["station_id", "storm_group"]).level.items():
        col = "con_ARI100" if group == "convective" else "non_ARI100"
        assert freq.loc[sid, col] == pytest.approx(lv)
    hz = run.hazard.toPandas()
    assert hz.station_id.is_unique and not hz[["lon", "lat"]].duplicated().any()
    assert hz.conARI100.notna().all() and hz.nonARI100.notna().all()


def test_density_tail_fit_is_the_least_squares_minimum(run):
    kde = run.kde.toPandas()
    fits = EX.fit_gpd_to_density(run.kde, run.classified).toPandas()
    assert set(fits.storm_type) == set(kde.storm_type)
    for _, f in fits.iterrows():
        g = kde[kde.storm_type == f.storm_type].sort_values("x")
        x, y = g.x.to_numpy(float), g.density.to_numpy(float)
        xi, sg = np.meshgrid(np.linspace(-0.5, 0.5, 201), np.geomspace(0.5, 2000, 600))
        best = min(((EX._pdf(x, f.mu, s, a) - y) ** 2).sum() for a, s in zip(xi.ravel(), sg.ravel()))
        assert f.sse <= best * (1 + 1e-6)
        assert f.sse == pytest.approx(((EX._pdf(x, f.mu, f.sigma, f.xi) - y) ** 2).sum(), rel=1e-9)


def test_catalogue_csv_round_trip(spark, run):
    cat = run.catalogue
    path = tempfile.mkdtemp(prefix="squall-cat-") + "/storm_catalogue.csv"
    SK.export_csv(cat, path, order=["stnNum", "datetimeUTC"])
    lines = "".join(open(p).read() for p in sorted(glob.glob(path + "/part-*"))).splitlines()
    assert lines[0] == ",".join(cat.columns) and lines.count(lines[0]) == 1
    assert len(lines) == cat.count() + 1
    back = SK.read_csv_export(spark, path, cat.schema)
    assert sorted(tuple(r) for r in back.collect()) == sorted(tuple(r) for r in cat.collect())


def test_hazard_features_parse_back_exactly(run):
    hazard = {r["station_id"]: r.asDict() for r in run.hazard.collect()}
    feats = SK.point_features(run.hazard).collect()
    assert len(feats) == len(hazard) > 0
    for f in feats:
        doc = json.loads(f["feature"])
        row = hazard[f["station_id"]]
        assert doc["type"] == "Feature" and doc["geometry"]["type"] == "Point"
        assert doc["geometry"]["coordinates"] == [row["lon"], row["lat"]]
        assert doc["properties"] == {k: v for k, v in row.items() if k not in ("lon", "lat")}
