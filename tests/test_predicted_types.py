"""Jobs that rest on the classifier's storm types, computed again in pandas from the
events, features and predictions that they use."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from squall.functions import constants as K
from squall.operators import peaks as PK
from squall.plans import jobs as J
from tests.conftest import data_dir

KEY = ["station_id", "date"]


@pytest.fixture(scope="module")
def run(spark):
    return J.Run.open(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def types(run):
    return run.predictions.toPandas()


def test_training_events_are_the_labelled_events_of_both_sources(spark, run):
    rows = J.training_events(spark, data_dir("sf0.01")).toPandas()
    assert not rows.duplicated(KEY).any()
    assert (rows["split"] == "test").sum() == min(200, len(rows) // 5)
    complete = set(map(tuple, run.complete.select(*KEY).distinct().toPandas().to_numpy()))
    labels = {(r.stnNum, r.date): r.stormType for r in run.t.storm_labels.toPandas().itertuples()}
    network = rows[rows["source"] == "network"]
    assert {(r.station_id, r.date): r.storm_type for r in network.itertuples()} == {k: v for k, v in labels.items() if k in complete}
    want = {}
    for r in run.t.event_archive.toPandas().itertuples():
        lists = [pd.Series(np.asarray(v, dtype=float)) for v in (r.windgust, r.temp, r.stnp, r.dewpoint)]
        if (r.stnNum, r.date) not in complete and all(len(v) == 121 and v.notna().any() for v in lists):
            filled = [v - (v.mean() if i else 0) for i, v in enumerate(lists)]
            want[r.stnNum, r.date] = [v.interpolate(limit_direction="both").to_numpy() for v in filled]
    archive = {(r.station_id, r.date): r.channels for r in rows[rows["source"] == "archive"].itertuples()}
    assert want.keys() == archive.keys() and want
    for k, channels in want.items():
        np.testing.assert_allclose(np.stack(archive[k]), np.stack(channels), atol=1e-9)


def test_held_out_events_are_scored(spark, run):
    d = data_dir("sf0.01")
    found = J.holdout_evaluation(spark, d).first()
    test = run.training_part("test").select(*KEY, F.col("storm_type").alias("observed"), "channels")
    pairs = J.CL.decision_scores(run.model, test).join(test.select(*KEY, "observed"), KEY).toPandas()
    hit = (pairs["observed"] == pairs["storm_type"]).mean()
    chance = sum((pairs["observed"] == c).mean() * (pairs["storm_type"] == c).mean() for c in set(pairs["observed"]))
    assert found["n_test"] == len(pairs) > 0 and found["accuracy"] == pytest.approx(hit) and hit > 0.7
    assert found["heidke"] == pytest.approx((hit - chance) / (1 - chance))


def test_final_types_cover_every_event_of_both_sources(spark, run):
    rows = J.final_storm_types(spark, data_dir("sf0.01")).toPandas()
    archive = run.archived.select(*KEY).toPandas()
    assert not rows.duplicated(KEY).any() and len(rows) == run.tensors.count() + len(archive)
    assert (rows["source"] == "archive").sum() == len(archive)
    known = rows[rows["observed"].notna()]
    assert len(known) == run.training.count() and (known["observed"] == known["predicted"]).mean() > 0.9


def test_profiles_and_counts_follow_the_predictions(spark, run, types):
    d = data_dir("sf0.01")
    joined = run.complete.toPandas().merge(types, on=KEY)
    want = joined.groupby(["storm_type", "tdiff"])[K.CLASSIFIER_CHANNELS].mean()
    found = J.predicted_class_profiles(spark, d).toPandas().set_index(["storm_type", "tdiff"]).sort_index()
    pd.testing.assert_frame_equal(found[K.CLASSIFIER_CHANNELS], want.sort_index(), rtol=1e-9, check_index_type=False)
    assert (found["events"] == [(types["storm_type"] == t).sum() for t, _ in found.index]).all()
    counts = J.predicted_class_counts(spark, d).toPandas()
    per = types.groupby(["station_id", "storm_type"]).size().to_dict()
    assert len(counts) == types["station_id"].nunique() * len(K.STORM_CLASSES)
    assert all(r.events == per.get((r.station_id, r.storm_type), 0) for r in counts.itertuples())


def test_predicted_spikes_keep_their_series_and_label(spark, run, types):
    rows = J.predicted_spike_review(spark, data_dir("sf0.01")).toPandas()
    spikes = types[types["storm_type"] == "Spike"][KEY]
    want = run.series.select(*KEY, "tdiff", "windgust").toPandas().merge(spikes, on=KEY)
    both = rows.merge(want, on=[*KEY, "tdiff"], suffixes=("", "_w"))
    assert len(rows) == len(want) == len(both) > 0
    np.testing.assert_array_equal(both["windgust"].to_numpy(float), both["windgust_w"].to_numpy(float))
    labels = {(r.stnNum, r.date): r.stormType for r in run.t.storm_labels.toPandas().itertuples()}
    assert all((labels.get((r.station_id, r.date)) or "") == (r.label or "") for r in rows.fillna({"label": ""}).itertuples())


def test_feature_spread_within_types_equals_numpy(spark, run, types):
    joined = run.features.toPandas().merge(types, on=KEY)
    found = J.storm_type_metrics(spark, data_dir("sf0.01")).toPandas()
    assert len(found) == joined["storm_type"].nunique() * len(PK.FEATURE_COLUMNS)
    for r in found.itertuples():
        values = joined.loc[joined["storm_type"] == r.storm_type, r.feature]
        assert (r.events, r.n) == (len(values), values.notna().sum())
        if r.n:
            np.testing.assert_allclose([r.mean, r.p5, r.p25, r.p50, r.p75, r.p95], [
                values.mean(), *np.percentile(values.dropna().astype(float), [5, 25, 50, 75, 95])], rtol=1e-9, atol=1e-9)


def test_map_classes_have_breaks_of_their_own(spark, run):
    found = J.station_map_classes(spark, data_dir("sf0.01")).toPandas()
    rates, shares = run.rates.toPandas().set_index("station_id"), run.shares.toPandas().set_index("station_id")
    for name, want in {"non_convective_share": shares["share_non_convective"], "convective_rate": rates["convective_rate"],
                       "non_convective_rate": rates["non_convective_rate"]}.items():
        want = want.dropna().astype(float)
        breaks = np.percentile(want, [100 * i / 7 for i in range(1, 7)])
        rows = found[found["measure"] == name].set_index("station_id")
        assert rows["value"].to_dict() == want.to_dict()
        assert rows["map_class"].to_dict() == {s: int((breaks < v - 1e-12).sum()) + 1 for s, v in want.items()}


def test_misclassified_events_are_convective_ones_called_synoptic(spark, run):
    pairs = run.pairs.toPandas()
    want = pairs[pairs["observed"].isin(["Thunderstorm", "Front up", "Front down"]) & (pairs["predicted"] == "Synoptic storm")]
    found = J.misclassified_events(spark, data_dir("sf0.01")).toPandas()
    assert set(map(tuple, found[KEY].to_numpy())) == set(map(tuple, want[KEY].to_numpy()))


def test_published_products_are_stored_whole(spark, run):
    rows = {r["product"]: r for r in J.publish_products(spark, data_dir("sf0.01")).collect()}
    want = {"storm_catalogue": run.catalogue, "catalogue_with_weather": run.catalogue_weather, "return_levels": run.levels,
            "station_hazard": run.hazard, "station_climatology": run.rates}
    assert {k: r["rows"] for k, r in rows.items()} == {k: v.count() for k, v in want.items()}
    for r in rows.values():
        assert spark.read.parquet(r["path"]).count() == r["rows"]
