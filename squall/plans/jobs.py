"""Query-level jobs. Each public function takes a SparkSession and the folder
holding the input tables and returns a DataFrame.

A :class:`Run` holds the intermediates of a data folder. The clean
observation table is written once, partitioned by station and year, and
every later step reads that table instead of re-deriving it; other reused
intermediates (peaks, events, the trained classifier) are written to the
same run folder, which also cuts long lineages so a lost executor recomputes
little. The jobs of one Spark application share the Run of a data folder;
a job given ``work_dir`` builds a Run of its own under that folder. Each
call writes its own outputs (exports, published tables) to a new folder."""

from __future__ import annotations

import functools
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squall.functions import constants as K
from squall.operators import catalogue as CAT
from squall.operators import classify as CL
from squall.operators import clean as CLN
from squall.operators import climatology as CLIM
from squall.operators import events as EV
from squall.operators import extremes as EX
from squall.operators import label_review as LR
from squall.operators import network as NET
from squall.operators import peaks as PK
from squall.operators import scores as SC
from squall.sources import files as FI
from squall.sources import sinks as SK
from squall.sources.storage import materialize, read_or_none, run_dir
from squall.sources.tables import Tables

KEY = ["station_id", "date"]
N_KERNELS = 10_000
MODEL_SEED = 7
SPLIT_SEED = 1000
LATE_CUTOFF = "2010-01-01 00:00:00"


def shared_step(fn):
    """Like ``cached_property``, but built once per Run even when several
    threads of one application ask for it at the same time: the first
    builds and writes the table, the others wait and reuse it."""
    name = fn.__name__

    @functools.wraps(fn)
    def get(self):
        with self._lock:
            if name not in self._built:
                self._built[name] = fn(self)
            return self._built[name]

    return property(get)


def write_by_station(path: str, df: DataFrame, columns: list[str],
                     year_of: str | None = None, ranged: bool = False) -> DataFrame:
    """Writes ``df`` partitioned by station and reads it back in ``columns``."""
    SK.write_dataset(df, path, year_of=year_of, ranged=ranged)
    return SK.read_dataset(df.sparkSession, path, columns, schema=df.schema)


# Runs shared by the jobs of one Spark application, by data folder and class source.
_SHARED: dict[tuple[str, str, str], "Run"] = {}
_SHARED_LOCK = threading.Lock()


class Run:
    """Intermediates of jobs over one data folder.

    ``class_source`` chooses the storm classes that the catalogue and the
    climatology are built on: the classifier's predictions for every
    complete event (the default), or the distinct hand labels.

    Each intermediate (the clean table, daily peaks, event series, the
    trained classifier, ...) is built once per Run and written to its
    folder. :meth:`open` hands every job of a Spark application the same Run
    for a data folder, so the jobs of one session share those tables: the
    folder is taken as a fixed snapshot for the life of the application."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None,
                 job: str = "run", class_source: str = "predictions"):
        if class_source not in ("predictions", "labels"):
            raise ValueError(f"unknown class source {class_source!r}")
        self.spark = spark
        self.t = Tables(spark, data_dir)
        self.dir = run_dir(spark, job, work_dir)
        self.class_source = class_source
        self._lock = threading.RLock()
        self._built: dict[str, object] = {}
        self.paths: dict[str, str] = {}  # where fitted classifiers are stored

    @classmethod
    def open(cls, spark: SparkSession, data_dir: str, work_dir: str | None = None,
             job: str = "run", class_source: str = "predictions") -> "Run":
        """With a ``work_dir``, a new Run of its own under ``work_dir/job``
        that builds every intermediate afresh. Without one, the
        application's shared Run for this data folder."""
        if work_dir is not None:
            return cls(spark, data_dir, work_dir, job, class_source)
        key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), class_source)
        with _SHARED_LOCK:
            if key not in _SHARED:
                _SHARED[key] = cls(spark, data_dir, None, "shared", class_source)
            return _SHARED[key]

    def output(self, job: str) -> str:
        """A new folder for one call's own outputs, so a later call never
        touches files an earlier result still reads."""
        return f"{self.dir}/outputs/{job}/{uuid.uuid4().hex}"

    def save(self, name: str, df: DataFrame) -> DataFrame:
        # every attempt has a folder of its own, so a failed write does not block the next one
        return materialize(df, f"{self.dir}/{name}/{uuid.uuid4().hex}")

    def save_by_station(self, name: str, df: DataFrame, columns: list[str],
                        year_of: str | None = None, ranged: bool = False) -> DataFrame:
        return write_by_station(f"{self.dir}/{name}/{uuid.uuid4().hex}", df, columns, year_of, ranged)

    # ------------------------------------------------------------ observations
    @shared_step
    def received(self) -> DataFrame:
        """The clean table with the receipt time of each row, partitioned by
        station and year so that later merges rewrite only what they touch."""
        return self.save_by_station(
            "clean_observations", CLN.clean_observations_with_receipt(self.t.minute_obs, self.t.stations),
            [*CLN.CLEAN_COLUMNS, "received_at"], year_of="date", ranged=True)

    @shared_step
    def clean(self) -> DataFrame:
        return self.received.select(*CLN.CLEAN_COLUMNS)

    @shared_step
    def rejects(self) -> DataFrame:
        return CLN.observation_rejects(self.t.minute_obs, self.t.stations)

    @shared_step
    def peaks(self) -> DataFrame:
        return self.save("daily_peaks", PK.daily_peaks(self.clean))

    @shared_step
    def windows(self) -> DataFrame:
        """The clean rows within the wider half-width of every daily peak,
        from one interval join: the peak features, the ratio rule and the
        event series are all cut from it, so the clean table is shuffled for
        the join once."""
        radius = max(K.EVENT_HALF_WIDTH, K.RATIO_HALF_WIDTH)
        return self.save("peak_windows", PK.peak_windows(self.clean, self.peaks, radius, radius,
                                                         PK.WINDOW_COLUMNS))

    @shared_step
    def descriptions(self) -> DataFrame:
        return self.save("peak_descriptions", PK.describe_windows(self.windows, self.peaks))

    @shared_step
    def features(self) -> DataFrame:
        return self.descriptions.select(*KEY, "ts", "windgust", *PK.FEATURE_COLUMNS)

    @shared_step
    def ratio_classes(self) -> DataFrame:
        return self.descriptions.select(*KEY, "ts", "windgust", "v1", "v2", "r1", "r2", "category")

    # ------------------------------------------------------------ events
    @shared_step
    def series(self) -> DataFrame:
        return self.save("event_series",
                         EV.series_of_candidates(EV.windows_of_events(self.windows)))

    @shared_step
    def complete(self) -> DataFrame:
        return self.save("complete_events", EV.complete_events(self.series))

    @shared_step
    def tensors(self) -> DataFrame:
        return EV.event_tensors(self.complete)

    # ------------------------------------------------------------ classifier
    @shared_step
    def labelled(self) -> DataFrame:
        return CLIM.labelled_training_set(self.t.storm_labels, self.complete)

    @shared_step
    def split(self) -> DataFrame:
        return self.save("holdout_split", CL.holdout_split(self.labelled, seed=SPLIT_SEED))

    @shared_step
    def scaler(self) -> DataFrame:
        train = self.split.filter(F.col("split") == "train")
        return self.save("channel_scaler", CL.channel_scaler(self.complete, train))

    @shared_step
    def archived(self) -> DataFrame:
        """Labelled archive events as arrays, but those that the network has too."""
        series = EV.archive_series(self.t.event_archive)
        filled = EV.complete_events(series, channels=K.CLASSIFIER_CHANNELS)
        labels = self.t.event_archive.select(
            F.col("stnNum").cast("int").alias("station_id"), "date", F.col("stormType").alias("storm_type")).dropDuplicates(KEY)
        return EV.event_tensors(filled).join(labels, KEY).join(self.complete.select(*KEY).distinct(), KEY, "left_anti")

    @shared_step
    def training(self) -> DataFrame:
        """Every labelled event, of the network and the archive, split for testing."""
        network = self.tensors.join(self.labelled.select(*KEY, "storm_type"), KEY)
        columns = [*KEY, "source", "storm_type", "channels"]
        events = self.save("labelled_events", network.withColumn("source", F.lit("network")).select(*columns).unionByName(
            self.archived.withColumn("source", F.lit("archive")).select(*columns)))
        return self.save("training_events", CL.holdout_split(events, seed=SPLIT_SEED))

    def training_part(self, which: str) -> DataFrame:
        return self.training.filter(F.col("split") == which)

    @shared_step
    def training_scaler(self) -> DataFrame:
        return self.save("training_scaler", CL.tensor_scaler(self.training_part("train")))

    def fit(self, name: str, events: DataFrame, scaler: DataFrame) -> CL.RidgeKernelModel | None:
        """Fits and stores a classifier, None without labelled events."""
        if events.limit(1).count() == 0:
            return None
        m = CL.fit_ridge_kernel_classifier(events, scaler, n_kernels=N_KERNELS, seed=MODEL_SEED)
        path = self.paths[name] = f"{self.dir}/{name}/{uuid.uuid4().hex}"
        m.save(path)
        return CL.RidgeKernelModel.load(self.spark, path)

    @shared_step
    def model(self) -> CL.RidgeKernelModel | None:
        return self.fit("model", self.training_part("train"), self.training_scaler)

    @shared_step
    def scored(self) -> DataFrame:
        if self.model is None:
            return self.spark.createDataFrame(
                [], "station_id int, date date, storm_type string, scores array<double>")
        return self.save("scored_events", CL.decision_scores(self.model, self.tensors))

    @shared_step
    def predictions(self) -> DataFrame:
        cols = [*KEY, "storm_type"]
        return self.save_by_station("storm_type_predictions", self.scored.select(*cols), cols)

    @shared_step
    def pairs(self) -> DataFrame:
        return SC.prediction_pairs(self.labelled, self.predictions)

    # ------------------------------------------------------------ climatology
    @shared_step
    def classes(self) -> DataFrame:
        """The class table (station_id, date, storm_type) everything below uses."""
        if self.class_source == "labels":
            return CLIM.distinct_labels(self.t.storm_labels)
        return self.predictions

    @shared_step
    def catalogue(self) -> DataFrame:
        return CAT.storm_catalogue(self.descriptions, self.classes)

    @shared_step
    def classified(self) -> DataFrame:
        return self.save("classified_peaks", CLIM.classified_peaks(self.classes, self.features))

    @shared_step
    def class_counts(self) -> DataFrame:
        return CLIM.station_class_counts(self.classes)

    @shared_step
    def rates(self) -> DataFrame:
        return CLIM.station_storm_rates(self.class_counts, self.t.stations)

    @shared_step
    def shares(self) -> DataFrame:
        return CLIM.station_storm_shares(self.rates, self.class_counts)

    @shared_step
    def fits(self) -> DataFrame:
        return self.save("gpd_fits", EX.gpd_fits(self.classified, self.rates))

    @shared_step
    def levels(self) -> DataFrame:
        return EX.return_levels(self.fits)

    @shared_step
    def kde(self) -> DataFrame:
        return self.save("gust_density", EX.gust_density(self.classified))

    @shared_step
    def frequency(self) -> DataFrame:
        return EX.station_frequency(self.rates, self.shares, self.levels)

    @shared_step
    def register(self) -> DataFrame:
        return CLN.station_register(self.t.stations)

    @shared_step
    def hazard(self) -> DataFrame:
        return EX.station_hazard(self.register, self.frequency)

    @shared_step
    def weather(self) -> DataFrame:
        return CAT.decoded_daily_weather(self.t.daily_reports, self.t.stations, self.t.weather_codes)

    @shared_step
    def catalogue_weather(self) -> DataFrame:
        return CAT.catalogue_with_weather(self.catalogue, self.weather)


# ---------------------------------------------------------------- ingest

def clean_observations(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                       ledger: str | None = None) -> DataFrame:
    """Ingest: the clean table is written partitioned by station and year,
    unplaceable rows are quarantined beside it, and only then are the
    delivered files recorded as processed. They are recorded in the ``ledger``
    folder, which is seeded from the given ledger table when it is new; without
    one, in a copy of this run's own. A rerun over the same input builds the
    same table."""
    r = Run.open(spark, data_dir, work_dir, "clean_observations")
    clean = r.clean
    out = r.output("clean_observations")
    r.rejects.write.parquet(f"{out}/observation_rejects")
    ledger = ledger or f"{out}/ingest_ledger"
    done = read_or_none(spark, ledger)
    if done is None:
        done = materialize(r.t.ingest_ledger, ledger)
    # only files whose rows were read are done
    due = FI.unprocessed_files(r.t.deliveries, done)
    FI.record_processed(due.join(r.t.minute_obs.select("source_file"), "source_file", "left_semi"), ledger)
    return clean


def observation_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute rows that cannot be placed in UTC (station not in the register, or a state
    without an offset), with the reason; repeats kept."""
    t = Tables(spark, data_dir)
    return CLN.observation_rejects(t.minute_obs, t.stations)


def unprocessed_files(spark: SparkSession, data_dir: str, ledger: str | None = None) -> DataFrame:
    """Delivered minute files whose (path, checksum) pair is not yet in the ingest ledger:
    the ``ledger`` folder that :func:`clean_observations` keeps, or the given ledger table."""
    t = Tables(spark, data_dir)
    done = read_or_none(spark, ledger) if ledger else None
    return FI.unprocessed_files(t.deliveries, t.ingest_ledger if done is None else done)


def source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file seen in the minute table: its station, row count, local time range
    and delivery facts."""
    t = Tables(spark, data_dir)
    return FI.source_lineage(t.minute_obs, t.deliveries)


def merge_late_files(spark: SparkSession, data_dir: str, work_dir: str | None = None,
                     cutoff: str = LATE_CUTOFF) -> DataFrame:
    """Builds the clean table from files received up to the cutoff, then
    upserts the rows received later into it in place (latest receipt wins
    per station-minute); only the touched station-year partitions are
    rewritten."""
    r = Run.open(spark, data_dir, work_dir, "merge_late_files")
    obs, st = r.t.minute_obs, r.t.stations
    cut = F.lit(cutoff).cast("timestamp_ntz")
    cols = CLN.CLEAN_COLUMNS + ["received_at"]
    out = r.output("merge_late_files")
    table = f"{out}/clean_table"
    SK.write_dataset(CLN.clean_observations_with_receipt(obs.filter(F.col("received_at") <= cut), st),
                     table, year_of="date", ranged=True)
    late = materialize(CLN.clean_observations_with_receipt(obs.filter(F.col("received_at") > cut), st), f"{out}/late")
    SK.upsert_partitions(spark, table, late, ["station_id", "ts"], "received_at", cols,
                         staging=f"{out}/staging", year_of="date")
    out = SK.read_dataset(spark, table, cols)
    return out.select("station_id", "ts", "windgust", "temp", "received_at",
                      (F.col("received_at") > cut).alias("merged"))


def station_register(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The cleaned station list (trimmed text, typed numbers, record length, UTC offset), also
    written as GeoJSON points."""
    r = Run.open(spark, data_dir, work_dir, "station_register")
    reg = r.register
    SK.write_feature_collection(SK.point_features(reg),
                                f"{r.output('station_register')}/station_register.geojson")
    return reg


def station_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and local-standard year: days, minutes, and how complete and how good the
    gust and temperature records are."""
    return CLN.station_completeness(Run.open(spark, data_dir, job="station_completeness").clean)


def daily_network_station_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations of the daily network with their gust-day counts and whether they reach the
    five- and ten-year lists."""
    t = Tables(spark, data_dir)
    return NET.daily_network_station_list(t.daily_reports, t.stations)


def hq_station_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curated training stations that are in the register, with location, record years and
    completeness."""
    t = Tables(spark, data_dir)
    return CLN.hq_station_selection(t.hq_stations, t.stations)


def record_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station counts by record length and by percent complete, in 5-unit bins."""
    t = Tables(spark, data_dir)
    return CLIM.record_length_histogram(CLN.station_register(t.stations))


def approx_gust_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: the exact count of good gusts and approximate quantiles from mergeable
    sketches."""
    return NET.approx_gust_quantiles(Run.open(spark, data_dir, job="approx_gust_quantiles").clean)


def approx_event_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct windy station-days and stations per state and year, from
    HyperLogLog sketches."""
    r = Run.open(spark, data_dir, job="approx_event_day_counts")
    return NET.approx_event_day_counts(NET.with_state(r.peaks, r.t.stations))


# ---------------------------------------------------------------- peaks

def daily_peaks(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each station's peak gust per UTC day with the whole clean row at that minute, written
    partitioned by station."""
    r = Run.open(spark, data_dir, work_dir, "daily_peaks")
    return write_by_station(f"{r.output('daily_peaks')}/daily_peaks", r.peaks, PK.PEAK_COLUMNS)


def daily_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirteen daily aggregates of gust, wind speed, temperature and dew point per station and
    UTC day."""
    return PK.daily_statistics(Run.open(spark, data_dir, job="daily_statistics").clean)


def daily_peak_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eleven features of the weather within an hour of every daily peak gust."""
    r = Run.open(spark, data_dir, job="daily_peak_features")
    return r.features


def gust_ratio_classes(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Every daily peak classified synoptic or convective by its two-sided gust ratios, written
    partitioned by station."""
    r = Run.open(spark, data_dir, work_dir, "gust_ratio_classes")
    cols = [*KEY, "ts", "windgust", "v1", "v2", "r1", "r2", "category"]
    return write_by_station(f"{r.output('gust_ratio_classes')}/gust_ratio_classes",
                            r.ratio_classes.select(*cols), cols)


# ---------------------------------------------------------------- events

def event_series(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """The two-hour series around every daily peak above 60 km/h that passes the missing-data
    gate, written partitioned by station."""
    r = Run.open(spark, data_dir, work_dir, "event_series")
    return write_by_station(f"{r.output('event_series')}/event_series", r.series,
                            EV.SERIES_COLUMNS)


def training_event_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong-gust events at the curated stations, cut from the shared peak
    windows."""
    r = Run.open(spark, data_dir, job="training_event_series")
    hq = r.t.hq_stations.select(F.col("stnNum").cast("int").alias("station_id"))
    # the curated list grows with the network: Spark's size-checked join
    # selection decides whether to broadcast it
    windows = r.windows.join(hq, "station_id", "left_semi")
    return EV.series_of_candidates(EV.windows_of_events(windows, threshold=K.TRAINING_THRESHOLD))


def event_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate event: rows present, percent missing of each gated measure, and whether it
    passes."""
    r = Run.open(spark, data_dir, job="event_quality_gate")
    return EV.gate_candidates(EV.windows_of_events(r.windows))


def events_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct extracted events per station with their row count and date range."""
    return EV.events_per_station(Run.open(spark, data_dir, job="events_per_station").series)


def complete_events(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Events fit for the classifier (all 121 minutes, gaps filled within the event); dropped
    events are recorded with a reason."""
    r = Run.open(spark, data_dir, work_dir, "complete_events")
    EV.complete_event_rejects(r.series).write.parquet(
        f"{r.output('complete_events')}/rejected_events")
    return r.complete


def incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the series that cannot reach the classifier, with the
    reason: 'short' (not every minute offset present) or the channels left
    entirely NULL."""
    r = Run.open(spark, data_dir, job="incomplete_events")
    return EV.complete_event_rejects(r.series)


def station_filled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event's series with gaps filled along its station's whole series, across event borders."""
    series = Run.open(spark, data_dir, job="station_filled_events").series
    return EV.fill_along_stations(series.select(*KEY, "tdiff", *K.FILLED_CHANNELS), K.FILLED_CHANNELS)


def event_tensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One channel-major 4 x 121 array per complete event, unscaled."""
    return Run.open(spark, data_dir, job="event_tensors").tensors


# ---------------------------------------------------------------- classifier

def labelled_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hand labels that describe a complete event, aligned by key."""
    return Run.open(spark, data_dir, job="labelled_training_set").labelled


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled events split into a fixed-size, seeded test set and a training set."""
    return Run.open(spark, data_dir, job="holdout_split").split


def channel_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-channel mean, population std and scale fitted on the training events."""
    return Run.open(spark, data_dir, job="channel_scaler").scaler


def storm_classifier_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores the classifier; returns one row per class with the
    model's settings and intercept."""
    r = Run.open(spark, data_dir, job="storm_classifier_model")
    m = r.model
    if m is None:
        return spark.createDataFrame(
            [], "storm_type string, intercept double, n_kernels int, seed int, alpha double, "
                "n_features bigint, model_path string")
    n_feat = m.weights.count()
    return spark.createDataFrame(
        [(c, float(b), m.n_kernels, m.seed, float(m.alpha), n_feat, r.paths["model"])
         for c, b in zip(m.classes, m.intercept)],
        "storm_type string, intercept double, n_kernels int, seed int, alpha double, "
        "n_features bigint, model_path string")


def kernel_features(spark: SparkSession, data_dir: str, n_kernels: int = N_KERNELS) -> DataFrame:
    """Kernel features of every event tensor, after the channel scaling and
    per-series normalisation the classifier uses: for kernel k, element 2k
    is the share of positive outputs and 2k + 1 the maximum."""
    r = Run.open(spark, data_dir, job="kernel_features")
    return CL.kernel_feature_table(r.tensors, r.scaler, n_kernels=n_kernels, seed=MODEL_SEED)


def storm_type_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A storm type for every complete event from the classifier trained on the training split,
    written partitioned by station."""
    return Run.open(spark, data_dir, job="storm_type_predictions").predictions


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event by class decision scores of the classifier, with the winning class marked."""
    r = Run.open(spark, data_dir, job="class_scores")
    if r.model is None:
        return spark.createDataFrame(
            [], "station_id int, date date, storm_type string, score double, winner boolean")
    return CL.class_scores(r.scored, r.model.classes)


def label_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled event scored by a classifier fitted on all the others, with the
    type it suggests; an event that gets another type than its label is doubtful."""
    r = Run.open(spark, data_dir, job="label_review")
    return LR.label_review(r.training, r.t.kernel_bank)


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, Heidke and Gerrity scores of the classifier on the held-out test events."""
    r = Run.open(spark, data_dir, job="holdout_evaluation")
    test = r.training_part("test").select(*KEY, "storm_type", "channels")
    if r.model is None:
        found = test.select(F.col("storm_type").alias("observed"), F.col("storm_type").alias("predicted")).limit(0)
    else:
        found = CL.decision_scores(r.model, test).select(*KEY, F.col("storm_type").alias("predicted")).join(
            test.select(*KEY, F.col("storm_type").alias("observed")), KEY)
    return SC.skill_scores(found).select(F.col("n").alias("n_test"), F.lit(N_KERNELS).alias("n_kernels"),
                                         "accuracy", "heidke", "gerrity")


def training_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled events of the network and the archive as filled arrays, split for testing."""
    return Run.open(spark, data_dir, job="training_events").training.select(
        *KEY, "source", "storm_type", "split", "channels")


def final_storm_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm types by a classifier fitted on every labelled event, for all complete
    events of the network and the archive, beside the hand label where there is one."""
    r = Run.open(spark, data_dir, job="final_storm_types")
    model = r.fit("final_model", r.training, r.save("final_scaler", CL.tensor_scaler(r.training)))
    if model is None:
        return spark.createDataFrame([], "station_id int, date date, source string, observed string, predicted string")
    known = r.training.select(*KEY, "source", F.col("storm_type").alias("observed"))
    archive = r.training.filter(F.col("source") == "archive").select(*KEY, "channels")
    scored = CL.decision_scores(model, r.tensors.select(*KEY, "channels").unionByName(archive))
    found = scored.select(*KEY, F.col("storm_type").alias("predicted")).join(known, KEY, "left")
    return materialize(found.select(*KEY, F.coalesce("source", F.lit("network")).alias("source"), "observed", "predicted"),
                       f"{r.output('final_storm_types')}/final_storm_types")


def predicted_class_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean profile of the events of each predicted storm type around the peak."""
    r = Run.open(spark, data_dir, job="predicted_class_profiles")
    return CLIM.class_profiles(r.complete, r.predictions)


def predicted_spike_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series of every event predicted to be a spike, with its hand label if it has one."""
    r = Run.open(spark, data_dir, job="predicted_spike_review")
    labels = CLIM.distinct_labels(r.t.storm_labels).select(*KEY, F.col("storm_type").alias("label"))
    spikes = EV.lookup_events(r.series, r.predictions.filter(F.col("storm_type") == "Spike").select(*KEY))
    return spikes.join(labels, KEY, "left").select(
        *KEY, "tdiff", "windgust", "tempanom", "stnpanom", "dpanom", "windspd", "winddir", "rainfall", "label")


def storm_type_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well single measures tell the predicted storm types apart."""
    r = Run.open(spark, data_dir, job="storm_type_metrics")
    return CLIM.class_metrics(r.features, r.predictions, PK.FEATURE_COLUMNS)


def measure_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """How typical each event is of its storm type, by gust, gust ratio and emergence."""
    r = Run.open(spark, data_dir, job="measure_density")
    return EX.measure_density(r.classified, r.features)


def station_map_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven equal-count map classes of the non-convective share and of both storm rates."""
    r = Run.open(spark, data_dir, job="station_map_classes")
    places = CLN.station_register(r.t.stations).select("station_id", "lon", "lat")
    measures = {"non_convective_share": (r.shares, "share_non_convective"),
                "convective_rate": (r.rates, "convective_rate"), "non_convective_rate": (r.rates, "non_convective_rate")}
    parts = [CLIM.quantile_classes(df.select("station_id", c), c).select(
        F.lit(name).alias("measure"), "station_id", F.col(c).cast("double").alias("value"), "map_class", "lower", "upper")
        for name, (df, c) in measures.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).join(places, "station_id").select(
        "measure", "station_id", "lon", "lat", "value", "map_class", "lower", "upper")


def kernel_sweep(spark: SparkSession, data_dir: str, repeats: int = 50) -> DataFrame:
    """Skill and fit-plus-predict time at seven kernel counts, each fitted
    ``repeats`` times with fresh kernels on the training split and scored on
    the test split."""
    r = Run.open(spark, data_dir, job="kernel_sweep")
    preds = CL.kernel_sweep_predictions(r.training_part("train"), r.training_part("test"),
                                        r.training_scaler, repeats=repeats, seed=MODEL_SEED)
    preds = materialize(preds, f"{r.output('kernel_sweep')}/sweep_predictions")
    skill = SC.skill_scores(preds, by=["repeat", "n_kernels"])
    secs = preds.groupBy("repeat", "n_kernels").agg(F.first("seconds").alias("seconds"))
    runs = skill.join(secs, ["repeat", "n_kernels"])
    agg = runs.groupBy("n_kernels").agg(
        F.count(F.lit(1)).cast("int").alias("repeats"), F.avg("seconds").alias("mean_seconds"),
        F.avg("accuracy").alias("accuracy_mean"), F.stddev_samp("accuracy").alias("accuracy_std"),
        F.avg("heidke").alias("heidke_mean"), F.stddev_samp("heidke").alias("heidke_std"),
        F.avg("gerrity").alias("gerrity_mean"), F.stddev_samp("gerrity").alias("gerrity_std"))
    sizes = spark.createDataFrame([(s,) for s in K.SWEEP_SIZES], "n_kernels int")
    out = sizes.join(agg, "n_kernels", "left")
    return out.select("n_kernels", F.coalesce("repeats", F.lit(0)).alias("repeats"),
                      *[c for c in agg.columns if c not in ("n_kernels", "repeats")])


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed against predicted storm-type counts over the labelled events, zero cells kept."""
    return SC.confusion_matrix(Run.open(spark, data_dir, job="confusion_matrix").pairs)


def skill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, Heidke and Gerrity scores of predictions against hand labels."""
    return SC.skill_scores(Run.open(spark, data_dir, job="skill_scores").pairs)


def misclassified_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled convective events that the classifier called synoptic storms."""
    return SC.misclassified_events(Run.open(spark, data_dir, job="misclassified_events").pairs)


# ---------------------------------------------------------------- labels

def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled events per storm type in the fixed class order, with shares."""
    t = Tables(spark, data_dir)
    return CLIM.class_counts(CLIM.distinct_labels(t.storm_labels))


def predicted_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted events per storm type at each station, every class listed in
    the fixed order (zero when absent), with its share of the station's
    events."""
    r = Run.open(spark, data_dir, job="predicted_class_counts")
    return CLIM.class_counts(r.predictions, by=["station_id"])


def compare_schemes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand-assigned storm types cross-tabulated against the gust-ratio category."""
    r = Run.open(spark, data_dir, job="compare_schemes")
    return CLIM.compare_schemes(r.t.storm_labels, r.ratio_classes)


def spike_review_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series of every event labelled as a spike."""
    r = Run.open(spark, data_dir, job="spike_review_set")
    return CLIM.spike_review_set(r.series, r.t.storm_labels)


def mean_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Composite mean of each measure by labelled storm type and minute offset."""
    r = Run.open(spark, data_dir, job="mean_profiles")
    return CLIM.mean_profiles(r.series, r.t.storm_labels)


# ---------------------------------------------------------------- catalogue

def storm_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published storm catalogue: classified daily peaks with features, storm type and
    ratio category, also exported as CSV."""
    r = Run.open(spark, data_dir, job="storm_catalogue")
    SK.export_csv(r.catalogue, f"{r.output('storm_catalogue')}/storm_catalogue.csv", CAT.CATALOGUE_NAMES,
                  order=["stnNum", "datetimeUTC"])
    return r.catalogue


def catalogue_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue with the observer's weather at the exact peak minute, also exported as
    CSV."""
    r = Run.open(spark, data_dir, job="catalogue_with_weather")
    folder = r.output("catalogue_with_weather")
    out = materialize(r.catalogue_weather, f"{folder}/catalogue_with_weather")
    SK.export_csv(out, f"{folder}/catalogue_with_weather.csv", order=["stnNum", "datetimeUTC"])
    return out


def catalogue_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the catalogue and the station climatology as CSV and returns
    the catalogue as read back from its file."""
    r = Run.open(spark, data_dir, job="catalogue_csv_export")
    folder = r.output("catalogue_csv_export")
    path = f"{folder}/storm_catalogue.csv"
    cat = r.catalogue
    SK.export_csv(cat, path, CAT.CATALOGUE_NAMES, order=["stnNum", "datetimeUTC"])
    climate = r.rates.join(r.class_counts, "station_id").join(r.shares, "station_id")
    SK.export_csv(climate, f"{folder}/station_climatology.csv", order=["station_id"])
    return SK.read_csv_export(spark, path, cat.schema)


def decoded_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reports placed at the UTC minute of the day's peak gust, with present and past
    weather decoded."""
    t = Tables(spark, data_dir)
    return CAT.decoded_daily_weather(t.daily_reports, t.stations, t.weather_codes)


def weather_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm type against present weather, past weather, thunder, hail and dust storm, stacked."""
    return CAT.weather_crosstabs(Run.open(spark, data_dir, job="weather_crosstabs").catalogue_weather)


# ---------------------------------------------------------------- climatology

def station_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station by storm-type counts of the classified events, zero-filled."""
    return Run.open(spark, data_dir, job="station_class_counts").class_counts


def station_storm_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convective and non-convective totals and annual rates per station, also written as
    GeoJSON."""
    r = Run.open(spark, data_dir, job="station_storm_rates")
    folder = r.output("station_storm_rates")
    rates = materialize(r.rates, f"{folder}/station_storm_rates")
    SK.write_feature_collection(SK.point_features(rates), f"{folder}/station_storm_rates.geojson")
    return rates


def station_storm_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each storm type's and storm group's share of a station's events."""
    return Run.open(spark, data_dir, job="station_storm_shares").shares


def map_quantile_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven equal-count classes of the stations' convective share."""
    return CLIM.quantile_classes(Run.open(spark, data_dir, job="map_quantile_classes").shares,
                                 "share_convective")


def classified_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily peaks with storm type (spurious gusts reclassified), storm group and season."""
    return Run.open(spark, data_dir, job="classified_peaks").classified


def gust_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 99th percentile of peak gust per storm type and overall."""
    return CLIM.gust_quantiles(Run.open(spark, data_dir, job="gust_quantiles").classified)


def seasonal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storm type by season counts of classified peaks."""
    return CLIM.seasonal_counts(Run.open(spark, data_dir, job="seasonal_counts").classified)


def gust_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and density of peak gusts per storm group in 2.5 km/h bins."""
    return CLIM.gust_histogram(Run.open(spark, data_dir, job="gust_histogram").classified)


# ---------------------------------------------------------------- extremes

def gpd_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generalised Pareto tail fits with fixed shape per station and storm group."""
    return Run.open(spark, data_dir, job="gpd_fits").fits


def return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gust return levels for twelve return periods per station and storm group."""
    return Run.open(spark, data_dir, job="return_levels").levels


def return_level_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every published return level with its standard error when single years of the
    record are left out."""
    r = Run.open(spark, data_dir, job="return_level_errors")
    return EX.return_level_errors(r.classified, r.t.stations, r.levels)


def gpd_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted tail density on whole gusts from 62 to 199 km/h."""
    return EX.gpd_density(Run.open(spark, data_dir, job="gpd_density").fits)


def annual_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual probability that each gust speed is exceeded, per storm group and combined."""
    return EX.annual_exceedance(Run.open(spark, data_dir, job="annual_exceedance").fits)


def gust_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of peak gusts per storm type on whole km/h from 60 to 200."""
    return Run.open(spark, data_dir, job="gust_density").kde


def fit_gpd_to_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares Pareto shape and scale against the kernel density per storm type, with
    covariance."""
    r = Run.open(spark, data_dir, job="fit_gpd_to_density")
    return EX.fit_gpd_to_density(r.kde, r.classified)


def station_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: group shares, annual rates and 100-year gusts."""
    return Run.open(spark, data_dir, job="station_frequency").frequency


def station_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station hazard table, also written as GeoJSON points tagged EPSG:7844."""
    r = Run.open(spark, data_dir, job="station_hazard")
    folder = r.output("station_hazard")
    hz = materialize(r.hazard, f"{folder}/station_hazard")
    SK.write_feature_collection(SK.point_features(hz), f"{folder}/station_hazard.geojson")
    return hz


def station_features_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hazard-table rows as GeoJSON point features, written as one FeatureCollection."""
    r = Run.open(spark, data_dir, job="station_features_geojson")
    folder = r.output("station_features_geojson")
    feats = materialize(SK.point_features(r.hazard), f"{folder}/station_features")
    SK.write_feature_collection(feats, f"{folder}/station_hazard.geojson")
    return feats


def publish_products(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Builds every published product of a network from one clean table and
    one trained classifier, sharing all intermediates: the storm catalogue
    and the catalogue with weather (Parquet and CSV), the station climatology
    (CSV and GeoJSON), return levels, and the hazard table (Parquet and
    GeoJSON). Returns one row per product with its folder and row count."""
    r = Run.open(spark, data_dir, work_dir, "products")
    folder = r.output("products")
    out = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        saved = materialize(df, f"{folder}/{name}")
        out.append((name, f"{folder}/{name}", saved.count()))
        return saved

    cat = keep("storm_catalogue", r.catalogue)
    SK.export_csv(cat, f"{folder}/storm_catalogue.csv", CAT.CATALOGUE_NAMES,
                  order=["stnNum", "datetimeUTC"])
    cww = keep("catalogue_with_weather", r.catalogue_weather)
    SK.export_csv(cww, f"{folder}/catalogue_with_weather.csv", order=["stnNum", "datetimeUTC"])
    climate = keep("station_climatology",
                   r.rates.join(r.class_counts, "station_id").join(r.shares, "station_id"))
    SK.export_csv(climate, f"{folder}/station_climatology.csv", order=["station_id"])
    SK.write_feature_collection(SK.point_features(climate), f"{folder}/station_climatology.geojson")
    keep("return_levels", r.levels)
    hazard = keep("station_hazard", r.hazard)
    SK.write_feature_collection(SK.point_features(hazard), f"{folder}/station_hazard.geojson")
    return spark.createDataFrame(out, "product string, path string, rows bigint")


def flagship(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each station and day: the peak gust and its ratio-rule class."""
    return gust_ratio_classes(spark, data_dir)
