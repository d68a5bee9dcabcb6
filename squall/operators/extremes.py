"""Extreme-value summaries of peak gusts: generalised Pareto tail fits with a
fixed shape, return levels, fitted densities, annual exceedance, Gaussian
kernel densities and a least-squares tail fit to them.

Samples are first reduced to (group, value, count): gusts have a fixed
resolution, so a group's distinct values are bounded whatever the number of
events, and each per-group solve runs over that bounded list inside a
JVM-side higher-order function."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squall.functions import constants as K
from squall.operators.quantiles import exact_quantiles

KEY = ["station_id", "date"]
GROUP = ["station_id", "storm_group"]


def _value_counts(df: DataFrame, by: list[str], value: str = "windgust") -> DataFrame:
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias("c"))


def fit_gpd(samples: DataFrame, by: list[str] | None = None, shape: float = K.GPD_SHAPE,
            value: str = "windgust", iterations: int = 60) -> DataFrame:
    """Maximum-likelihood location and scale of a generalised Pareto
    distribution with fixed shape xi, per group. For xi > -1 the likelihood
    rises with the location, so mu is the smallest sample; sigma is the root
    of (1 + xi) * sum(y / (sigma + xi * y)) = n with y = x - mu, found by
    bisection (the left side falls as sigma grows). NULL sigma for fewer than
    two distinct samples, or when xi > 0 and too few samples exceed mu."""
    by = GROUP if by is None else by
    return fit_value_counts(_value_counts(samples.filter(F.col(value).isNotNull()), by, value), by, shape, value, iterations)


def fit_value_counts(vc: DataFrame, by: list[str], shape: float = K.GPD_SHAPE, value: str = "windgust",
                     iterations: int = 60) -> DataFrame:
    """As :func:`fit_gpd`, from each distinct value of a group with its count ``c``."""
    xi = float(shape)
    g = vc.groupBy(*by).agg(
        F.sum("c").alias("n"), F.min(value).alias("mu"), F.max(value).alias("_mx"),
        F.count(F.lit(1)).alias("_distinct"), F.sum(F.col(value) * F.col("c")).alias("_sum"),
        F.collect_list(F.struct(F.col(value).alias("x"), F.col("c").alias("c"))).alias("_vals"),
    )
    mean_y = F.col("_sum") / F.col("n") - F.col("mu")
    max_y = F.col("_mx") - F.col("mu")
    g = g.withColumn("_lo", F.greatest(F.lit(0.0), F.lit(-xi) * max_y))
    g = g.withColumn("_hi", F.col("_lo") + F.lit(1.0 + xi) * mean_y)

    def lhs(sigma):
        return F.lit(1.0 + xi) * F.aggregate(
            "_vals", F.lit(0.0),
            lambda acc, v: acc + F.try_divide(v["c"] * (v["x"] - F.col("mu")),
                                              sigma + F.lit(xi) * (v["x"] - F.col("mu"))))

    def step(acc, _):
        mid = (acc["lo"] + acc["hi"]) / 2
        up = lhs(mid) > F.col("n")
        return F.struct(F.when(up, mid).otherwise(acc["lo"]).alias("lo"),
                        F.when(up, acc["hi"]).otherwise(mid).alias("hi"))

    if xi == 0.0:
        sigma = mean_y
    else:
        root = F.aggregate(F.sequence(F.lit(1), F.lit(iterations)),
                           F.struct(F.col("_lo").alias("lo"), F.col("_hi").alias("hi")), step)
        sigma = (root["lo"] + root["hi"]) / 2
    ok = F.col("_distinct") >= 2
    if xi > 0:
        positive = F.aggregate("_vals", F.lit(0).cast("long"),
                               lambda acc, v: acc + F.when(v["x"] > F.col("mu"), v["c"]).otherwise(0))
        ok = ok & (positive / F.col("n") > F.lit(xi / (1 + xi)))
    return g.select(*by, F.col("n").cast("bigint").alias("n"), "mu",
                    F.when(ok, sigma).alias("sigma"), F.lit(xi).alias("xi"))


def gpd_fits(cp: DataFrame, rates: DataFrame, shape: float = K.GPD_SHAPE) -> DataFrame:
    """Tail fits per station and storm group of classified peaks, with the
    station's record length."""
    fits = fit_gpd(cp.filter(F.col("storm_group").isNotNull()), GROUP, shape)
    years = rates.select("station_id", F.col("record_years").alias("years"))
    return fits.join(years, "station_id", "left").select(
        *GROUP, "n", F.col("years").cast("int").alias("years"), "mu", "sigma", "xi")


def _usable(fits: DataFrame) -> DataFrame:
    return fits.filter(F.col("sigma").isNotNull() & (F.col("years") > 0))


def return_levels(fits: DataFrame, periods: list[int] | None = None, by: list[str] | None = None) -> DataFrame:
    """mu + (sigma / xi) * ((T * n / years)^xi - 1) for each period T."""
    by = GROUP if by is None else by
    periods = K.RETURN_PERIODS if periods is None else periods
    f = _usable(fits).withColumn("period", F.explode(F.array(*[F.lit(p) for p in periods])))
    m = F.col("period") * F.col("n") / F.col("years")
    level = F.when(F.col("xi") == 0, F.col("mu") + F.col("sigma") * F.log(m)).otherwise(
        F.col("mu") + (F.col("sigma") / F.col("xi")) * (F.pow(m, F.col("xi")) - 1))
    return f.select(*by, F.col("period").cast("int").alias("period"), level.alias("level"))


def return_level_errors(cp: DataFrame, stations: DataFrame, levels: DataFrame, shape: float = K.GPD_SHAPE,
                        periods: list[int] | None = None) -> DataFrame:
    """The return ``levels`` of classified peaks ``cp`` with their jackknife standard
    error: the tail is fitted again without each calendar year of the station's
    record, also years without a sample. Samples outside the record's years always
    stay. The error is NULL for records of fewer than two years, or when the samples
    left by some year do not give a level.

    A group is held as its distinct gusts with their counts by year, so the refits
    grow with the years of the record and not with the number of events."""
    samples = cp.filter(F.col("storm_group").isNotNull() & F.col("windgust").isNotNull())
    yearly = samples.groupBy(*GROUP, "windgust", F.year("date").alias("_year")).agg(F.count(F.lit(1)).alias("c"))
    values = yearly.groupBy(*GROUP, "windgust").agg(
        F.sum("c").alias("_all"), F.map_from_entries(F.collect_list(F.struct("_year", "c"))).alias("_in"))
    first, last = F.col("stnDataStartYear").cast("int"), F.col("stnDataEndYear").cast("int")
    record = stations.select(F.col("stnNum").cast("int").alias("station_id"), first.alias("_first"), last.alias("_last")).where(
        "_last > _first")
    without = values.join(record, "station_id").withColumn("_out", F.explode(F.sequence("_first", "_last"))).select(
        *GROUP, "_out", (F.col("_last") - F.col("_first")).alias("years"), "windgust",
        (F.col("_all") - F.coalesce(F.try_element_at("_in", F.col("_out")), F.lit(0))).alias("c")).where("c > 0")
    by = [*GROUP, "_out", "years"]
    refits = return_levels(fit_value_counts(without, by, shape), periods, by)
    spread = refits.groupBy(*GROUP, "period", "years").agg(F.count("level").alias("_n"), F.var_pop("level").alias("_var"))
    errors = spread.where(F.col("_n") == F.col("years") + 1).select(
        *GROUP, "period", F.sqrt(F.col("years") * F.col("_var")).alias("std_error"))
    return levels.join(errors, [*GROUP, "period"], "left").select(*GROUP, "period", "level", "std_error")


def _gpd_pdf(x, mu, sigma, xi):
    z = 1 + xi * (x - mu) / sigma
    dens = F.when(xi == 0, F.exp(-(x - mu) / sigma) / sigma).otherwise(
        F.pow(z, -1 / xi - 1) / sigma)
    return F.when((x >= mu) & (z > 0), dens).otherwise(F.lit(0.0))


def gpd_density(fits: DataFrame, lo: int = 62, hi: int = 199) -> DataFrame:
    """Fitted density at each whole gust from lo to hi; 0 outside the support."""
    f = fits.filter(F.col("sigma").isNotNull()).withColumn(
        "x", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    return f.select(*GROUP, F.col("x").cast("int").alias("x"),
                    _gpd_pdf(F.col("x").cast("double"), F.col("mu"), F.col("sigma"), F.col("xi"))
                    .alias("density"))


def annual_exceedance(fits: DataFrame, lo: int = 60, hi: int = 200, step: int = 5) -> DataFrame:
    """Annual exceedance probability 1 - exp(-rate) per storm group and for
    the groups combined, with rate = (n / years) * survival(speed)."""
    f = _usable(fits).withColumn("speed", F.explode(F.sequence(F.lit(lo), F.lit(hi), F.lit(step))))
    s = F.col("speed").cast("double")
    z = 1 + F.col("xi") * (s - F.col("mu")) / F.col("sigma")
    surv = F.when(s < F.col("mu"), F.lit(1.0)).when(
        F.col("xi") == 0, F.exp(-(s - F.col("mu")) / F.col("sigma"))).when(
        z > 0, F.pow(z, -1 / F.col("xi"))).otherwise(F.lit(0.0))
    per = f.select(*GROUP, F.col("speed").cast("int").alias("speed"),
                   (F.col("n") / F.col("years") * surv).alias("rate"))
    combined = per.groupBy("station_id", "speed").agg(F.sum("rate").alias("rate")).select(
        "station_id", F.lit("combined").alias("storm_group"), "speed", "rate")
    return per.unionByName(combined).withColumn("aep", 1 - F.exp(-F.col("rate")))


def gust_density(cp: DataFrame, lo: int = 60, hi: int = 200, rule: str = "normal") -> DataFrame:
    """Gaussian kernel density of peak gusts per storm type on whole km/h.
    The bandwidth follows the normal reference rule,
    1.059 * min(s, IQR / 1.349) * n^(-1/5) (s when the IQR is 0), or with
    ``rule="scott"`` s * n^(-1/5), as the published density plots use.
    Each distinct value contributes to the fixed grid; the sums are partial
    aggregates, so no sample list is gathered."""
    if rule not in ("normal", "scott"):
        raise ValueError(f"unknown bandwidth rule {rule!r}")
    g = cp.filter(F.col("storm_group").isNotNull())
    bw = g.groupBy("storm_type").agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("windgust").alias("_s"),
        F.percentile("windgust", [0.25, 0.75]).alias("_q"))
    iqr = F.col("_q")[1] - F.col("_q")[0]
    spread = F.when(iqr == 0, F.col("_s")).otherwise(F.least(F.col("_s"), iqr / 1.349))
    factor = F.lit(1.059) * spread if rule == "normal" else F.col("_s")
    bw = bw.withColumn("bandwidth", factor * F.pow(F.col("n"), -0.2)).filter(
        (F.col("n") >= 2) & (F.col("bandwidth") > 0)).select("storm_type", "n", "bandwidth")
    vc = _value_counts(g, ["storm_type"])
    j = vc.join(F.broadcast(bw), "storm_type").withColumn(
        "x", F.explode(F.sequence(F.lit(lo), F.lit(hi))))
    u = (F.col("x") - F.col("windgust")) / F.col("bandwidth")
    j = j.withColumn("_k", F.col("c") * F.exp(-0.5 * u * u) / F.lit(float(np.sqrt(2 * np.pi))))
    return j.groupBy("storm_type", "x", "n", "bandwidth").agg(F.sum("_k").alias("_sum")).select(
        "storm_type", F.col("x").cast("int").alias("x"), F.col("n").cast("bigint").alias("n"),
        "bandwidth", (F.col("_sum") / (F.col("n") * F.col("bandwidth"))).alias("density"))


# Bins to a bandwidth, and how far the kernel reaches in bandwidths. Values and
# densities are both placed linearly between bins, which errs by at most (u / BINS)**2 / 4
# of a contribution from u bandwidths away: 0.7 % for all that can be seen beside the
# event's own.
BINS, REACH = 50, 8


def own_density(values: DataFrame, by: list[str], value: str = "value") -> DataFrame:
    """``values`` with ``density``: the Gaussian kernel density at each row's own value
    among the non-null values of its group ``by``, its own and equal ones included,
    with the bandwidth of :func:`gust_density`. It errs by at most 1 % of itself.
    Null values, single ones and groups without spread have no row.

    Values are binned at a fiftieth of the bandwidth, so what is summed depends on
    their spread and not on their number, and no group is gathered."""
    rows = values.where(F.col(value).isNotNull())
    spread = F.col("_q")[1] - F.col("_q")[0]
    scale = F.when(spread == 0, F.col("_s")).otherwise(F.least(F.col("_s"), spread / 1.349))
    width = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s")).join(
        exact_quantiles(rows, by, value, [0.25, 0.75]).withColumnRenamed("quantiles", "_q"), by).select(
        *by, "_n", (1.059 * scale * F.pow("_n", F.lit(-0.2))).alias("_h")).where("_n >= 2 and _h > 0")
    place = F.col(value) * BINS / F.col("_h")
    placed = rows.join(width, by).withColumn("_bin", F.floor(place)).withColumn("_part", place - F.col("_bin"))
    halves = F.explode(F.array(F.struct(F.col("_bin").alias("b"), (1 - F.col("_part")).alias("w")),
                               F.struct((F.col("_bin") + 1).alias("b"), F.col("_part").alias("w")))).alias("_s")
    bins = placed.select(*by, "_n", "_h", halves).groupBy(*by, "_n", "_h", F.col("_s.b").alias("_bin")).agg(
        F.sum("_s.w").alias("_w"))
    # bins meet those of their own block and of the two beside it
    reach = BINS * REACH
    block = F.floor(F.col("_bin") / reach)
    near = bins.select(*by, F.col("_bin").alias("_other"), F.col("_w").alias("_v"),
                       F.explode(F.array(block - 1, block, block + 1)).alias("_block"))
    apart = (F.col("_bin") - F.col("_other")) / BINS
    sums = bins.withColumn("_block", block).join(near, [*by, "_block"]).where(F.abs(apart) <= REACH).groupBy(
        *by, "_bin", "_n", "_h").agg(F.sum(F.col("_v") * F.exp(-0.5 * apart * apart)).alias("_sum"))
    grid = sums.select(*by, "_bin", (F.col("_sum") / (math.sqrt(2 * math.pi) * F.col("_n") * F.col("_h"))).alias("_d"))
    after = grid.select(*by, (F.col("_bin") - 1).alias("_bin"), F.col("_d").alias("_e"))
    return placed.join(grid, [*by, "_bin"]).join(after, [*by, "_bin"]).select(
        *values.columns, ((1 - F.col("_part")) * F.col("_d") + F.col("_part") * F.col("_e")).alias("density"))


def measure_density(classified: DataFrame, features: DataFrame) -> DataFrame:
    """How typical each classified event is of its storm type, by gust, gust ratio and
    emergence: one row per event and measure. Unclassified events are left out."""
    events = classified.where(F.col("storm_type") != "Unclassified").join(features.select(*KEY, "emergence"), KEY)
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value"))
                         for m in ("windgust", "gustratio", "emergence")])
    long = events.select(*KEY, "storm_type", F.explode(measures).alias("m")).select(*KEY, "m.measure", "storm_type", "m.value")
    return own_density(long, ["storm_type", "measure"])


def _pdf(x, mu, sigma, xi):
    with np.errstate(all="ignore"):
        z = 1 + xi * (x - mu) / sigma
        if abs(xi) < 1e-12:
            d = np.exp(-(x - mu) / sigma) / sigma
        else:
            d = np.where(z > 0, np.power(np.where(z > 0, z, 1.0), -1 / xi - 1) / sigma, 0.0)
    return np.where((x >= mu) & (z > 0), d, 0.0)


def _least_squares_gpd(x: np.ndarray, y: np.ndarray, mu: float, xi_bounds=(-0.5, 0.5)):
    """Shape and scale minimising the squared error of the Pareto density
    against (x, y) with the location fixed: a coarse grid, then a pattern
    search refined to machine precision."""
    def sse(xi, s):
        return float(((_pdf(x, mu, s, xi) - y) ** 2).sum())
    xis = np.linspace(xi_bounds[0], xi_bounds[1], 101)
    sigmas = np.geomspace(0.05, 2000.0, 300)
    best = min(((sse(a, s), a, s) for a in xis for s in sigmas))
    f, a, s = best
    da, ds = 0.01, s * 0.05
    while da > 1e-13 or ds > 1e-13 * s:
        moved = False
        for na, ns in ((a + da, s), (a - da, s), (a, s + ds), (a, s - ds),
                       (a + da, s + ds), (a - da, s - ds), (a + da, s - ds), (a - da, s + ds)):
            na = min(max(na, xi_bounds[0]), xi_bounds[1])
            if ns <= 0:
                continue
            fn = sse(na, ns)
            if fn < f:
                f, a, s, moved = fn, na, ns, True
                break
        if not moved:
            da, ds = da / 2, ds / 2
    return a, s, f


def fit_gpd_to_density(density: DataFrame, cp: DataFrame) -> DataFrame:
    """Least-squares Pareto shape and scale against the kernel density per
    storm type, location fixed at the smallest sample, with the usual
    covariance sse / (m - 2) * inv(J'J). Each group is the fixed density
    grid (one row per grid point), so the per-group solve is bounded."""
    mu = cp.filter(F.col("storm_group").isNotNull()).groupBy("storm_type").agg(
        F.min("windgust").alias("mu"))
    grid = density.select("storm_type", "x", "density").join(mu, "storm_type")

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x")
        x = pdf["x"].to_numpy(float)
        y = pdf["density"].to_numpy(float)
        m0 = float(pdf["mu"].iloc[0])
        xi, sigma, sse = _least_squares_gpd(x, y, m0)
        h = 1e-6
        jx = (_pdf(x, m0, sigma, xi + h) - _pdf(x, m0, sigma, xi - h)) / (2 * h)
        js = (_pdf(x, m0, sigma + h * sigma, xi) - _pdf(x, m0, sigma - h * sigma, xi)) / (2 * h * sigma)
        jac = np.stack([jx, js], axis=1)
        try:
            cov = sse / (len(x) - 2) * np.linalg.inv(jac.T @ jac)
            v = (cov[0, 0], cov[1, 1], cov[0, 1])
        except np.linalg.LinAlgError:
            v = (None, None, None)
        return pd.DataFrame({"storm_type": [pdf["storm_type"].iloc[0]], "mu": [m0], "xi": [xi],
                             "sigma": [sigma], "sse": [sse], "var_xi": [v[0]],
                             "var_sigma": [v[1]], "cov": [v[2]]})

    return grid.groupBy("storm_type").applyInPandas(
        solve, "storm_type string, mu double, xi double, sigma double, sse double, "
               "var_xi double, var_sigma double, cov double")


def station_frequency(rates: DataFrame, shares: DataFrame, levels: DataFrame,
                      period: int = 100) -> DataFrame:
    """Per station: group shares, annual rates and the ``period``-year level."""
    lv = levels.filter(F.col("period") == period).groupBy("station_id").agg(
        F.max(F.when(F.col("storm_group") == "convective", F.col("level"))).alias("con_ARI100"),
        F.max(F.when(F.col("storm_group") == "non-convective", F.col("level"))).alias("non_ARI100"))
    return rates.join(shares, "station_id", "left").join(lv, "station_id", "left").select(
        "station_id", "lon", "lat", "con_ARI100", "non_ARI100",
        F.col("share_convective").alias("con_prop"),
        F.col("share_non_convective").alias("non_prop"),
        F.col("convective_rate").alias("con_days"),
        F.col("non_convective_rate").alias("non_days"))


def station_hazard(register: DataFrame, frequency: DataFrame) -> DataFrame:
    """Register joined to storm frequency; of stations sharing identical
    coordinates only the lowest number stays; missing levels become 0."""
    from pyspark.sql import Window
    reg = register.select(F.col("station_id").cast("int").alias("station_id"), "name", "state")
    j = reg.join(frequency, "station_id", "inner")
    w = Window.partitionBy("lon", "lat").orderBy("station_id")
    j = j.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1")
    return j.select(
        "station_id", "name", "state", "lon", "lat",
        F.coalesce("con_ARI100", F.lit(0.0)).alias("conARI100"),
        F.coalesce("non_ARI100", F.lit(0.0)).alias("nonARI100"),
        F.col("con_prop").alias("propConv"), F.col("non_prop").alias("propNonConv"),
        F.col("con_days").alias("meanConvRate"), F.col("non_days").alias("meanNonConvRate"))
