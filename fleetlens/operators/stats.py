"""Statistics per region: percentiles, correlation, linear fit, robust baselines,
approximate distinct counts and heavy hitters.

Exact order statistics are computed on a compact histogram — one row per
(region, distinct value) with its count — built by a mergeable aggregate,
so no task ever holds a region's raw values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.region import with_region
from fleetlens.functions.time import utc_date, utc_hour
from fleetlens.session import shared_dir

PERCENTILES = (0.5, 0.95, 0.99)


def _pname(p: float) -> str:
    return f"p{round(p * 100):d}_temp_c"


def value_histogram(df: DataFrame, value: str = "temp_c", group: str = "region") -> DataFrame:
    """(group, value, count) over non-NULL values, repeats counted."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(group, value)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def exact_percentiles(df: DataFrame, ps: Sequence[float] = PERCENTILES) -> DataFrame:
    """Nearest-rank percentiles of temp_c per region: the smallest v with
    at least p * n values <= v."""
    hist = value_histogram(with_region(df))
    upto = Window.partitionBy("region").orderBy("temp_c").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("region")
    cum = hist.select("region", "temp_c", F.sum("n").over(upto).alias("cum"),
                      F.sum("n").over(total).alias("total"))
    return cum.groupBy("region").agg(
        F.max("total").cast("bigint").alias("readings"),
        *[
            F.min(F.when(F.col("cum") >= F.lit(p) * F.col("total"), F.col("temp_c"))).alias(_pname(p))
            for p in ps
        ],
    )


def approx_percentiles(df: DataFrame, ps: Sequence[float] = PERCENTILES,
                       accuracy: int = 1000) -> DataFrame:
    """Approximate percentiles of temp_c per region (rank error about 1/accuracy)."""
    rows = with_region(df.filter(F.col("temp_c").isNotNull()))
    agg = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("readings"),
        F.percentile_approx("temp_c", list(ps), accuracy).alias("_q"),
    )
    return agg.select("region", "readings",
                      *[F.col("_q")[i].alias(_pname(p)) for i, p in enumerate(ps)])


def approx_distinct_hosts_daily(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct hosts per UTC day and region, with HyperLogLog++ sketches."""
    rows = with_region(
        df.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull())
    )
    return rows.groupBy(utc_date("timestamp").alias("day"), "region").agg(
        F.approx_count_distinct("host_id", rsd).cast("double").alias("est_hosts")
    )


def correlation_by_region(df: DataFrame) -> DataFrame:
    """Pearson correlation of temp_c and cpu_load per region; NULL for a constant gauge.

    Built from population moments and guarded, because ``corr`` divides by
    zero (an error under ANSI mode) when a gauge is constant.
    """
    rows = with_region(df.filter(F.col("temp_c").isNotNull() & F.col("cpu_load").isNotNull()))
    agg = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("temp_c", "cpu_load").alias("c"),
        F.var_pop("temp_c").alias("vt"),
        F.var_pop("cpu_load").alias("vc"),
    )
    ok = (F.col("pairs") >= 2) & (F.col("vt") > 0) & (F.col("vc") > 0)
    r = F.col("c") / F.sqrt(F.col("vt") * F.col("vc"))
    return agg.select("region", "pairs", F.when(ok, r).alias("correlation"))


def linear_fit_by_region(df: DataFrame) -> DataFrame:
    """Least-squares line temp_c = intercept + slope * cpu_load per region, with r2."""
    rows = with_region(df.filter(F.col("temp_c").isNotNull() & F.col("cpu_load").isNotNull()))
    agg = rows.groupBy("region").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.covar_pop("cpu_load", "temp_c").alias("cxy"),
        F.var_pop("cpu_load").alias("vx"),
        F.var_pop("temp_c").alias("vy"),
        F.avg("cpu_load").alias("mx"),
        F.avg("temp_c").alias("my"),
    )
    fit = (F.col("pairs") >= 2) & (F.col("vx") > 0)
    slope = F.when(fit, F.col("cxy") / F.col("vx"))
    return agg.select(
        "region", "pairs", slope.alias("slope"),
        F.when(fit, F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(fit & (F.col("vy") > 0),
               F.col("cxy") * F.col("cxy") / (F.col("vx") * F.col("vy"))).alias("r2"),
    )


def _clip(k: float):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        v = pdf["temp_c"].to_numpy(dtype=np.float64)
        w = pdf["n"].to_numpy(dtype=np.float64)
        keep = np.ones(len(v), dtype=bool)
        rounds = 0
        while True:
            wk = w[keep]
            total = wk.sum()
            m = float((v[keep] * wk).sum() / total)
            s = float(np.sqrt(((v[keep] - m) ** 2 * wk).sum() / total))
            out = keep & (np.abs(v - m) > k * s)
            if not out.any():
                break
            keep &= ~out
            rounds += 1
        return pd.DataFrame({
            "region": [pdf["region"].iloc[0]], "mean": [m], "stddev": [s],
            "kept": [int(w[keep].sum())], "dropped": [int(w[~keep].sum())], "rounds": [rounds],
        })
    return run


def sigma_clipped_baseline(df: DataFrame, k: float = 3.0) -> DataFrame:
    """Mean and population spread of temp_c per region after repeatedly removing
    values more than ``k`` standard deviations from the mean.

    Runs on the (region, value, count) histogram, whose size is the number of
    distinct temperatures, not of readings.
    """
    hist = value_histogram(with_region(df))
    return hist.groupBy("region").applyInPandas(
        _clip(k), "region string, mean double, stddev double, kept long, dropped long, rounds int"
    )


def heavy_hitters(df: DataFrame, share: float = 0.01, key: str = "host_id") -> DataFrame:
    """Keys holding at least ``share`` of the non-NULL rows, with their counts.

    Counts are exact: a mergeable count per key in one pass, then a filter
    against the total, a scalar subquery over the same aggregate.
    """
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("n")
    )
    total = counts.select(F.sum("n")).scalar()
    return counts.filter(F.col("n") >= F.lit(share) * total).select(
        key, F.col("n").cast("double").alias("est_rows")
    )


def hosts_hotter_than_load(df: DataFrame, threshold_c: float = 5.0) -> DataFrame:
    """Hosts that run hotter than their CPU load explains.

    Each reading's residual is temp_c minus its region's least-squares line at
    its cpu_load. Per host: pairs, the mean residual and ``hotter`` when that
    exceeds ``threshold_c``; ``pairs`` tells how much the mean rests on. The fitted lines are one row per region (bounded by the
    region rules), so they are broadcast.
    """
    fit = linear_fit_by_region(df).filter(F.col("slope").isNotNull()).select(
        "region", "slope", "intercept")
    rows = with_region(df.filter(F.col("host_id").isNotNull() & F.col("temp_c").isNotNull()
                                 & F.col("cpu_load").isNotNull()))
    resid = F.col("temp_c") - (F.col("intercept") + F.col("slope") * F.col("cpu_load"))
    per_host = rows.join(F.broadcast(fit), "region").groupBy("host_id", "region").agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(resid).alias("mean_residual_c"))
    return per_host.withColumn(
        "hotter", F.col("mean_residual_c") > F.lit(threshold_c))


def temperature_limits(df: DataFrame, percent: int = 99) -> DataFrame:
    """Per host the lowest temperature that at least ``percent`` % of its readings do not exceed.

    Exact, from a (host, temperature, count) histogram; no window holds a host's readings.
    """
    counts = df.filter(F.col("host_id").isNotNull() & F.col("temp_c").isNotNull()) \
        .groupBy("host_id", "temp_c").agg(F.count(F.lit(1)).alias("n"))
    host = Window.partitionBy("host_id")
    upto = F.sum("n").over(host.orderBy("temp_c"))
    ranked = counts.select("host_id", "temp_c", upto.alias("upto"), F.sum("n").over(host).alias("readings"))
    return ranked.filter(F.col("upto") * 100 >= F.col("readings") * percent).groupBy("host_id").agg(
        F.min("temp_c").alias("limit_c"), F.first("readings").alias("readings"))


def site_heating_hours(df: DataFrame) -> DataFrame:
    """Per region and UTC hour, whether the site ran hotter than its hosts usually do.

    A reading is expected to be at its host's mean, so which hosts happen to report
    in an hour doesn't matter. An hour is site-wide if its mean exceeds the expected
    one by three standard errors. Readings are reduced to host-hours first; a busy
    host then has as many rows as hours.
    """
    rows = df.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temp_c").isNotNull())
    shared_dir(df.sparkSession)
    cells = rows.groupBy("host_id", utc_hour("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("temp_c").alias("mean"), F.var_pop("temp_c").alias("var")).checkpoint()
    usual = cells.groupBy("host_id").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("usual"))
    cells = with_region(cells.join(usual, "host_id"))
    # Residuals average 0 in every region, since each host's do.
    square = F.col("n") * (F.col("var") + F.pow(F.col("mean") - F.col("usual"), F.lit(2)))
    spread = cells.groupBy("region").agg(F.sqrt(F.sum(square) / F.sum("n")).alias("s"))
    hours = cells.groupBy("region", "hour").agg(
        F.sum("n").alias("readings"), F.count(F.lit(1)).alias("hosts"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("avg_temp_c"),
        (F.sum(F.col("n") * F.col("usual")) / F.sum("n")).alias("expected_temp_c"))
    excess = F.col("avg_temp_c") - F.col("expected_temp_c") - 3 * F.col("s") / F.sqrt("readings")
    # Rounding hides the last digits' noise where all readings are equal.
    return hours.join(spread, "region").select(
        "region", "hour", "readings", "hosts", "avg_temp_c", "expected_temp_c",
        (F.round(excess, 9) > 0).alias("site_wide"))


def temperature_shifts(df: DataFrame, least_readings: int = 20) -> DataFrame:
    """Per host the day that best parts its temperatures in two levels, and whether they differ for good.

    That is the day with the least squared error of all readings from the mean of
    their own side, of which either has ``least_readings``. The levels differ if
    their means are more than four standard errors apart. Readings are reduced to
    host-days first, so a busy host has as many rows as days.
    """
    rows = df.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("temp_c").isNotNull())
    days = rows.groupBy("host_id", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("temp_c").alias("total"), F.var_pop("temp_c").alias("var"))
    host, earlier = Window.partitionBy("host_id"), Window.partitionBy("host_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    sums = days.select(
        "host_id", "day", F.sum("n").over(earlier).alias("n1"), F.sum("total").over(earlier).alias("total1"),
        F.sum("n").over(host).alias("n"), F.sum("total").over(host).alias("total"),
        F.sum(F.col("n") * F.col("var")).over(host).alias("within"),
        F.sum(F.col("total") * F.col("total") / F.col("n")).over(host).alias("squares"))
    split = sums.filter((F.col("n1") >= least_readings) & (F.col("n") - F.col("n1") >= least_readings)).withColumns({
        "n2": F.col("n") - F.col("n1"), "m1": F.col("total1") / F.col("n1"), "m2": (F.col("total") - F.col("total1")) / (F.col("n") - F.col("n1"))})
    # Rounding hides the last digits' noise where sides are equal.
    between = F.round(F.col("n1") * F.col("n2") / F.col("n") * F.pow(F.col("m1") - F.col("m2"), F.lit(2)), 9)
    best = split.withColumn("between", between).groupBy("host_id").agg(
        F.min_by(F.struct("day", "n", "n1", "n2", "m1", "m2", "between", "within", "squares", "total"), F.struct(-F.col("between"), F.col("day"))).alias("b")).select("host_id", "b.*")
    error = F.greatest(F.round(F.col("within") + F.col("squares") - F.col("total") * F.col("total") / F.col("n") - F.col("between"), 6), F.lit(0.0))
    limit = 4 * F.sqrt(error / F.col("n")) * F.sqrt(1 / F.col("n1") + 1 / F.col("n2"))
    return best.select(
        "host_id", F.col("day").alias("shift_date"), F.col("n1").alias("readings_before"), F.col("n2").alias("readings_after"),
        F.col("m1").alias("mean_before_c"), F.col("m2").alias("mean_after_c"),
        (F.round(F.abs(F.col("m1") - F.col("m2")) - limit, 9) > 0).alias("shifted"))
