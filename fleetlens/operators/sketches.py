"""Percentiles and host counts of any period, from small summaries stored for each hour.

Summaries of hours can be merged into those of days, weeks or any other range, so a
report reads a few hundred bytes an hour and never the readings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.region import with_region
from fleetlens.functions.time import utc_hour

#: Sizes of the sketches: percentiles are off by less than 1% of the readings, host counts by about 2%.
QUANTILE_K, HOSTS_LG_K = 400, 12


def hourly_sketches(df: DataFrame) -> DataFrame:
    """``hour, region, readings, temps, host_ids``: one mergeable summary per UTC hour and region."""
    rows = with_region(df.filter(F.col("timestamp").isNotNull()))
    return rows.groupBy(utc_hour("timestamp").alias("hour"), "region").agg(
        F.count(F.lit(1)).alias("readings"), F.kll_sketch_agg_double("temp_c", QUANTILE_K).alias("temps"),
        F.hll_sketch_agg("host_id", HOSTS_LG_K).alias("host_ids"))


def period_statistics(sketches: DataFrame, period: Column, percentiles: Sequence[float] = (0.5, 0.95, 0.99)) -> DataFrame:
    """Readings, estimated hosts and estimated temperature percentiles per ``period`` of ``hour`` and region.

    Filter ``sketches`` by ``hour`` for a report on any range. Percentiles are null
    where there is no temperature.
    """
    merged = sketches.groupBy(period.alias("period"), "region").agg(
        F.sum("readings").alias("readings"), F.kll_merge_agg_double("temps").alias("temps"), F.hll_union_agg("host_ids").alias("host_ids"))
    known = F.kll_sketch_get_n_double("temps") > 0
    quantiles = [F.when(known, F.kll_sketch_get_quantile_double("temps", F.lit(p))).alias(f"p{round(100 * p)}_temp_c") for p in percentiles]
    return merged.select("period", "region", "readings", F.hll_sketch_estimate("host_ids").alias("est_hosts"), *quantiles)
