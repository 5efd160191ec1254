"""How much power a site draws at one time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.region import region_of
from fleetlens.functions.time import utc_date
from fleetlens.operators.sequence import with_previous_time
from fleetlens.session import shared_dir

HOUR_US = 3_600_000_000


def readings_in_force(df: DataFrame, at_most_us: int = 2 * HOUR_US) -> DataFrame:
    """``host_id, watts, start, end``: from when to when, in microseconds, each power reading holds.

    It holds until the host's next one, but not for longer than ``at_most_us``. Of
    several readings at one time the highest counts.
    """
    shared_dir(df.sparkSession)
    rows = df.filter(F.col("host_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("power_watts").isNotNull())
    points = rows.groupBy("host_id", "timestamp").agg(F.max("power_watts").alias("power_watts")).checkpoint()
    pairs = with_previous_time(points, carry=("power_watts",)).filter("prev_ts is not null")
    start = F.unix_micros("prev_ts")
    replaced = pairs.select("host_id", F.col("prev_power_watts").alias("watts"), start.alias("start"), F.least(F.unix_micros("timestamp"), start + at_most_us).alias("end"))
    last = points.groupBy("host_id").agg(F.max_by("power_watts", "timestamp").alias("watts"), F.max(F.unix_micros("timestamp")).alias("start"))
    return replaced.unionByName(last.withColumn("end", F.col("start") + at_most_us))


def peak_power_draw_daily(df: DataFrame) -> DataFrame:
    """Each region's highest power draw of every UTC day in kW, and when it was first reached.

    Readings are cut at full hours, so that every hour's draw is summed by itself,
    from one row for each moment at which the draw changes.
    """
    held = readings_in_force(df).select(region_of("host_id").alias("region"), F.col("watts").cast("decimal(28,6)").alias("watts"), "start", "end")
    hours = F.explode(F.sequence(F.floor(F.col("start") / HOUR_US), F.floor((F.col("end") - 1) / HOUR_US)))
    cut = held.withColumn("hour", hours).withColumn("next", (F.col("hour") + 1) * HOUR_US)
    begins = F.struct(F.greatest("start", F.col("hour") * HOUR_US).alias("at"), F.col("watts").alias("watts"), F.lit(1).alias("n"))
    ends = F.struct(F.when(F.col("end") < F.col("next"), F.col("end")).alias("at"), (-F.col("watts")).alias("watts"), F.lit(-1).alias("n"))
    changes = cut.select("region", "hour", F.inline(F.array(begins, ends))).filter("at is not null")
    changes = changes.groupBy("region", "hour", "at").agg(F.sum("watts").alias("watts"), F.sum("n").alias("n"))
    upto = Window.partitionBy("region", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    draws = changes.select("region", "at", F.sum("watts").over(upto).alias("draw"), F.sum("n").over(upto).alias("in_force")).filter("in_force > 0")
    at = F.timestamp_micros("at")
    peaks = draws.groupBy("region", utc_date(at).alias("day")).agg(F.max(F.struct("draw", (-F.col("at")).alias("before"))).alias("peak"))
    return peaks.select("region", "day", F.round(F.col("peak.draw").cast("double") / 1000, 4).alias("peak_kw"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))
