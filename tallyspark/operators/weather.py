"""Weather roll-ups: one value per station and day, then per calendar day across years.

Both stages are hash aggregates with partial aggregation before the shuffle, so a station that
holds a large share of all readings is reduced to one row per day in every map task before
anything crosses the network; no station ever has to fit in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.weather import MISSING_TEMPERATURE, quarantine_reason


def _readings(obs: DataFrame, drop_missing: bool) -> DataFrame:
    return obs.where(F.col("temp") != MISSING_TEMPERATURE) if drop_missing else obs


def daily_max(obs: DataFrame, drop_missing: bool = False) -> DataFrame:
    """``station, obs_date, temp``: highest reading per station and date.

    The sentinel 9999 is a reading unless ``drop_missing``; under a maximum it wins its day.
    """
    return _readings(obs, drop_missing).groupBy("station", "obs_date").agg(
        F.max("temp").alias("temp"))


# A reading packed into one long that orders like (obs_time, temp) for 4-digit times.
_TIME_SHIFT = 1 << 32
_TEMP_BIAS = 1 << 31


def daily_last(obs: DataFrame, drop_missing: bool = False) -> DataFrame:
    """``station, obs_date, temp``: reading with the greatest obs_time; ties to the higher one.

    Times are compared as strings. For the usual ``HHmm`` digits, time and reading are packed
    into one long whose maximum is the answer, so the large aggregate stays hash-based with
    partial aggregation; readings with any other time take an exact string comparison, and a
    last small step per day compares the two.
    """
    r = _readings(obs, drop_missing)
    digits = F.coalesce(F.col("obs_time").rlike("^[0-9]{4}$"), F.lit(False))
    packed = F.col("obs_time").cast("long") * _TIME_SHIFT + (F.col("temp").cast("long") + _TEMP_BIAS)
    fast = r.where(digits).groupBy("station", "obs_date").agg(F.max(packed).alias("k")).select(
        "station", "obs_date",
        F.lpad(F.floor(F.col("k") / _TIME_SHIFT).cast("string"), 4, "0").alias("obs_time"),
        (F.pmod(F.col("k"), F.lit(_TIME_SHIFT)) - _TEMP_BIAS).cast("int").alias("temp"))
    other = r.where(~digits).select("station", "obs_date", "obs_time", "temp")
    return fast.unionByName(other).groupBy("station", "obs_date").agg(
        F.max_by("temp", F.struct("obs_time", "temp")).alias("temp"))


def calendar_day_key(daily: DataFrame, station_chars: int = 10) -> DataFrame:
    """``key, value``: the year dropped - station prefix, '-', MMDD - with the daily value.

    Ten characters merge twin stations that differ only in the last WBAN digit; pass 11 to keep
    them apart.
    """
    key = F.concat(F.substring("station", 1, station_chars), F.lit("-"),
                   F.substring("obs_date", 5, 4))
    return daily.select(key.alias("key"), F.col("temp").cast("bigint").alias("value"))


def calendar_day_sum(kv: DataFrame) -> DataFrame:
    """``key, value``: 64-bit sum of the daily values per key."""
    return kv.groupBy("key").agg(F.sum("value").cast("bigint").alias("value"))


def calendar_day_mean(kv: DataFrame) -> DataFrame:
    """``key, value``: mean of the daily values per key, truncated toward zero."""
    return kv.groupBy("key").agg(
        F.expr("sum(value) div count(value)").cast("bigint").alias("value"))


def daily_stage_lines(daily: DataFrame) -> DataFrame:
    """``id, temp, line``: the first job's text form, id = station + date, ``id<TAB>temp``."""
    ident = F.concat("station", "obs_date")
    return daily.select(ident.alias("id"), "temp",
                        F.concat(ident, F.lit("\t"), F.col("temp").cast("string")).alias("line"))


def daily_from_stage_lines(kv: DataFrame) -> DataFrame:
    """``station, obs_date, temp`` from ``key, value`` rows of the first job's text."""
    return kv.select(F.substring("key", 1, 11).alias("station"),
                     F.substring("key", 12, 8).alias("obs_date"),
                     F.col("value").cast("int").alias("temp"))


def calendar_key_from_stage(kv: DataFrame, station_chars: int = 10) -> DataFrame:
    """``key, value`` of the second job: station prefix and MMDD cut from a stage-one id."""
    key = F.concat(F.substring("key", 1, station_chars), F.lit("-"), F.substring("key", 16, 4))
    return kv.select(key.alias("key"), F.col("value").cast("bigint").alias("value"))


def quarantine_summary(raw: DataFrame) -> DataFrame:
    """``source_file, reason, lines, first_ingested, last_ingested`` of unusable lines.

    Reasons: 'short' (under 92 characters), 'bad_temp' (temperature not an optional sign and
    digits) and 'sentinel' (the 9999 missing value). Repeats are counted.
    """
    flagged = raw.select("source_file", "ingested_at",
                         quarantine_reason(F.col("record")).alias("reason"))
    return flagged.where(F.col("reason").isNotNull()).groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min("ingested_at").alias("first_ingested"),
        F.max("ingested_at").alias("last_ingested"))


def station_quantiles(obs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """``station, n, p50, p90`` of real readings: exact count, approximate percentiles.

    ``percentile_approx`` keeps a mergeable quantile summary per station, so the work is
    partial-aggregated in every task; the rank error is at most ``n / accuracy``.
    """
    real = obs.where(F.col("temp") != MISSING_TEMPERATURE)
    q = F.percentile_approx("temp", [0.5, 0.9], accuracy)
    return real.groupBy("station").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "station", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def outages(daily: DataFrame) -> DataFrame:
    """``station, first_day, last_day, days``: runs of calendar days without a row in ``daily``, between a station's
    first and last day. Dates that are no calendar dates are left out.

    A station has at most one row per day, so its window stays small whatever the number of readings.
    """
    date = F.concat_ws("-", *[F.substring("obs_date", *part) for part in ((1, 4), (5, 2), (7, 2))]).try_cast("date")
    known = (daily.where(F.col("obs_date").rlike("^[0-9]{8}$")).select("station", date.alias("day"))
             .where("day IS NOT NULL").distinct())
    before = F.lag("day").over(Window.partitionBy("station").orderBy("day"))
    missing = known.withColumn("before", before).withColumn("days", F.datediff("day", "before") - 1)
    return missing.where("days > 0").select("station", F.date_add("before", 1).alias("first_day"),
                                            F.date_sub("day", 1).alias("last_day"), "days")


def outlier_days(daily: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Daily values further than ``deviations`` standard deviations from their station's mean in that month of the year.

    Returns ``station, obs_date, temp, n, mean, sd, deviation``; a month's values include the one that is judged.
    """
    month = Window.partitionBy("station", F.substring("obs_date", 5, 2))
    judged = daily.select("station", "obs_date", "temp", F.count("temp").over(month).alias("n"),
                          F.avg("temp").over(month).alias("mean"), F.stddev_pop("temp").over(month).alias("sd"))
    off = F.col("temp") - F.col("mean")
    return judged.where(F.abs(off) > deviations * F.col("sd")).withColumn("deviation", off / F.col("sd"))


def standing_readings(deliveries: DataFrame) -> DataFrame:
    """``station, obs_date, obs_time, ingested_at, temp``: the latest delivery of each observation, ties to the higher reading.

    Hardly any observation is delivered twice, so rows are brought together by day once, as a daily maximum needs them too,
    rather than reduced and sorted before they move.
    """
    latest = F.max(F.struct("ingested_at", "temp")).alias("v")
    return deliveries.repartition("station", "obs_date").groupBy("station", "obs_date", "obs_time").agg(latest).select("station", "obs_date", "obs_time", "v.*")


def trends(daily: DataFrame) -> DataFrame:
    """``station, n_days, trend, std_error``: change of a station's daily values a year, within the months of the year.

    Days that don't exist are left out, and so are stations whose days leave nothing to estimate. A month of a station
    has at most 31 days a year, so these groups stay small.
    """
    day = F.try_to_timestamp("obs_date", F.lit("yyyyMMdd"))
    days = daily.where(F.col("obs_date").rlike(r"\A[0-9]{8}\z") & day.isNotNull()).select(
        "station", F.substring("obs_date", 5, 2).alias("month"), F.substring("obs_date", 1, 4).cast("int").alias("t"), F.col("temp").alias("y"))
    month, station = Window.partitionBy("station", "month"), Window.partitionBy("station")
    apart = days.select("station", "month", *[(F.col(c) - F.avg(c).over(month)).alias(f"d{c}") for c in "ty"])
    slope = F.sum(F.expr("dt * dy")).over(station) / F.nullif(F.sum(F.expr("dt * dt")).over(station), F.lit(0.0))
    sums = apart.withColumn("trend", slope).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_days"), F.countDistinct("month").alias("m"), F.first("trend").alias("trend"),
        F.sum(F.expr("power(dy - trend * dt, 2)")).alias("rest"), F.sum(F.expr("dt * dt")).alias("spread"))
    error = F.sqrt(F.col("rest") / (F.col("n_days") - F.col("m") - 1) / F.col("spread"))
    results = [F.when(F.abs(c) > 1e-6, c).otherwise(0.0).alias(name) for c, name in ((F.col("trend"), "trend"), (error, "std_error"))]
    return sums.where("n_days > m + 1 AND spread > 1e-9").select("station", "n_days", *results)


def daily_history(deliveries: DataFrame) -> DataFrame:
    """``station, obs_date, valid_from, valid_to, temp``: every value a day's highest standing reading has had, and when.

    A reading stands from its delivery until its observation (station, date and time) is delivered again. Readings that
    still stand enter a running maximum; a replaced one is repeated for each moment of the day at which it stood.
    """
    day = Window.partitionBy("station", "obs_date")
    once = deliveries.groupBy("station", "obs_date", "obs_time", "ingested_at").agg(F.max("temp").alias("temp"))
    numbered = once.withColumn("moment", F.dense_rank().over(day.orderBy("ingested_at")))
    same = Window.partitionBy("station", "obs_date", "obs_time").orderBy("moment")
    until = numbered.withColumn("until", F.lead("moment").over(same))
    stood = until.select("*", F.explode(F.sequence("moment", F.coalesce(F.col("until") - 1, F.col("moment")))).alias("at"))
    moments = stood.groupBy("station", "obs_date", "at").agg(
        F.max(F.when(F.col("at") == F.col("moment"), F.col("ingested_at"))).alias("valid_from"),
        F.max(F.when(F.col("until").isNull(), F.col("temp"))).alias("lasting"),
        F.max(F.when(F.col("until").isNotNull(), F.col("temp"))).alias("replaced"))
    in_order = day.orderBy("valid_from")
    values = moments.withColumn("temp", F.greatest(F.max("lasting").over(in_order), "replaced"))
    changes = values.withColumn("before", F.lag("temp").over(in_order)).where("before IS NULL OR before <> temp")
    return changes.select("station", "obs_date", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "temp")


# The seasons enter as whole thousandths, so that a day's own reading can be taken out of a sum without a trace.
_SEASON_UNIT = 1000
# Days' worth of evidence against any seasonal swing; keeps the fit defined for stations with very few days.
_SEASON_PRIOR = 1.0


def seasonal_estimates(daily: DataFrame) -> DataFrame:
    """``station, day, temp, estimate`` for every day from a station's first to its last in ``daily`` (station, obs_date, temp).

    The estimate is read from a yearly wave fitted to all other days of the station; ``temp`` is null on days without a
    value. Dates that don't exist are left out, and so are stations with a single day. Only sums per station are needed
    for the fit, so it is one aggregate however long the record is.
    """
    date = F.to_date(F.try_to_timestamp("obs_date", F.lit("yyyyMMdd")))
    known = daily.where(F.col("obs_date").rlike(r"\A[0-9]{8}\z")).select("station", date.alias("day"), "temp").where("day IS NOT NULL")

    def terms(days: DataFrame) -> DataFrame:
        turn = F.dayofyear("day") * (2 * math.pi / 365.25)
        wave = days.withColumns({"c": F.round(F.cos(turn) * _SEASON_UNIT).cast("bigint"), "s": F.round(F.sin(turn) * _SEASON_UNIT).cast("bigint")})
        y = F.col("temp").cast("bigint")
        parts = {"n": F.lit(1), "c": F.col("c"), "s": F.col("s"), "cc": F.expr("c * c"), "cs": F.expr("c * s"), "ss": F.expr("s * s"),
                 "y": y, "cy": y * F.col("c"), "sy": y * F.col("s")}
        return wave.select("station", "day", "temp", "c", "s", F.struct(*[v.alias(k) for k, v in parts.items()]).alias("own"))

    names = {"n": 1, "c": 1, "s": 1, "cc": 2, "cs": 2, "ss": 2, "y": 0, "cy": 1, "sy": 1}
    totals = terms(known).groupBy("station").agg(F.min("day").alias("first"), F.max("day").alias("last"),
                                                 *[F.sum(f"own.{k}").alias(f"all_{k}") for k in names]).where("all_n > 1")
    grid = totals.select("station", F.explode(F.sequence("first", "last")).alias("day"))
    rows = terms(grid.join(known, ["station", "day"], "left")).join(totals, "station")
    # What is left of each sum without the day itself, in units of one.
    left = {k: (F.col(f"all_{k}") - F.when(F.col("temp").isNotNull(), F.col(f"own.{k}")).otherwise(0)).cast("double")
            / float(_SEASON_UNIT ** (power if k != "n" else 0)) for k, power in names.items()}
    sums = rows.select("station", "day", "temp", (F.col("c") / _SEASON_UNIT).alias("x"), (F.col("s") / _SEASON_UNIT).alias("z"),
                       *[v.alias(f"s_{k}") for k, v in left.items()])
    # Spreads around the means give the two slopes; the level follows from them.
    around = sums.select("*", *[F.expr(e).alias(name) for name, e in {
        "xx": f"s_cc - s_c * s_c / s_n + {_SEASON_PRIOR}", "zz": f"s_ss - s_s * s_s / s_n + {_SEASON_PRIOR}",
        "xz": "s_cs - s_c * s_s / s_n", "xy": "s_cy - s_c * s_y / s_n", "zy": "s_sy - s_s * s_y / s_n"}.items()])
    estimate = F.expr("s_y / s_n + ((x - s_c / s_n) * (xy * zz - zy * xz) + (z - s_s / s_n) * (zy * xx - xy * xz)) / (xx * zz - xz * xz)")
    return around.select("station", "day", "temp", estimate.alias("estimate"))
