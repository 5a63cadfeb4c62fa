"""Weather jobs over ``weather_raw``: raw fixed-width lines to daily and calendar-day values.

Stage one reduces readings to one value per station and date; stage two drops the year and
combines stations that share a 10-character prefix. The whole chain is one lazy plan with two
hash exchanges; intermediate text is written only when asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.weather import MISSING_TEMPERATURE
from tallyspark.operators import sketches
from tallyspark.operators import weather as ops
from tallyspark.operators import stats as stat_ops
from tallyspark.plans import read_table
from tallyspark.session import fresh_folder
from tallyspark.sources import weather as src


# Stage-one ids: 11 station characters and an 8-character date.
STAGE_ID_LENGTH = 19


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_raw")


def _obs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.parse_weather(_raw(spark, tables_dir), keep=())


def weather_ingest(spark: SparkSession, tables_dir: str, strict: bool = False,
                   output: str | None = None, quarantine: str | None = None) -> DataFrame:
    """Typed observations of every valid line; invalid lines are set aside.

    ``strict=True`` fails the job on the first invalid line. In lenient mode, ``quarantine`` (default
    ``<output>_quarantine``) receives the invalid lines with a reason. The typed table is written to ``output`` as
    Parquet, by default to a new folder in the shared checkpoint folder (an existing table is refused), and read back.
    """
    output = output or fresh_folder(spark, "observations")
    raw = _raw(spark, tables_dir)
    obs = src.read_weather_records(raw, strict=strict)
    if not strict:
        src.quarantined_weather(raw).write.mode("errorifexists").parquet(quarantine or output.rstrip("/") + "_quarantine")
    obs.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


def daily_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest reading per station and date; the sentinel 9999 wins its day."""
    return ops.daily_max(_obs(spark, tables_dir))


def daily_max_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Highest real reading per station and date, the sentinel dropped first."""
    return ops.daily_max(_obs(spark, tables_dir), drop_missing=True)


def daily_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading with the latest time per station and date; ties to the higher reading."""
    return ops.daily_last(_obs(spark, tables_dir))


def weather_pipeline(spark: SparkSession, tables_dir: str, daily: str = "max", rollup: str = "sum",
                     drop_missing: bool = False, station_chars: int = 10,
                     output: str | None = None, daily_output: str | None = None,
                     strict: bool = False, raw: DataFrame | None = None,
                     quarantine: str | None = None) -> DataFrame:
    """Raw lines to calendar-day values, as one plan.

    ``daily`` is 'max' (highest reading) or 'last' (latest reading); ``rollup`` is 'sum' or
    'mean' (truncated toward zero). Invalid lines are set aside, or fail the job when ``strict``.
    With ``daily_output`` stage one is written as ``station+date<TAB>temp`` text; with
    ``output`` the result is written as ``key<TAB>value`` text sorted by key. Both refuse an
    existing folder, as does ``quarantine``, which receives the invalid lines with a reason.
    ``raw`` replaces the stored table, e.g. lines read by
    :func:`tallyspark.sources.weather.read_weather_files` from delivered text files.
    """
    lines = raw if raw is not None else _raw(spark, tables_dir)
    obs = src.read_weather_records(lines, strict=strict, keep=())
    if quarantine is not None:
        src.quarantined_weather(lines).write.mode("errorifexists").parquet(quarantine)
    day = ops.daily_max(obs, drop_missing) if daily == "max" else ops.daily_last(obs, drop_missing)
    if daily_output is not None:
        stage = ops.daily_stage_lines(day)
        stage.orderBy("id").select("line").write.mode("errorifexists").text(daily_output)
    kv = ops.calendar_day_key(day, station_chars)
    result = ops.calendar_day_sum(kv) if rollup == "sum" else ops.calendar_day_mean(kv)
    if output is not None:
        src.write_keyed_text(result, output)
    return result


def weather_rollup(spark: SparkSession, tables_dir: str, output: str | None = None,
                   daily_output: str | None = None) -> DataFrame:
    """Daily maxima summed per 10-character station prefix and calendar day."""
    return weather_pipeline(spark, tables_dir, output=output, daily_output=daily_output)


def weather_rollup_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The roll-up straight from delivered fixed-width text files below ``folder``.

    Lines are read by Spark's text reader (large files split across tasks), parsed, reduced to
    daily maxima and summed per 10-character prefix and calendar day; bad lines are set aside.
    """
    return weather_pipeline(spark, "", raw=src.read_weather_files(spark, folder), output=output)


def weather_rollup_mean(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Daily maxima averaged across years per prefix and calendar day, truncated toward zero."""
    return weather_pipeline(spark, tables_dir, rollup="mean", output=output)


def weather_rollup_last(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-day sums built on the last reading of each day."""
    return weather_pipeline(spark, tables_dir, daily="last")


def weather_rollup_full_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar-day sums of daily maxima keyed by the full 11-character station."""
    return weather_pipeline(spark, tables_dir, station_chars=11)


def calendar_day_mean_valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated mean across years of real daily maxima, the sentinel left out."""
    return weather_pipeline(spark, tables_dir, rollup="mean", drop_missing=True)


def weather_daily_stage(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The first job alone: ``id, temp, line`` with id = station + date; written sorted by id."""
    lines = ops.daily_stage_lines(ops.daily_max(_obs(spark, tables_dir)))
    if output is not None:
        lines.orderBy("id").select("line").write.mode("errorifexists").text(output)
    return lines


def daily_stage_text_reload(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Stored stage-one text read back as ``station, obs_date, temp``; bad lines fail the job."""
    return ops.daily_from_stage_lines(src.read_keyed_text(spark, stage_dir, key_length=STAGE_ID_LENGTH))


def calendar_rollup_from_daily_text(spark: SparkSession, stage_dir: str,
                                    output: str | None = None) -> DataFrame:
    """The second job alone: stage-one text summed per prefix and calendar day."""
    stage = src.read_keyed_text(spark, stage_dir, key_length=STAGE_ID_LENGTH)
    result = ops.calendar_day_sum(ops.calendar_key_from_stage(stage))
    if output is not None:
        src.write_keyed_text(result, output)
    return result


def weather_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable lines counted by source file and reason, with first and last arrival."""
    return ops.quarantine_summary(_raw(spark, tables_dir))


def approx_station_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of real readings per station, rank error at most 0.1%."""
    return ops.station_quantiles(_obs(spark, tables_dir))


def station_temperature_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and population variance of real readings per station, from mergeable moments.

    Identical raw rows count once. They are recognized by source file, arrival time and an MD5
    digest of the record, so the de-duplicating shuffle carries a few dozen bytes per reading
    instead of whole records; copies inside one task collapse before the shuffle.
    """
    raw = _raw(spark, tables_dir)
    obs = src.parse_weather(raw, keep=("source_file", "ingested_at", "record")).where(
        F.col("temp") != 9999)
    once = obs.select("station", "temp", "source_file", "ingested_at",
                      F.unhex(F.md5("record")).alias("digest")).distinct()
    m = stat_ops.variance_from_moments(stat_ops.moments(once, "temp", by=["station"]))
    return m.select("station", "n", (F.col("sum_x") / F.col("n")).alias("mean"), "variance")


def station_outages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of days without a real reading, which silently lower a station's calendar-day sums."""
    return ops.outages(daily_max_valid(spark, tables_dir))


def temperature_outlier_days(spark: SparkSession, tables_dir: str, deviations: float = 3.0) -> DataFrame:
    """Daily maxima far from what the station usually has in that month, to check before they are rolled up."""
    return ops.outlier_days(daily_max_valid(spark, tables_dir), deviations)


def weather_rollup_quarantine(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Run the roll-up and return every line it could not use, with the reason.

    Below ``output`` (by default a new folder in the shared checkpoint folder) lie the ``rollup`` as
    ``key<TAB>value`` text and the ``quarantine``.
    """
    folder = output or fresh_folder(spark, "weather")
    weather_pipeline(spark, tables_dir, output=f"{folder}/rollup", quarantine=f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def station_monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly extremes, mean daily maximum and day coverage of each station, corrections applied.

    Deliveries of one observation share station, date and time; the latest counts, ties to the higher reading.
    """
    latest = F.max(F.struct("ingested_at", "temp"))["temp"]
    obs = (src.parse_weather(_raw(spark, tables_dir)).groupBy("station", "obs_date", "obs_time").agg(latest.alias("temp"))
           .where(F.col("temp") != ops.MISSING_TEMPERATURE))
    days = obs.groupBy("station", "obs_date").agg(
        F.count(F.lit(1)).alias("n"), F.min("temp").alias("low"), F.max("temp").alias("high"))
    return days.groupBy("station", F.substring("obs_date", 1, 6).alias("month")).agg(
        F.sum("n").cast("bigint").alias("n_obs"), F.count(F.lit(1)).alias("n_days"), F.min("low").alias("min_temp"),
        F.max("high").alias("max_temp"), F.avg("high").alias("mean_max"))


def station_period_quantiles(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Median and outer deciles of each station's real readings for every month, every year and the whole record.

    One summary per station and day is stored in ``output``, by default a new folder in the shared checkpoint
    folder; all periods are answered from these.
    """
    output = output or fresh_folder(spark, "daily-quantiles")
    readings = _obs(spark, tables_dir).where(F.col("temp") < MISSING_TEMPERATURE)
    sketches.quantile_summaries(readings, "temp", ["station", "obs_date"]).write.parquet(output)
    periods = F.array(F.substring("obs_date", 1, 6), F.substring("obs_date", 1, 4), F.lit("all"))
    stored = spark.read.parquet(output).select("station", F.explode(periods).alias("period"), "n", "summary")
    found = sketches.merged_quantiles(stored, ["station", "period"], {"p10": 0.1, "p50": 0.5, "p90": 0.9})
    return found.select("station", "period", "n", *[F.col(c).cast("int").alias(c) for c in ("p10", "p50", "p90")])


def station_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a station's daily maxima rise or fall over the years, with the seasons taken out."""
    return ops.trends(ops.daily_max(_obs(spark, tables_dir).where(F.col("temp") < MISSING_TEMPERATURE)))


def daily_max_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a station's daily maximum has had and when it held, so that past roll-ups can be reproduced."""
    return ops.daily_history(src.parse_weather(_raw(spark, tables_dir)))


def missing_day_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily maxima with an estimate for every day, to fill the gaps that lower a station's calendar-day sums."""
    return ops.seasonal_estimates(ops.daily_max(_obs(spark, tables_dir).where(F.col("temp") < MISSING_TEMPERATURE)))
