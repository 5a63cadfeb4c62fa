"""Weather lines in, typed observations out; key/value text both ways.

The raw table holds one fixed-width observation per row (``record``), the file it came from and
when it arrived. Parsing is a projection and a filter: no shuffle, and the scan reads only the
columns asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.weather import (
    is_valid_record,
    line_body,
    quarantine_reason,
    weather_fields,
)

OBS_COLUMNS = ["station", "obs_date", "obs_time", "temp", "quality"]
KEYED_SCHEMA = "key string, value long"


def parse_weather(raw: DataFrame, keep: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """Typed observations of the valid records of ``raw``; invalid ones are dropped.

    Columns: station, obs_date, obs_time, temp, quality, then the ``keep`` columns of ``raw``.
    Repeated rows stay repeated.
    """
    body = line_body("record")
    return raw.where(is_valid_record(body)).select(*weather_fields(body), *keep)


def quarantined_weather(raw: DataFrame) -> DataFrame:
    """Rows of ``raw`` that cannot be parsed, with a ``reason``: 'short' or 'bad_temp'."""
    return raw.where(~is_valid_record(line_body("record"))).withColumn("reason", quarantine_reason(F.col("record")))


def read_weather_records(raw: DataFrame, strict: bool = True,
                         keep: tuple[str, ...] = ("ingested_at",)) -> DataFrame:
    """Typed observations; in strict mode the job fails on the first invalid line.

    Strict mode makes the validity test a filter whose false branch is ``raise_error``, so a
    bad delivery stops the job instead of being dropped, whatever columns the caller keeps.
    Lenient mode drops invalid lines (see :func:`quarantined_weather` to keep them).
    """
    if not strict:
        return parse_weather(raw, keep)
    body = line_body("record")
    guard = F.when(is_valid_record(body), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("invalid weather record: "),
                               F.coalesce(F.col("record"), F.lit("<null>")))))
    return raw.where(guard).select(*weather_fields(body), *keep)


def read_weather_files(spark: SparkSession, path: str) -> DataFrame:
    """Raw weather lines from text files: ``record, source_file, ingested_at``.

    Each line of every file below ``path`` is one record; ``source_file`` is the file's base
    name and ``ingested_at`` its modification time. Large files are split across tasks by Spark's
    text reader. The result has the shape of a stored raw table and feeds every weather job.
    """
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    return lines.select(F.col("value").alias("record"), name.alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("ingested_at"))


def write_keyed_text(kv: DataFrame, path: str, key: str = "key", value: str = "value",
                     mode: str = "errorifexists") -> None:
    """Write ``key<TAB>value`` lines sorted by key, no header; refuses an existing folder."""
    (kv.select(F.concat(F.col(key), F.lit("\t"), F.col(value).cast("string")).alias("line"),
               F.col(key).alias("_k"))
       .orderBy("_k").select("line").write.mode(mode).text(path))


def read_keyed_text(spark: SparkSession, path: str, key_length: int | None = None) -> DataFrame:
    """``key string, value long`` from every part file of a key/value text folder.

    A line without a tab, whose value is not a whole number, or - with ``key_length`` - whose
    key has another length, fails the job.
    """
    lines = spark.read.text(path)
    return parse_keyed_lines(lines, key_length=key_length)


def parse_keyed_lines(lines: DataFrame, column: str = "value", key_length: int | None = None) -> DataFrame:
    """Split ``key<TAB>integer`` text rows; a malformed line fails the job when evaluated."""
    text = F.col(column)
    ok = ((F.size(F.split(text, "\t", -1)) == 2)
          & F.substring_index(text, "\t", -1).rlike("^[+-]?[0-9]+$")
          & F.substring_index(text, "\t", -1).try_cast("long").isNotNull())
    if key_length is not None:
        ok = ok & (F.length(F.substring_index(text, "\t", 1)) == key_length)
    guard = F.when(ok, F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("malformed key/value line: "), F.coalesce(text, F.lit("<null>")))))
    return lines.where(guard).select(
        F.substring_index(text, "\t", 1).alias("key"),
        F.substring_index(text, "\t", -1).cast("long").alias("value"))
