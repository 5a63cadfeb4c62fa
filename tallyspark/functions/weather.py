"""Fixed-width weather record fields.

Offsets are 0-based, end exclusive (Spark's ``substring`` is 1-based):

* 4-15  station: 6-digit USAF id + 5-digit WBAN id
* 15-23 obs_date ``yyyyMMdd`` (not checked as a date)
* 23-27 obs_time ``HHmm``
* 87-92 air temperature: sign + 4 digits, tenths of a degree C, ``+9999`` = missing
* 92    quality digit

A record is valid when it has at least 92 characters and its temperature field is an optional
sign followed only by digits. A trailing CR belongs to the line ending, not to the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RECORD_LENGTH = 92
MISSING_TEMPERATURE = 9999
TEMPERATURE_PATTERN = r"\A[+-]?[0-9]+\z"


def line_body(record: Column | str) -> Column:
    """The record without one trailing carriage return."""
    r = F.col(record) if isinstance(record, str) else record
    return F.when(r.endswith("\r"), r.substr(F.lit(1), F.length(r) - 1)).otherwise(r)


def _temp_field(body: Column) -> Column:
    return F.substring(body, 88, 5)


def is_valid_record(body: Column) -> Column:
    """True when the (CR-stripped) record can be parsed; never null for non-null input."""
    return (F.length(body) >= MIN_RECORD_LENGTH) & _temp_field(body).rlike(TEMPERATURE_PATTERN)


def quarantine_reason(record: Column) -> Column:
    """'short', 'bad_temp', 'sentinel', or null for a usable reading.

    Takes the record as delivered: a carriage return in the place of the last temperature character is a bad temperature.
    """
    temp_text = _temp_field(record)
    return (
        F.when(F.length(record) < MIN_RECORD_LENGTH, F.lit("short"))
        .when(~temp_text.rlike(TEMPERATURE_PATTERN), F.lit("bad_temp"))
        .when(temp_text.try_cast("int") == MISSING_TEMPERATURE, F.lit("sentinel"))
    )


def weather_fields(body: Column) -> list[Column]:
    """station, obs_date, obs_time, temp and quality of a valid (CR-stripped) record."""
    return [
        F.substring(body, 5, 11).alias("station"),
        F.substring(body, 16, 8).alias("obs_date"),
        F.substring(body, 24, 4).alias("obs_time"),
        _temp_field(body).try_cast("int").alias("temp"),
        F.when(F.length(body) > MIN_RECORD_LENGTH, F.substring(body, 93, 1)).alias("quality"),
    ]
