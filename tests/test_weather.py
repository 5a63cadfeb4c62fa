"""Weather parsing, daily values and calendar-day roll-ups on hand-built lines."""

import pytest
from pyspark.sql import functions as F

from tallyspark.operators import weather as ops
from tallyspark.sources import weather as src

READINGS = [
    ("02907099999", "19010101", "0600", "-0078"),
    ("02907099999", "19010101", "1300", "-0056"),
    ("02907099999", "19010101", "2000", "-0094"),
    ("02907099999", "19020101", "0600", "-0061"),
    ("02950099998", "19040229", "0600", "+0022"),
    ("02950099999", "19040229", "0600", "+0033"),
    ("02981099999", "19011208", "0600", "+9999"),
    ("02981099999", "19011208", "1300", "+0011"),
    ("02981099999", "19021208", "0600", "+0000"),
]


def line(station, date, time, temp, tail="1"):
    return "0000" + station + date + time + "0" * 60 + temp + tail


@pytest.fixture(scope="module")
def raw(spark):
    rows = [(line(*r), "f.txt", "2020-01-01 00:00:00") for r in READINGS]
    rows.append((line(*READINGS[0]) + "\r", "f.txt", "2020-01-02 00:00:00"))
    return spark.createDataFrame(rows, "record string, source_file string, ingested_at string") \
        .withColumn("ingested_at", F.to_timestamp("ingested_at"))


def rollup(obs, daily, rollup_kind, drop_missing=False):
    day = ops.daily_max(obs, drop_missing) if daily == "max" else ops.daily_last(obs, drop_missing)
    kv = ops.calendar_day_key(day)
    out = ops.calendar_day_sum(kv) if rollup_kind == "sum" else ops.calendar_day_mean(kv)
    return {r.key: r.value for r in out.collect()}


@pytest.mark.parametrize("daily, kind, drop, expected", [
    ("max", "sum", False, {"0290709999-0101": -117, "0295009999-0229": 55, "0298109999-1208": 9999}),
    ("max", "mean", False, {"0290709999-0101": -58, "0295009999-0229": 27, "0298109999-1208": 4999}),
    ("last", "sum", False, {"0290709999-0101": -155, "0295009999-0229": 55, "0298109999-1208": 11}),
    ("last", "mean", False, {"0290709999-0101": -77, "0295009999-0229": 27, "0298109999-1208": 5}),
    ("max", "sum", True, {"0290709999-0101": -117, "0295009999-0229": 55, "0298109999-1208": 11}),
])
def test_rollups(raw, daily, kind, drop, expected):
    obs = src.read_weather_records(raw)
    assert rollup(obs, daily, kind, drop) == expected


def test_fields_and_trailing_cr(raw):
    rows = src.parse_weather(raw).collect()
    assert len(rows) == 10
    first = [r for r in rows if r.obs_time == "0600" and r.obs_date == "19010101"]
    assert {(r.station, r.temp, r.quality) for r in first} == {("02907099999", -78, "1")}


def test_quality_null_at_92_chars(spark):
    rec = line("02907099999", "19010101", "0600", "-0078", tail="")
    df = spark.createDataFrame([(rec, "f", None)], "record string, source_file string, ingested_at timestamp")
    assert len(rec) == 92
    assert src.parse_weather(df).first().quality is None


@pytest.mark.parametrize("bad", [
    line("02907099999", "19010101", "0600", "-0078")[:91],
    line("02907099999", "19010101", "0600", "+00x1"),
    line("02907099999", "19010101", "0600", "-0-05"),
    line("02907099999", "19010101", "0600", "  12 "),
])
def test_invalid_lines(spark, raw, bad):
    df = raw.unionByName(spark.createDataFrame([(bad, "bad.txt", None)],
                                               "record string, source_file string, ingested_at timestamp"))
    with pytest.raises(Exception, match="invalid weather record"):
        src.read_weather_records(df).count()
    assert src.read_weather_records(df, strict=False).count() == 10
    reasons = [r.reason for r in src.quarantined_weather(df).collect()]
    assert reasons == ["short" if len(bad) < 92 else "bad_temp"]


def test_quarantine_summary(raw):
    got = {(r.source_file, r.reason): r.lines for r in ops.quarantine_summary(raw).collect()}
    assert got == {("f.txt", "sentinel"): 1}


def test_keyed_text_round_trip(spark, raw, tmp_path):
    obs = src.read_weather_records(raw)
    kv = ops.calendar_day_sum(ops.calendar_day_key(ops.daily_max(obs)))
    out = str(tmp_path / "rollup")
    src.write_keyed_text(kv, out)
    text = sorted(r.value for r in spark.read.text(out).collect())
    assert text == ["0290709999-0101\t-117", "0295009999-0229\t55", "0298109999-1208\t9999"]
    assert sorted(src.read_keyed_text(spark, out).collect()) == sorted(kv.collect())
    with pytest.raises(Exception):
        src.write_keyed_text(kv, out)


def test_keyed_text_rejects_malformed(spark, tmp_path):
    path = tmp_path / "bad"
    path.mkdir()
    (path / "part-0").write_text("0290709999-0101\t12\nno tab\n")
    with pytest.raises(Exception, match="malformed"):
        src.read_keyed_text(spark, str(path)).count()


def test_stage_lines_and_reload(spark, raw, tmp_path):
    day = ops.daily_max(src.read_weather_records(raw))
    lines = ops.daily_stage_lines(day)
    out = str(tmp_path / "stage")
    lines.orderBy("id").select("line").write.text(out)
    back = ops.daily_from_stage_lines(src.read_keyed_text(spark, out))
    assert sorted(back.collect()) == sorted(day.collect())
    again = ops.calendar_day_sum(ops.calendar_key_from_stage(src.read_keyed_text(spark, out)))
    assert {r.key: r.value for r in again.collect()}["0290709999-0101"] == -117


def test_station_quantiles_are_readings(spark):
    rows = [("s1", v) for v in range(1, 101)] + [("s1", 9999), ("s2", 5)]
    obs = spark.createDataFrame(rows, "station string, temp int")
    got = {r.station: (r.n, r.p50, r.p90) for r in ops.station_quantiles(obs).collect()}
    assert got["s2"] == (1, 5, 5)
    n, p50, p90 = got["s1"]
    assert n == 100 and abs(p50 - 50) <= 1 and abs(p90 - 90) <= 1


def test_daily_last_orders_times_as_strings(spark):
    rows = [("s", "20200101", "0600", 5), ("s", "20200101", "2359", -3), ("s", "20200101", "2359", 7),
            ("s", "20200102", "0900", 1), ("s", "20200102", "09:0", -9), ("s", "20200102", "09:0", -20),
            ("s", "20200103", "ab", 4), ("s", "20200103", "0100", 8)]
    obs = spark.createDataFrame(rows, "station string, obs_date string, obs_time string, temp int")
    got = {r.obs_date: r.temp for r in ops.daily_last(obs).collect()}
    assert got == {"20200101": 7, "20200102": -9, "20200103": 4}


def test_pipeline_from_delivered_files(spark, tmp_path):
    from tallyspark.plans.weather import jobs

    folder = tmp_path / "delivery"
    folder.mkdir()
    (folder / "029070-99999-1901.txt").write_text("\n".join(line(*r) for r in READINGS[:4]) + "\n")
    (folder / "029500 twin+%20.txt").write_text("\r\n".join(line(*r) for r in READINGS[4:]) + "\r\n")
    raw = src.read_weather_files(spark, str(folder))
    assert {r.source_file for r in raw.collect()} == {"029070-99999-1901.txt", "029500 twin+%20.txt"}
    assert raw.count() == len(READINGS)
    out = str(tmp_path / "out")
    result = jobs.weather_pipeline(spark, "unused", raw=raw, output=out)
    got = {r.key: r.value for r in result.collect()}
    assert got["0290709999-0101"] == -117
    assert spark.read.text(out).count() == len(got)
    (folder / "bad.txt").write_text("too short\n")
    with pytest.raises(Exception, match="invalid weather record"):
        jobs.weather_pipeline(spark, "unused", raw=src.read_weather_files(spark, str(folder)),
                              strict=True).collect()


def test_full_station_keys_keep_twins_apart(raw):
    day = ops.daily_max(src.read_weather_records(raw))
    got = {r.key: r.value for r in ops.calendar_day_sum(ops.calendar_day_key(day, 11)).collect()}
    assert got["02950099998-0229"] == 22 and got["02950099999-0229"] == 33


def test_carriage_return_in_place_of_a_digit(spark):
    """Made-up lines that end within or right behind the temperature."""
    start = "0" * 87
    rows = [(start + "+012\r", "bad_temp"), (start + "+012", "short"), (start + "+0123\r", None), (start + "+012\r1", "bad_temp"), (start + "+9999", None)]
    raw = spark.createDataFrame([(line, "f", None) for line, _ in rows], "record string, source_file string, ingested_at timestamp")
    found = {r["record"]: r["reason"] for r in src.quarantined_weather(raw).collect()}
    assert found == {line: reason for line, reason in rows if reason}
    assert sorted(r["temp"] for r in src.parse_weather(raw).collect()) == [123, 9999]
