"""Histories of daily maxima and estimates for missing days, against plain versions. The readings are made up."""

import datetime as dt
import random

import numpy as np

from tallyspark.operators import weather
from tallyspark.plans.weather import jobs


def test_history_reproduces_every_past_moment(spark):
    rng, start = random.Random(5), dt.datetime(2024, 1, 1)
    rows = [("s1", f"2020010{rng.randint(1, 3)}", f"{rng.randint(0, 4):02d}00", rng.choice([-5, 0, 3, 3, 9, 9999]),
             start + dt.timedelta(hours=rng.randint(0, 12))) for _ in range(90)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, "station string, obs_date string, obs_time string, temp int, ingested_at timestamp")
    found = weather.daily_history(df).collect()
    for day in {r[1] for r in rows}:
        mine = sorted((r for r in found if r["obs_date"] == day), key=lambda r: r["valid_from"])
        assert all(a["valid_to"] == b["valid_from"] and a["temp"] != b["temp"] for a, b in zip(mine, mine[1:]))
        assert mine[-1]["valid_to"] is None
        for hour in range(13):
            now = start + dt.timedelta(hours=hour)
            standing = {}
            for _, _, time, temp, at in sorted((r for r in rows if r[1] == day and r[4] <= now), key=lambda r: (r[4], r[3])):
                standing[time] = temp
            held = [r["temp"] for r in mine if r["valid_from"] <= now and (r["valid_to"] is None or now < r["valid_to"])]
            assert held == ([max(standing.values())] if standing else [])


def _fitted_without(days, temps, left_out, target):
    """Ridge regression on a yearly wave, the day at ``left_out`` removed."""
    def wave(d):
        turn = 2 * np.pi * d.timetuple().tm_yday / 365.25
        return np.array([round(1000 * np.cos(turn)) / 1000, round(1000 * np.sin(turn)) / 1000])

    x = np.array([wave(d) for i, d in enumerate(days) if i != left_out])
    y = np.array([t for i, t in enumerate(temps) if i != left_out], float)
    slopes = np.linalg.solve((x - x.mean(0)).T @ (x - x.mean(0)) + np.eye(2), (x - x.mean(0)).T @ (y - y.mean()))
    return y.mean() + (wave(target) - x.mean(0)) @ slopes


def test_estimates_equal_a_fit_without_the_day(spark):
    rng, first = random.Random(2), dt.date(2019, 12, 20)
    days = sorted(first + dt.timedelta(days=d) for d in rng.sample(range(120), 25))
    temps = [rng.randint(-300, 300) for _ in days]
    schema = "station string, obs_date string, temp int"
    rows = [("s1", f"{d:%Y%m%d}", t) for d, t in zip(days, temps)]
    odd = [("s2", "20200101", 5), ("s3", "20200230", 5), ("s3", "20200228", 6), ("s3", "2020022", 7), ("s4", "20200101", 1), ("s4", "20200104", 3)]
    found = weather.seasonal_estimates(spark.createDataFrame(rows + odd, schema)).collect()
    assert {r["station"] for r in found} == {"s1", "s4"}
    mine = {r["day"]: r for r in found if r["station"] == "s1"}
    assert len(mine) == (days[-1] - days[0]).days + 1
    for day, row in mine.items():
        at = days.index(day) if day in days else None
        assert row["temp"] == (None if at is None else temps[at])
        assert abs(row["estimate"] - _fitted_without(days, temps, at, day)) < 1e-6
    rows[3] = (*rows[3][:2], 9000)
    again = {r["day"]: r["estimate"] for r in weather.seasonal_estimates(spark.createDataFrame(rows, schema)).collect()}
    assert again[days[3]] == mine[days[3]]["estimate"] and again[days[4]] != mine[days[4]]["estimate"]


def test_estimates_beat_the_mean_of_the_other_days(spark, data_root):
    rows = [r for r in jobs.missing_day_estimates(spark, f"{data_root}/sf0.001").collect()]
    assert all(r["estimate"] is not None for r in rows)
    known = {}
    for r in rows:
        if r["temp"] is not None:
            known.setdefault(r["station"], []).append((r["temp"], r["estimate"]))
    ours = sum(abs(e - t) for v in known.values() for t, e in v)
    plain = sum(abs((sum(x for x, _ in v) - t) / (len(v) - 1) - t) for v in known.values() for t, _ in v)
    assert ours < 0.7 * plain
