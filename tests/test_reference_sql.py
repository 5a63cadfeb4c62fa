"""Every job with a reference statement matches DuckDB on the small and the odd tables."""

import inspect

import pytest

from tallyspark.plans import reference_sql
from tallyspark.plans.stats import jobs as stats_jobs
from tallyspark.plans.text import jobs as text_jobs
from tallyspark.plans.weather import jobs as weather_jobs

from .frames import diff, duck_rows

SQL = reference_sql()


def _job(name):
    for mod in (text_jobs, weather_jobs, stats_jobs):
        fn = getattr(mod, name, None)
        if fn is not None and inspect.getmodule(fn) is mod:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, data_root, folder, name):
    tables = f"{data_root}/{folder}"
    df = _job(name)(spark, tables)
    cols, expected = duck_rows(tables, SQL[name])
    assert df.columns == cols
    only_spark, only_duck = diff(df.collect(), expected)
    assert not only_spark and not only_duck, (list(only_spark)[:3], list(only_duck)[:3])
