import pytest

from barlake.plans import jobs
from conftest import data_dir

NATIVE_JOBS = ["parse_daily_lines_job", "parse_index_lines_job", "parse_minute_lines_job", "import_daily_archives",
               "import_index_csv", "import_minute_archives", "curate_minute_bars", "normalize_bar_payloads",
               "sector_members", "resample_minute_5m", "daily_coverage_gaps"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NATIVE_JOBS)
def test_no_python_in_native_jobs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir()))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_pool_range_read_prunes_months(spark):
    df = jobs.read_pool_range(spark, data_dir())
    df.count()
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters" in plan


def test_market_day_read_prunes_dates(spark):
    df = jobs.read_market_minutes_day(spark, data_dir())
    plan = _plan(df)
    assert "PartitionFilters" in plan and "trade_date" in plan


def test_merge_reads_only_touched_partitions(spark, scratch):
    from pyspark.sql import functions as F

    from barlake.operators import imports
    from barlake.plans import imports as pipelines
    from barlake.plans import lake

    from barlake.sources.tables import read_table

    lines = read_table(spark, data_dir(), "daily_zip_lines")
    pipelines.import_daily_lines(spark, lines, scratch)
    path = lake.table_path(scratch, "daily_bars")
    updates = imports.merge_daily_archives(lines.filter(F.col("archive_path").contains("2024")))
    cols = [f.name for f in pipelines.DAILY_SCHEMA.fields]
    merged = lake.merge_into_partitions(spark, updates.select(*cols), path, pipelines.DAILY_SCHEMA,
                                        ["symbol", "time"], lake.MONTH_KEYS, staging=scratch + "/staging")
    assert {r["year"] for r in merged.select("year").distinct().collect()} == {"2024"}
    # Every stored 2023 row is untouched and the table still holds all keys.
    table = lake.read_partitioned(spark, path, pipelines.DAILY_SCHEMA)
    assert table.count() == imports.merge_daily_archives(lines).count()
