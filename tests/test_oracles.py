import math

import duckdb
import pytest

from barlake.operators import imports, symbols
from barlake.plans import jobs
from conftest import data_dir

CASES = [
    ("latest_instruments", jobs.latest_instruments, symbols.LATEST_INSTRUMENTS_SQL),
    ("read_symbol_file", jobs.read_symbol_file, symbols.symbol_file_sql()),
    ("pending_archives", jobs.pending_archives, imports.PENDING_ARCHIVES_SQL),
    ("changed_archives", jobs.changed_archives, imports.CHANGED_ARCHIVES_SQL),
    ("archive_source_ids", jobs.archive_source_ids, imports.ARCHIVE_SOURCE_IDS_SQL),
]
TABLES = ["instruments", "symbol_file_lines", "minute_zip_lines", "zip_manifest_lines"]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, scale, name, job, sql):
    folder = data_dir(scale)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = sorted(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got_df = job(spark, folder)
    got = sorted(tuple(_norm(v) for v in r) for r in got_df.collect())
    assert got == want
