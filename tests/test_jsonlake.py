import json
import os

from barlake.operators import apibars, payloads
from barlake.plans.jsonlake import write_normalized_bars
from barlake.sources.tables import read_table
from conftest import data_dir


def test_json_lake_layout_and_appends(spark, scratch):
    bars = payloads.normalize_bars(payloads.locate_bar_objects(read_table(spark, data_dir("sf0.01"), "bar_payloads")))
    write_normalized_bars(bars, scratch)
    daily_dirs = {os.path.relpath(dp, scratch + "/daily_bars") for dp, _, fs in os.walk(scratch + "/daily_bars")
                  if any(f.endswith(".txt") for f in fs)}
    assert daily_dirs and all(d.count("/") == 2 and d.startswith("exchange=") for d in daily_dirs)
    lines = [json.loads(x) for dp, _, fs in os.walk(scratch) for f in fs if f.endswith(".txt")
             for x in open(os.path.join(dp, f), encoding="utf-8")]
    assert all(set(obj) == set(apibars.JSONL_FIELDS) for obj in lines)
    assert all(obj["source"] is None for obj in lines)
    n_daily = apibars.daily_jsonl_rows(bars).count()
    n_minute = apibars.minute_jsonl_rows(bars).count()
    assert len(lines) == n_daily + n_minute
    # A second write appends new files and leaves the first ones in place.
    write_normalized_bars(bars, scratch)
    again = sum(1 for dp, _, fs in os.walk(scratch) for f in fs if f.endswith(".txt")
                for _ in open(os.path.join(dp, f), encoding="utf-8"))
    assert again == 2 * len(lines)
