"""Bar records are split and parsed quickly, and by the CSV rules where a record needs them."""

import re

from pyspark.sql import functions as F

from barlake.functions.text import csv_double
from barlake.operators.lines import MINUTE_MEASURES, csv_record, parse_daily_lines, parse_index_lines, parse_minute_lines

# The longest method, in bytes, that Java compiles; longer ones stay interpreted and run many times slower.
COMPILED_BYTES = 8000
COLUMNS = "archive_path string, file_path string, entry_name string, line_no bigint, line string"


def _lines(spark, texts):
    return spark.createDataFrame([("a.zip", "a.csv", "a.csv", i + 1, text) for i, text in enumerate(texts)], COLUMNS)


def test_java_compiles_the_parsers(spark, scratch):
    _lines(spark, ["x"]).write.parquet(f"{scratch}/lines")
    lines = spark.read.parquet(f"{scratch}/lines")
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
    for parse in (parse_minute_lines, parse_daily_lines, parse_index_lines):
        code = parse(lines)._jdf.queryExecution().explainString(mode)
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
        assert sizes and max(sizes) < COMPILED_BYTES, parse.__name__


def test_plain_and_other_records_give_the_same_numbers(spark):
    # Prices made up for the test, many of them malformed on purpose.
    values = ["", "1.5", "-2e3", "1d", "0x1p3", " 1.5", "　1.5 ", "nan", "+NaN", "-inf", "1e", "--1", "1 5", '"7"', '" 8 "',
              '"1,5"', "1\r", "-0.0", "."]
    heads = ["600001.SH,2024-06-03 09:31:00", '"600001.SH",2024-06-03 09:31:00 ', "600001.SH,2024-06-03 09:31:00.5"]
    lines = _lines(spark, [f"{head},{a},1,{b},2" for head in heads for a in values for b in values])
    fields = lines.select("line_no", csv_record("line", 11).alias("r"))
    want = fields.select("line_no", *[csv_double(F.col(f"r.f{i + 2}")).alias(m) for i, m in enumerate(MINUTE_MEASURES)])
    got = parse_minute_lines(lines)
    assert {(r.symbol, r.time) for r in got.select("symbol", "time").collect()} == {("600001.SH", "2024-06-03 09:31:00")}
    got = got.select(*want.columns)
    assert got.count() == lines.count() and got.exceptAll(want).count() == 0
