"""Daily sync from the vendor API: fetch, land raw, normalize, merge, advance.

The request plan is a DataFrame; executors call the vendor through a
caller-supplied ``transport`` with bounded concurrency (one Python task per
partition, ``concurrency`` partitions). Each task writes every answer to a
ledger as it arrives and reads the ledger before it calls, so a task or run
that starts again repeats no answered request. Responses are landed in the raw
zone before they are normalized, the month partitions they touch are merged
into the daily lake, and only then the watermark moves.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import uuid
from collections.abc import Callable

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barlake.operators import apibars, payloads, planning
from barlake.plans import lake, raw
from barlake.plans.curated import with_partition_keys
from barlake.session import path_exists
from barlake.sources.files import file_store

MARKET_PATH = "/api/v1/data/market"
SECTOR_PATH = "/api/v1/data/sector"
SECTORS_PATH = "/api/v1/data/sectors"
REQUEST_TIMEOUT_S = 30
CONCURRENCY = 8

FETCHED_SCHEMA = T.StructType([
    T.StructField("request_no", T.LongType()), T.StructField("stock_codes", T.ArrayType(T.StringType())),
    T.StructField("start_date", T.StringType()), T.StructField("end_date", T.StringType()),
    T.StructField("period", T.StringType()), T.StructField("adjust_type", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("payload", T.StringType()),
])

Transport = Callable[[str, str, str, float], str]


def request_body(row) -> str:
    """The JSON body of one market-data request."""
    return json.dumps({
        "stock_codes": list(row["stock_codes"]), "start_date": row["start_date"],
        "end_date": row["end_date"], "period": row["period"], "adjust_type": row["adjust_type"],
        "fill_data": True, "disable_download": True,
    })


class Ledger:
    """Answers of the vendor, one file per request, in a folder that all executors share.

    ``folder`` is an absolute path or a URI of a file system that Arrow can
    open (local or mounted folders, HDFS, S3, GCS).
    """

    def __init__(self, folder: str):
        self.store, self.folder = file_store(folder)
        self.store.create_dir(self.folder)

    def _path(self, request: str) -> str:
        return f"{self.folder}/{hashlib.sha256(request.encode()).hexdigest()}.json"

    def recall(self, request: str) -> dict | None:
        """The answer to a request, if there is one."""
        path = self._path(request)
        if self.store.get_file_info(path).type == fs.FileType.NotFound:
            return None
        with self.store.open_input_stream(path) as file:
            return json.loads(file.read())

    def record(self, request: str, payload: str | None) -> dict:
        """Keep an answer; readers see it whole or not at all."""
        answer = {"request": request, "fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None).isoformat(), "payload": payload}
        part = f"{self.folder}/{uuid.uuid4().hex}.part"
        with self.store.open_output_stream(part) as file:
            file.write(json.dumps(answer).encode())
        self.store.move(part, self._path(request))
        return answer


def fetch_payloads(requests: DataFrame, transport: Transport, ledger: str, concurrency: int = CONCURRENCY,
                   timeout_s: float = REQUEST_TIMEOUT_S) -> DataFrame:
    """One raw response per planned request, fetched on executors.

    ``transport(method, path, body, timeout_s)`` returns the response text
    (empty text for an empty body) and raises on a non-2xx status; there is
    no retry. At most ``concurrency`` calls run at once. Answers are kept in the
    folder ``ledger`` and taken from there when a task runs again, so the vendor
    is called once per answered request. Use a new ledger to ask anew.
    """
    def fetch(batches):
        answers = Ledger(ledger)
        for pdf in batches:
            for row in pdf.to_dict("records"):
                body = request_body(row)
                answer = answers.recall(body)
                if answer is None:
                    text = transport("POST", MARKET_PATH, body, timeout_s)
                    if text:
                        json.loads(text)  # an invalid body fails the run
                    answer = answers.record(body, text or None)
                # One frame per response, so that none waits in memory for the others.
                yield pd.DataFrame([{**{k: row[k] for k in cols}, "payload": answer["payload"],
                                     "fetched_at": dt.datetime.fromisoformat(answer["fetched_at"])}],
                                   columns=[f.name for f in FETCHED_SCHEMA.fields])

    cols = [f.name for f in FETCHED_SCHEMA.fields if f.name not in ("fetched_at", "payload")]
    return requests.select(*cols).repartition(concurrency, "request_no").mapInPandas(fetch, FETCHED_SCHEMA)


def open_ledger(spark: SparkSession, root: str) -> str:
    """Folder of the answers that the next or unfinished sync of a lake may use.

    A run that stops leaves its ledger open. :func:`sync_range` closes it at the
    end, so that a later run asks the vendor anew.
    """
    closed = f"{root.rstrip('/')}/meta/closed_ledgers"
    number = spark.read.schema("number long").parquet(closed).agg(F.max("number")).first()[0] if path_exists(spark, closed) else 0
    return f"{root.rstrip('/')}/ledger/{number + 1}"


def close_ledger(spark: SparkSession, root: str) -> None:
    """Let the next run ask the vendor anew."""
    number = int(open_ledger(spark, root).rpartition("/")[2])
    spark.createDataFrame([(number,)], "number long").write.mode("append").parquet(f"{root.rstrip('/')}/meta/closed_ledgers")


SECTOR_FETCH_SCHEMA = T.StructType([
    T.StructField("request_no", T.LongType()), T.StructField("endpoint", T.StringType()),
    T.StructField("sector", T.StringType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
])


def fetch_sector_payloads(spark: SparkSession, sectors: list[str] | None, transport: Transport,
                          concurrency: int = CONCURRENCY, timeout_s: float = REQUEST_TIMEOUT_S) -> DataFrame:
    """Sector responses in the landed ``sector_payloads`` layout.

    ``sectors=None`` asks for the list of sector names (``GET`` sectors);
    otherwise one ``POST`` per sector name asks for its members. Calls run
    on executors, at most ``concurrency`` at once.
    """
    if sectors is None:
        todo = spark.createDataFrame([(1, "sectors", None)], "request_no long, endpoint string, sector string")
    else:
        todo = spark.createDataFrame([(i + 1, "sector", name) for i, name in enumerate(sectors)],
                                     "request_no long, endpoint string, sector string")

    def fetch(batches):
        for pdf in batches:
            out = []
            for row in pdf.to_dict("records"):
                if row["endpoint"] == "sectors":
                    text = transport("GET", SECTORS_PATH, "", timeout_s)
                else:
                    text = transport("POST", SECTOR_PATH, json.dumps({"sector": row["sector"]}), timeout_s)
                if text:
                    json.loads(text)
                out.append({**row, "fetched_at": dt.datetime.now(dt.UTC).replace(tzinfo=None),
                            "payload": text or None})
            yield pd.DataFrame(out, columns=[f.name for f in SECTOR_FETCH_SCHEMA.fields])

    return todo.repartition(concurrency, "request_no").mapInPandas(fetch, SECTOR_FETCH_SCHEMA)


def land_responses(fetched: DataFrame, root: str, vendor: str = "vendor") -> DataFrame:
    """Store fetched responses once and archive them in the raw zone; returns the stored rows.

    Batches are numbered on from the last run's, so that a newer response ranks after every older one.
    """
    spark, root = fetched.sparkSession, root.rstrip("/")
    folder = f"{lake.run_folder(f'{root}/staging/responses')}"
    fetched.write.parquet(folder)
    responses = spark.read.schema(fetched.schema).parquet(folder)
    before = raw.last_batch(spark, root, vendor)
    raw.write_raw(raw.raw_rows(responses.withColumn("request_no", F.col("request_no") + before), vendor), root)
    return responses


WATERMARK_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("last_time", T.StringType()), T.StructField("updated_at", T.TimestampNTZType()),
])


def append_watermark(spark: SparkSession, path: str, dataset: str, last_time: str,
                     symbol: str | None = None) -> None:
    """Append one resume point to the watermark state table (never rewritten)."""
    now = dt.datetime.now(dt.UTC).replace(tzinfo=None)
    spark.createDataFrame([(dataset, symbol, last_time, now)], WATERMARK_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(path)


def plan_from_state(universe: DataFrame, watermarks: DataFrame, start: str, end: str,
                    dataset: str = "daily_bars") -> DataFrame:
    """The request plan of a (possibly resumed) sync run."""
    rng = planning.resume_ranges(watermarks, start, end).filter(F.col("dataset") == dataset)
    return planning.plan_requests(planning.batch_symbols(universe), planning.month_windows(rng))


REPORT_SCHEMA = ("start_date string, end_date string, requests long, empty long, bars long, dropped long, "
                 "rejected long, accepted long, written long, partitions long")


def sync_daily(spark: SparkSession, fetched: DataFrame, root: str, watermark_path: str | None = None,
               vendor: str = "vendor", start: str | None = None, end: str | None = None) -> DataFrame:
    """Land, normalize and merge fetched daily responses, then report on each requested month.

    All responses are landed in the raw zone first. Their bars are normalized
    once; rejected ones go to ``meta/rejected_api_bars`` with the reason, and of
    several bars of one symbol and day the last one of the run wins. Then the
    winning bars are merged into the ``api_daily_bars`` partitions they touch;
    stored rows rank first, so earlier days are kept. With a watermark table this
    is done for each month of the request plan in order, and the month's end is
    appended to the table after its data is written. A stop between steps leaves
    a state from which a rerun produces the same final table. ``start`` and
    ``end`` (``YYYY-MM-DD``) leave out bars of other days.
    """
    run = lake.run_folder(f"{root.rstrip('/')}/staging/sync")

    def stage(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    responses = land_responses(fetched, root, vendor)
    window = ["start_date", "end_date"]
    requests = responses.select("request_no", *window)
    bars = apibars.api_daily_fields(payloads.normalize_bars(payloads.locate_bar_objects(responses)))
    outcome = F.when(~apibars.api_daily_is_kept(), "dropped").otherwise(apibars.api_daily_reject_reason())
    bars = stage(bars.withColumn("outcome", outcome).join(requests, "request_no"), "bars")
    (bars.where("outcome <> 'dropped'").drop("bar_order").withColumnRenamed("outcome", "reason")
     .write.mode("append").parquet(f"{root.rstrip('/')}/meta/rejected_api_bars"))
    accepted = bars.where("outcome is null")
    if start:
        accepted = accepted.filter(F.col("time") >= start)
    if end:
        accepted = accepted.filter(F.col("time") <= end)
    winners = apibars.last_api_bars(accepted).withColumnRenamed("open_interest", "openInterest")
    winners = stage(with_partition_keys(winners, "daily"), "winners")

    path = lake.table_path(root, "api_daily_bars")
    schema = lake.schema_of(lake.DAILY_API_FIELDS, lake.MONTH_KEYS)
    if watermark_path:
        # One row per requested month.
        for month_start, month_end in sorted(tuple(r) for r in requests.select(*window).distinct().collect()):
            rows = winners.where((F.col("start_date") == month_start) & (F.col("end_date") == month_end))
            lake.merge_into_partitions(spark, rows, path, schema, ["symbol", "time"], lake.MONTH_KEYS, staging=f"{run}/{month_end}")
            append_watermark(spark, watermark_path, "daily_bars", month_end)
    else:
        lake.merge_into_partitions(spark, winners, path, schema, ["symbol", "time"], lake.MONTH_KEYS, staging=f"{run}/all")

    per_request = bars.groupBy("request_no").agg(
        F.count("*").alias("bars"), F.count_if(F.col("outcome") == "dropped").alias("dropped"),
        F.count_if(F.col("outcome") != "dropped").alias("rejected"), F.count_if(F.col("outcome").isNull()).alias("accepted"))
    fetched_months = requests.join(per_request, "request_no", "left").groupBy(*window).agg(
        F.count("*").alias("requests"), F.count_if(F.col("bars").isNull()).alias("empty"),
        *[F.sum(c).alias(c) for c in ["bars", "dropped", "rejected", "accepted"]])
    written = winners.groupBy(*window).agg(F.count("*").alias("written"),
                                           F.count_distinct(*lake.MONTH_KEYS).alias("partitions"))
    return fetched_months.join(written, window, "left").fillna(0).select(*spark.createDataFrame([], REPORT_SCHEMA).columns)


def sync_range(spark: SparkSession, root: str, universe: DataFrame, fetch: Callable[[DataFrame], DataFrame],
               start: str, end: str, vendor: str = "vendor") -> DataFrame:
    """Bring the lake's daily bars up to ``end`` in one call; returns the report of :func:`sync_daily`.

    Resumes after the lake's own watermark, plans the requests for the
    ``universe`` (symbol, rank), has them answered by ``fetch`` (such as
    :func:`fetch_payloads` with a transport and :func:`open_ledger`), writes the
    bars, and closes with a watermark at the end of the range. A range that is
    done gives an empty report and calls nobody.
    """
    watermark_path = f"{root.rstrip('/')}/meta/sync_watermarks"
    # A blank watermark stands for a lake that was never synced.
    known = spark.createDataFrame([("daily_bars", None, "", dt.datetime(1970, 1, 1))], WATERMARK_SCHEMA)
    if path_exists(spark, watermark_path):
        known = known.unionByName(spark.read.schema(WATERMARK_SCHEMA).parquet(watermark_path))
    requests = plan_from_state(universe, known, start, end)
    if requests.isEmpty():
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = sync_daily(spark, fetch(requests), root, watermark_path, vendor)
    append_watermark(spark, watermark_path, "daily_bars", dt.date.fromisoformat(end).strftime("%Y%m%d"))
    close_ledger(spark, root)
    return report
