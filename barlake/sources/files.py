"""Delivered files as line tables: ZIP archives, CSV folders, text manifests.

``list_files`` inventories a folder with Spark's ``binaryFile`` source
without reading content. ``zip_lines`` and ``csv_lines`` expand the listed
files into one row per text line. Executors open the files themselves and
decode them as streams, block by block, so neither an archive nor an entry is ever
held in memory, whatever its size. Archives are spread over tasks entry by
entry, so one huge archive is decoded by many tasks. The output has the columns
of the landed line tables, so every parser in :mod:`barlake.operators.lines`
runs on it unchanged. Lines keep their 0-based position (line 0 is the header).

Files must lie where Arrow can open them: local or mounted folders, HDFS, S3, GCS.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROWS_PER_BATCH = 8192
SMALL_ARCHIVE_BYTES = 1024

ZIP_LINES_SCHEMA = T.StructType([
    T.StructField("archive_path", T.StringType()), T.StructField("archive_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()), T.StructField("entry_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("line", T.StringType()),
])
CSV_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("file_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def _case_insensitive_glob(ext: str) -> str:
    return "*." + "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in ext)


def list_files(spark: SparkSession, root: str, ext: str, recursive: bool = False) -> DataFrame:
    """Files under ``root`` with extension ``ext`` (any case): path, rel_path, size, modified_at.

    Only metadata is read (``content`` is never selected). ``rel_path`` is
    relative to ``root``; ``modified_at`` is the wall-clock mtime in UTC.
    An empty listing is an error.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", _case_insensitive_glob(ext))
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    files = reader.load(root).select("path", "length", "modificationTime")
    # The root stands at the start of every path, after the scheme.
    base = "/" + re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:", "", root).strip("/") + "/"
    rel = F.expr("substring(path, locate(_base, path) + length(_base))")
    utc = F.to_utc_timestamp(F.col("modificationTime"), F.current_timezone())
    out = files.withColumn("_base", F.lit(base)).select("path", rel.alias("rel_path"), F.col("length").alias("size"),
                       F.date_trunc("second", utc).cast("timestamp_ntz").alias("modified_at"))
    if out.isEmpty():
        raise FileNotFoundError(f"no *.{ext} files under {root}")
    return out


def file_store(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of an absolute path or URI, as Spark writes it, and the path within."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", uri))


def text_lines(stream) -> Iterator[tuple[int, str]]:
    """Numbered lines of a UTF-8 byte stream, read block by block; undecodable bytes are replaced."""
    for number, line in enumerate(io.TextIOWrapper(stream, "utf-8", errors="replace", newline="\n")):
        yield number, line.removesuffix("\n")


def _frames(rows: Iterable[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    rows = iter(rows)
    while part := list(islice(rows, ROWS_PER_BATCH)):
        yield pd.DataFrame(part, columns=columns)


ENTRY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("rel_path", T.StringType()),
    T.StructField("size", T.LongType()), T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("entry_name", T.StringType()), T.StructField("entry_bytes", T.LongType()),
])


def _open(path: str):
    """Random-access handle on a file URI, opened on the executor."""
    store, inner = file_store(path)
    file = store.open_input_file(inner)
    # An archive without entries is so short that zipfile seeks before its start, which only BytesIO answers as expected.
    return file if file.size() > SMALL_ARCHIVE_BYTES else io.BytesIO(file.read())


def zip_entries(files: DataFrame) -> DataFrame:
    """One row per file entry of each listed archive (only the ZIP directory is read)."""
    cols = ENTRY_SCHEMA.fieldNames()

    def entries(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                with _open(row.path) as fh, zipfile.ZipFile(fh) as zf:
                    for info in zf.infolist():
                        if not info.is_dir():
                            out.append((row.path, row.rel_path, row.size, row.modified_at, info.filename,
                                        info.file_size))
            yield pd.DataFrame(out, columns=cols)

    return files.select("path", "rel_path", "size", "modified_at").mapInPandas(entries, ENTRY_SCHEMA)


def zip_lines(spark: SparkSession, files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Expand ZIP archives (rows of :func:`list_files`) into their text lines.

    Directory entries are skipped; parsers decide which of the others count.
    The entries of all archives are spread over ``tasks``, by default four per core.
    """
    def expand(batches):
        def rows():
            for pdf in batches:
                for path, group in pdf.groupby("path", sort=False):
                    with _open(path) as file, zipfile.ZipFile(file) as archive:
                        for row in group.itertuples(index=False):
                            with archive.open(row.entry_name) as entry:
                                for number, line in text_lines(entry):
                                    yield row.rel_path, row.size, row.modified_at, row.entry_name, number, line

        return _frames(rows(), ZIP_LINES_SCHEMA.names)

    spread = zip_entries(files).repartition(tasks or spark.sparkContext.defaultParallelism * 4, "path", "entry_name")
    return spread.mapInPandas(expand, ZIP_LINES_SCHEMA)


def csv_lines(spark: SparkSession, files: DataFrame, tasks: int | None = None) -> DataFrame:
    """Expand plain CSV files (rows of :func:`list_files`) into their text lines, one file per task at a time."""
    def expand(batches):
        def rows():
            for pdf in batches:
                for row in pdf.itertuples(index=False):
                    with _open(row.path) as file:
                        for number, line in text_lines(file):
                            yield row.rel_path, row.size, row.modified_at, number, line

        return _frames(rows(), CSV_LINES_SCHEMA.names)

    spread = files.select("path", "rel_path", "size", "modified_at").repartition(
        tasks or spark.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInPandas(expand, CSV_LINES_SCHEMA)


def manifest_lines(spark: SparkSession, path: str) -> DataFrame:
    """Manifest text lines; a missing manifest is empty."""
    try:
        return spark.read.text(path).select(F.col("value").alias("line"))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], "line string")
