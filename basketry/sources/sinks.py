"""Versioned table writes.

Jobs never delete earlier output. Each run writes its tables into a new
``version=<run id>`` sub-folder of the table path (run ids sort by time), and
readers take the newest complete version. A re-run therefore replaces what
readers see without removing files, and a run stopped half-way leaves the
previous version readable.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION_RE = re.compile(r"/version=([0-9]{20}-[0-9a-f]{8})/")

#: Null is an empty field and empty text a quoted one; quotes are doubled, and text keeps its
#: spaces, backslashes and line breaks.
CSV_OPTIONS = {
    "header": True, "multiLine": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
#: Quoted line breaks keep a file from being split, so files are kept small instead.
CSV_ROWS_PER_FILE = 1_000_000


def new_version() -> str:
    """A version name that sorts after those made earlier, to the microsecond."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_version(df: DataFrame, path: str, version: str, partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as Parquet to ``path/version=<version>`` (never overwriting)."""
    target = f"{path.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Newest version written below ``path``, from the file listing only."""
    try:
        files = spark.read.text(path).inputFiles()
    except AnalysisException:
        return None
    found = {m.group(1) for f in files for m in [_VERSION_RE.search(f)] if m}
    return max(found) if found else None


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a versioned table, without its ``version`` column."""
    v = latest_version(spark, path)
    if v is None:
        raise FileNotFoundError(f"no versioned table below {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/version={v}")


def write_csv(df: DataFrame, path: str, version: str) -> str:
    """Write ``df`` as CSV files with a header line to ``path/version=<version>``."""
    target = f"{path.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists").options(**CSV_OPTIONS, maxRecordsPerFile=CSV_ROWS_PER_FILE)
    writer.csv(target, nullValue="", emptyValue='""')
    return target


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read files of ``write_csv`` with the column types of ``schema``.

    A field without quotes and text reads as ``nullValue``; a random one can't be
    mistaken for text that the table holds.
    """
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path, nullValue=uuid.uuid4().hex, emptyValue="")
