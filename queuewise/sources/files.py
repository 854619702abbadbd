"""Result sinks: CSV tables with a header that survive a round trip, and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Both directions use the same conventions: RFC 4180 quoting with doubled
# quotes, multi-line fields, no whitespace trimming, and null written as an
# unquoted empty field while the empty string is written as "".
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as CSV with a header into the folder `path`."""
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by `write_csv` back with the given schema.

    The parser hands an unquoted empty field over as the null marker and a
    quoted one as the empty value; a NUL character as the null marker keeps
    the two apart, so null and "" both survive the round trip.
    """
    opts = dict(_CSV_OPTIONS)
    opts.pop("lineSep")
    opts["emptyValue"] = ""
    opts["nullValue"] = "\u0000"
    return spark.read.schema(schema).options(**opts).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write `df` as JSON lines (one document per row) into the folder `path`."""
    df.coalesce(1).write.mode(mode).option("ignoreNullFields", "false").json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def has_rows_written(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to `path` before. A damaged table still counts, so that reading it fails loudly."""
    parts = spark._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/part-*")
    found = parts.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(parts)
    return found is not None and len(found) > 0
