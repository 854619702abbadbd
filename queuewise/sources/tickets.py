"""Reading the ticket export and the other input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from queuewise.functions.text import null_if_missing

TAG_COLUMNS = [f"tag_{i}" for i in range(1, 9)]
REQUIRED_COLUMNS = ["subject", "body", "queue", *TAG_COLUMNS]
TICKET_COLUMNS = [
    "ticket_id", "created_at", "account_id", "subject", "body", "queue", "priority", "language", *TAG_COLUMNS,
]
TEXT_COLUMNS = ["subject", "body", "queue", "priority", "language", *TAG_COLUMNS]


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; names all of them, sorted."""

    def __init__(self, missing: list[str]):
        self.missing = sorted(missing)
        super().__init__("missing required columns: " + ", ".join(self.missing))


def require_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Fail with one error naming every absent column, before any other work."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(missing)
    return df


def normalize_tickets(df: DataFrame) -> DataFrame:
    """Turn missing-value tokens into null in every string column; other values stay byte for byte."""
    require_columns(df)
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            cols.append(null_if_missing(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def _typed(df: DataFrame) -> DataFrame:
    casts = {"ticket_id": "bigint", "account_id": "bigint", "created_at": "timestamp"}
    return df.select(*[
        F.col(c).cast(casts[c]).alias(c) if c in casts and c in df.columns else F.col(c) for c in df.columns
    ])


def read_tickets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Load a ticket export, check required columns, and null out missing tokens.

    Parquet keeps its own types. CSV is read with a header, every field as
    text (quoted multi-line fields and doubled quotes intact, no trimming),
    then ticket_id, created_at and account_id are cast.
    """
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        require_columns_list(header)
        schema = StructType([StructField(c, StringType(), True) for c in header])
        raw = _typed(
            spark.read.schema(schema)
            .option("header", True)
            .option("multiLine", True)
            .option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", "\u0000")
            .option("emptyValue", "")
            .csv(path)
        )
    else:
        raise ValueError(f"unsupported ticket format: {fmt}")
    return normalize_tickets(raw)


def with_content_ids(tickets: DataFrame) -> DataFrame:
    """The tickets with a text `ticket_id` made from each row's content and its ordinal among equal rows.

    Equal rows are counted per input partition and numbered from there, so a row that fills much of the table is never
    gathered in one task. Reordering the rows changes no id.
    """
    columns = [c for c in tickets.columns if c != "ticket_id"]
    content = F.struct(*columns)
    digest = F.substring(F.sha2(F.to_json(F.struct(*sorted(columns))), 256), 1, 32)
    copies = (tickets.select(digest.alias("digest"), F.spark_partition_id().alias("part"), content.alias("row"))
              .groupBy("digest", "part").agg(F.first("row").alias("row"), F.count(F.lit(1)).alias("n")))
    upto = F.sum("n").over(Window.partitionBy("digest").orderBy("part"))
    numbered = copies.withColumn("upto", upto).select(
        "digest", "row", F.explode(F.sequence(F.col("upto") - F.col("n") + 1, F.col("upto"))).alias("ordinal"))
    return numbered.select(F.concat_ws("-", "digest", "ordinal").alias("ticket_id"), "row.*")


def require_columns_list(columns: list[str], required: list[str] = REQUIRED_COLUMNS) -> None:
    missing = sorted(set(required) - set(columns))
    if missing:
        raise MissingColumnsError(missing)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The normalised ticket table of a data folder."""
    return read_tickets(spark, table_path(data_dir, "tickets"))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))
