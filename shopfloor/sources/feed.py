"""Reading the production feed and the master snapshots with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.schema import (
    CUSTOMERS_SCHEMA,
    DEPARTMENTS_SCHEMA,
    EMPLOYEES_SCHEMA,
    FEED_SCHEMA,
    ITEMS_SCHEMA,
    MACHINES_SCHEMA,
    OPERATIONS_SCHEMA,
)
from pyspark.sql import types as T

# Timestamp text of CSV exports: ISO 8601 with microseconds and a UTC offset.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

MASTER_SCHEMAS = {
    "customer_master": CUSTOMERS_SCHEMA,
    "employee_master": EMPLOYEES_SCHEMA,
    "item_master": ITEMS_SCHEMA,
    "machine_master": MACHINES_SCHEMA,
    "operation_master": OPERATIONS_SCHEMA,
    "department_master": DEPARTMENTS_SCHEMA,
}

WATCH_LIST_SCHEMA = T.StructType(
    [
        T.StructField("watch_code", T.StringType()),
        T.StructField("code_kind", T.StringType()),
        T.StructField("added_on", T.DateType()),
        T.StructField("note", T.StringType()),
    ]
)


def read_feed(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan the production feed at ``path`` with the declared feed schema.

    ``fmt`` is ``parquet`` or ``csv``.  CSV exports must carry a header, quote
    strings with '"' and double inner quotes; an empty quoted field is the
    empty string and an empty unquoted field is NULL, so the two stay apart.
    A quoted field may hold line breaks, so each file is read by one task.
    """
    if fmt == "parquet":
        return spark.read.schema(FEED_SCHEMA).parquet(path)
    if fmt == "csv":
        return (
            spark.read.schema(FEED_SCHEMA)
            .option("header", True)
            .option("mode", "FAILFAST")
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("nullValue", None)
            .option("emptyValue", "")
            .option("timestampFormat", CSV_TIMESTAMP_FORMAT)
            .option("enforceSchema", False)
            .option("encoding", "UTF-8")
            .csv(path)
        )
    raise ValueError(f"unsupported feed format: {fmt}")


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """The input tables of one dataset folder, ``<folder>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.path("raw_manufacturing_data"))

    def master(self, name: str) -> DataFrame:
        schema = MASTER_SCHEMAS[name]
        df = read_table(self.spark, self.path(name), schema)
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])

    def masters(self) -> dict[str, DataFrame]:
        return {name: self.master(name) for name in MASTER_SCHEMAS}

    def watch_list(self) -> DataFrame:
        return read_table(self.spark, self.path("quality_watch_list"), WATCH_LIST_SCHEMA)
