"""Reading the cohort tables.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Readers select
only the needed columns so Catalyst prunes the scan, and can attach the
table order (file path, row index inside the file) for rules like "the last
row in table order wins".
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ORDER_COLS = ("_file", "_row")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    if columns is not None:
        df = df.select(*columns)
    return df


def read_ordered(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """Read a table with its row order as two columns ``_file`` and ``_row``.

    The order is the file path, then the row's position inside its file, so it
    does not depend on how Spark splits or schedules the scan.
    """
    df = spark.read.parquet(table_path(base, name))
    cols = list(columns) if columns is not None else df.columns
    return df.select(
        *cols,
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.row_index").alias("_row"),
    )
