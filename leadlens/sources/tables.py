"""Reading the stored tables.

Every table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reads are
plain ``spark.read.parquet`` so filters and column selections made later reach
the scan (``PushedFilters`` / ``ReadSchema`` in the plan).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEADS = "leads"
LEAD_FILES = "lead_files"
LEAD_FILE_LINES = "lead_file_lines"
MODEL_COEFFICIENTS = "model_coefficients"
MODEL_REGISTRY = "model_registry"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column.

    NaN is not NULL in Spark: it is counted and poisons averages, so missing
    values get one representation before any statistic is taken.
    """
    exprs = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.col(field.name)
            exprs[field.name] = F.when(F.isnan(c), F.lit(None)).otherwise(c)
    return df.withColumns(exprs) if exprs else df


def read_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse leads table with stored types and NaN read as NULL."""
    return nan_to_null(read_table(spark, data_dir, LEADS))


def read_leads_jdbc(spark: SparkSession, url: str, table: str, *,
                    partition_column: str = "lead_number", lower_bound: int,
                    upper_bound: int, num_partitions: int,
                    properties: dict | None = None) -> DataFrame:
    """Read the whole warehouse table over JDBC in parallel ranges of a key.

    The range bounds only decide the split points; rows outside them still
    land in the first or last range, so nothing is lost.
    """
    df = spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                         upperBound=upper_bound, numPartitions=num_partitions,
                         properties=properties or {})
    return nan_to_null(df)
