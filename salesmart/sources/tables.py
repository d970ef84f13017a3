"""Landed tables, read as Parquet with their fixed schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from salesmart.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table (``pos_feed``, ``feed_files``, ``region_master``,
    ``saved_views``) from ``data_dir`` with its explicit schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed because nothing is there yet, and not because it is damaged."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_there(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stored table, or an empty one before anything was written to ``path``."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)
