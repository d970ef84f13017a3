"""Writers. Each replaces whatever an earlier run left at the same path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a warehouse table as Parquet, replacing the earlier one."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False, compression: str = "none") -> None:
    """Write a headed CSV folder, nulls as empty fields, replacing the earlier one.

    ``single_file`` folds the (already sorted) rows into one part file; use it only
    for outputs bounded by the calendar or the catalogue, never for the fact.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("nullValue", "")
     .option("emptyValue", "").option("compression", compression).csv(path))


def read_csv_folder(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read.option("header", True).option("nullValue", "")
    if schema is not None:
        r = r.schema(schema)
    return r.csv(path)


def write_json_object(df: DataFrame, path: str) -> None:
    """Write a one-row DataFrame as a single JSON object file (folder with one part)."""
    df.coalesce(1).write.mode("overwrite").option("ignoreNullFields", False).json(path)


__all__ = ["write_table", "write_csv", "read_csv_folder", "write_json_object"]
