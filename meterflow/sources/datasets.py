"""Loaders for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table stored as the file or directory `<name>.parquet` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_all(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Load several tables from `data_dir`, in the order given."""
    return [load(spark, data_dir, name) for name in names]


def load_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of all delivered reports as unparsed strings."""
    return load(spark, data_dir, "report_rows")
