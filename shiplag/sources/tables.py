"""Readers and writers for Parquet tables, and readers for the shop exports in CSV or Parquet."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shiplag.functions.columns import named, nan_to_null
from shiplag.operators.lookup import create_local_table
from shiplag.operators.mart import ShopExports
from shiplag.runtime import checkpoint, run_concurrently
from shiplag.schemas import BATCH_NO, ORDER_FILE, SHOP_EXPORT_SCHEMAS, TABLE_SCHEMAS
from shiplag.sources import files
from shiplag.sources.csv import markers_to_null, read_csv


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a marketplace table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if files.exists(spark, path)
        else create_local_table(spark, [], schema)
    )


def read_order_records(spark: SparkSession, path: str) -> DataFrame:
    """Read order-level records with their source columns, from CSV if the path ends in `.csv`, else from Parquet.

    Jobs scan these records many times, so CSV input is checkpointed to avoid parsing it repeatedly.
    """
    files.require_path(spark, path, "order records")
    if files.base_name(path).endswith(".csv"):
        return checkpoint(read_csv(spark, path, ORDER_FILE))
    return spark.read.parquet(path)


def load_exports(
    spark: SparkSession, data_dir: str, markers: bool = False
) -> ShopExports:
    """Load the seven shop exports from `<name>.parquet`. With `markers`, CSV missing-value markers become null."""
    tables = {name: load_table(spark, data_dir, name) for name in SHOP_EXPORT_SCHEMAS}
    return ShopExports(
        **{name: markers_to_null(df) if markers else df for name, df in tables.items()}
    )


@dataclass(frozen=True)
class CsvExports:
    """A directory containing the seven shop exports, each named `<name>.csv` unless overridden in `file_names`.

    Files are split across tasks, except for the `multiline` tables, whose fields may contain line breaks.
    """

    folder: str
    file_names: Mapping[str, str] = field(default_factory=dict)
    multiline: Collection[str] = ()

    def read(self, spark: SparkSession) -> ShopExports:
        """Read the exports as typed DataFrames. Raises an error if any export is missing."""

        def read_table(name: str) -> DataFrame:
            path = f"{self.folder}/{self.file_names.get(name, f'{name}.csv')}"
            return read_csv(
                spark, path, SHOP_EXPORT_SCHEMAS[name], multiline=name in self.multiline
            )

        tables = run_concurrently(
            spark, [partial(read_table, name) for name in SHOP_EXPORT_SCHEMAS]
        )
        return ShopExports(**dict(zip(SHOP_EXPORT_SCHEMAS, tables)))


def write_batches(df: DataFrame, path: str) -> None:
    """Write `df` partitioned by batch number, overwriting only the partitions present in `df`."""
    writer = (
        nan_to_null(df)
        .write.partitionBy(BATCH_NO)
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.parquet(path, mode="overwrite", compression=files.PARQUET_CODEC)


def read_batches(
    spark: SparkSession, path: str, schema: StructType, batch_range: range | None = None
) -> DataFrame:
    """Read the output of `write_batches`. Partitions outside `batch_range` are pruned without listing their files."""
    if batch_range is None:
        return read_or_empty(spark, path, schema).select(*map(named, schema.names))
    partition_dirs = files.glob_paths(spark, f"{path}/{BATCH_NO}=*")
    batch_dirs = [
        directory
        for directory in partition_dirs
        if int(directory.rpartition("=")[2]) in batch_range
    ]
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*batch_dirs)
        .select(*map(named, schema.names))
    )
