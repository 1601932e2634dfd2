"""Processed data store: Snappy Parquet, one directory per table, partitioned by release year where available."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from reelscore.sources import folders

YEAR_PARTITION_COLUMNS = ("year",)

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _build_writer(
    df: DataFrame, partition_by: Sequence[str], overwrite_mode: str
) -> DataFrameWriter:
    if partition_by:
        # Rebalance to avoid small files while still spreading a large partition across several tasks.
        df = df.hint("rebalance", *partition_by)
    options = {"compression": "snappy", "partitionOverwriteMode": overwrite_mode}
    return df.write.mode("overwrite").options(**options).partitionBy(*partition_by)


def read_table(
    spark: SparkSession, location: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a table with its partition columns. An explicit schema sets the column order and allows an empty table."""
    if schema is None:
        return spark.read.parquet(location)
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.read.schema(struct_type).parquet(location).select(*struct_type.names)


def write_table(
    df: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table at `location` and read it back."""
    _build_writer(df, partition_by, "static").parquet(location)
    return read_table(df.sparkSession, location, df.schema)


def write_tables(
    tables: Mapping[str, DataFrame | None],
    root: str,
    partition_by: Sequence[str] = YEAR_PARTITION_COLUMNS,
) -> dict[str, DataFrame]:
    """Write each non-None table to its own directory under `root`, partitioned if it has the partition columns."""
    return {
        name: write_table(
            df,
            f"{root}/{name}",
            partition_by if set(partition_by) <= set(df.columns) else (),
        )
        for name, df in tables.items()
        if df is not None
    }


def write_if_absent(
    spark: SparkSession, location: str, build_df: Callable[[], DataFrame]
) -> bool:
    """Write `build_df()` partitioned by year unless a complete table exists. Return whether it was written.

    Partial output from an interrupted write is overwritten. `build_df` is not called if a complete table exists.
    """
    if folders.is_write_complete(spark, location):
        return False
    _build_writer(build_df(), YEAR_PARTITION_COLUMNS, "static").parquet(location)
    return True


def overwrite_year_partitions(
    df: DataFrame, location: str, years_to_clear: Iterable[int | None] = ()
) -> None:
    """Overwrite the year partitions present in `df` and truncate `years_to_clear`, leaving all others unchanged."""
    _build_writer(df, YEAR_PARTITION_COLUMNS, "dynamic").parquet(location)
    empty_df = df.drop(*YEAR_PARTITION_COLUMNS).limit(0)
    for year in years_to_clear:
        _build_writer(empty_df, (), "static").parquet(
            f"{location}/year={NULL_PARTITION if year is None else int(year)}"
        )
