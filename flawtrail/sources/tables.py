"""Read input tables from a data folder: ``<name>.parquet`` files or folders, or the published output of load jobs."""

from pyspark.sql import DataFrame, SparkSession

from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.schemas import TABLES
from flawtrail.storage import exists, read_parts


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a plain Parquet table in a data folder."""
    return f"{data_dir}/{name}.parquet"


def resolve_table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return a table's plain Parquet path if it exists, otherwise the paths published by load jobs."""
    table_path = get_table_path(data_dir, name)
    return (
        [table_path]
        if exists(spark, table_path)
        else OutputFolder(spark, data_dir).layers(name)
    )


def read_optional_table(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame | None:
    """Read an input table with its declared schema, or return None if it does not exist. Missing columns are null."""
    paths = resolve_table_paths(spark, data_dir, name)
    return spark.read.schema(TABLES[name]).parquet(*paths) if paths else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a required input table, raising ``FileNotFoundError`` if it does not exist."""
    df = read_optional_table(spark, data_dir, name)
    if df is None:
        raise FileNotFoundError(f"There is no table '{name}' in {data_dir}.")
    return df


def read_table_files(
    spark: SparkSession, data_dir: str, name: str, files: list[str]
) -> DataFrame:
    """Read the given files of an input table, including any partition columns."""
    table_path = get_table_path(data_dir, name)
    is_folder = exists(spark, table_path) and not files[0].endswith(
        get_table_path("", name)
    )
    return read_parts(
        spark, TABLES[name], files, **({"basePath": table_path} if is_folder else {})
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]
