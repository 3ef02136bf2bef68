"""Sorted JSON, CSV and text exports.

An export is a directory of part files whose names follow the row order, so even the largest source is sorted and
written in parallel. With ``named_by``, the output is partitioned by that expression into ``name=<value>`` directories.
"""

import csv
import io
import math
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import ExitStack
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from flawtrail.functions.paths import folder_name
from flawtrail.storage import RAW_LOCAL_FS_OPTIONS, as_uri, create_marker, exists

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SortOrder = Sequence[Column | str]

ROWS_PER_FILE = 1_000_000
BUFFER_BYTES = 1 << 16
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ssXXX",
    "timeZone": "UTC",
}
CSV_OPTIONS = {
    **ISO_TIMESTAMP_OPTIONS,
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_MIN_ROWS_PER_TASK = 500
_PARTITION_COLUMN = "name"
# The partition directory name that Spark uses for null or empty values.
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def writing_tasks(stored: DataFrame) -> int:
    """Return the number of tasks for writing a materialized DataFrame to many partition directories.

    File-open overhead dominates for small partitions, and adaptive execution does not account for it. Use one task
    per core when there are enough rows, and add more only to limit file size.
    """
    row_count = stored.count()
    num_cores = stored.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(row_count // _MIN_ROWS_PER_TASK, num_cores),
        math.ceil(row_count / ROWS_PER_FILE),
    )


def _partition_and_sort(
    rows: DataFrame, order: SortOrder, named_by: Column, columns: SortOrder
) -> DataFrame:
    if _PARTITION_COLUMN in rows.columns:
        raise ValueError(
            f"Rename the column '{_PARTITION_COLUMN}': it would clash with the folders of the export."
        )
    partitioned = rows.withColumn(
        _PARTITION_COLUMN, folder_name(named_by)
    ).repartitionByRange(writing_tasks(rows), _PARTITION_COLUMN, *order)
    return partitioned.sortWithinPartitions(_PARTITION_COLUMN, *order).select(
        _PARTITION_COLUMN, *columns
    )


def _build_sorted_writer(
    rows: DataFrame, order: SortOrder, named_by: Column | None, columns: SortOrder
) -> DataFrameWriter:
    if named_by is None:
        return (
            rows.orderBy(*order).select(*columns).write.options(**RAW_LOCAL_FS_OPTIONS)
        )
    return (
        _partition_and_sort(rows, order, named_by, columns)
        .write.options(**RAW_LOCAL_FS_OPTIONS)
        .partitionBy(_PARTITION_COLUMN)
    )


def _is_array(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType)


def to_csv_columns(schema: StructType) -> list[Column]:
    """Return the schema's columns, with arrays serialized as JSON strings."""
    return [
        (
            F.to_json(field.name).alias(field.name)
            if _is_array(field)
            else F.col(field.name)
        )
        for field in schema
    ]


def write_json(
    rows: DataFrame,
    path: str,
    order: SortOrder,
    named_by: Column | None = None,
    columns: Sequence[str] = (),
) -> None:
    """Write ``columns`` (all by default) as JSON Lines, with explicit nulls and second-precision ISO timestamps."""
    writer = _build_sorted_writer(rows, order, named_by, columns or rows.columns)
    writer.options(**ISO_TIMESTAMP_OPTIONS).json(path, ignoreNullFields=False)


def write_csv(
    rows: DataFrame,
    path: str,
    order: SortOrder,
    named_by: Column | None = None,
    columns: Sequence[str] = (),
) -> None:
    """Write ``columns`` (all by default) as RFC 4180 CSV with a header. Arrays are serialized as JSON strings."""
    csv_columns = to_csv_columns(rows.select(*columns or rows.columns).schema)
    _build_sorted_writer(rows, order, named_by, csv_columns).options(**CSV_OPTIONS).csv(
        path
    )


def write_json_and_csv(
    rows: DataFrame,
    json_path: str,
    csv_path: str,
    order: SortOrder,
    named_by: Column,
    columns: Sequence[str] = (),
) -> None:
    """Write the same output as ``write_json`` and ``write_csv``, optimized for exports with many partitions.

    On a local filesystem, Hadoop may spawn a process per file and directory, and the driver then moves the directories
    sequentially. To avoid this, local exports sort once, serialize in Spark, and write both formats directly from tasks.
    """
    spark = rows.sparkSession
    paths = {"json": json_path, "csv": csv_path}
    uris = {fmt: as_uri(spark, path) for fmt, path in paths.items()}
    if not all(uri.startswith("file:") for uri in uris.values()):
        write_json(rows, json_path, order, named_by, columns)
        write_csv(rows, csv_path, order, named_by, columns)
        return
    if existing_paths := [path for path in paths.values() if exists(spark, path)]:
        raise FileExistsError(f"{existing_paths[0]} already exists.")
    schema = rows.select(*columns or rows.columns).schema
    header = io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(schema.names)
    serialized_columns = [
        F.to_json(
            F.struct(*schema.names),
            {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
        )
        .cast("binary")
        .alias("json"),
        F.to_csv(F.struct(*to_csv_columns(schema)), CSV_OPTIONS)
        .cast("binary")
        .alias("csv"),
    ]
    write_partition = partial(
        _write_parts,
        uris=uris,
        headers={"json": b"", "csv": header.getvalue().encode()},
    )
    _partition_and_sort(rows, order, named_by, serialized_columns).mapInArrow(
        write_partition, f"{_PARTITION_COLUMN} string"
    ).count()
    for path in paths.values():
        create_marker(spark, f"{path}/_SUCCESS")


def _write_parts(
    batches: Iterable[pa.RecordBatch], uris: dict[str, str], headers: dict[str, bytes]
) -> Iterator[pa.RecordBatch]:
    """Write each part to a hidden temp file, then rename it using the task's partition ID so retries overwrite it."""
    roots = {fmt: FileSystem.from_uri(uri) for fmt, uri in uris.items()}
    partition_id = TaskContext.get().partitionId()
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[column].to_pylist() for column in (_PARTITION_COLUMN, *uris))
        )
    )
    for partition_value, partition_rows in groupby(rows, itemgetter(0)):
        partition_dir = f"{_PARTITION_COLUMN}={partition_value or _DEFAULT_PARTITION}"
        temp_name = f"_{uuid.uuid4().hex}"
        files = []
        with ExitStack() as stack:
            for fmt, (fs, root) in roots.items():
                fs.create_dir(f"{root}/{partition_dir}")
                stream = fs.open_output_stream(
                    f"{root}/{partition_dir}/{temp_name}", buffer_size=BUFFER_BYTES
                )
                files.append(stack.enter_context(stream))
                stream.write(headers[fmt])
            for _, *lines in partition_rows:
                for file, line in zip(files, lines):
                    file.write(line + b"\n")
        for fmt, (fs, root) in roots.items():
            fs.move(
                f"{root}/{partition_dir}/{temp_name}",
                f"{root}/{partition_dir}/part-{partition_id:05d}.{fmt}",
            )
        yield pa.record_batch({_PARTITION_COLUMN: [partition_dir]})


def write_text(
    rows: DataFrame,
    path: str,
    line: Column,
    order: SortOrder,
    named_by: Column | None = None,
) -> None:
    """Write the ``line`` expression for each row as newline-terminated text."""
    _build_sorted_writer(rows, order, named_by, [line.alias("value")]).text(path)


def read_json_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``write_json``."""
    return (
        spark.read.schema(schema)
        .options(**ISO_TIMESTAMP_OPTIONS)
        .json(path)
        .select(*schema.names)
    )


def read_csv_export(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an export written by ``write_csv``, preserving line breaks, arrays, empty strings and nulls."""
    csv_schema = StructType(
        [StructField(f.name, StringType()) if _is_array(f) else f for f in schema]
    )
    # Unquoted empty fields are always null; a sentinel nullValue prevents a quoted "" from being read as null too.
    raw_rows = (
        spark.read.schema(csv_schema)
        .options(**CSV_OPTIONS)
        .csv(path, multiLine=True, nullValue=chr(0xFFFF))
    )
    return raw_rows.select(
        *(
            F.from_json(f.name, f.dataType).alias(f.name) if _is_array(f) else f.name
            for f in schema
        )
    )
