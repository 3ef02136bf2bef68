"""Exports for tools outside Spark: JSON arrays and CSV files with caller-defined names.

Spark's writers choose their own file names and cannot wrap rows in an enclosing structure. Here Spark still formats
every row, but each task streams its rows to files through PyArrow, so the file system must be one PyArrow supports.
"""

import json
import re
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from flawtrail.operators.skew import number_rows_per_group
from flawtrail.sinks.exports import (
    BUFFER_BYTES,
    CSV_OPTIONS,
    ISO_TIMESTAMP_OPTIONS,
    SortOrder,
    to_csv_columns,
    writing_tasks,
)
from flawtrail.storage import as_uri, materialize

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_PER_ARRAY = 200_000


def write_arrays_and_csv(
    rows: DataFrame,
    folder: str,
    order: SortOrder,
    named_by: Column,
    columns: Sequence[str] = (),
    rows_per_array: int = ROWS_PER_ARRAY,
) -> DataFrame:
    """Write ``<name>.json`` and ``<name>.csv`` for each name, and return the ``stem`` and ``rows`` of each pair.

    Both files contain ``columns`` (all by default), sorted by ``order``: one as an array indented by two spaces, the
    other as RFC 4180 CSV with a header. Names may include subfolders. A name with more than ``rows_per_array`` rows is
    split across tasks as ``<name>.part-000001`` and so on. Each file is written atomically.
    """
    schema = rows.select(*columns or rows.columns).schema
    numbered = number_rows_per_group(
        rows.withColumn("_name", named_by),
        ["_name"],
        order,
        "_place",
        _size=F.count("*"),
    )
    part_suffix = f"if(_size > {rows_per_array}, format_string('.part-%06d', _place DIV {rows_per_array} + 1), '')"
    formatted = numbered.select(
        F.expr(f"concat(_name, {part_suffix}) AS stem"),
        "_place",
        to_indented_json(schema).alias("object"),
        F.to_csv(F.struct(*to_csv_columns(schema)), CSV_OPTIONS).alias("line"),
    )
    ordered = formatted.repartition(
        writing_tasks(numbered), "stem"
    ).sortWithinPartitions("stem", "_place")
    uri = re.sub("^s3[an]:", "s3:", as_uri(rows.sparkSession, folder))
    write_partition = partial(_write_files, uri=uri, header=",".join(schema.names))
    return materialize(ordered.mapInArrow(write_partition, "stem string, rows long"))


def to_indented_json(schema: StructType) -> Column:
    """Format a row as an indented JSON array element, with explicit nulls and UTC timestamps at second precision."""

    def format_value(value: Column) -> Column:
        return F.btrim(F.to_json(F.array(value), ISO_TIMESTAMP_OPTIONS), F.lit("[]"))

    def format_field(field: StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, ArrayType):
            elements = F.array_join(F.transform(value, format_value), ",\n      ")
            array_text = F.when(
                F.size(value) > 0,
                F.concat(F.lit("[\n      "), elements, F.lit("\n    ]")),
            )
            text = array_text.when(value.isNull(), "null").otherwise("[]")
        else:
            text = format_value(value)
        return F.concat(F.lit(f"    {json.dumps(field.name)}: "), text)

    return F.concat(
        F.lit("  {\n"), F.concat_ws(",\n", *map(format_field, schema)), F.lit("\n  }")
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str, header: str
) -> Iterator[pa.RecordBatch]:
    """Write a JSON and a CSV file per stem. Unique temporary names keep task attempts from mixing their output."""
    filesystem, root = FileSystem.from_uri(uri)
    open_stream = partial(filesystem.open_output_stream, buffer_size=BUFFER_BYTES)
    rows = (
        row
        for batch in batches
        for row in zip(
            *(batch[name].to_pylist() for name in ("stem", "object", "line"))
        )
    )
    for stem, file_rows in groupby(rows, itemgetter(0)):
        parent = f"{root}/{stem}".rpartition("/")[0]
        temp_prefix = f"{parent}/_{uuid.uuid4().hex}"
        count = 0
        filesystem.create_dir(parent)
        with open_stream(f"{temp_prefix}-json") as json_file, open_stream(
            f"{temp_prefix}-csv"
        ) as csv_file:
            csv_file.write(f"{header}\n".encode())
            for count, (_, element, line) in enumerate(file_rows, 1):
                json_file.write(f"{'[' if count == 1 else ','}\n{element}".encode())
                csv_file.write(f"{line}\n".encode())
            json_file.write(b"\n]\n")
        for extension in ("json", "csv"):
            filesystem.move(f"{temp_prefix}-{extension}", f"{root}/{stem}.{extension}")
        yield pa.record_batch({"stem": [stem], "rows": [count]})
