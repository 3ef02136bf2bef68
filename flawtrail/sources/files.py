"""Column expressions that describe a row's source file."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def source_path() -> Column:
    """Return the source file path with Spark's percent-encoding decoded."""
    return F.expr("url_decode(replace(_metadata.file_path, '+', '%2B'))")


def source_name() -> Column:
    """Return the source file name."""
    return F.substring_index(source_path(), "/", -1)


def position_in_file() -> Column:
    """Return a monotonically increasing, non-consecutive position in a text file, even when it is read in parallel.

    The position is the byte offset of the row's file split plus the row's index within its task. It stays below the
    next split's offset as long as records are many bytes long.
    """
    return F.expr(
        "_metadata.file_block_start + (monotonically_increasing_id() & (shiftleft(1L, 33) - 1))"
    )
