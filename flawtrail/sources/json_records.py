"""Split JSON files of any size into records in parallel, with one task per file split.

Spark's text reader splits a file at every closing brace. A brace ends a record if it is outside a string and returns
the nesting depth to the record level. A split cannot know whether it starts inside a string, so its quote count and
depth delta are first computed for both cases. A prefix scan over these small summaries then gives each split its
actual start state (after Ge et al. 2019). Only records that cross a split boundary need to be reassembled separately.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.operators.skew import broadcast_if_small
from flawtrail.sources.files import source_path
from flawtrail.storage import materialize

# Read the files as text with this line separator.
RECORD_END = "}"
JSON_WHITESPACE_PATTERN = r"[ \t\r\n]*+"
# A missing quote can make the rest of a file look like one record, which must not be collected in a single task.
LONGEST_RECORD = 1 << 28

_SPLIT_KEY = ["file_path", "split"]
_BOM_LENGTH = 3


def split_records(text: DataFrame, depth: int = 0) -> DataFrame:
    """Return (``file_path``, ``position``, ``text``, ``is_first``, ``is_last``) for files read with ``RECORD_END``.

    Concatenating ``text`` in ``position`` order reproduces the file. Each value starts right after the previous one and
    ends with an object nested in ``depth`` other objects; only a file's last value may end differently. The JSON is not
    validated here, but ``text`` is null if it exceeds ``LONGEST_RECORD`` bytes.
    """
    fragments = materialize(_count_quotes_and_depth(text))
    split_window = Window.partitionBy(*_SPLIT_KEY).orderBy("row")
    is_outside_string = (
        F.col("quotes_before") + _running_aggregate(F.sum, "quotes", split_window)
    ) % 2 == 0
    depth_delta = F.when(
        F.col("is_outside") == (F.col("quotes") % 2 == 0), F.col("step")
    ).otherwise(F.col("quoted_step"))
    record_parts = materialize(
        fragments.join(
            broadcast_if_small(materialize(_compute_split_start_state(fragments))),
            _SPLIT_KEY,
        )
        .withColumn("is_outside", is_outside_string)
        .withColumn(
            "closes",
            F.col("is_outside")
            & (
                F.col("depth_before")
                + _running_aggregate(F.sum, depth_delta, split_window)
                <= depth
            ),
        )
        .withColumn(
            "record_no", _running_aggregate(F.count_if, "closes", split_window, -1)
        )
        .groupBy(*_SPLIT_KEY, "record_no", "last_row", "ends_open")
        .agg(
            _concat_ordered_text("row"),
            F.bool_or("closes").alias("closes"),
            F.max("row").alias("row"),
        )
        .withColumns(
            {
                "position": F.struct("split", "record_no"),
                "is_edge": F.expr("record_no = 0 OR row = last_row"),
            }
        )
    )
    interior_records = record_parts.filter("NOT is_edge").selectExpr(
        "file_path", "position", "text", "false is_first", "false is_last"
    )
    return interior_records.unionByName(
        _merge_across_splits(record_parts.filter("is_edge"))
    )


def _count_quotes_and_depth(text: DataFrame) -> DataFrame:
    """Restore each fragment's closing brace; add ``quotes`` and the depth delta ``step`` (``quoted_step`` in a string)."""

    def count_char(column: str, character: str) -> Column:
        return F.octet_length(column) - F.octet_length(
            F.replace(column, F.lit(character))
        )

    def get_depth_delta(column: str) -> Column:
        return count_char(column, "{") - count_char(column, "}")

    fragments = text.select(
        source_path().alias("file_path"),
        F.col("_metadata.file_block_start").alias("split"),
        "_metadata.file_size",
        F.monotonically_increasing_id().alias("row"),
        F.concat("value", F.lit(RECORD_END)).alias("text"),
    )
    return (
        fragments.withColumn(
            "marks", F.regexp_replace("text", r'\\[^}]|[^"{}\\]++', "")
        )
        .withColumn("unquoted", F.regexp_replace("marks", r'"[^"]*+"?', ""))
        .select(
            *fragments.columns,
            count_char("marks", '"').alias("quotes"),
            get_depth_delta("unquoted").alias("step"),
            (get_depth_delta("marks") - get_depth_delta("unquoted")).alias(
                "quoted_step"
            ),
            F.octet_length("text").alias("size"),
        )
    )


def _compute_split_start_state(fragments: DataFrame) -> DataFrame:
    """Return each split's starting quote count and depth, its last row, and whether its file lacks a final brace."""

    def apply_quote_parity(df: DataFrame, order: Window) -> DataFrame:
        """Swap ``step`` and ``quoted_step`` in rows preceded by an odd number of quotes."""
        df = df.withColumn(
            "quotes_before", _running_aggregate(F.sum, "quotes", order, -1)
        )
        column_swaps = {"step": "quoted_step", "quoted_step": "step"}
        return df.withColumns(
            {
                a: F.expr(f"if(quotes_before % 2 = 0, {a}, {b})")
                for a, b in column_swaps.items()
            }
        )

    file_window = Window.partitionBy("file_path").orderBy("split")
    sums = (
        F.sum(name).alias(name) for name in ("quotes", "step", "quoted_step", "size")
    )
    splits = apply_quote_parity(
        fragments.drop("text"), Window.partitionBy(*_SPLIT_KEY).orderBy("row")
    ).groupBy(*_SPLIT_KEY, "file_size")
    extra_bytes = F.sum("size").over(Window.partitionBy("file_path")) - F.col(
        "file_size"
    )
    return apply_quote_parity(
        splits.agg(*sums, F.max("row").alias("last_row")), file_window
    ).select(
        *_SPLIT_KEY,
        "quotes_before",
        _running_aggregate(F.sum, "step", file_window, -1).alias("depth_before"),
        "last_row",
        extra_bytes.isin(1, 1 - _BOM_LENGTH).alias("ends_open"),
    )


def _merge_across_splits(edges: DataFrame) -> DataFrame:
    """Reassemble records from the first and last parts of each split. The window holds two rows per split."""
    file_window = Window.partitionBy("file_path").orderBy("position")
    record_metadata = edges.select(
        "file_path",
        "position",
        F.octet_length("text").alias("size"),
        _running_aggregate(F.count_if, "closes", file_window, -1).alias("record"),
        F.lead("closes").over(file_window).isNull().alias("is_last"),
    ).withColumn("size", F.sum("size").over(Window.partitionBy("file_path", "record")))
    return (
        edges.join(record_metadata, ["file_path", "position"])
        .withColumn("text", F.when(F.col("size") <= LONGEST_RECORD, F.col("text")))
        .groupBy("file_path", "record", "size", "ends_open")
        .agg(
            F.min("position").alias("position"),
            _concat_ordered_text("position"),
            F.bool_or("is_last").alias("is_last"),
        )
        .selectExpr(
            "file_path",
            "position",
            f"if(size > {LONGEST_RECORD}, NULL, left(text, length(text) - int(is_last AND ends_open))) AS text",
            "record = 0 AS is_first",
            "is_last",
        )
    )


def _running_aggregate(
    fold: Callable, value: Column | str, order: Window, end: int = 0
) -> Column:
    return F.coalesce(
        fold(value).over(order.rowsBetween(Window.unboundedPreceding, end)), F.lit(0)
    )


def _concat_ordered_text(order: str) -> Column:
    return F.array_join(
        F.sort_array(F.collect_list(F.struct(order, "text"))).text, ""
    ).alias("text")
