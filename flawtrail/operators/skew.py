"""Skew-resistant deduplication, joins, running aggregates and row numbering.

One repository can hold a third of all commits, and one CVE appears in most repositories. A window partitioned by
such a key sends all its rows to one task, so the library uses these helpers wherever group size is unbounded.
"""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.storage import materialize, materialize_observed

# Maximum number of narrow rows (keys and a few numbers) to broadcast, checked against the actual row count.
BROADCAST_ROWS = 500_000
STREAM_SALTS = 64
_PARTITION_SHIFT = 33


def nulls_last(column: str) -> list[Column]:
    """Return sort keys for ``first_per_key`` that order a column with nulls last."""
    return [F.isnull(column), F.col(column)]


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **aggregates: Column,
) -> DataFrame:
    """Return the first row of each group by ``order``, with any additional group ``aggregates``.

    Map-side partial aggregation means that a hot key shuffles only one row per task.
    """
    value_cols = [column for column in rows.columns if column not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order)).alias("_first")
    grouped = rows.groupBy(*keys).agg(
        first_row, *(value.alias(name) for name, value in aggregates.items())
    )
    return grouped.select(*keys, "_first.*", *aggregates)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``lookup`` to ``rows`` so that Spark can split hot keys in ``rows``. The join is null-safe.

    Adaptive query execution (AQE) only splits a skewed partition when both join sides come directly from a shuffle.
    That does not hold in the most common case, a lookup just aggregated by the same keys. Adding a hash of the
    keys to the join condition forces a new shuffle on both sides. A lookup that is small at runtime is still broadcast.
    """
    right = lookup.withColumnsRenamed({key: f"_{key}" for key in keys})
    right_keys = [f"_{key}" for key in keys]
    hash_condition = f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(right_keys)})"
    condition = " AND ".join([hash_condition, *(f"{key} <=> _{key}" for key in keys)])
    return rows.join(right, F.expr(condition), how).drop(*right_keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if it has at most ``BROADCAST_ROWS`` rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def split_by_keys(rows: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and definite non-matches of ``keys_df``.

    The keys are hashed into a fixed-size bitmap (a single-hash Bloom filter), so any number of them can be broadcast.
    The false positive rate grows with the key count: about one in thirty per million keys.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    word = f"pmod(shiftright({key_hash}, 6), {BROADCAST_ROWS})"
    bit = f"shiftleft(1L, int({key_hash} & 63))"
    bitmap = materialize(
        keys_df.groupBy(F.expr(f"{word} AS _word")).agg(
            F.expr(f"bit_or({bit}) AS _bits")
        )
    )
    is_set = F.expr(f"_word = {word} AND _bits & {bit} <> 0")
    return rows.join(F.broadcast(bitmap), is_set, "left_semi"), rows.join(
        F.broadcast(bitmap), is_set, "left_anti"
    )


def deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], seen: DataFrame | None = None
) -> DataFrame:
    """Deduplicate wide rows by key, excluding keys in ``seen``. Only keys and possible duplicates are shuffled."""
    all_keys = (
        rows.select(*keys)
        if seen is None
        else rows.select(*keys).union(seen.select(*keys))
    )
    candidates, unique_rows = split_by_keys(
        rows, all_keys.groupBy(*keys).count().filter("count > 1").drop("count")
    )
    candidates = candidates.dropDuplicates(keys)
    if seen is not None:
        candidates = candidates.join(seen.select(*keys), list(keys), "left_anti")
    return unique_rows.unionByName(candidates)


def join_static(
    stream: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Perform a stream-static join, handling skew explicitly because AQE does not apply.

    A small table is broadcast. A larger one is salted, which distributes hot keys by the ``spread_by`` column.
    """
    if lookup.count() <= broadcast_rows:
        return stream.join(F.broadcast(lookup), key)
    salted_stream = stream.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(STREAM_SALTS))
    )
    salted_lookup = lookup.withColumn(
        "_salt", F.expr(f"explode(sequence(0L, {STREAM_SALTS - 1}))")
    )
    return salted_stream.join(salted_lookup.hint("merge"), [key, "_salt"]).drop("_salt")


def with_running_aggregate(
    rows: DataFrame,
    name: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    include_current: bool = True,
) -> DataFrame:
    """Add the running ``agg_func`` (``F.sum``, ``F.min`` or ``F.max``) of ``value`` per group as column ``name``.

    ``bucket`` is a coarser form of ``order``, such as the day of a timestamp. Each bucket is its own window partition,
    seeded with one extra row holding the aggregate of all earlier buckets, so no task processes a whole group.
    ``rows`` is read twice and should be cheap to read.
    """
    staged = rows.withColumns({"_bucket": bucket, name: value, "_is_row": F.lit(True)})
    preceding_buckets = (
        Window.partitionBy(*keys)
        .orderBy("_bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        staged.groupBy(*keys, "_bucket")
        .agg(agg_func(name).alias(name))
        .withColumns(
            {name: agg_func(name).over(preceding_buckets), "_is_row": F.lit(False)}
        )
        .filter(F.isnotnull(name))
    )
    window = (
        Window.partitionBy(*keys, "_bucket")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    result = staged.unionByName(seed_rows, allowMissingColumns=True).withColumn(
        name, agg_func(name).over(window)
    )
    return result.filter("_is_row").drop("_bucket", "_is_row")


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, distinct: bool = False
) -> tuple[DataFrame, int]:
    """Assign consecutive zero-based row numbers by a total order, and return the DataFrame and its row count.

    Range partitions are sorted and numbered in parallel, then materialized to keep the numbers stable.
    Only the partition sizes are collected. With ``distinct``, duplicates are dropped in the same shuffle.
    """
    partitioned = rows.repartitionByRange(*order)
    partitioned = (
        partitioned.distinct() if distinct else partitioned
    ).sortWithinPartitions(*order)
    materialized = materialize(
        partitioned.withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = f"int(shiftright({name}, {_PARTITION_SHIFT}))"
    sizes = dict(materialized.groupBy(F.expr(partition_id)).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0) + 1)),
            initial=0,
        )
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), F.expr(partition_id)
    )
    return (
        materialized.withColumn(name, offset + F.col(name) % (1 << _PARTITION_SHIFT)),
        offsets[-1],
    )


def number_rows_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    **aggregates: Column,
) -> DataFrame:
    """Assign consecutive zero-based row numbers per group by a total order, and add any group ``aggregates``.

    Groups may be of any size. The rows are shuffled only once, unless there are too many groups to broadcast.
    """
    numbered, _ = number_rows(rows, [*keys, *order], name)
    agg_exprs = (
        expr.alias(alias)
        for alias, expr in {"_start": F.min(name), **aggregates}.items()
    )
    groups, (group_count,) = materialize_observed(
        numbered.groupBy(*keys).agg(*agg_exprs), "count(*)"
    )
    groups = F.broadcast(groups) if group_count <= BROADCAST_ROWS else groups
    return (
        join_skewed(numbered, groups, keys)
        .withColumn(name, F.expr(f"{name} - _start"))
        .drop("_start")
    )
