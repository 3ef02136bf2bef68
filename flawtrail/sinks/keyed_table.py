"""A table in an output folder that supports lookups and updates by key, touching only the files that hold the keys.

Rows are ordered by a *sort key*: a hash of their source followed by a hash of their key. This clusters each source's
rows and spreads a large source evenly over many files. The manifest records the sort key range of every file. The files
written by one run form a layer and do not overlap, so a lookup opens about one file per layer. Inserts only add a
layer, deletes rewrite only the affected files, and the smallest layers are compacted when there are too many.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawtrail.operators.skew import BROADCAST_ROWS, join_skewed, split_by_keys
from flawtrail.sinks.manifest import KeyedFile, Layer
from flawtrail.sinks.output_folder import APPEND_SUFFIX, OutputFolder, Run
from flawtrail.storage import RAW_LOCAL_FS_OPTIONS, read_parts

FILE_ROWS = 250_000
MAX_LAYERS = 8
# Part of the on-disk format. A sort key has 52 bits, so a double represents it exactly.
_SOURCE_BITS, _KEY_BITS = 24, 28


@dataclass(frozen=True)
class KeyedTable:
    """The table ``name``, indexed by ``repo_id`` and the column ``key``. Keys need not be unique."""

    folder: OutputFolder
    name: str
    schema: StructType
    key: str

    def is_new(self) -> bool:
        """Return True if no run has written the table."""
        return not self._layers()

    def read(self) -> DataFrame:
        """Read all rows without a shuffle."""
        return self._scan(self._layers()).drop("_file")

    def rows_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Return the rows that match ``lookup_keys`` on all of its columns, which must include ``repo_id``.

        Files that cannot contain a match are skipped. ``lookup_keys`` is evaluated twice and should be cheap to read.
        """
        return self._matching(*self._locate(lookup_keys)).drop("_file")

    def replace(self, run: Run, rows: DataFrame) -> DataFrame:
        """Replace the whole table and return the written rows."""
        layers = [self._write(run, self.name, rows)]
        run.declare(self.name, layers)
        return self._scan(layers).drop("_file")

    def change(
        self, run: Run, added: DataFrame, removed: DataFrame | None = None
    ) -> None:
        """Delete the rows matched by ``rows_for(removed)`` and insert ``added``. A run can change a table only once."""
        layers = self._layers()
        files_to_rewrite = {
            file.name
            for layer in _select_layers_to_compact(layers)
            for file in layer.files
        }
        if removed is not None and layers:
            pruned_layers, removed, is_small = self._locate(removed)
            affected_files = (
                self._matching(pruned_layers, removed, is_small)
                .select("_file")
                .distinct()
            )
            files_to_rewrite.update(name for (name,) in affected_files.collect())
        retained = self._scan(
            _filter_layer_files(layers, lambda file: file.name in files_to_rewrite)
        ).drop("_file")
        if removed is not None:
            retained = join_skewed(retained, removed, removed.columns, "left_anti")
        new_layer = self._write(
            run,
            self.name + APPEND_SUFFIX,
            added.select(*self.schema.names).union(retained),
        )
        run.declare(
            self.name,
            [
                new_layer,
                *_filter_layer_files(
                    layers, lambda file: file.name not in files_to_rewrite
                ),
            ],
        )

    def _layers(self) -> list[Layer]:
        return self.folder.manifest().layers(self.name)

    def _place(self, by_key: bool = True) -> Column:
        def hash_column(name: str, bits: int) -> Column:
            return F.shiftrightunsigned(
                F.xxhash64(F.col(name).cast(self.schema[name].dataType)), 64 - bits
            )

        source_hash = hash_column("repo_id", _SOURCE_BITS)
        return (
            F.shiftleft(source_hash, _KEY_BITS) + hash_column(self.key, _KEY_BITS)
            if by_key
            else source_hash
        )

    def _scan(self, layers: list[Layer]) -> DataFrame:
        paths = [path for layer in layers for path in layer.paths(self.folder.root)]
        name = F.col("_metadata.file_name") if paths else F.lit("")
        return read_parts(self.folder.spark, self.schema, paths).withColumn(
            "_file", name
        )

    def _locate(self, lookup_keys: DataFrame) -> tuple[list[Layer], DataFrame, bool]:
        """Prune files by sort key range. Return the layers, the lookup keys (broadcast if small) and ``is_small``.

        The file boundaries split the sort keys into intervals, and only one row per non-empty interval is collected.
        """
        layers = [layer for layer in self._layers() if layer.files]
        by_key = self.key in lookup_keys.columns
        if not layers:
            return [], lookup_keys, True

        def get_bounds(file: KeyedFile) -> tuple[int, int]:
            return (
                (file.low, file.high)
                if by_key
                else (file.low >> _KEY_BITS, file.high >> _KEY_BITS)
            )

        ranges = [get_bounds(file) for layer in layers for file in layer.files]
        splits = [
            -inf,
            *sorted(
                {float(bound) for low, high in ranges for bound in (low, high + 1)}
            ),
            inf,
        ]
        sort_keys = lookup_keys.select(
            self._place(by_key).cast("double").alias("place")
        )
        intervals = Bucketizer(
            splits=splits, inputCol="place", outputCol="interval"
        ).transform(sort_keys)
        counts = dict(
            intervals.groupBy(F.col("interval").cast("int")).count().collect()
        )
        hits = sorted(splits[interval] for interval in counts)
        is_small = sum(counts.values()) <= BROADCAST_ROWS
        pruned_layers = _filter_layer_files(
            layers,
            lambda file: bisect_left(hits, get_bounds(file)[0])
            < bisect_right(hits, get_bounds(file)[1]),
        )
        return (
            pruned_layers,
            F.broadcast(lookup_keys) if is_small else lookup_keys,
            is_small,
        )

    def _matching(
        self, layers: list[Layer], lookup_keys: DataFrame, is_small: bool
    ) -> DataFrame:
        """Semi-join stored rows with the keys. Rows are shuffled only for large lookups, after a bitmap prefilter."""
        rows = (
            self._scan(layers)
            if is_small
            else split_by_keys(self._scan(layers), lookup_keys)[0]
        )
        return join_skewed(rows, lookup_keys, lookup_keys.columns, "left_semi")

    def _write(self, run: Run, name: str, rows: DataFrame) -> Layer:
        """Write a layer range-partitioned by sort key. A row hash breaks ties so that a hot key can span tasks."""
        rows = rows.select(*self.schema.names)
        sort_key = self._place()
        scalar_columns = [
            field.name
            for field in self.schema
            if field.dataType.typeName() not in ("array", "struct")
        ]
        ordered = rows.repartitionByRange(
            sort_key, F.xxhash64(*scalar_columns)
        ).sortWithinPartitions(sort_key)
        ordered.write.options(
            **RAW_LOCAL_FS_OPTIONS, maxRecordsPerFile=FILE_ROWS
        ).parquet(run.path(name))
        file_stats = (
            self._scan([Layer(run.number, name)])
            .groupBy("_file")
            .agg(F.min(sort_key), F.max(sort_key), F.count("*"))
        )
        return Layer(
            run.number,
            name,
            tuple(sorted(KeyedFile(*file) for file in file_stats.collect())),
        )


def _filter_layer_files(
    layers: list[Layer], is_kept: Callable[[KeyedFile], bool]
) -> list[Layer]:
    """Filter each layer's files by ``is_kept`` and drop layers that end up empty."""
    return [
        layer._replace(files=files)
        for layer in layers
        if (files := tuple(filter(is_kept, layer.files)))
    ]


def _select_layers_to_compact(layers: list[Layer]) -> list[Layer]:
    """Select the layers to compact if adding another would exceed ``MAX_LAYERS``.

    Takes the two smallest, then each next layer that has at most twice the rows selected so far.
    """
    if len(layers) < MAX_LAYERS:
        return []
    selected, total_rows = [], 0
    for row_count, layer in sorted(
        (sum(file.rows for file in layer.files), layer) for layer in layers
    ):
        if len(selected) >= 2 and row_count > 2 * total_rows:
            break
        selected.append(layer)
        total_rows += row_count
    return selected
