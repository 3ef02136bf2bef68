"""An output folder in which each run is committed atomically.

A run writes to a new subfolder ``run-<number>`` and commits by publishing a manifest, which lists what it wrote and
what remains active from earlier runs. Readers use only the latest manifest, so a failure at any point leaves the
previous output active, and a job can read the state that it is about to change. Nothing is overwritten or deleted,
which also suits object stores. Only one job may write to a folder at a time; a run fails if another commits first.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import chain, count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawtrail import storage
from flawtrail.operators.skew import first_per_key
from flawtrail.sinks.manifest import (
    RUN_NAME_PATTERN,
    Layer,
    Manifest,
    get_last_finished_run,
    get_run_folder,
)

# Suffix of an output whose rows are appended to those of earlier runs.
APPEND_SUFFIX = ".added"
# Suffix of an output whose ``key=value`` partitions (*pieces*) replace earlier partitions of the same name.
REPLACE_SUFFIX = ".replaced"
# Suffix of an index table that maps each partition of some outputs to the run that currently holds it.
PIECE_INDEX_SUFFIX = ".pieces"
# A narrow table is compacted once it has this many layers, which limits how many a read has to open.
FOLD_AFTER = 32

_STARTED = "_STARTED"
_PIECE_INDEX_SCHEMA = (
    StructType().add("output", "string").add("piece", "string").add("version", "long")
)
_PIECE_INDEX_SCHEMA = _PIECE_INDEX_SCHEMA.add("run", "integer").add("layer", "string")


@dataclass(frozen=True)
class Run:
    """The subfolder of one run, and the manifest that the run starts from."""

    spark: SparkSession
    root: str
    number: int
    base: Manifest = field(default_factory=Manifest)
    _declared: dict[str, list[Layer]] = field(default_factory=dict)

    @property
    def folder(self) -> str:
        """The path of this run's subfolder."""
        return get_run_folder(self.root, self.number)

    @property
    def earlier(self) -> "OutputFolder":
        """A snapshot of the output folder at the start of this run."""
        return OutputFolder(self.spark, self.root, self.base)

    @property
    def so_far(self) -> "OutputFolder":
        """A snapshot of the output folder that includes this run's uncommitted writes."""
        return OutputFolder(self.spark, self.root, self.manifest())

    def path(self, name: str) -> str:
        """Return the path of one of this run's outputs."""
        return f"{self.folder}/{name}"

    def outputs(self) -> set[str]:
        """Return the names of the outputs written by this run."""
        return {
            name
            for name in storage.list_child_names(self.spark, self.folder)
            if not name.startswith("_")
        }

    def write_table(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table to this run and return the written rows."""
        return storage.write_table(rows, self.path(name))

    def append_table(
        self,
        name: str,
        rows: DataFrame,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Append rows to a table and return the written rows.

        If ``fold`` is given and the table has too many layers, compact it instead: rewrite it in full from the new rows
        and the result of applying ``fold`` to the existing rows. Compaction is intended for narrow tables.
        """
        if fold and len(self.base.layers(name)) >= FOLD_AFTER:
            return self.write_table(
                name, rows.unionByName(fold(self.earlier.read_table(name, rows.schema)))
            )
        return self.write_table(name + APPEND_SUFFIX, rows)

    def declare(self, name: str, layers: Sequence[Layer]) -> None:
        """Set an output's layers in this run's manifest, regardless of what was written. An empty list drops it."""
        self._declared[name] = list(layers)

    def list_pieces(
        self, index: str, layers: Sequence[str], partitions: DataFrame
    ) -> None:
        """Record in an index that these layers hold each partition (``piece``). A null ``version`` is a tombstone.

        Unless the layers end in ``REPLACE_SUFFIX``, all other partitions are dropped from the index.
        """
        rows = partitions.withColumn(
            "layer", F.explode(F.lit(list(layers)))
        ).withColumns(
            {
                "output": F.replace("layer", F.lit(REPLACE_SUFFIX)),
                "run": F.lit(self.number),
            }
        )
        if layers[0].endswith(REPLACE_SUFFIX):
            self.append_table(
                index + PIECE_INDEX_SUFFIX,
                rows.to(_PIECE_INDEX_SCHEMA),
                fold=_get_latest_pieces,
            )
        else:
            self.write_table(index + PIECE_INDEX_SUFFIX, rows.to(_PIECE_INDEX_SCHEMA))

    def manifest(self) -> Manifest:
        """Return the base manifest updated with this run's writes."""
        outputs = dict(self.base.outputs)
        for layer_name in sorted(
            output for output in self.outputs() if not output.endswith(REPLACE_SUFFIX)
        ):
            name = layer_name.removesuffix(APPEND_SUFFIX)
            outputs[name] = [
                Layer(self.number, layer_name),
                *([] if name == layer_name else outputs.get(name, [])),
            ]
        return Manifest(
            self.number,
            {
                name: layers
                for name, layers in (outputs | self._declared).items()
                if layers
            },
        )


@dataclass(frozen=True)
class OutputFolder:
    """All runs under one root path, as of the latest manifest or a ``pinned`` one."""

    spark: SparkSession
    root: str
    pinned: Manifest | None = None

    def manifest(self) -> Manifest:
        """Return the pinned manifest if set, otherwise the latest."""
        return self.pinned or Manifest.newest(self.spark, self.root)

    def last_run(self) -> Run | None:
        """Return the latest finished run, or None."""
        number = self.manifest().run
        return Run(self.spark, self.root, number) if number else None

    @contextmanager
    def new_run(self) -> Iterator[Run]:
        """Start a run. Its outputs are committed atomically when the block exits without an error."""
        base = self.manifest()
        number = next(
            n
            for n in count(base.run + 1)
            if not storage.exists(self.spark, get_run_folder(self.root, n))
        )
        run = Run(self.spark, self.root, number, base)
        storage.create_marker(self.spark, run.path(_STARTED))
        yield run
        if get_last_finished_run(self.spark, self.root) != base.run:
            raise RuntimeError(
                f"Another job has written to {self.root} meanwhile, so run {number} does not count."
            )
        run.manifest().publish(self.spark, self.root)

    def layers(self, name: str) -> list[str]:
        """Return the paths that make up an output, newest first."""
        layers = self.manifest().layers(name)
        # An empty keyed table lists no files, but its schema can still be read from its folder.
        return [path for layer in layers for path in layer.paths(self.root)] or [
            layer.folder(self.root) for layer in layers
        ]

    def pieces(self, index: str) -> DataFrame:
        """Return (``output``, ``piece``, ``version``, ``path``) per active partition, such as a source's export."""
        path = F.format_string(
            "%s/run-%08d/%s/%s", F.lit(str(self.root)), "run", "layer", "piece"
        ).alias("path")
        return _get_latest_pieces(
            self.read_table(index + PIECE_INDEX_SUFFIX, _PIECE_INDEX_SCHEMA)
        ).select("output", "piece", "version", path)

    def pieces_written_in(self, index: str) -> int:
        """Return the number of the last run that updated a partition index, or 0."""
        return self.manifest().written_in(index + PIECE_INDEX_SUFFIX)

    def piece_paths(self) -> list[str]:
        """Return the paths of the active partitions in all indexes."""
        return [
            path
            for index in self._indexes()
            for (path,) in self.pieces(index).select("path").toLocalIterator()
        ]

    def current(self, name: str) -> str | None:
        """Return the path of the latest full copy of an output, or None if no finished run wrote it."""
        layers = self.manifest().layers(name)
        return layers[-1].folder(self.root) if layers else None

    def require(self, name: str) -> str:
        """Return the path of an output, or raise ``FileNotFoundError`` if it is missing."""
        path = self.current(name)
        if path is None:
            raise FileNotFoundError(
                f"No finished run in {self.root} has written '{name}'."
            )
        return path

    def read_table(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table, including all appended rows. With a ``schema``, a missing table reads as empty."""
        paths = self.layers(name)
        if schema is None:
            return self.spark.read.parquet(*paths or [self.require(name)])
        return storage.read_parts(self.spark, schema, paths)

    def obsolete_paths(self) -> Iterator[str]:
        """Yield the runs, outputs, partitions and files with no active data, which a retention policy may expire.

        This is the only method that walks the directory tree.
        """
        manifest = self.manifest()
        snapshot = OutputFolder(self.spark, self.root, manifest)
        layers = [*chain(*manifest.outputs.values())]
        active_paths = {
            path
            for layer in layers
            for path in layer.paths(self.root) or [layer.folder(self.root)]
        }
        active_paths.update(snapshot.piece_paths())
        parent_paths = {
            path.rsplit("/", levels)[0] for path in active_paths for levels in (1, 2)
        }
        for index in snapshot._indexes():
            partitioned_outputs = (
                snapshot.read_table(index + PIECE_INDEX_SUFFIX, _PIECE_INDEX_SCHEMA)
                .select("output")
                .distinct()
                .collect()
            )
            parent_paths.update(
                snapshot.current(name) for (name,) in partitioned_outputs
            )

        def find_obsolete(path: str) -> Iterator[str]:
            if path in parent_paths:
                for name in sorted(storage.list_child_names(self.spark, path)):
                    yield from (
                        () if name.startswith("_") else find_obsolete(f"{path}/{name}")
                    )
            elif path not in active_paths:
                yield path

        for name in sorted(storage.list_child_names(self.spark, str(self.root))):
            if (match := RUN_NAME_PATTERN.fullmatch(name)) and int(
                match[1]
            ) < manifest.run:
                yield from find_obsolete(f"{self.root}/{name}")

    def superseded_runs(self) -> list[str]:
        """Return the ``obsolete_paths`` that are entire run folders."""
        return [
            path
            for path in self.obsolete_paths()
            if RUN_NAME_PATTERN.fullmatch(path.rpartition("/")[2])
        ]

    def _indexes(self) -> list[str]:
        return [
            name.removesuffix(PIECE_INDEX_SUFFIX)
            for name in self.manifest().outputs
            if name.endswith(PIECE_INDEX_SUFFIX)
        ]


def _get_latest_pieces(listed: DataFrame) -> DataFrame:
    return first_per_key(listed, ["output", "piece"], [-F.col("run")]).filter(
        "version IS NOT NULL"
    )
