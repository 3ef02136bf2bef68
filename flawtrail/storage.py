"""Paths on any file system that Spark can reach, and scratch tables that outlive lost executors."""

import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Stop Hadoop from writing a hidden checksum file next to every part file on local disk. Other file systems ignore this.
RAW_LOCAL_FS_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar(
    "scratch folders of the innermost scope"
)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if the folder does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it already exists."""
    file_system, hadoop_path = _resolve(spark, path)
    file_system.create(hadoop_path, False).close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(
    spark: SparkSession, text: str, draft: str, path: str
) -> None:
    """Stage a new small file at ``draft`` and rename it to ``path``, so readers never see a partial write."""
    (file_system, staging_path), (_, final_path) = _resolve(spark, draft), _resolve(
        spark, path
    )
    with closing(file_system.create(staging_path, False)) as stream:
        stream.write(text.encode())
    file_system.mkdirs(final_path.getParent())
    if file_system.exists(final_path) or not file_system.rename(
        staging_path, final_path
    ):
        raise OSError(f"Could not create {path}.")


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, for readers and writers that do not know Spark's default file system."""
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob characters so that Spark's readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="flawtrail-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a randomly named folder in the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/flawtrail-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that this thread created inside the block."""
    token = _scoped_scratch_folders.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            _remove_scratch(spark, folder)


def compute_listing_checksum(spark: SparkSession, paths: list[str]) -> int:
    """Return a checksum that changes when a file under ``paths`` is added, removed or rewritten. No file is opened."""
    files = spark.read.format("binaryFile").load(paths, recursiveFileLookup=True)
    return files.selectExpr(
        "coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)"
    ).first()[0]


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so unions and joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def read_parts(
    spark: SparkSession, schema: StructType, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read the Parquet files and folders at ``paths`` into one DataFrame, which is empty if no paths are given."""
    if not paths:
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).options(**options).parquet(*escape_glob_paths(paths))
    )


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet to a path that does not exist yet, and return the written table."""
    rows.write.options(**RAW_LOCAL_FS_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to a scratch table and read them back, to avoid recomputation and truncate long lineages.

    Unlike ``checkpoint()``, this gives downstream reads column pruning and accurate size statistics for join planning.
    """
    return write_table(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def materialize_observed(rows: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
    """Materialize rows and also return the values of the given SQL aggregates, computed in the same pass."""
    observation = Observation()
    names = [f"value_{index}" for index in range(len(aggregates))]
    materialized = materialize(
        rows.observe(
            observation,
            *(F.expr(expr).alias(name) for expr, name in zip(aggregates, names)),
        )
    )
    metrics = observation.get
    return materialized, [metrics[name] for name in names]


def materialize_if_any(rows: DataFrame) -> DataFrame | None:
    """Materialize rows, returning None if the result is empty."""
    materialized, (count,) = materialize_observed(rows, "count(*)")
    return materialized if count else None


class IterationState:
    """Loop state backed by a scratch table. Storing an iteration deletes the previous iteration's table."""

    def __init__(self):
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize the next iteration, which may read from the previous one."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession
        )
        materialized = write_table(rows, f"{self._folder}/rows")
        if previous_folder:
            _remove_scratch(rows.sparkSession, previous_folder)
        return materialized
