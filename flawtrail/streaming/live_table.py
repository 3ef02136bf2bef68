"""A persisted table that a stream updates incrementally."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from flawtrail import storage
from flawtrail.operators.skew import join_skewed
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sinks.output_folder import OutputFolder

_ROWS_OUTPUT = "rows"
_VERSION_COLUMN = "_version"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table in which each batch replaces all rows for the keys that it contains.

    A batch writes only its own rows, as one run in the output folder, and readers take each key from the latest run
    that contains it. Runs are compacted into a full snapshot every ``fold_after`` batches, which bounds how many a read
    must merge. Runs are committed atomically, and a batch replayed after a restart is not written twice.
    """

    folder: OutputFolder
    schema: StructType
    key: Sequence[str]
    fold_after: int = 16

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the table as of the last committed batch, optionally filtered to the keys in ``only``."""
        df = self._versions(self.folder.layers(_ROWS_OUTPUT))
        if only is not None:
            df = df.join(only.select(*self.key).distinct(), list(self.key), "left_semi")
        return self._newest(df).select(*self.schema.names)

    def replace(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert one batch. Use this as the ``foreachBatch`` callback."""
        last_run = self.folder.last_run()
        batch_marker = f"_BATCH_{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id}"
        if last_run is not None and storage.exists(
            self.folder.spark, last_run.path(batch_marker)
        ):
            # Stateful operators only commit their state when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        layer_paths = self.folder.layers(_ROWS_OUTPUT)
        with self.folder.new_run() as run:
            version = F.lit(run.number).alias(
                _VERSION_COLUMN, metadata={"key": list(self.key)}
            )
            versioned = batch_df.select(*self.schema.names, version)
            if len(layer_paths) < self.fold_after:
                run.append_table(_ROWS_OUTPUT, versioned)
            else:
                run.write_table(
                    _ROWS_OUTPUT,
                    self._newest(
                        storage.materialize(versioned).unionByName(
                            self._versions(layer_paths)
                        )
                    ),
                )
            storage.create_marker(self.folder.spark, run.path(batch_marker))

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return self.folder.last_run() is None

    def _versions(self, layer_paths: list[str]) -> DataFrame:
        spark = self.folder.spark
        versioned_schema = StructType(
            [*self.schema.fields, StructField(_VERSION_COLUMN, IntegerType())]
        )
        return (
            spark.read.schema(versioned_schema).parquet(*layer_paths)
            if layer_paths
            else storage.empty_table(spark, versioned_schema)
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        """Return the rows of each key's latest version. Avoids a window because a key may have any number of rows."""
        latest_versions = df.groupBy(*self.key).agg(
            F.max(_VERSION_COLUMN).alias(_VERSION_COLUMN)
        )
        return join_skewed(
            df, latest_versions, [*self.key, _VERSION_COLUMN], "left_semi"
        )


def get_table_folder(output_dir: str) -> str:
    """Return the folder where a streaming job stores its table."""
    return f"{output_dir}/table"


def read_stream_table(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read any streaming job's table as of its last committed batch, even while the job is running."""
    folder = OutputFolder(spark, get_table_folder(output_dir))
    if not (history := HistoryStore(folder)).is_new():
        return history.read()
    layer_paths = folder.layers(_ROWS_OUTPUT)
    if not layer_paths:
        return spark.read.parquet(folder.root)
    *fields, version_field = spark.read.parquet(layer_paths[0]).schema
    return LiveTable(folder, StructType(fields), version_field.metadata["key"]).read()
