import io
import os
import re
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql import DataFrameReader

from flawtrail import storage
from flawtrail.session import build_session
from flawtrail.sinks.output_folder import APPEND_SUFFIX, OutputFolder, Run
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    """Create a SparkSession with a non-UTC time zone and cross joins disabled, to catch reliance on UTC or cross joins."""
    spark_conf = {
        "spark.driver.memory": "6g",
        # Without its native library, Hadoop spawns a chmod process for every local file; vfork makes that cheaper.
        # The tables are tiny, so a small young generation and the C1 JIT compiler perform best.
        "spark.driver.extraJavaOptions": (
            "-Djdk.lang.Process.launchMechanism=vfork -XX:+UseParallelGC -Xmn384m "
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
        "spark.sql.crossJoin.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture
def table(spark):
    """Return a factory that builds an input DataFrame from row dictionaries."""
    return lambda name, rows: spark.createDataFrame(
        made_up.make_arrow_table(name, rows)
    )


@pytest.fixture
def settings(spark):
    """Return a context manager that temporarily overrides the Spark session config."""

    @contextmanager
    def override_conf(overrides: dict[str, str]):
        original_conf = {key: spark.conf.get(key) for key in overrides}
        for key, value in overrides.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)

    return override_conf


@pytest.fixture
def out(spark, tmp_path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def stopped_at(monkeypatch):
    """Run a job, inject a failure just before it writes the given table, and return the outputs written so far."""

    def run_until_failure(table_name: str, job) -> set[str]:
        original_path, written_tables = Run.path, set()

        def failing_path(self, name):
            if name.partition(".")[0] == table_name:
                written_tables.update(
                    output.removesuffix(APPEND_SUFFIX) for output in self.outputs()
                )
                raise InterruptedError
            return original_path(self, name)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Run, "path", failing_path)
            job()
        return written_tables

    return run_until_failure


@pytest.fixture
def opened(monkeypatch) -> list[str]:
    """Record the paths passed to Spark's Parquet reader."""
    read_paths = []
    original_parquet = DataFrameReader.parquet

    def parquet_spy(self, *paths, **options):
        read_paths.extend(paths)
        return original_parquet(self, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", parquet_spy)
    return read_paths


@pytest.fixture
def shuffled(monkeypatch, settings):
    """Record the row count of each shuffle stage for every table written, with automatic broadcast joins disabled."""
    row_counts = []
    original_write_table = storage.write_table

    def write_table_spy(df, path):
        df.collect()
        with redirect_stdout(io.StringIO()) as plan:
            df.explain("formatted")
        row_counts.extend(
            map(
                float,
                re.findall(
                    r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", plan.getvalue()
                ),
            )
        )
        return original_write_table(df, path)

    monkeypatch.setattr(storage, "write_table", write_table_spy)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield row_counts
