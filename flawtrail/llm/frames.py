"""Shared helpers for corpus operators: document keys, materialization and size-aware joins."""

import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.llm.memory import trim_native_heap
from flawtrail.operators.skew import broadcast_if_small, join_skewed
from flawtrail.storage import materialize

KEY = ["doc", "version"]
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LOCK = threading.Lock()
_active_materializations: dict[SparkSession, tuple[int, str]] = {}


def document_key(doc_id: Column, text: Column) -> list[Column]:
    """Build the non-null ``KEY`` columns, which distinguish rows by id and text."""
    text = F.coalesce(text, F.lit(""))
    return [
        F.coalesce(doc_id.cast("long"), F.xxhash64(text)).alias("doc"),
        F.hash(text).alias("version"),
    ]


def select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and the ``KEY`` columns, replacing null text with an empty string."""
    doc_id = F.col(id_column).cast("long")
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        doc_id.alias("doc_id"), text.alias("text"), *document_key(doc_id, text)
    )


def store(df: DataFrame) -> DataFrame:
    """Materialize an intermediate result to shared storage, then release the shuffle files and memory it used.

    Disk usage is then that of the largest step rather than all steps, and executor loss does not rerun earlier steps.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        materialized = materialize(df.select("*"))
    trim_native_heap(df.sparkSession)
    return materialized


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The first thread to enter saves the session's setting; the last to exit restores it."""
    with _LOCK:
        ref_count, original_value = _active_materializations.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_SETTING),
        )
        _active_materializations[spark] = ref_count + 1, original_value
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        with _LOCK:
            if ref_count := _active_materializations.pop(spark)[0] - 1:
                _active_materializations[spark] = ref_count, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_SETTING, original_value)


def filter_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return rows with duplicate keys. Counts are pre-aggregated before the shuffle, and the join splits hot keys."""
    duplicate_keys = df.groupBy(*keys).count().filter("count > 1").select(*keys)
    return join_skewed(df, duplicate_keys, keys, "left_semi")


def match_documents(
    docs: DataFrame, keys: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Filter ``docs`` to the rows whose ``KEY`` is (``left_semi``) or is not (``left_anti``) in ``keys``."""
    lookup = broadcast_if_small(store(keys.select(*KEY)))
    doc, version = document_key(docs[id_column], docs[text_column])
    return docs.join(
        lookup, (doc == lookup["doc"]) & (version == lookup["version"]), how
    )
