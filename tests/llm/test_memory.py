"""Test the optimizations that limit Spark driver memory usage."""

import tracemalloc

import numpy as np

from flawtrail.llm import fitting, memory
from flawtrail.llm.frames import store


def test_runs_jvm_diagnostic_commands_and_ignores_unsupported_ones(spark):
    assert "JDK" in memory.diagnostic_command(spark, "vmVersion")
    assert memory.diagnostic_command(spark, "noSuchCommand") is None


def test_store_trims_native_heap(spark, monkeypatch):
    commands = []
    monkeypatch.setattr(
        memory, "diagnostic_command", lambda _, name: commands.append(name)
    )
    assert store(spark.range(3)).count() == 3
    assert commands == ["systemTrimNativeHeap"]


def test_blockwise_logistic_fit_matches_single_block_without_copying_features(
    monkeypatch,
):
    rng = np.random.default_rng(0)
    features = rng.standard_normal((30_001, 100), np.float32)
    targets = (features[:, 0] + rng.standard_normal(len(features)) > 0).astype(float)
    tracemalloc.start()
    try:
        weights = fitting.fit_logistic(features, targets, ridge=1.0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < features.nbytes / 4
    monkeypatch.setattr(fitting, "_BLOCK_ROWS", len(features))
    assert np.allclose(
        weights, fitting.fit_logistic(features, targets, ridge=1.0), atol=1e-4
    )
