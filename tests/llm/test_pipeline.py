"""Tests for the corpus pipeline stages. All texts and the embedded credential are synthetic."""

import hashlib
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from flawtrail.llm.frames import store
from tests.compare import collect_sorted_rows
from tests.llm.corpus import documents, generate_words

RANDOM = Random(0)
CLEAN_TEXTS = [
    " ".join(generate_words(RANDOM, RANDOM.randrange(100, 300))) for _ in range(60)
]
JUNK_TEXTS = [
    " | ".join(generate_words(RANDOM, RANDOM.randrange(100, 300))).upper()
    for _ in range(20)
]
BENCHMARK_ITEM = " ".join(generate_words(RANDOM, 30))


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"doc_id": range(80), "quality": [1] * 60 + [0] * 20}),
        tmp_path / "labels.parquet",
    )
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def make_corpus_df(spark, rows):
    return documents(spark, rows).selectExpr(
        "*", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    texts = [*CLEAN_TEXTS, *JUNK_TEXTS]
    texts[1], texts[2] = texts[0], texts[0] + " ba"
    texts[3] += f" {BENCHMARK_ITEM}"
    texts[4] += " password=3f9a1c07be52d8846a"
    docs_df = make_corpus_df(spark, [*enumerate(texts), (5, texts[5])])
    input_schema = docs_df.schema.simpleString()
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.schema.simpleString() == input_schema
        docs_df = store(stage(spark, docs_df, data_dir))
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_by_stage == [
        sorted([*range(60), 5]),
        [0, *range(3, 60)],
        *[[0, *range(4, 60)]] * 3,
    ]
    redacted_hash = hashlib.sha256(
        f"{CLEAN_TEXTS[4]} password=<SECRET>".encode()
    ).hexdigest()
    assert collect_sorted_rows(docs_df.filter("doc_id = 4"), "decoded_sha256") == [
        (redacted_hash,)
    ]


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_nulls_and_very_long_texts(spark, data_dir, stage):
    edge_case_rows = [
        (None, None),
        (None, " ".join(generate_words(Random(1), 200))),
        (101, ""),
        (102, " ".join(generate_words(Random(2), 200_000))),
    ]
    result_df = stage(
        spark,
        make_corpus_df(spark, [*enumerate(CLEAN_TEXTS[:3]), *edge_case_rows]),
        data_dir,
    )
    assert collect_sorted_rows(result_df, "doc_id") == [
        (None,),
        (None,),
        (0,),
        (1,),
        (2,),
        (101,),
        (102,),
    ]


def test_handles_empty_input(spark, data_dir):
    make_corpus_df(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_end_to_end_run_requires_only_doc_id_and_text_columns(spark, data_dir):
    texts = [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[0],
        f"{CLEAN_TEXTS[2]} {BENCHMARK_ITEM}",
        f"{CLEAN_TEXTS[3]} password=3f9a1c07be52d8846a",
        *CLEAN_TEXTS[4:],
        *JUNK_TEXTS,
    ]
    pq.write_table(
        pa.table({"doc_id": range(80), "text": texts}), f"{data_dir}/documents.parquet"
    )
    texts[3] = f"{CLEAN_TEXTS[3]} password=<SECRET>"
    expected = [
        (doc_id, hashlib.sha256(texts[doc_id].encode()).hexdigest())
        for doc_id in (0, *range(3, 60))
    ]
    assert (
        collect_sorted_rows(
            corpus_pipeline.run(spark, data_dir), "doc_id", "decoded_sha256"
        )
        == expected
    )
