"""Turn the ``documents`` table into training tokens: filter, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the previous stage's
output. All stages except the last preserve their input columns. Every stage accepts an empty table.
Only ``doc_id`` and ``text`` are required; extra columns pass through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.llm import bpe, decontamination, quality, secrets
from flawtrail.llm.jaccard import JaccardJoin
from flawtrail.llm.queries import (
    read_corpus_table,
    standard_vocabulary,
    training_labels,
)
from flawtrail.llm.secret_examples import generate_seed_findings
from flawtrail.storage import create_scratch_folder, scratch_scope, write_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, keeping ties at the cutoff.

    Null text is scored as empty, long text is not truncated, and duplicate rows get the same result.
    """
    return quality.drop_rejected(
        docs, quality.classify(docs, training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster, and drop duplicate rows.

    The 0.8 similarity threshold is inclusive, and long text is not truncated. Null and blank texts are all kept.
    """
    return JaccardJoin(docs, shingle_words=5, threshold=0.8).without_duplicates()


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item, including their duplicate rows.

    Long text is searched in full. Null and empty texts are kept.
    """
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), containment=True
    )
    return decontamination.without_leaks(docs, leaks)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. If present, ``n_chars`` is updated and ``source`` is the file path.

    A candidate at any offset is redacted if at least half the trees vote for it. All rows and nulls are preserved.
    """
    forest = secrets.train_forest(generate_seed_findings(spark))
    text_length = F.coalesce(F.length("text"), F.lit(0))

    def adjust_n_chars(df: DataFrame, sign: int) -> DataFrame:
        return (
            df.withColumn("n_chars", F.col("n_chars") + sign * text_length)
            if "n_chars" in df.columns
            else df
        )

    path_column = "source" if "source" in docs.columns else None
    return adjust_n_chars(
        secrets.redact_secrets(
            adjust_n_chars(docs, -1), forest, path_column=path_column
        ),
        1,
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs packed as 32-bit integers, with a SHA-256 hash of the decoded text.

    Duplicate rows are kept. Null and empty texts produce no tokens, and long text is not truncated.
    """
    return bpe.round_trip(docs, standard_vocabulary()).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "packed_ids",
        "sha2(text, 256) AS decoded_sha256",
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
