"""Queries that run the corpus operators on the tables in a data directory. Each query takes ``(spark, data_dir)``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.llm import (
    bpe,
    decontamination,
    main_text,
    neighbours,
    pii,
    quality,
    secrets,
    substrings,
    warc,
)
from flawtrail.llm.alignment import PairCounts, align
from flawtrail.llm.jaccard import JaccardJoin
from flawtrail.llm.licence_templates import FAMILY_NAMES, standard_templates
from flawtrail.llm.licences import scan_licences
from flawtrail.llm.negatives import quantize_vectors, mine_hard_negatives
from flawtrail.llm.pii_examples import generate_seed_examples
from flawtrail.llm.secret_examples import generate_seed_findings
from flawtrail.llm.vocabularies import ByteLevelVocabulary, SentencePieceVocabulary
from flawtrail.sources.tables import get_table_path
from flawtrail.storage import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# Placeholder, because the pages table has no crawl timestamp.
UNKNOWN_CRAWL_TIME = "1970-01-01T00:00:00Z"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``embeddings``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_held_out() -> Column:
    """Return a predicate that is true if ``doc_id`` is in the 25% holdout split, which is excluded from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def standard_vocabulary(folder: str | None = None) -> bpe.ByteBpe:
    """Load the 50k byte-level BPE vocabulary from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return bpe.ByteBpe(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def vocabulary_pair(
    folder: str | None = None,
) -> tuple[ByteLevelVocabulary, SentencePieceVocabulary]:
    """Load the 50k byte-level vocabulary and the 32k SentencePiece model for token alignment."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return ByteLevelVocabulary(f"{folder}/{VOCABULARY_FILE}"), SentencePieceVocabulary(
        f"{folder}/{PIECE_MODEL_FILE}"
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 35 or more words. Return each document's word counts and remaining text hash."""
    deduped = substrings.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), min_words=35
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using the consensus DOM path for its host."""
    extracted = main_text.extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "path",
        "by_consensus",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position and score of each credential. Values are hashed so the report does not leak them."""
    forest = secrets.train_forest(generate_seed_findings(spark))
    findings = secrets.find_secrets(
        read_corpus_table(spark, data_dir, "documents"), forest, path_column="source"
    )
    return findings.select(
        "doc_id", "start", "end", "score", F.sha2("value", 256).alias("value_sha256")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, make the archives seekable, and read the records back via their indexes."""
    scratch_dir = create_scratch_folder(spark)
    raw_dir = f"{scratch_dir}/streams"
    normalized_dir = f"{scratch_dir}/members"
    warc.write_pages(
        read_corpus_table(spark, data_dir, "pages"), raw_dir, UNKNOWN_CRAWL_TIME
    )
    if (
        corrupt_archive := warc.normalize_archives(spark, raw_dir, normalized_dir)
        .filter("damage IS NOT NULL")
        .first()
    ):
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.damage}")
    return warc.resolve_revisits(
        warc.read_records(
            warc.read_index(spark, normalized_dir), normalized_dir, with_payload=False
        )
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document. Return its token count and hashes of the token IDs and decoded text."""
    return bpe.round_trip(
        read_corpus_table(spark, data_dir, "documents"), standard_vocabulary()
    ).selectExpr(
        "doc_id",
        "length(packed_ids) DIV 4 AS n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs whose three-word shingles have Jaccard similarity >= 0.9."""
    return JaccardJoin(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).classes()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the five nearest neighbours of every 50th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 50 = 0"), k=5
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's ``is_certain`` PII spans, plus all spans that would be redacted."""
    model = pii.train_span_model(generate_seed_examples(spark))
    scanned = pii.find_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    spans_sql = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    count_exprs = (
        f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in ("email", "ip", "card", "phone")
    )
    return scanned.withColumn(
        "certain", F.expr("filter(spans, span -> span.is_certain)")
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({spans_sql.format('certain')}, 256) AS base_sha256",
        f"{spans_sql.format('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and prediction from a classifier trained on 75% of the labels."""
    classified = quality.classify(
        read_corpus_table(spark, data_dir, "documents"),
        training_labels(spark, data_dir),
    )
    return classified.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.expr("int(accepted) AS predicted"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, with the item count and maximum containment."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark"), containment=True
    )
    return decontamination.contamination_report(docs, leaks)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of licence family mentions, all matched labels and the top score for each document."""
    scanned = scan_licences(
        read_corpus_table(spark, data_dir, "documents"), standard_templates()
    )
    labels_sql = "array_join(array_sort(array_distinct({}.label)), ',')"
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.template < len(FAMILY_NAMES))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        f"{labels_sql.format('base')} AS base_labels",
        f"{labels_sql.format('matches')} AS labels",
        "coalesce(array_max(matches.score), 0D) AS score",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and report how frequent its aligned token pairs are in the corpus."""
    aligned = align(read_corpus_table(spark, data_dir, "documents"), *vocabulary_pair())
    hashed = aligned.withColumn(
        "groups", F.expr("if(groups = '', '', sha2(groups, 256))")
    )
    return (
        PairCounts(hashed)
        .by_document()
        .selectExpr("* EXCEPT (groups)", "groups AS groups_sha256")
    )


def hard_negatives_of(embeddings: DataFrame) -> DataFrame:
    """Mine five hard negatives for five positives of every 100th vector.

    A hard negative has a different label and reaches at least 80% of the positive's score.
    """
    vectors = quantize_vectors(embeddings, scale=256)
    return mine_hard_negatives(
        vectors,
        vectors.filter("id % 100 = 0"),
        positives=5,
        negatives=5,
        window=(0.8, 1.0),
    )
