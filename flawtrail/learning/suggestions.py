"""Suggest CVEs for exploit modules by text similarity.

Each commit message line is attributed to the CVEs it mentions, or to all CVEs in the message if it mentions none. Lines
with the same set of CVEs, called a *subject*, form that subject's profile. A module is scored against a profile by
TF-IDF cosine similarity, divided by the square root of the subject's CVE count, and each CVE takes the maximum score of
its subjects. Rare words, especially product names, dominate the score. Words are stored per subject, not per CVE.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from flawtrail.functions.ids import VULNERABILITY_IDS, filter_cves
from flawtrail.functions.text import evaluate_once, words
from flawtrail.learning.ranking import rank_tile
from flawtrail.operators.exploits import MODULE_KEY, get_current_modules
from flawtrail.operators.skew import join_skewed
from flawtrail.storage import materialize, materialize_observed

TILE_WORDS = 1_000_000


def _extract_cves(text_column: str) -> Column:
    return evaluate_once(filter_cves(VULNERABILITY_IDS.find(F.col(text_column)))).alias(
        "cves"
    )


def _tokenize_without_ids(text: Column) -> Column:
    return words(F.regexp_replace(text, VULNERABILITY_IDS.regex, " "))


def _count_subject_words(commits: DataFrame, top_k: int) -> DataFrame:
    """Count distinct commit messages per subject and word, returning (``subject``, ``word``, ``count``).

    All CVEs in a subject get the same score from it, so only the first ``top_k`` are kept as candidates.
    """
    subject = f"struct(xxhash64(cves) AS id, size(cves) AS size, slice(cves, 1, {top_k}) AS leaders)"
    messages = (
        commits.select("msg", _extract_cves("msg"))
        .filter("size(cves) > 0")
        .selectExpr("msg", f"{subject} AS whole")
    )
    return (
        messages.distinct()
        .selectExpr(
            "xxhash64(msg) AS message", "whole", "explode(split(msg, '\\n')) AS line"
        )
        .select("*", _extract_cves("line"))
        .withColumn("subject", F.expr(f"if(size(cves) > 0, {subject}, whole)"))
        .select(
            "message",
            "subject",
            F.explode(_tokenize_without_ids(F.col("line"))).alias("word"),
        )
        .groupBy("subject", "word")
        .agg(F.count_distinct("message").alias("count"))
    )


def _build_vectors(weighted_terms: DataFrame, key: str, size_expr: str) -> DataFrame:
    """Build one sparse vector per ``key``.

    ``words`` holds word hashes by descending document frequency. ``weights`` has L2 norm 1 / sqrt(``size_expr``).
    """
    terms = F.expr(
        "sort_array(collect_list(struct(holders, xxhash64(word) AS word, weight)), false) AS terms"
    )
    norm = F.expr(
        f"sqrt(aggregate(terms.weight, 0D, (total, own) -> total + own * own) * {size_expr})"
    )
    return (
        weighted_terms.groupBy(key)
        .agg(terms)
        .select("*", evaluate_once(norm).alias("length"))
        .selectExpr(
            key,
            "terms.word AS words",
            "transform(terms.weight, own -> own / length) AS weights",
        )
    )


def _deduplicate_profiles(profiles: DataFrame, top_k: int) -> DataFrame:
    """Merge identical profiles, which always tie, keeping the first ``top_k`` of their combined ``leaders``."""
    rank = F.dense_rank().over(
        Window.partitionBy("words", "weights").orderBy("reference")
    )
    return (
        profiles.selectExpr("words", "weights", "explode(subject.leaders) AS reference")
        .withColumn("place", rank)
        .filter(F.col("place") <= top_k)
        .groupBy("words", "weights")
        .agg(F.collect_set("reference").alias("leaders"))
    )


def _find_top_cves(
    texts: DataFrame, profiles: DataFrame, top_k: int, scouts: int, tile_words: int
) -> DataFrame:
    """Return the ``top_k`` CVEs for each text.

    Every block of texts is paired with every shard of profiles to form a tile. Each tile emits only its top matches.
    """
    spark = texts.sparkSession
    texts, (num_text_words,) = materialize_observed(
        texts, "coalesce(sum(size(words)), 1)"
    )
    profiles, (num_profile_words,) = materialize_observed(
        profiles, "coalesce(sum(size(words)), 1)"
    )
    num_shards = math.ceil(num_profile_words / tile_words)
    num_blocks = max(
        math.ceil(num_text_words / tile_words),
        math.ceil(spark.sparkContext.defaultParallelism / num_shards),
    )
    block = f"int(pmod(xxhash64(text_id), {num_blocks}))"
    shard = f"int(pmod(xxhash64(words, weights), {num_shards}))"

    def replicate_to_tiles(
        df: DataFrame, first_tile: str, count: int, step: int
    ) -> GroupedData:
        tile_ids = F.expr(
            f"explode(sequence({first_tile}, {first_tile} + {(count - 1) * step}, {step}))"
        )
        return (
            df.withColumn("tile", tile_ids)
            .repartitionById(num_blocks * num_shards, "tile")
            .groupBy("tile")
        )

    tiles = replicate_to_tiles(texts, f"{block} * {num_shards}", num_shards, 1).cogroup(
        replicate_to_tiles(profiles, shard, num_blocks, num_shards)
    )
    candidates = tiles.applyInArrow(
        lambda left, right: rank_tile(left, right, top_k, scouts),
        "text_id string, reference string, score double",
    )
    rank_window = Window.partitionBy("text_id").orderBy(F.desc("score"), "reference")
    return (
        candidates.groupBy("text_id", "reference")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_k)
    )


def suggest_cves(
    commits: DataFrame,
    catalogs: DataFrame,
    top_k: int = 3,
    scouts: int = 5,
    tile_words: int = TILE_WORDS,
) -> DataFrame:
    """Return the ``top_k`` CVEs for each current module, among those sharing a word with its name or description.

    To avoid scoring every pair, the first ``scouts`` subjects of each word set a lower bound on the module's k-th best
    score. Subjects that cannot reach this bound are pruned and the rest are scored in full, so the result is exact.
    Candidate pairs exist only within tasks, each of which holds at most about ``tile_words`` words per side. Modules
    with identical text are scored once.
    """
    counts = materialize(_count_subject_words(commits, top_k))
    num_subjects = counts.select("subject.id").distinct().count()
    doc_freqs = materialize(counts.groupBy("word").agg(F.count("*").alias("holders")))
    weight = F.expr(
        f"(1 + ln(count)) * pow(ln({num_subjects + 2} / coalesce(holders, 1)), 2)"
    )
    profiles = _build_vectors(
        join_skewed(counts, doc_freqs, ["word"]).withColumn("weight", weight),
        "subject",
        "subject.size",
    )

    modules = (
        get_current_modules(catalogs, "name", "description")
        .select(*MODULE_KEY, F.concat_ws(" ", "name", "description").alias("text"))
        .withColumn("text_id", F.md5("text"))
    )
    texts = modules.select("text_id", "text").distinct()
    terms = (
        texts.select(
            "text_id", F.explode(_tokenize_without_ids(F.col("text"))).alias("word")
        )
        .groupBy("text_id", "word")
        .count()
    )
    vectors = _build_vectors(
        join_skewed(terms, doc_freqs, ["word"], "left").withColumn("weight", weight),
        "text_id",
        "1",
    )

    top_cves = _find_top_cves(
        vectors, _deduplicate_profiles(profiles, top_k), top_k, scouts, tile_words
    )
    return join_skewed(modules, top_cves, ["text_id"]).select(
        *MODULE_KEY, "place", "reference", "score"
    )
