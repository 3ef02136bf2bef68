"""Cluster module descriptions into topics and track topic trends by year.

Descriptions are converted to sparse vectors of hashed words and clustered by cosine distance. There is no document
frequency cutoff: weights decay smoothly for both very common words (boilerplate) and very rare ones (most product names).
"""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF, StopWordsRemover
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.dates import utc_date
from flawtrail.functions.text import words
from flawtrail.operators.catalogs import module_records
from flawtrail.operators.exploits import CATALOG_ORDER, MODULE_KEY
from flawtrail.operators.skew import join_skewed
from flawtrail.storage import materialize

# Topic assigned to modules whose description contains only stop words.
NO_TOPIC = 0
WORD_BUCKETS = 1 << 15
_TERMS_PER_TOPIC = 5
_SEED = 7


def _get_latest_modules(catalogs: DataFrame) -> DataFrame:
    """Return every module ever listed, with its year and the terms of its latest description.

    The year comes from the earliest disclosure date, falling back to modification time and then fetch time.
    """
    latest = (
        module_records(catalogs)
        .groupBy(*MODULE_KEY)
        .agg(
            F.expr(
                f"max_by(description, {CATALOG_ORDER}) FILTER (WHERE description IS NOT NULL) AS description"
            ),
            F.expr(
                "coalesce(min(disclosure_date), min(mod_time), min(fetched_at)) AS dated"
            ),
        )
        .select(
            *MODULE_KEY,
            F.year(utc_date("dated")).alias("year"),
            words("description").alias("words"),
        )
    )
    with_terms = StopWordsRemover(
        inputCol="words", outputCol="terms", caseSensitive=True
    ).transform(latest)
    return with_terms.drop("words").withColumn(
        "text_id", F.md5(F.array_join("terms", " "))
    )


def _cluster_texts(texts: DataFrame, num_topics: int) -> DataFrame:
    """Cluster texts with k-means and add a 1-based ``topic`` column. Texts without terms are dropped."""
    non_empty = texts.filter("size(terms) > 0")
    if non_empty.isEmpty():
        return non_empty.withColumn("topic", F.lit(1))
    hashed = HashingTF(
        inputCol="terms", outputCol="present", numFeatures=WORD_BUCKETS, binary=True
    ).transform(non_empty)
    idf_model = IDF(inputCol="present", outputCol="unused").fit(hashed)
    idf = idf_model.idf.toArray()
    # idf + log(1 + docFreq) = log(1 + numDocs), so the second factor is the log document frequency.
    weights = ((idf + 1 / idf_model.numDocs) * (np.log1p(idf_model.numDocs) - idf)) ** 2
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="present", outputCol="features"
    )
    features = materialize(scaler.transform(hashed).drop("present"))
    clusters = (
        KMeans(k=num_topics, seed=_SEED, distanceMeasure="cosine", solver="row")
        .fit(features)
        .transform(features)
    )
    return clusters.selectExpr(*texts.columns, "prediction + 1 AS topic")


def _get_topic_terms(assignments: DataFrame) -> DataFrame:
    """Return the top terms of each topic, favoring those that are both frequent in it and specific to it."""
    counts = (
        assignments.selectExpr("topic", "explode(array_distinct(terms)) AS term")
        .groupBy("topic", "term")
        .count()
    )
    salience = F.pow("count", 2) / F.sum("count").over(Window.partitionBy("term"))
    return (
        counts.withColumn("salience", salience)
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy("topic").orderBy(F.desc("salience"), "term")
            ),
        )
        .filter(F.col("place") <= _TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(
            F.expr("sort_array(collect_list(struct(place, term))).term AS topic_terms")
        )
    )


def assign_module_topics(catalogs: DataFrame, num_topics: int = 12) -> DataFrame:
    """Return one row per module with its ``topic``, the topic's top terms, and the topic's share in the module's year.

    Topics are fitted on deduplicated descriptions, so a module copied by many sources counts once.
    ``year_share`` is the fraction of that year's modules assigned to the topic.
    """
    modules = materialize(_get_latest_modules(catalogs))
    texts = materialize(
        modules.select("text_id", "terms").distinct().sortWithinPartitions("text_id")
    )
    assignments = materialize(_cluster_texts(texts, num_topics))
    labelled = join_skewed(
        modules.drop("terms"), assignments.drop("terms"), ["text_id"], "left"
    )
    labelled = materialize(labelled.fillna({"topic": NO_TOPIC}))
    yearly_stats = (
        labelled.groupBy("year", "topic")
        .agg(F.count("*").alias("year_modules"))
        .withColumn(
            "year_share",
            F.col("year_modules")
            / F.sum("year_modules").over(Window.partitionBy("year")),
        )
        .join(_get_topic_terms(assignments), "topic", "left")
    )
    return join_skewed(labelled, yearly_stats, ["year", "topic"]).selectExpr(
        *MODULE_KEY,
        "topic",
        "coalesce(topic_terms, array()) AS topic_terms",
        "year",
        "year_modules",
        "year_share",
    )


def compute_topic_trend(assignments: DataFrame) -> DataFrame:
    """Reduce the output of ``assign_module_topics`` to one row per topic and year.

    ``shift`` is the year-over-year change in the topic's share.
    """
    previous_year = Window.partitionBy("topic").orderBy("year").rangeBetween(-1, -1)
    share_change = F.col("year_share") - F.coalesce(
        F.sum("year_share").over(previous_year), F.lit(0)
    )
    return assignments.drop(*MODULE_KEY).distinct().withColumn("shift", share_change)
