"""Unsupervised extraction of the product and version that an ID affects (based on Agichtein and Gravano 2000).

Words that usually precede a version number are used as seed products. The contexts of these seeds, such as
"overflow in _", are scored by precision and then used to find products that never appear with a version, as is
typical in commit messages. Only single-word product names are supported.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flawtrail.functions.ids import VULNERABILITY_IDS
from flawtrail.functions.paths import is_index_file
from flawtrail.functions.text import evaluate_once
from flawtrail.operators.catalogs import listed_ids, module_records
from flawtrail.operators.mining import ADDED_LINES
from flawtrail.operators.skew import first_per_key, join_skewed
from flawtrail.storage import materialize

_HEADER_LINE_PATTERN = (
    r"(?i)\A\W*(?:exploit )?(?:title|name|product|software|version)\W*[:=]"
)
_VERSION_PATTERN = r"v?[0-9]+(?:\.[0-9x]++)++[a-z]?"
_TOKEN_PATTERN = rf"{_VERSION_PATTERN}|\p{{L}}[\p{{L}}\p{{N}}+_-]*"
# Stop words that appear between a product and its version, or precede a version without being a product.
_VERSION_PREFIX_PATTERN = (
    r"\b(?:versions?|release|before|through|prior|up|to|from|since|until|in|and|or)\W+"
)


def _extract_commit_passages(commits: DataFrame) -> DataFrame:
    """Extract each file's header lines with that file's IDs, and each commit message with all of the commit's IDs."""

    def extract_header(file: Column) -> Column:
        lines = file["added"]["text"]
        text = F.array_join(
            F.filter(lines, lambda line: line.rlike(_HEADER_LINE_PATTERN)), " "
        )
        ids = VULNERABILITY_IDS.find_in_each(lines)
        return F.struct(
            F.lit("header").alias("kind"), text.alias("text"), ids.alias("ids")
        )

    files = F.filter(F.expr(ADDED_LINES), lambda file: ~is_index_file(file["new_path"]))
    ids = F.array_union(VULNERABILITY_IDS.find(F.col("msg")), F.flatten("headers.ids"))
    message = F.struct(
        F.lit("message").alias("kind"), F.col("msg").alias("text"), ids.alias("ids")
    )
    with_headers = commits.select(
        "msg", evaluate_once(F.transform(files, extract_header)).alias("headers")
    )
    return with_headers.select(F.inline(F.concat("headers", F.array(message))))


def extract_passages(commits: DataFrame, catalogs: DataFrame) -> DataFrame:
    """Return the ``kind``, ``text`` and ``ids`` of each distinct passage associated with at least one ID."""
    descriptions = module_records(catalogs).select(
        F.lit("description").alias("kind"),
        F.col("description").alias("text"),
        evaluate_once(listed_ids()).alias("ids"),
    )
    return (
        _extract_commit_passages(commits)
        .unionByName(descriptions)
        .filter("size(ids) > 0 AND text <> ''")
        .distinct()
    )


def _tokenize_with_context(texts: DataFrame) -> DataFrame:
    """Return one row per ``word``, with its ``context`` (the two preceding tokens) and any following ``version``."""
    normalised_text = F.lower(F.regexp_replace("text", VULNERABILITY_IDS.regex, " "))
    cleaned_text = F.regexp_replace(
        normalised_text,
        f"(?:{_VERSION_PREFIX_PATTERN}){{1,4}}+(?={_VERSION_PATTERN})",
        "",
    )
    tokens = evaluate_once(F.regexp_extract_all(cleaned_text, F.lit(_TOKEN_PATTERN), 0))
    token_structs_sql = (
        "transform(tokens, (word, position) -> struct(word, position, get(tokens, position + 1) AS next, "
        "xxhash64(kind, get(tokens, position - 2), get(tokens, position - 1)) AS context))"
    )
    full_version_pattern = rf"\A{_VERSION_PATTERN}\z"
    version = F.when(
        F.col("next").rlike(full_version_pattern), F.ltrim("next", F.lit("v"))
    )
    return (
        texts.select("text_id", "kind", tokens.alias("tokens"))
        .selectExpr("text_id", "kind", f"inline({token_structs_sql})")
        .filter(~F.col("word").rlike(full_version_pattern))
        .select(
            "text_id", "kind", "word", "position", "context", version.alias("version")
        )
    )


def _score_product_words(tokens: DataFrame) -> DataFrame:
    """Compute each word's ``score``: 1 for a seed, otherwise the mean precision of the contexts it occurs in."""
    usage_counts = materialize(
        tokens.groupBy("word", "kind", "context").agg(
            F.count("*").alias("uses"), F.count("version").alias("versioned")
        )
    )
    seed_flags = usage_counts.groupBy("word", "kind").agg(
        F.expr("2 * sum(versioned) >= sum(uses) AS is_seed")
    )
    flagged_usage = join_skewed(
        usage_counts,
        seed_flags.groupBy("word").agg(F.bool_or("is_seed").alias("is_seed")),
        ["word"],
    )
    # Count distinct words and add one to the denominator, so a single product cannot make a context look reliable.
    context_precision = flagged_usage.groupBy("context").agg(
        F.expr("count_if(is_seed) / (count(*) + 1) AS precision")
    )
    score = F.expr(
        "if(bool_or(is_seed), 1, round(sum(precision * uses) / sum(uses), 9)) AS score"
    )
    return (
        join_skewed(flagged_usage, context_precision, ["context"])
        .groupBy("word")
        .agg(score)
    )


def infer_affected_products(passages: DataFrame, min_score: float = 0.1) -> DataFrame:
    """Infer each ID's ``product`` and ``version`` by a weighted vote over the output of ``extract_passages``.

    ``support`` counts the passages naming that product, and ``confidence`` is their share of the vote. A passage with
    several IDs splits its vote evenly among them. IDs with no detected product are omitted.
    """
    passages = materialize(
        passages.withColumn("text_id", F.unhex(F.md5(F.concat_ws(" ", "kind", "text"))))
    )
    tokens = materialize(_tokenize_with_context(passages.drop("ids").distinct()))
    products = _score_product_words(tokens).filter(F.col("score") >= min_score)
    product_mentions = join_skewed(tokens.drop("kind", "context"), products, ["word"])
    passage_products = first_per_key(
        product_mentions,
        ["text_id"],
        [F.isnull("version"), -F.col("score"), "position"],
    )
    votes = (
        join_skewed(passages.select("text_id", "ids"), passage_products, ["text_id"])
        .selectExpr(
            "explode(ids) AS reference",
            "word AS product",
            "version",
            "1 / size(ids) AS vote",
        )
        .groupBy("reference", "product", "version")
        .agg(F.expr("round(sum(vote), 9) AS vote"), F.count("*").alias("texts"))
    )
    product_votes = first_per_key(
        votes,
        ["reference", "product"],
        [F.isnull("version"), -F.col("vote"), "version"],
        votes=F.round(F.sum("vote"), 9),
        support=F.sum("texts"),
    )
    top_products = first_per_key(
        product_votes, ["reference"], [-F.col("votes"), "product"], total=F.sum("votes")
    )
    return top_products.selectExpr(
        "reference",
        "product",
        "version",
        "support",
        "round(votes / total, 6) AS confidence",
    )
