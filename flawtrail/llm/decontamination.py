"""Detect benchmark contamination in documents using only native Spark expressions.

Documents are scanned with sliding windows the same length as the benchmark items. Matches are determined by exact
weighted shingle similarity (Jaccard or containment), with each shingle weighted by its character count. A window can
only match if enough of its shingles occur in the benchmark, so all other windows are pruned without affecting results.

Each remaining window gets a 64-bit SimHash of its words (Charikar 2002), and multi-index hashing (Norouzi et al. 2012)
pairs it with every item within a Hamming radius: fingerprints are split into blocks, and if two differ in at most
``radius`` bits, some block differs in at most ``radius // blocks``. This finds verbatim and lightly edited items.
Partial quotations can be at any distance, so a second lookup on rare shingles completes the search. It only considers
windows that could still equal or exceed the best similarity found through SimHash.
"""

from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flawtrail.functions.text import evaluate_once
from flawtrail.llm.frames import KEY, select_keyed_texts, match_documents, store
from flawtrail.operators.skew import (
    BROADCAST_ROWS,
    broadcast_if_small,
    join_skewed,
    split_by_keys,
)
from flawtrail.session import get_shuffle_partitions

SHINGLE_WORDS = 3
_SIMHASH_BITS = 64
_EPSILON = 1e-9
# A cell is a span of ``size`` words in a document. It groups the windows of that size that start within it.
_CELL_KEY = [*KEY, "size", "cell"]
# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and ideographs.
_UNSPACED_SCRIPT_RANGES = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF\uF900-\uFAFF\uFF66-\uFF9F\x{20000}-\x{323AF}"
_WORD_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]++|[\p{{L}}\p{{M}}\p{{N}}]"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_similarity: float = 0.5,
    radius: int = 14,
    blocks: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    containment: bool = False,
    complete: bool = True,
) -> DataFrame:
    """Return one row per matching document-item pair: ``doc_id``, ``KEY``, ``item_id`` and the best window.

    The window is described by its word offset ``start``, ``similarity`` and Hamming ``distance``; ties go to the
    earliest window. Windows are truncated at the end of the text, and very long texts are searched in full.
    Words are lowercased runs of letters and digits, or single characters in scripts without spaces. An item shorter
    than a shingle is treated as one shingle and matches wherever it occurs. Texts and items that are null or have no
    words match nothing. Duplicate rows in either table count once, and null ids are preserved.

    Similarity is the intersection weight divided by the union weight, so a fragment within other text needs about two
    thirds of an item to reach 0.5. With ``containment``, the divisor is the item's weight and other words are ignored.

    Every window with a similarity of at least ``min_similarity`` matches. If ``complete`` is False, it must also be
    within ``radius``, which reduces recall, especially for partial quotations.
    """
    if not (0 < min_similarity <= 1 and 2 <= blocks <= _SIMHASH_BITS):
        raise ValueError(
            "min_similarity must lie in (0, 1], and blocks between 2 and 64"
        )
    texts = select_keyed_texts(docs, id_column, text_column)
    items = _prepare_benchmark_items(benchmark, item_id_column, item_text_column)
    cells = store(_find_candidate_cells(texts, items, min_similarity))
    passages = store(_extract_passages(texts, cells))
    windows = store(_fingerprint_windows(cells, passages))

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        return _score_pairs(pairs, passages, items, containment).filter(
            F.col("similarity") >= min_similarity
        )

    matches = store(verify_pairs(_join_within_radius(windows, items, radius, blocks)))
    if complete:
        best_scores = matches.groupBy(*KEY, "item").agg(
            F.max("similarity").alias("bar")
        )
        candidates = _join_on_rare_shingles(cells, items, min_similarity).join(
            best_scores, [*KEY, "item"], "left"
        )
        pairs = windows.join(candidates, _CELL_KEY).withColumn(
            "distance", F.expr("bit_count(simhash ^ item_simhash)")
        )
        matches = matches.union(
            verify_pairs(
                pairs.filter(
                    f"distance > {radius} AND bound + {_EPSILON} >= coalesce(bar, 0)"
                )
            )
        )
    best_window = F.max(
        F.struct(
            "similarity", (-F.col("start")).alias("earliness"), "start", "distance"
        )
    )
    leaks = matches.groupBy("doc_id", *KEY, "item_id").agg(best_window.alias("best"))
    return leaks.select(
        "doc_id", *KEY, "item_id", "best.start", "best.similarity", "best.distance"
    )


def contamination_report(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the maximum ``similarity`` (0 if clean) per input row."""
    leak_stats = store(
        leaks.groupBy(*KEY).agg(
            F.count("*").alias("n_items"), F.max("similarity").alias("similarity")
        )
    )
    return (
        select_keyed_texts(docs, id_column, text_column)
        .join(broadcast_if_small(leak_stats), KEY, "left")
        .fillna(0, ["n_items", "similarity"])
        .select(
            "doc_id", F.expr("n_items > 0 AS contaminated"), "n_items", "similarity"
        )
    )


def without_leaks(
    docs: DataFrame,
    leaks: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` not flagged by ``find_leaks``, preserving all columns."""
    return match_documents(docs, leaks, "left_anti", id_column, text_column)


def _tokenize(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0).alias("words")


def _shingles() -> Column:
    """Return the distinct shingles of ``words``, using the shingle width for an item of ``size`` words."""
    width = F.least("size", F.lit(SHINGLE_WORDS))
    positions = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    return F.array_distinct(
        F.transform(
            positions, lambda pos: F.array_join(F.slice("words", pos, width), " ")
        )
    )


def _shingle_weight(shingles: Column) -> Column:
    return F.length(F.array_join(shingles, ""))


def _window_words() -> Column:
    return F.expr("slice(words, start - cell * size + 1, size)")


def _compute_simhashes(rows: DataFrame, keys: list[str], words: Column) -> DataFrame:
    """Compute a SimHash per key as the bitwise majority of the word hashes, weighted by word length."""
    word_hashes = rows.select(*keys, F.explode(words).alias("word")).selectExpr(
        "*", "xxhash64(word) hash", "length(word) n"
    )
    bit_weights = [
        F.expr(f"sum((shiftright(hash, {bit}) & 1) * n) AS ayes_{bit}")
        for bit in range(_SIMHASH_BITS)
    ]
    bits = (
        F.expr(f"shiftleft(bigint(2 * ayes_{bit} > turnout), {bit})")
        for bit in range(_SIMHASH_BITS)
    )
    totals = word_hashes.groupBy(*keys).agg(F.sum("n").alias("turnout"), *bit_weights)
    return totals.select(
        *keys, reduce(lambda left, right: left.bitwiseOR(right), bits).alias("simhash")
    )


def _prepare_benchmark_items(
    benchmark: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Materialize ``item_id``, ``size``, ``shingles`` and ``simhash`` for each ``item`` with at least one word."""
    items = select_keyed_texts(benchmark, id_column, text_column)
    items = items.select(
        F.col("doc_id").alias("item_id"),
        F.xxhash64(*KEY).alias("item"),
        _tokenize("text"),
    ).distinct()
    items = (
        items.withColumn("size", F.size("words"))
        .filter("size > 0")
        .withColumn("shingles", _shingles())
    )
    return store(
        items.join(_compute_simhashes(items, ["item"], F.col("words")), "item").drop(
            "words"
        )
    )


def _explode_item_shingles(items: DataFrame) -> DataFrame:
    """Return one row per item shingle, with its ``hash`` and its ``share`` of the item's total weight."""
    shingles = items.select(
        "*",
        _shingle_weight(F.col("shingles")).alias("total"),
        F.explode("shingles").alias("shingle"),
    )
    return shingles.selectExpr(
        "item",
        "size",
        "simhash",
        "xxhash64(shingle) hash",
        "length(shingle) / total share",
    )


def _find_candidate_cells(
    texts: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    """Find cells with ``windows`` (``start``, ``bound``) that could match, plus the matching shingle ``hashes``.

    Similarity cannot exceed the share of an item's weight that a window contains. This upper bound uses each shingle's
    maximum share across items of the window's size. A window spans at most two adjacent cells, so shares are first
    summed per pair of cells, which limits each group to twice the item length.
    """
    max_shares = store(
        _explode_item_shingles(items)
        .groupBy("hash", "size")
        .agg(F.max("share").alias("share"))
    )
    row_count, widths = max_shares.select(
        F.count("*"), F.collect_set(F.least("size", F.lit(SHINGLE_WORDS)))
    ).first()
    words = [F.get("words", F.col("place") + offset) for offset in range(SHINGLE_WORDS)]
    hashes = F.array(
        *(
            F.xxhash64(F.concat_ws(" ", *words[:width]))
            for width in widths or [SHINGLE_WORDS]
        )
    )
    shingles = (
        texts.select(*KEY, _tokenize("text"))
        .select(*KEY, "words", F.posexplode_outer("words").alias("place", "word"))
        .select(*KEY, "place", F.explode_outer(hashes).alias("hash"))
    )
    if row_count <= BROADCAST_ROWS:
        hits = shingles.join(F.broadcast(max_shares), "hash")
    else:
        hits = join_skewed(
            split_by_keys(shingles, max_shares.select("hash"))[0], max_shares, ["hash"]
        )
    threshold = min_similarity - _EPSILON
    in_window_sql = (
        f"hit.place - start BETWEEN 0 AND greatest(size - {SHINGLE_WORDS}, 0)"
    )
    bound_sql = (
        f"aggregate(hits, 0D, (sum, hit) -> sum + if({in_window_sql}, hit.share, 0))"
    )
    windows_sql = f"transform(sequence(cell * size, cell * size + size - 1), start -> struct(start start, {bound_sql} bound))"
    return (
        hits.withColumn(
            "cell",
            F.expr(
                "explode(sequence(greatest(int(place DIV size) - 1, 0), int(place DIV size)))"
            ),
        )
        .groupBy(*_CELL_KEY)
        .agg(
            F.sum("share").alias("total"),
            F.collect_set(F.struct("place", "share", "hash")).alias("hits"),
        )
        .filter(F.col("total") >= threshold)
        .withColumn(
            "windows",
            evaluate_once(
                F.filter(F.expr(windows_sql), lambda window: window.bound >= threshold)
            ),
        )
        .filter("size(windows) > 0")
        .select(*_CELL_KEY, "windows", F.col("hits.hash").alias("hashes"))
    )


def _extract_passages(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each cell with its ``doc_id`` and the ``words`` its windows cover, tokenizing each text only once."""
    cells_by_doc = store(
        cells.groupBy(*KEY).agg(F.collect_list(F.struct("size", "cell")).alias("cells"))
    )
    return (
        texts.join(broadcast_if_small(cells_by_doc.select(KEY)), KEY, "left_semi")
        .join(cells_by_doc, KEY)
        .select("doc_id", *KEY, "cells", _tokenize("text"))
        .select("doc_id", *KEY, "words", F.inline_outer("cells"))
        .withColumn("words", F.expr("slice(words, cell * size + 1, 2 * size - 1)"))
    )


def _fingerprint_windows(cells: DataFrame, passages: DataFrame) -> DataFrame:
    """Return each window's cell, ``start``, ``bound`` and ``simhash``, distributing a document's cells across tasks."""
    repartitioned = passages.repartition(
        get_shuffle_partitions(cells.sparkSession), *_CELL_KEY
    ).dropDuplicates(_CELL_KEY)
    windows = repartitioned.join(cells.drop("hashes"), _CELL_KEY).select(
        *_CELL_KEY, "words", F.inline("windows")
    )
    return _compute_simhashes(windows, [*_CELL_KEY, "start", "bound"], _window_words())


def _score_pairs(
    pairs: DataFrame, passages: DataFrame, items: DataFrame, containment: bool
) -> DataFrame:
    """Compute the exact ``similarity`` of each window-item pair."""
    item_shingles = items.select(
        "item", "item_id", F.col("shingles").alias("item_shingles")
    )
    joined = join_skewed(
        pairs.select(*_CELL_KEY, "start", "item", "distance").join(passages, _CELL_KEY),
        item_shingles,
        ["item"],
    )
    joined = joined.withColumn("words", _window_words()).withColumn(
        "shingles", _shingles()
    )
    intersection_weight = _shingle_weight(
        F.array_intersect("shingles", "item_shingles")
    )
    total_weight = _shingle_weight(
        F.col("item_shingles")
        if containment
        else F.array_union("shingles", "item_shingles")
    )
    similarity = evaluate_once(intersection_weight / total_weight).alias("similarity")
    return joined.select(
        "doc_id", *KEY, "item", "item_id", "start", "distance", similarity
    )


def _join_on_rare_shingles(
    cells: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the distinct pairs of a cell and an item (``item``, ``item_simhash``) that its windows could match.

    Prefix filtering omits an item's most frequent shingles from the index while their cumulative share is below
    ``min_similarity``, since a match must contain at least one other shingle. This avoids fan-out on common phrases.
    """
    shingles = _explode_item_shingles(items)
    frequency_window = Window.partitionBy("item").orderBy(F.desc("count"), "hash")
    index = store(
        join_skewed(
            shingles, shingles.groupBy("size", "hash").count(), ["size", "hash"]
        )
        .withColumn("share", F.sum("share").over(frequency_window))
        .filter(F.col("share") >= min_similarity - _EPSILON)
        .select("size", "hash", "item", F.col("simhash").alias("item_simhash"))
    )
    cell_hashes = cells.select(*_CELL_KEY, F.explode("hashes").alias("hash"))
    return (
        join_skewed(cell_hashes, broadcast_if_small(index), ["size", "hash"])
        .drop("hash")
        .distinct()
    )


def _join_within_radius(
    windows: DataFrame, items: DataFrame, radius: int, blocks: int
) -> DataFrame:
    """Join windows to same-size items within the Hamming radius, returning each pair once with its ``distance``."""
    block_radius = radius // blocks
    boundaries = [_SIMHASH_BITS * block // blocks for block in range(blocks + 1)]

    def split_blocks(fingerprint: Column) -> list[Column]:
        return [
            F.shiftright(fingerprint, low).bitwiseAND((1 << high - low) - 1)
            for low, high in pairwise(boundaries)
        ]

    def build_masks_sql(n_bits: int) -> str:
        bit_subsets = (
            subset
            for count in range(block_radius + 1)
            for subset in combinations(range(n_bits), count)
        )
        return f"array({', '.join(f'{sum(1 << bit for bit in subset)}L' for subset in bit_subsets)})"

    block_values = F.posexplode(F.array(*split_blocks(F.col("simhash")))).alias(
        "block", "value"
    )
    flip_mask = F.expr(
        f"explode(array({', '.join(build_masks_sql(high - low) for low, high in pairwise(boundaries))})[block])"
    )
    index = items.select(
        "item", "size", F.col("simhash").alias("item_simhash"), block_values
    )
    index = store(
        index.withColumn("mask", flip_mask)
        .withColumn("value", F.expr("value ^ mask"))
        .drop("mask")
    )
    difference = F.expr("simhash ^ item_simhash")
    first_matching_block = (
        F.array_position(
            F.array(
                *(
                    F.bit_count(block) <= block_radius
                    for block in split_blocks(difference)
                )
            ),
            True,
        )
        - 1
    )
    return (
        windows.select("*", block_values)
        .join(broadcast_if_small(index), ["size", "block", "value"])
        .withColumn("distance", F.bit_count(difference))
        .filter(
            (F.col("distance") <= radius) & (F.col("block") == first_matching_block)
        )
    )
