"""Exact Jaccard self-join on word shingles, using size-banded tiles and a bitmap filter.

Identical sets are deduplicated into one *node*. Similar sets share one of their rarest shingles and have similar sizes,
so nodes are bucketed by (rare shingle, size band), and buckets are split into tiles of bounded size. Each node has a
bitmap in which every shingle flips one bit. The Hamming distance between bitmaps is at most the size of the sets'
symmetric difference (Sandes et al. 2020), giving an upper bound on the overlap. Long texts saturate this bitmap, so
their pairs are filtered again with one whose width scales with the set. Only the remaining pairs are verified by
intersecting their sorted arrays, and each text is shuffled once per tile rather than once per pair.

Connected components do not require every link, so tiles contain only pairs that are not yet connected. Each node is
first compared with one central neighbour, then in rounds with a growing sample of each bucket. This connects a large
near-duplicate cluster with a few links per node. A bucket is finished only once a round covers all its remaining pairs.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import groupby
from math import ceil
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from flawtrail.graph.components import LINKS_PER_TASK, connected_components, with_root
from flawtrail.llm.batches import slice_by_bytes, map_batches, map_slices, iter_rows
from flawtrail.llm.frames import KEY, select_keyed_texts, match_documents, store
from flawtrail.llm.shingles import (
    RarityOrder,
    Shingles,
    intersection_size,
    build_rarity_order,
)
from flawtrail.operators.skew import broadcast_if_small, first_per_key, join_skewed
from flawtrail.session import get_shuffle_partitions
from flawtrail.storage import empty_table

TILE_NODES = 256
BITMAP_BITS = 1024
# Approximate number of partners sampled per bucket in the first round, and the growth factor for each later round.
_FIRST_PARTNERS, _WIDENING = 8, 8
# Before a bucket's final round, only this many top-ranked candidates per node are verified.
_TOP_CANDIDATES = 2
# Number of preceding buckets tracked per node. A pair that shares one of them is compared there instead.
_TRACKED_BUCKETS = 6
_MIN_BAND_RATIO = 1.05
_SUMMARY_SCHEMA = (
    "doc_id long, doc long, version int, size long, digest binary, "
    "bitmap array<long>, wide_bitmap array<long>, prefix array<long>"
)
_LINK_COLUMNS = ["left", "right", "n_shared", "n_union"]
_LINKS_PER_BATCH = 10_000


class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms one
    shingle. Null or blank texts have no shingles and match nothing. The threshold is inclusive, and very long texts
    are compared in full. The constructor eagerly indexes the documents; ``tile_nodes`` only affects performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        id_column: str = "doc_id",
        text_column: str = "text",
        tile_nodes: int = TILE_NODES,
    ):
        if not 0 < threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        self._docs = docs
        self._columns = (id_column, text_column)
        self._shingle_words = shingle_words
        self._tile_nodes = tile_nodes
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._texts = select_keyed_texts(docs, id_column, text_column)
        sets = self._summaries()
        nodes = (
            sets.filter("size > 0").groupBy("digest").agg(F.min("row").alias("node"))
        )
        members = join_skewed(sets, nodes, ["digest"], "left")
        self._members = store(
            members.select(
                "doc_id", *KEY, "size", "row", F.coalesce("node", "row").alias("node")
            )
        )
        self._sets = sets.withColumnRenamed("row", "node")
        duplicates = self._members.filter("row <> node").select(
            F.col("row").alias("node")
        )
        self._postings = self._shared_prefixes(
            self._sets.join(broadcast_if_small(duplicates), "node", "left_anti")
        )

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id) for each input row.

        Rows with null ids are linked normally; ``component_id`` is null only if every id in the component is null.
        """
        return self._classified().select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id"
        )

    def without_duplicates(self) -> DataFrame:
        """Deduplicate the input, keeping exactly one row with the smallest id per component, with all its columns."""
        duplicate_keys = store(
            self._classified()
            .groupBy(*KEY, "is_first")
            .count()
            .filter("count > 1 OR NOT is_first")
        )
        unique_docs = match_documents(
            self._docs, duplicate_keys, "left_anti", *self._columns
        )
        repeated_docs = match_documents(
            self._docs, duplicate_keys.filter("is_first"), "left_semi", *self._columns
        )
        id_column, text_column = self._columns
        grouped = repeated_docs.groupBy(
            F.col(id_column).alias("id"),
            F.coalesce(text_column, F.lit("")).alias("text"),
        )
        return unique_docs.union(
            grouped.agg(F.first(F.struct("*")).alias("row")).select("row.*")
        )

    def membership(self) -> DataFrame:
        """Return ``doc_id`` and ``set_id`` (the smallest id with an identical shingle set) for each input row."""
        return join_skewed(self._members, self._set_ids(), ["node"]).select(
            "doc_id", "set_id"
        )

    def links(self) -> DataFrame:
        """Return all links between distinct sets: ``left_id``, ``right_id`` (see ``membership``) and ``similarity``."""
        mixed_buckets = self._mixed_buckets(
            self._placed().withColumn("root", F.col("node"))
        )
        links = self._verified(
            self._tile_candidates(mixed_buckets, F.lit(1.0)), every=True
        )
        for side in ("left", "right"):
            links = join_skewed(
                links, self._set_ids().toDF(side, f"{side}_set"), [side]
            )
        return links.selectExpr(
            "least(left_set, right_set) AS left_id",
            "greatest(left_set, right_set) AS right_id",
            "n_shared / n_union AS similarity",
        )

    def _set_ids(self) -> DataFrame:
        return self._members.groupBy("node").agg(F.min("doc_id").alias("set_id"))

    def _roots(self) -> DataFrame:
        """Compute the connected components of the similarity graph without enumerating every link.

        If a round connects few of a bucket's nodes per sampled partner, the bucket has few links per node overall,
        so the next round can check all its remaining pairs.
        """
        links = self._verified(self._central_candidates())
        roots = _find_components(links.select("left", "right"), links.count())
        pending = self._placed().withColumn("were_outside", F.lit(None).cast("long"))
        n_partners = _FIRST_PARTNERS
        while not pending.isEmpty():
            mixed_buckets = self._mixed_buckets(with_root(pending, roots, "node"))
            has_few_links = f"outsiders <= {_FIRST_PARTNERS} OR were_outside - outsiders <= {n_partners // 2}"
            sample_rate = F.expr(
                f"if({has_few_links}, 1, least({n_partners}L / everyone, 1))"
            )
            links = self._verified(self._tile_candidates(mixed_buckets, sample_rate))
            roots = roots if links.isEmpty() else _merge_components(roots, links)
            pending = (
                mixed_buckets.filter(sample_rate < 1)
                .withColumn("were_outside", F.col("outsiders"))
                .select(pending.columns)
            )
            n_partners *= _WIDENING
        return roots

    def _classified(self) -> DataFrame:
        members = store(with_root(self._members, self._roots(), "node"))
        sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), *KEY)
        representatives = members.groupBy("root").agg(
            F.min("doc_id").alias("component_id"), F.min(sort_key).alias("first")
        )
        return join_skewed(members, representatives, ["root"]).withColumn(
            "is_first", sort_key == F.col("first")
        )

    def _summaries(self) -> DataFrame:
        order = build_rarity_order(self._texts, self._shingle_words)
        kernel = partial(
            _summarize,
            shingle_words=self._shingle_words,
            threshold=self._threshold,
            order=order,
        )
        return store(
            map_slices(self._texts, kernel, _SUMMARY_SCHEMA).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with combined size ``total_size`` and this ``overlap`` meet the threshold."""
        return (
            overlap * sum(self._threshold.as_integer_ratio())
            >= total_size * self._threshold.numerator
        )

    def _shared_prefixes(self, nodes: DataFrame) -> DataFrame:
        """Build postings for prefix shingles shared by several nodes. ``rest`` counts this shingle and all after it."""
        postings = nodes.select(
            "node", "size", F.posexplode("prefix").alias("place", "token")
        )
        postings = postings.select(
            "token", "node", "size", (F.col("size") - F.col("place")).alias("rest")
        )
        # In a linked pair's smaller set, the first common shingle must come early enough to match an equal-sized set.
        has_early_posting = F.bool_or(
            self._is_enough(F.col("rest"), 2 * F.col("size"))
        ).alias("early")
        shared_tokens = (
            postings.groupBy("token")
            .agg(F.count("*").alias("holders"), has_early_posting)
            .filter("holders > 1 AND early")
        )
        return store(
            postings.join(
                store(shared_tokens.drop("early")).hint("shuffle_hash"), "token"
            )
        )

    def _central_candidates(self) -> DataFrame:
        """Pair each node with the centre of its largest bucket: the node whose prefix is most widely shared."""
        centrality = F.expr("sum(holders) / size AS centrality")
        top_token = F.expr("max(struct(holders, token)) AS best")
        nodes = store(
            self._postings.groupBy("node", "size")
            .agg(centrality, top_token)
            .select("*", "best.*")
            .drop("best")
        )
        postings = join_skewed(
            self._postings.select("token", "node"),
            nodes.select("token").distinct(),
            ["token"],
        )
        by_token = postings.join(nodes.select("node", "centrality"), "node").groupBy(
            "token"
        )
        centres = by_token.agg(F.expr("max(struct(centrality, node)).node AS centre"))
        assignments = join_skewed(nodes, centres, ["token"]).filter("node <> centre")
        centre_sets = self._sets.selectExpr(
            "node AS centre", "bitmap AS other_bitmap", "size AS other_size"
        )
        pairs = join_skewed(
            assignments.join(self._sets.select("node", "bitmap"), "node"),
            centre_sets,
            ["centre"],
        )
        candidates = pairs.filter(self._bitmaps_allow())
        tile = F.xxhash64("centre", F.pmod(F.xxhash64("node"), self._blocks("holders")))
        return candidates.select(
            tile.alias("tile"),
            _endpoint_struct("node", "node", "left"),
            _endpoint_struct("centre", "centre", "right"),
        )

    def _placed(self) -> DataFrame:
        """Explode each posting into one row per ``bucket`` it belongs to."""
        banded = self._postings.withColumn("band", F.explode(self._bands()))
        return banded.select(
            F.xxhash64("token", "band").alias("bucket"), "node", "size", "rest"
        )

    def _mixed_buckets(self, postings: DataFrame) -> DataFrame:
        """Return the postings of buckets that span multiple components, with bucket statistics.

        ``everyone`` is the bucket size, ``major`` its largest component and ``outsiders`` the number of other nodes.
        Buckets with identical nodes are deduplicated, keeping the one with the earliest shingle.
        """
        bucket_stats = (
            postings.groupBy("bucket", "root")
            .agg(
                F.count("*").alias("count"),
                F.expr("bit_xor(xxhash64(node)) AS nodes"),
                F.sum("rest").alias("rests"),
            )
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("everyone"),
                F.max(F.struct("count", "root")).alias("major"),
                F.bit_xor("nodes").alias("nodes"),
                F.sum("rests").alias("rests"),
            )
            .withColumns(
                {
                    "outsiders": F.expr("everyone - major.count"),
                    "major": F.col("major.root"),
                }
            )
            .filter("outsiders > 0")
        )
        distinct_buckets = store(
            first_per_key(bucket_stats, ["nodes"], [-F.col("rests"), "bucket"]).drop(
                "nodes", "rests"
            )
        )
        return store(
            join_skewed(postings, broadcast_if_small(distinct_buckets), ["bucket"])
        )

    def _tile_candidates(
        self, mixed_buckets: DataFrame, sample_rate: Column
    ) -> DataFrame:
        """Pair the nodes outside each bucket's largest component with a sample of that bucket.

        Pairs are pruned by the similarity bounds, and each remaining pair is assigned to one tile.
        """
        preceding_window = (
            Window.partitionBy("node")
            .orderBy(F.desc("rest"), "bucket")
            .rowsBetween(-_TRACKED_BUCKETS, -1)
        )
        uniform_hash = F.shiftrightunsigned(F.xxhash64("node"), 11) / 2**53
        postings = mixed_buckets.withColumns(
            {
                "earlier": F.collect_list("bucket").over(preceding_window),
                "is_last_round": sample_rate >= 1,
                "is_drawn": uniform_hash < sample_rate,
                "is_probe": F.expr("root <> major"),
                "drawn": F.ceil(F.col("everyone") * sample_rate),
            }
        ).join(self._sets.select("node", "bitmap"), "node")

        def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
            """Hash each row to one block of ``hash_axis`` and replicate it across all blocks of ``replica_axis``."""
            df = df.withColumn(
                replica_axis,
                F.explode(
                    F.sequence(F.lit(0).cast("long"), self._blocks(replica_axis) - 1)
                ),
            )
            df = df.withColumn(
                hash_axis, F.pmod(F.xxhash64("node"), self._blocks(hash_axis))
            )
            tile = F.xxhash64("bucket", "outsiders", "drawn")
            on_both_sides = F.expr("is_probe AND is_drawn AS twice")
            previous_bucket = F.expr(
                "coalesce(try_element_at(earlier, -1), node) AS previous"
            )
            columns = (
                "node",
                "root",
                "size",
                "rest",
                "bitmap",
                "earlier",
                "is_last_round",
                previous_bucket,
                on_both_sides,
            )
            # A few rows generate many comparisons, so fix the partition count to prevent size-based coalescing.
            return df.select(tile.alias("tile"), *columns).repartition(
                get_shuffle_partitions(df.sparkSession), "tile"
            )

        probes = assign_tiles(postings.filter("is_probe"), "outsiders", "drawn")
        sampled = assign_tiles(postings.filter("is_drawn"), "drawn", "outsiders")
        sampled = sampled.toDF(*(f"other_{name}" for name in sampled.columns))
        join_condition = F.expr(
            "tile = other_tile AND previous <> other_previous AND root <> other_root"
        )
        join_condition &= F.expr("NOT (twice AND other_twice AND node > other_node)")
        positional_filter = self._is_enough(
            F.least("rest", "other_rest"), F.col("size") + F.col("other_size")
        )
        endpoints = _endpoint_struct("node", "root", "left"), _endpoint_struct(
            "other_node", "other_root", "right"
        )
        candidate_rank = F.row_number().over(
            Window.partitionBy("node").orderBy(_hamming_distance(), "other_node")
        )
        return self._passing_wide_bitmaps(
            probes.join(
                sampled,
                join_condition
                & positional_filter
                & self._bitmaps_allow()
                & ~F.arrays_overlap("earlier", "other_earlier"),
            )
            .withColumn("promise", candidate_rank)
            .filter(f"is_last_round OR promise <= {_TOP_CANDIDATES}")
            .groupBy(
                F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
            )
            .agg(F.min("tile").alias("tile"))
        )

    def _passing_wide_bitmaps(self, candidates: DataFrame) -> DataFrame:
        """Drop candidate pairs of large sets whose wide bitmaps differ in too many bits.

        Widths are powers of two, so both bitmaps can be XOR-folded to the narrower width for comparison.
        """
        large_sets = self._sets.filter("wide_bitmap IS NOT NULL").select(
            "node", F.struct("size", "wide_bitmap")
        )
        pairs = candidates
        for side in ("left", "right"):
            pairs = pairs.withColumn("node", F.col(f"{side}.node"))
            pairs = join_skewed(
                pairs, large_sets.toDF("node", f"{side}_set"), ["node"], "left"
            )
        left = F.col("left_set.wide_bitmap")
        right = F.col("right_set.wide_bitmap")
        width = F.least(F.size(left), F.size(right))
        zero = F.lit(0).cast("long")

        def xor_fold(bitmap: Column, word_index: Column) -> Column:
            positions = F.sequence(word_index, F.size(bitmap) - 1, width)
            return F.aggregate(
                positions, zero, lambda acc, pos: acc.bitwiseXOR(bitmap[pos])
            )

        def add_word_distance(acc: Column, word_index: Column) -> Column:
            return acc + F.bit_count(
                xor_fold(left, word_index).bitwiseXOR(xor_fold(right, word_index))
            )

        distance = F.aggregate(F.sequence(F.lit(0), width - 1), zero, add_word_distance)
        can_match = self._difference_allows(
            distance, F.col("left_set.size") + F.col("right_set.size")
        )
        return pairs.filter(
            F.when(left.isNull() | right.isNull(), True).otherwise(can_match)
        ).select(candidates.columns)

    def _bands(self) -> Column:
        """Return the size bands from the node's own up to that of the largest set its ``rest`` shingles could match.

        A pair is compared in the larger node's band. Each band spans the maximum size ratio between linked sets.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        max_partner_size = F.expr(
            f"greatest(size, rest * {numerator + denominator} DIV {numerator} - size)"
        )
        ratio = max(denominator / numerator, _MIN_BAND_RATIO)
        return F.sequence(
            F.floor(F.log(ratio, "size")), F.floor(F.log(ratio, max_partner_size))
        )

    def _blocks(self, count: str) -> Column:
        return F.ceil(F.col(count) / self._tile_nodes)

    def _bitmaps_allow(self) -> Column:
        return self._difference_allows(
            _hamming_distance(), F.col("size") + F.col("other_size")
        )

    def _difference_allows(self, min_difference: Column, total_size: Column) -> Column:
        """Check whether two sets with a symmetric difference of at least ``min_difference`` can meet the threshold."""
        return self._is_enough(F.shiftright(total_size - min_difference, 1), total_size)

    def _verified(self, candidates: DataFrame, every: bool = False) -> DataFrame:
        """Return candidates that meet the threshold: all if ``every`` is set, otherwise a spanning forest per tile."""
        endpoints_sql = "stack(2, greatest(left, right), least(left, right).node, least(left, right), NULL) AS (own, partner)"
        adjacency = store(
            candidates.selectExpr("tile", endpoints_sql)
            .groupBy("tile", "own.node", "own.root")
            .agg(F.collect_list("partner").alias("partners"))
            .join(self._sets.select("node", *KEY), "node")
        )
        schema = ", ".join(f"{name} long" for name in _LINK_COLUMNS)
        if adjacency.isEmpty():
            return empty_table(adjacency.sparkSession, StructType.fromDDL(schema))
        texts = self._texts.join(
            broadcast_if_small(adjacency.select(KEY)), KEY, "left_semi"
        )
        tiles = (
            adjacency.join(texts, KEY)
            .drop("doc_id", *KEY)
            .repartition("tile")
            .sortWithinPartitions("tile", "node")
        )
        kernel = partial(
            _verify_candidates,
            shingle_words=self._shingle_words,
            threshold=self._threshold,
            every=every,
        )
        return store(map_batches(tiles, kernel, schema))


def _find_components(pairs: DataFrame, count: int) -> DataFrame:
    """Compute connected components after coalescing the links, which tiles write as many small files.

    Larger partitions let each task contract more of the graph locally, which saves iterations.
    """
    return connected_components(pairs.coalesce(max(1, ceil(count / LINKS_PER_TASK))))


def _merge_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Merge components using new links. Only the links between their roots need to be resolved."""
    root_links = with_root(
        with_root(links, roots, "left").withColumnRenamed("root", "left_root"),
        roots,
        "right",
    )
    root_updates = _find_components(
        root_links.select("left_root", "root"), links.count()
    )
    return store(
        with_root(roots.withColumnRenamed("root", "old"), root_updates, "old")
        .select("node", "root")
        .union(root_updates)
    )


def _hamming_distance() -> Column:
    word_distances = (
        F.expr(f"bit_count(bitmap[{i}] ^ other_bitmap[{i}])")
        for i in range(BITMAP_BITS // 64)
    )
    return reduce(add, word_distances)


def _endpoint_struct(node: str, root: str, name: str) -> Column:
    return F.struct(F.col(node).alias("node"), F.col(root).alias("root")).alias(name)


def _summarize(
    batch: pa.RecordBatch, shingle_words: int, threshold: Fraction, order: RarityOrder
) -> dict:
    shingles = Shingles(batch["text"], shingle_words)
    sets = [tokens.view(np.int64) for tokens in shingles.sets(order.ranks(shingles))]
    sizes = [len(tokens) for tokens in sets]
    bit_indices = np.repeat(np.arange(len(sets)) * BITMAP_BITS, sizes) + (
        np.concatenate(sets) & (BITMAP_BITS - 1)
    )
    parity_bits = (
        np.bincount(bit_indices, minlength=len(sets) * BITMAP_BITS).astype(np.uint8) & 1
    )
    return {
        **{name: batch[name] for name in ("doc_id", *KEY)},
        "size": sizes,
        "digest": [xxh3_128_digest(tokens) for tokens in sets],
        "bitmap": pa.FixedSizeListArray.from_arrays(
            np.packbits(parity_bits).view(np.int64), BITMAP_BITS // 64
        ),
        "wide_bitmap": _build_wide_bitmaps(sets, threshold),
        "prefix": [
            tokens[: len(tokens) - ceil(len(tokens) * threshold) + 1] for tokens in sets
        ],
    }


def _build_wide_bitmaps(
    sets: list[np.ndarray], threshold: Fraction
) -> list[np.ndarray | None]:
    """Build bitmaps with four bits per shingle of allowed difference, or None where the standard bitmap suffices."""
    bits_per_shingle = float(8 * (1 - threshold) / (1 + threshold))

    def build_bitmap(tokens: np.ndarray) -> np.ndarray:
        width = 1 << int(len(tokens) * bits_per_shingle).bit_length()
        return np.packbits(
            np.bincount(tokens & (width - 1), minlength=width).astype(np.uint8) & 1
        ).view(np.int64)

    return [
        build_bitmap(tokens) if len(tokens) * bits_per_shingle > BITMAP_BITS else None
        for tokens in sets
    ]


def _verify_candidates(
    batches: Iterable[pa.RecordBatch],
    shingle_words: int,
    threshold: Fraction,
    every: bool,
) -> Iterator[pa.RecordBatch]:
    """Verify each tile's candidate pairs. Rows must be sorted by tile and node so a node's partners precede it."""

    def iter_nodes() -> Iterator[tuple]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                shingles = Shingles(batch["text"][chunk], shingle_words)
                rows = iter_rows(batch[chunk], "tile", "node", "root", "partners")
                yield from (
                    (*row, tokens)
                    for row, tokens in zip(rows, shingles.sets(shingles.hashes))
                )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, len(_LINK_COLUMNS)).T),
            names=_LINK_COLUMNS,
        )

    links = []
    for _, tile in groupby(iter_nodes(), itemgetter(0)):
        links.extend(_iter_tile_links(tile, threshold, every))
        if len(links) >= _LINKS_PER_BATCH:
            yield to_record_batch(links)
            links = []
    yield to_record_batch(links)


def _iter_tile_links(
    tile: Iterable[tuple], threshold: Fraction, every: bool
) -> Iterator[tuple[int, int, int, int]]:
    seen, parents = {}, {}

    def find(root: int) -> int:
        while root in parents:
            root = parents[root]
        return root

    for _, node, root, partners, tokens in tile:
        if node in seen:
            continue
        seen[node] = root, tokens
        for partner in partners:
            other_root, other_tokens = seen[partner]
            component = find(root)
            other_component = find(other_root)
            if every or component != other_component:
                n_shared = intersection_size(tokens, other_tokens)
                n_union = len(tokens) + len(other_tokens) - n_shared
                if n_shared * threshold.denominator >= n_union * threshold.numerator:
                    yield partner, node, n_shared, n_union
                    if component != other_component:
                        parents[max(component, other_component)] = min(
                            component, other_component
                        )
