"""Near-duplicate document clustering by weighted Jaccard similarity of word shingle multisets.

1. Compute a BagMinHash signature per text and split it into LSH bands. Exact duplicates collapse into one *node*.
2. Group nodes that match in a band into a *bucket*. Each is verified only against the bucket's most central node (the
   pivot), so a large group of near duplicates costs about one comparison per member.
3. A bucket is unresolved if its non-pivot members are still in different clusters. Prune those that share too few
   shingles with other clusters, which removes texts that only quote the same passage or use the same template.
4. Compare the remaining candidates in tiles of bounded size, which emit spanning edges rather than all pairs.

Bucket sizes are not capped, so an edge is missed only if two texts match in no band. With the default bands, the
false negative rate is 1 in 17,000 at a similarity of 0.8 and 1 in four million at 0.85.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    bit_or,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from fleetframe.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    iter_text_blocks,
)
from fleetframe.llm.bag_minhash import build_shingle_bags, compute_signatures
from fleetframe.llm.components import find_component_roots, contract_edges, with_root
from fleetframe.llm.documents import KEY_TYPE, with_document_key
from fleetframe.llm.joins import (
    broadcast_if_small,
    aggregate_by_key,
    join_aggregates,
    materialise_compactly,
    salted_join,
    with_group_aggregates,
)
from fleetframe.sources.scratch import materialise

TILE_SHINGLES = 400_000

_MIN_TILE_LOAD = 400  # limits a block to about 1,000 very short texts
_BATCH_COLUMNS = 4096
_EPSILON = 1e-9


class SimilaritySettings(NamedTuple):
    """Similarity threshold, shingle size and LSH banding parameters for near-duplicate detection."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_slots: int = 6

    def is_reached(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        return overlap >= self.threshold * (size + other_size - overlap) - _EPSILON

    def units(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return build_shingle_bags(texts, self.shingle_words).units()


DEFAULT_SIMILARITY = SimilaritySettings()


def _compute_sketches(keyed_df: DataFrame, settings: SimilaritySettings) -> DataFrame:
    """Return each row's ``key``, text ``digest``, ``size`` in shingles and LSH ``buckets`` (one per band)."""

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            bags = build_shingle_bags(block["text"], settings.shingle_words)
            sizes = bags.sizes()
            signatures = compute_signatures(bags, settings.bands * settings.band_slots)
            buckets = mix64(
                signatures[sizes > 0].reshape(-1, settings.band_slots).sum(axis=1)
            ).view(np.int64)
            bucket_lists = pa.ListArray.from_arrays(
                lengths_to_offsets((sizes > 0) * settings.bands), buckets
            )
            yield pa.record_batch(
                {
                    "key": block["key"],
                    "digest": block["digest"],
                    "size": sizes,
                    "buckets": bucket_lists,
                }
            )

    hashed_df = keyed_df.select("key", unhex(sha2("text", 256)).alias("digest"), "text")
    return hashed_df.mapInArrow(
        hash_bands, f"key {KEY_TYPE}, digest binary, size long, buckets array<long>"
    )


def _get_bucket_members(nodes_df: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node`` and ``pivot`` per non-pivot member. A bucket's pivot has the most LSH collisions."""
    entries_df = nodes_df.select("node", explode("buckets").alias("bucket"))
    collisions_df = with_group_aggregates(
        entries_df, "bucket", "node", having="members > 1", members=count("*")
    )
    collision_count = F.sum("members").over(Window.partitionBy("node"))
    scored_df = materialise_compactly(
        collisions_df.withColumn("met", collision_count), "buckets"
    )
    with_pivot_df = with_group_aggregates(
        scored_df, "bucket", "node", pivot=max_by("node", struct("met", "node"))
    )
    return with_pivot_df.filter("node <> pivot").select("bucket", "node", "pivot")


def _find_pivot_edges(
    members_df: DataFrame, texts_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            (node_hashes, node_offsets), (pivot_hashes, pivot_offsets) = map(
                settings.units, (block["text"], block["pivot_text"])
            )
            hash_pairs = zip(
                np.split(node_hashes, node_offsets[1:-1]),
                np.split(pivot_hashes, pivot_offsets[1:-1]),
                strict=True,
            )
            overlap = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in hash_pairs]
            )
            is_similar = settings.is_reached(
                overlap, np.diff(node_offsets), np.diff(pivot_offsets)
            )
            yield block.select(["node", "pivot"]).filter(is_similar)

    pairs_df = materialise_compactly(
        members_df.select("node", "pivot").distinct(), "pairs"
    )
    pivot_texts_df = texts_df.selectExpr(
        "node AS pivot", "size AS pivot_size", "text AS pivot_text"
    )
    text_pairs_df = salted_join(pairs_df, pivot_texts_df, "pivot", "node").join(
        texts_df, "node"
    )
    sizes = col("size"), col("pivot_size")
    return text_pairs_df.filter(settings.is_reached(least(*sizes), *sizes)).mapInArrow(
        verify_pairs, "node long, pivot long"
    )


def _filter_unresolved_buckets(
    members_df: DataFrame, **aggregates: Column
) -> DataFrame:
    """Return the members of buckets with more than one ``root``, adding any per-bucket ``aggregates``."""
    has_multiple_roots = F.min("root") != F.max("root")
    return with_group_aggregates(
        members_df,
        "bucket",
        "node",
        having="is_mixed",
        is_mixed=has_multiple_roots,
        **aggregates,
    ).drop("is_mixed")


def _filter_by_shared_shingles(
    texts_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return ``node``, ``size`` and ``shared`` for nodes sharing enough shingles with all other clusters combined."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hashes, offsets = settings.units(block["text"])
            exploded = block.select(["node", "root", "size"]).take(
                offsets_to_segment_ids(offsets)
            )
            yield exploded.append_column("unit", pa.array(hashes.view(np.int64)))

    shingles_df = texts_df.mapInArrow(
        explode_shingles, "node long, root long, size long, unit long"
    )
    shared_df = with_group_aggregates(
        shingles_df,
        "unit",
        "node",
        having="is_mixed",
        is_mixed=F.min("root") != F.max("root"),
    )
    counts_df = shared_df.groupBy("node", "size").agg(count("*").alias("shared"))
    return counts_df.filter(
        settings.is_reached(col("shared"), col("size"), col("shared"))
    )


def _filter_by_similarity_bound(
    members_df: DataFrame, texts_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    """Return the members whose upper bound on similarity within their bucket meets the threshold.

    The bound assumes a match that has all of the member's shared shingles and the bucket's minimum of unshared ones.
    """
    candidates_df = texts_df.join(members_df.select("node", "root").distinct(), "node")
    counts_df = members_df.join(
        materialise_compactly(
            _filter_by_shared_shingles(candidates_df, settings), "shared-shingles"
        ),
        "node",
    )
    bounds_df = _filter_unresolved_buckets(
        counts_df, fewest_own=F.min(col("size") - col("shared"))
    )
    best_match_size = col("shared") + col("fewest_own")
    return bounds_df.filter(
        settings.is_reached(col("shared"), col("size"), best_match_size)
    ).select(*members_df.columns)


def _tiles(texts_df: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each ``region`` into blocks and replicate texts for each (``upper``, ``lower``) block pair to compare.

    The region's largest cluster gets negative block ids and is never compared with itself.
    """
    loads_df = aggregate_by_key(
        texts_df,
        ["region", "root"],
        "node",
        load=F.sum(greatest("size", lit(_MIN_TILE_LOAD))),
    )
    regions_df = loads_df.groupBy("region").agg(
        bit_or("salts").alias("salts"),
        max_by("root", struct("load", "root")).alias("main_root"),
        ceil(F.max("load") / tile_shingles).alias("main_blocks"),
        ceil((F.sum("load") - F.max("load")) / tile_shingles).alias("blocks"),
    )
    replicated_df = join_aggregates(
        texts_df, regions_df.filter("blocks > 0"), "region", "node"
    ).selectExpr(
        "*",
        "IF(root = main_root, -1 - pmod(hash(node), main_blocks), pmod(hash(node), blocks)) AS block",
        "explode(sequence(IF(root = main_root, 0, -main_blocks), blocks - 1)) AS partner",
    )
    return replicated_df.selectExpr(
        "region",
        "greatest(block, partner) AS upper",
        "least(block, partner) AS lower",
        "block",
        "root",
        "text",
    )


def _find_edges_in_tiles(
    tiles_df: DataFrame, settings: SimilaritySettings
) -> DataFrame:
    def compare_blocks(tile: pa.Table) -> pa.Table:
        hashes, offsets = settings.units(tile["text"].combine_chunks())
        sizes = np.diff(offsets)
        row_ids = offsets_to_segment_ids(offsets)
        roots = tile["root"].to_numpy()
        is_upper, is_lower = (
            tile["block"].to_numpy() == tile[side].to_numpy()
            for side in ("upper", "lower")
        )
        # Compute all overlaps as a product of incidence matrices, with one column per shingle found in multiple texts.
        order = np.argsort(hashes)
        _, doc_freq = np.unique(hashes[order], return_counts=True)
        row_ids = row_ids[order][np.repeat(doc_freq > 1, doc_freq)]
        column_offsets = lengths_to_offsets(doc_freq[doc_freq > 1])
        overlap = np.zeros((is_upper.sum(), is_lower.sum()))
        for start in range(0, len(column_offsets) - 1, _BATCH_COLUMNS):
            batch_offsets = column_offsets[start : start + _BATCH_COLUMNS + 1]
            incidence = np.zeros((len(sizes), len(batch_offsets) - 1), np.float32)
            incidence[
                row_ids[batch_offsets[0] : batch_offsets[-1]],
                offsets_to_segment_ids(batch_offsets),
            ] = 1
            overlap += incidence[is_upper] @ incidence[is_lower].T
        rows, columns = np.nonzero(
            settings.is_reached(overlap, sizes[is_upper, None], sizes[is_lower])
        )
        nodes, new_roots = contract_edges(
            roots[is_upper][rows], roots[is_lower][columns]
        )
        return pa.table({"node": nodes, "root": new_roots}).filter(nodes != new_roots)

    return tiles_df.groupBy("region", "upper", "lower").applyInArrow(
        compare_blocks, "node long, root long"
    )


def _find_cluster_roots(
    keyed_df: DataFrame,
    nodes_df: DataFrame,
    settings: SimilaritySettings,
    tile_shingles: int,
) -> DataFrame:
    members_df = materialise_compactly(_get_bucket_members(nodes_df), "members")
    candidate_ids_df = members_df.selectExpr(
        "explode(array(node, pivot)) AS node"
    ).distinct()
    candidates_df = broadcast_if_small(
        nodes_df.join(candidate_ids_df, "node").select("first.key", "node", "size"),
        "candidates",
    )
    texts_df = materialise(
        keyed_df.join(candidates_df, "key").select("node", "size", "text").distinct(),
        "candidate-texts",
    )
    roots_df = find_component_roots(_find_pivot_edges(members_df, texts_df, settings))

    unresolved_df = materialise_compactly(
        _filter_unresolved_buckets(with_root(members_df, roots_df)), "unsettled"
    )
    if not unresolved_df.isEmpty():
        unresolved_df = materialise_compactly(
            _filter_by_similarity_bound(unresolved_df, texts_df, settings), "linkable"
        )
    if unresolved_df.isEmpty():
        return roots_df
    # Merge overlapping buckets into regions so that each pair is compared once rather than once per band.
    regions_df = find_component_roots(unresolved_df.select("node", "pivot"))
    region_texts_df = with_root(
        unresolved_df.select("node", "root").distinct(), regions_df, "region"
    ).join(texts_df, "node")
    tiles_df = _tiles(materialise(region_texts_df, "regions"), tile_shingles)
    return find_component_roots(
        roots_df.union(_find_edges_in_tiles(tiles_df, settings))
    )


def _cluster_documents(
    keyed_df: DataFrame, settings: SimilaritySettings, tile_shingles: int
) -> DataFrame:
    """Return each row's ``key``, the key of its cluster's representative (``keeper``) and ``class_size``."""
    sketches_df = materialise(_compute_sketches(keyed_df, settings), "sketches")
    min_key = F.min(struct(isnull("key.doc_id").alias("lacks_id"), "key"))
    distinct_df = aggregate_by_key(
        sketches_df,
        "digest",
        "key",
        first=min_key,
        copies=count("*"),
        size=F.max("size"),
        buckets=any_value("buckets"),
    )
    nodes_df = materialise(
        distinct_df.withColumn("node", monotonically_increasing_id()), "nodes"
    )
    roots_df = _find_cluster_roots(keyed_df, nodes_df, settings, tile_shingles)
    clusters_df = with_group_aggregates(
        with_root(nodes_df, roots_df),
        "root",
        "node",
        keeper=F.min("first").key,
        class_size=F.sum("copies"),
    )
    return join_aggregates(sketches_df, clusters_df, "digest", "key").select(
        "key", "keeper", "class_size"
    )


def find_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = DEFAULT_SIMILARITY,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` (in rows) and a ``kept`` flag for each input row.

    A cluster is a connected component of the verified edges. Its smallest ``doc_id`` is the ``class_id`` and is kept.
    Texts are split on ASCII punctuation and whitespace, with A-Z lower-cased, and shingles are compared by 64-bit
    hashes. A text without words matches only its exact duplicates, so all null and empty texts form one cluster.
    Null ids sort last. Duplicate rows get identical results, and texts that share an id are clustered independently.
    """
    return _cluster_documents(
        with_document_key(docs), settings, tile_shingles
    ).selectExpr(
        "key.doc_id", "keeper.doc_id AS class_id", "class_size", "key = keeper AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimilaritySettings = DEFAULT_SIMILARITY,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return exactly one unchanged row per cluster, even if the representative's id and text occur in several rows."""
    keyed_df = with_document_key(docs)
    clustered_df = _cluster_documents(keyed_df, settings, tile_shingles).filter(
        "class_size > 1"
    )
    counts_df = clustered_df.groupBy("key", expr("key = keeper AS kept")).count()
    duplicates_df = broadcast_if_small(
        counts_df.filter("NOT kept OR count > 1").select("key", "kept"), "surplus"
    )
    deduplicated_df = keyed_df.join(duplicates_df, "key", "left_anti")
    repeated_keys_df = duplicates_df.filter("kept")
    if not repeated_keys_df.isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            keyed_df.join(repeated_keys_df, "key", "left_semi").dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")
