"""Near-duplicate detection using weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity.

Each additional copy of a text lowers the IDF of its shingles, but not the IDF of edits unique to one copy. With TF-IDF
alone, the similarity of two texts would therefore drop as their cluster grows. Documents are also sketched and compared
using raw shingle counts, which are independent of the corpus, and a match on either measure creates an edge.

1. Collapse exact duplicates to their minimum id.
2. Prune documents with too much weight in unique shingles (found in no other document) to reach the threshold.
3. Compute MinHash signatures and apply LSH banding. Documents that agree on a band share a bucket.
4. Compare each bucket's most central document, its pivot, with its candidate group: the other documents in all buckets
   with that pivot. Compute connected components from these edges. This resolves true near duplicates in linear time.
5. If a candidate group spans several components, compare documents outside the largest with every candidate that
   passes the length and shared-weight bounds. Comparisons run in bounded-size tiles, so buckets need no size cap and
   no match within a bucket is missed.

Tasks emit only edges between different components, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rarelens.execution import materialize, releases_scratch, session_setting
from rarelens.llm.batches import rows_to_arrow_table
from rarelens.llm.components import connected_components
from rarelens.llm.corpus import deduplicate_by_doc_id, sanitized_text, text_digest
from rarelens.llm.shingle_weights import ShingleVector, WeightingConfig, map_vectors
from rarelens.llm.tokens import mix64, counts_to_offsets, concat_ranges
from rarelens.llm.weighted_minhash import WeightedSampler
from rarelens.operators.joins import broadcast_if_small, join_lookup

# Tolerance for float32 weights, so that a similarity exactly at the threshold still passes.
EPSILON = 1e-6

# Minimum size of a document when sizing tiles, since a tile's cost also grows with its number of document pairs.
MIN_EFFECTIVE_SIZE = 500

_SIMILARITY_MEASURES = ("counts", "weights")
_VECTOR_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "novelty": pa.float64(),
        "size": pa.int64(),
        "shingles": pa.binary(),
        "weights": pa.binary(),
        "shared_weights": pa.float64(),
        "total_weights": pa.float64(),
        "counts": pa.binary(),
        "shared_counts": pa.float64(),
        "total_counts": pa.float64(),
        "buckets": pa.list_(pa.int64()),
    }
)
_EDGE_SCHEMA = pa.schema({"left": pa.int64(), "right": pa.int64()})


@dataclass(frozen=True)
class MatchingConfig:
    """Documents match if their weighted Jaccard similarity, by TF-IDF or by counts, is at least ``threshold``.

    LSH misses a pair with similarity ``s`` with probability ``(1 - s ** band_samples) ** n_bands``: with the
    defaults, 7e-5 at the threshold and 5e-10 at 0.9. ``tile_shingles`` controls the memory used per comparison
    step and does not affect the result.
    """

    threshold: float = 0.8
    n_bands: int = 24
    band_samples: int = 5
    tile_shingles: int = 100_000
    weighting: WeightingConfig = WeightingConfig()


@releases_scratch
def near_duplicate_classes(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id`` and ``is_duplicate``.

    A class is a connected component of matching documents. Its id is its minimum ``doc_id``, and all other members
    are duplicates. Texts are never truncated. Texts without words match only identical texts, and null is treated as
    empty. Rows with a null id are dropped, the rest are deduplicated by id, and other columns are ignored.
    Empty input produces empty output.
    """
    texts = deduplicate_by_doc_id(
        docs.select(F.col("doc_id").cast("long"), sanitized_text())
    )
    digests = materialize(
        texts.select(
            "doc_id",
            text_digest().alias("digest"),
            F.octet_length("text").alias("bytes"),
        )
    )
    n_documents, n_bytes = digests.agg(F.count("*"), F.sum("bytes")).first()
    duplicate_digests = (
        digests.groupBy("digest")
        .agg(F.min("doc_id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    canonical_ids = join_lookup(
        digests, duplicate_digests.drop("n"), ["digest"], "left"
    ).select("doc_id", F.coalesce("original", "doc_id").alias("original"))

    vectors = _build_sketched_vectors(
        texts,
        canonical_ids.where("doc_id != original"),
        (n_documents, n_bytes or 0),
        matching,
    )
    classes = _find_duplicate_components(vectors, matching).withColumnRenamed(
        "doc_id", "original"
    )
    class_id = F.coalesce("component", "original")
    return join_lookup(
        canonical_ids, classes, ["original"], "left", n_lookup=classes.count()
    ).select(
        "doc_id",
        class_id.alias("class_id"),
        (F.col("doc_id") != class_id).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep the row with the minimum id in each class from `near_duplicate_classes`, preserving all columns."""
    duplicates = (
        near_duplicate_classes(docs, matching).where("is_duplicate").select("doc_id")
    )
    return deduplicate_by_doc_id(docs).join(
        broadcast_if_small(duplicates, duplicates.count()), "doc_id", "left_anti"
    )


def _build_sketched_vectors(
    texts: DataFrame,
    exact_duplicates: DataFrame,
    size: tuple[int, int],
    matching: MatchingConfig,
) -> DataFrame:
    """Compute weights and LSH ``buckets`` for each distinct text with enough shared shingles to have a match.

    ``novelty`` is the text's ratio of unique to shared shingles.
    """
    samplers: list[WeightedSampler] = []

    def sketch(vectors: Iterator[ShingleVector]) -> pa.Table:
        rows = []
        for doc_id, shingles, weights, unique_weight, counts, n_unique in vectors:
            n_shared = counts.sum(dtype=np.float64)
            if n_shared == 0 or n_shared < (matching.threshold - EPSILON) * (
                n_shared + n_unique
            ):
                continue
            if not samplers:
                samplers.append(
                    WeightedSampler(matching.n_bands * matching.band_samples)
                )
            features = np.append(shingles, mix64(np.array([doc_id])))
            measures = []
            buckets = []
            for shared_values, unique_total in (
                (weights, unique_weight),
                (counts, n_unique),
            ):
                values = np.append(shared_values, float(unique_total))
                measures += [
                    shared_values.tobytes(),
                    shared_values.sum(dtype=np.float64),
                    values.sum(dtype=np.float64),
                ]
                buckets.append(
                    samplers[0].band_keys(
                        features[values > 0], values[values > 0], matching.n_bands
                    )
                )
            novelty = n_unique / n_shared
            rows.append(
                (
                    doc_id,
                    novelty,
                    len(shingles),
                    shingles.tobytes(),
                    *measures,
                    np.union1d(*buckets),
                )
            )
        return rows_to_arrow_table(rows, _VECTOR_SCHEMA)

    vectors = map_vectors(
        texts,
        exact_duplicates,
        size,
        matching.weighting,
        sketch,
        from_arrow_schema(_VECTOR_SCHEMA),
    )
    # The postings shuffle files dominate disk usage, so clean them up without waiting for garbage collection.
    with session_setting(
        texts.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(vectors)


def _find_duplicate_components(
    vectors: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Return the ``component`` of each ``doc_id`` connected to a smaller id through matches within buckets."""
    candidate_groups = materialize(_build_candidate_groups(vectors, matching))
    components = connected_components(
        _compare(_build_pivot_tiles(candidate_groups), vectors, matching)
    )
    unresolved = materialize(
        _find_unresolved_candidates(candidate_groups, components, vectors, matching)
    )
    component_merges = connected_components(
        _compare(_build_remaining_tiles(unresolved, matching), vectors, matching)
    )

    members = components.where("doc_id != component").toDF("member", "doc_id")
    merged = join_lookup(
        members, component_merges, ["doc_id"], "left", n_lookup=component_merges.count()
    )
    return component_merges.union(
        merged.select("member", F.coalesce("component", "doc_id"))
    )


def _build_candidate_groups(vectors: DataFrame, matching: MatchingConfig) -> DataFrame:
    """Return (``pivot``, ``doc_id``) pairs, deduplicated across bands; ``n`` is the size of their largest bucket.

    The pivot has the lowest novelty in its bucket, so a document too novel to match it cannot match any other member.
    """
    members = vectors.select(
        "doc_id", "novelty", _effective_size(), F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min(F.struct("novelty", "doc_id")).alias("pivot"),
        _n_chunks(F.sum("size"), matching).alias("n_chunks"),
        F.count("*").alias("n"),
    )
    candidates = join_lookup(members, buckets.where("n > 1"), ["bucket"]).where(
        "doc_id != pivot.doc_id"
    )
    return (
        candidates.where(_may_match(F.expr("novelty + pivot.novelty"), matching))
        .groupBy(F.col("pivot.doc_id").alias("pivot"), "doc_id")
        .agg(_chunk_id(F.max("n_chunks")).alias("chunk"), F.max("n").alias("n"))
    )


def _build_pivot_tiles(candidate_groups: DataFrame) -> DataFrame:
    """Build one tile per pivot and chunk of its candidates. Each document starts as its own component (``party``)."""
    assignments = F.expr(
        "stack(2, pivot, true, false, doc_id, false, true) as (doc_id, on_left, on_right)"
    )
    tiles = candidate_groups.select(
        F.xxhash64("pivot", "chunk").alias("tile"), assignments
    ).distinct()
    return tiles.withColumn("party", F.col("doc_id"))


def _find_unresolved_candidates(
    candidate_groups: DataFrame,
    components: DataFrame,
    vectors: DataFrame,
    matching: MatchingConfig,
) -> DataFrame:
    """Find viable candidates ``outside`` each group's largest component and their potential matches (``opposite``).

    At threshold t, a matching pair overlaps by at least t / (1 + t) of its combined total weight. ``need`` is each
    document's share of that overlap, and its remaining shared weight, ``spare``, must cover the other's ``need``.
    """
    threshold = matching.threshold - EPSILON
    bounds = []
    bound_aggs = []
    for name in _SIMILARITY_MEASURES:
        required = F.col(f"total_{name}") * (threshold / (1 + threshold))
        bounds += [
            required.alias(f"need_{name}"),
            (F.col(f"shared_{name}") - required).alias(f"spare_{name}"),
        ]
        bound_aggs += [
            F.min(f"need_{name}").alias(f"need_{name}"),
            F.max(f"spare_{name}").alias(f"spare_{name}"),
        ]
    best_bounds = F.struct(*bound_aggs).alias("best")
    within_bounds = F.expr(
        " or ".join(
            f"spare_{m} >= best.need_{m} and best.spare_{m} >= need_{m}"
            for m in _SIMILARITY_MEASURES
        )
    )

    doc_bounds = vectors.join(components, "doc_id", "left").select(
        "doc_id",
        _effective_size(),
        F.coalesce("component", "doc_id").alias("party"),
        *bounds,
    )
    members = materialize(
        candidate_groups.where("n > 2")
        .select("pivot", "doc_id")
        .join(doc_bounds, "doc_id")
    )
    component_stats = members.groupBy("pivot", "party").agg(
        F.sum("size").alias("size"), *bound_aggs
    )
    group_stats = component_stats.groupBy("pivot").agg(
        F.max(F.struct("size", "party"))["party"].alias("main_party"),
        F.count("*").alias("n_parties"),
        best_bounds,
    )
    candidates = (
        join_lookup(members, group_stats.where("n_parties > 1"), ["pivot"])
        .where(within_bounds)
        .drop("best")
    )
    candidates = candidates.withColumn("outside", F.expr("party != main_party"))
    with_outside_bounds = join_lookup(
        candidates,
        candidates.where("outside").groupBy("pivot").agg(best_bounds),
        ["pivot"],
    )
    sides = with_outside_bounds.select(
        "pivot", "doc_id", "party", "size", "outside", within_bounds.alias("opposite")
    )
    return sides.where("outside or opposite")


def _build_remaining_tiles(
    unresolved: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Tile the cross product of each group's ``outside`` and ``opposite`` documents, covering each pair once."""
    outside = F.col("outside")
    opposite = F.col("opposite")
    grids = unresolved.groupBy("pivot").agg(
        _n_chunks(F.sum(F.when(outside, F.col("size"))), matching).alias("n_rows"),
        _n_chunks(F.sum(F.when(opposite, F.col("size"))), matching).alias("n_columns"),
    )
    row = _chunk_id(F.col("n_rows"))
    column = _chunk_id(F.col("n_columns"))
    n_columns = F.col("n_columns")
    column_cells = F.sequence(
        column, (F.col("n_rows") - 1) * n_columns + column, n_columns
    )
    row_cells = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
    cells = (
        F.when(~opposite, row_cells)
        .when(~outside, column_cells)
        .otherwise(F.array_union(row_cells, column_cells))
    )
    assignments = join_lookup(
        unresolved, grids.where("n_columns > 0"), ["pivot"]
    ).withColumn("cell", F.explode(cells))
    return assignments.select(
        F.xxhash64("pivot", "cell").alias("tile"),
        "doc_id",
        "party",
        (outside & (F.expr("cell div n_columns") == row)).alias("on_left"),
        (opposite & (F.col("cell") % n_columns == column)).alias("on_right"),
    )


def _effective_size() -> Column:
    return F.greatest("size", F.lit(MIN_EFFECTIVE_SIZE)).alias("size")


def _may_match(combined_novelty: Column, matching: MatchingConfig) -> Column:
    """Check whether a pair could match if it differed only in unique shingles, which have the highest IDF."""
    return 1 / (1 + combined_novelty) >= matching.threshold - EPSILON


def _n_chunks(n_shingles: Column, matching: MatchingConfig) -> Column:
    return F.ceil(n_shingles / matching.tile_shingles)


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("doc_id"), n_chunks)


def _compare(
    seats: DataFrame, vectors: DataFrame, matching: MatchingConfig
) -> DataFrame:
    """Join document vectors to the tile assignments in ``seats`` and return the edges found in each tile."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        return rows_to_arrow_table(
            list(_spanning_edges(tile.sort_by("doc_id"), matching.threshold - EPSILON)),
            _EDGE_SCHEMA,
        )

    seats = materialize(seats)
    tiled_vectors = vectors.drop("buckets").join(
        broadcast_if_small(seats, seats.count()), "doc_id"
    )
    return materialize(
        tiled_vectors.groupBy("tile").applyInArrow(
            compare_tile, from_arrow_schema(_EDGE_SCHEMA)
        )
    )


def _spanning_edges(tile: pa.Table, threshold: float) -> Iterator[tuple[int, int]]:
    """Yield edges between the components of matching left and right documents, skipping those already connected."""
    component_ids, sizes, on_left, on_right = (
        tile[name].to_numpy() for name in ("party", "size", "on_left", "on_right")
    )
    measures = [
        (
            np.frombuffer(b"".join(tile[name].to_pylist()), np.float32),
            tile[f"shared_{name}"].to_numpy(),
            tile[f"total_{name}"].to_numpy(),
        )
        for name in _SIMILARITY_MEASURES
    ]
    shingles = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
    distinct_shingles, shingle_codes = np.unique(shingles, return_inverse=True)
    offsets = counts_to_offsets(sizes)
    labels = component_ids.copy()
    dense_weights = np.zeros(len(distinct_shingles), np.float32)

    for left, (weights, shared, totals) in product(np.flatnonzero(on_left), measures):
        max_overlap = np.minimum(shared, shared[left])
        max_similarity = max_overlap / (totals[left] + totals - max_overlap)
        candidates = np.flatnonzero(
            on_right & (labels != labels[left]) & (max_similarity >= threshold)
        )
        if len(candidates) == 0:
            continue
        left_slice = slice(offsets[left], offsets[left + 1])
        right_indices = concat_ranges(offsets[candidates], sizes[candidates])
        dense_weights[shingle_codes[left_slice]] = weights[left_slice]
        min_weights = np.minimum(
            dense_weights[shingle_codes[right_indices]], weights[right_indices]
        )
        dense_weights[shingle_codes[left_slice]] = 0
        overlap = np.add.reduceat(
            min_weights, counts_to_offsets(sizes[candidates])[:-1], dtype=np.float64
        )
        matches = candidates[
            overlap >= threshold * (totals[left] + totals[candidates] - overlap)
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[left]
        yield from (
            (component_ids[left], component_ids[right])
            for right in matches[first_indices]
        )
