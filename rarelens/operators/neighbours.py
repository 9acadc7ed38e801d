"""Exact and approximate k-nearest-neighbour search among the rows of a table.

The approximate search partitions the rows into small cells with a hierarchical k-means tree, and compares each row only
with its nearest few cells. Rows traverse the tree level by level and are compared only with the children of their
current cells, so the work per row grows with the tree's depth. The upper levels have few centroids, which are broadcast
to avoid a shuffle; at lower levels the centroids stay distributed and are never collected.

The exact search uses a tree of depth zero, which is a single cell. In high dimensions no bound prunes a useful fraction
of the pairs, so it takes quadratic time and is suitable for up to a few million rows.

Both searches split large cells into blocks of bounded size. Each task multiplies a block of query rows (``visitors``)
by a block of candidate rows (``stored``) and emits only each query's top matches. A row is shuffled once per block of
the other side, so only enough blocks to keep the cores busy are created, unless the block size limit requires more.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarelens.execution import materialize, run_concurrently
from rarelens.functions.draws import uniform
from rarelens.functions.values import feature_array
from rarelens.operators.joins import broadcast_if_small
from rarelens.operators.scaling import Scaling

# Sample size per centroid and iteration count for k-means. Only training is sampled; every row is still searched.
SAMPLE_ROWS_PER_CENTROID = 100
KMEANS_ITERATIONS = 6

# Number of distances a task holds in memory at a time.
TILE_SIZE = 500_000

# Rounding tolerance for distances computed by matrix product; borderline pairs are then recomputed directly.
FLOAT64_TOLERANCE = 1e-12

# The equivalent for single precision, which is used only to prune pairs that are clearly too far apart.
FLOAT32_TOLERANCE_PER_FEATURE = 1e-6

# Number of candidate rows compared with a tile of query rows at a time.
ROWS_PER_CHUNK = 1024

# Cells are not split into blocks smaller than this just to increase parallelism.
MIN_BLOCK_ROWS = 4096
TASKS_PER_CORE = 3

# Each centroid takes about 250 bytes.
MAX_BROADCAST_CENTRES = 65_536

_ASSIGNMENT_SCHEMA = "id bigint, point array<double>, cells array<bigint>"
_CENTROID_SCHEMA = "id bigint, point array<double>, cell bigint"
_MATCH_SCHEMA = "id bigint, neighbour_id bigint, distance double"

_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchConfig:
    """Search parameters. Each query searches ``probes`` cells per tree level, or all rows if ``probes`` is None.

    A cell has up to ``branches`` children, and leaf cells hold about ``cell_rows`` rows. Each task holds two
    blocks of up to about ``block_rows`` rows.
    """

    probes: int | None
    cell_rows: int = 512
    branches: int = 256
    block_rows: int = 200_000

    def depth(self, n_rows: int) -> int:
        """Return the number of tree levels needed for ``n_rows`` rows."""
        return (
            math.ceil(math.log(max(n_rows / self.cell_rows, 1), self.branches))
            if self.probes
            else 0
        )


EXACT = SearchConfig(probes=None)
APPROXIMATE = SearchConfig(probes=4)
SEARCH_CONFIGS = {"exact": EXACT, "approximate": APPROXIMATE}


@dataclass(frozen=True)
class _MetricSpace:
    """Standardizes features for distance computation. A constant feature has a scale factor of 0."""

    origin: np.ndarray
    factors: np.ndarray

    @classmethod
    def of(cls, scaling: Scaling) -> _MetricSpace:
        return cls(
            np.array([mean or 0.0 for mean in scaling.means.values()]),
            np.array(list(scaling.factors.values())),
        )

    def points(self, table: pa.Table) -> np.ndarray:
        return (
            table["point"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(self.origin))
        )

    def scaled(self, points: np.ndarray) -> np.ndarray:
        return (points - self.origin) * self.factors


def find_nearest_neighbours(
    df: DataFrame, scaling: Scaling, k: int = 5, search: SearchConfig = EXACT
) -> DataFrame:
    """Return up to k nearest other rows for each ``id``, as ``neighbour_rank``, ``neighbour_id`` and ``distance``.

    Rows must have no missing features. Distance is Euclidean after dividing each feature by its standard deviation in
    ``scaling``, and ties are broken by smaller id. The input is scanned several times, so pass a materialized table.
    """
    spark = df.sparkSession
    space = _MetricSpace.of(scaling)
    points_df = df.select("id", feature_array(scaling.features).alias("point"))
    # Among rows with duplicate feature vectors, only the k + 1 smallest ids can ever be selected as neighbours.
    duplicate_rank = F.row_number().over(Window.partitionBy("point").orderBy("id"))
    candidates_df = materialize(
        points_df.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    stored, visitors = (
        side_df.withColumn("cells", F.expr("array(0L)"))
        for side_df in (candidates_df, points_df)
    )

    depth = search.depth(candidates_df.count())
    for level in range(depth):
        grid = _GridPartitioner(search.block_rows, search.branches**level)
        centroids_df = materialize(
            _compute_child_centroids(
                _explode_cells(stored), space, search, depth - level, k, grid.max_cells
            )
        )
        if centroids_df.count() <= MAX_BROADCAST_CENTRES:
            assign_cells = partial(
                _assign_child_cells_broadcast,
                centres=spark.sparkContext.broadcast(centroids_df.toArrow()),
                space=space,
            )
        else:
            assign_cells = partial(
                _assign_child_cells, centres=centroids_df, space=space, grid=grid
            )
        stored, visitors = run_concurrently(
            spark,
            partial(assign_cells, stored, 1),
            partial(assign_cells, visitors, search.probes * depth),
        )
    grid = _GridPartitioner(search.block_rows, search.branches**depth)
    find_neighbours = partial(_find_local_neighbours, space=space, k=k, skip_self=True)
    return _select_top_k(
        grid.match(_explode_cells(visitors), _explode_cells(stored), find_neighbours), k
    )


def _explode_cells(placed: DataFrame) -> DataFrame:
    return placed.select("id", "point", F.explode("cells").alias("cell"))


@dataclass(frozen=True)
class _GridPartitioner:
    """Partitions each of up to ``max_cells`` cells into a grid of query blocks (lanes) by candidate blocks (shards)."""

    block_rows: int
    max_cells: int

    def match(
        self, visitors: DataFrame, stored: DataFrame, compare: Callable[..., pa.Table]
    ) -> DataFrame:
        """Compare every query block with every candidate block in the same ``cell``."""
        grid_size = math.ceil(
            math.sqrt(
                TASKS_PER_CORE * visitors.sparkSession.sparkContext.defaultParallelism
            )
        )
        n_parallel_blocks = F.least(
            F.ceil(F.count("*") / MIN_BLOCK_ROWS), F.lit(grid_size)
        )
        n_blocks = F.greatest(F.ceil(F.count("*") / self.block_rows), n_parallel_blocks)
        lane_counts_df = visitors.groupBy("cell").agg(n_blocks.alias("lanes"))
        shard_counts_df = stored.groupBy("cell").agg(n_blocks.alias("shards"))
        block_counts_df = broadcast_if_small(
            lane_counts_df.join(shard_counts_df, "cell"), self.max_cells
        )

        def assign_blocks(
            df: DataFrame, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            block_exprs = (
                f"pmod(xxhash64(id), {hash_axis}s) as {hash_axis}",
                f"explode(sequence(0L, {replica_axis}s - 1)) as {replica_axis}",
            )
            return df.join(block_counts_df, "cell").selectExpr(
                "id", "point", "cell", *block_exprs
            )

        left = assign_blocks(visitors, "lane", "shard").groupBy("cell", "lane", "shard")
        right = assign_blocks(stored, "shard", "lane").groupBy("cell", "lane", "shard")
        return left.cogroup(right).applyInArrow(
            lambda queries, candidates: compare(queries, candidates), _MATCH_SCHEMA
        )


def _compute_child_centroids(
    stored: DataFrame,
    space: _MetricSpace,
    search: SearchConfig,
    remaining_levels: int,
    k: int,
    max_cells: int,
) -> DataFrame:
    """Cluster a bounded sample of each ``cell``. A centroid's ``id`` identifies a child cell with more than k rows."""
    n_centroids = F.least(
        F.ceil(F.pow(F.count("*") / search.cell_rows, 1 / remaining_levels)),
        F.lit(search.branches),
    )
    cell_sizes_df = stored.groupBy("cell").agg(
        F.count("*").alias("n_rows"), n_centroids.alias("n_centres")
    )
    randomized_df = stored.join(
        broadcast_if_small(cell_sizes_df, max_cells), "cell"
    ).withColumn("draw", uniform("centres", 0))
    sample_df = randomized_df.filter(
        f"draw < n_centres * {SAMPLE_ROWS_PER_CENTROID} / n_rows"
    )

    def cluster_cell(cell: pa.Table) -> pa.Table:
        parent_id = cell["cell"][0].as_py()
        points = space.points(cell.sort_by("draw"))
        centroids = _fit_kmeans(
            points, space, cell["n_centres"][0].as_py(), 2 * (k + 1)
        )
        child_ids = parent_id * search.branches + np.arange(len(centroids))
        return pa.table(
            {
                "id": child_ids,
                "point": list(centroids),
                "cell": np.full(len(centroids), parent_id),
            }
        )

    return sample_df.groupBy("cell").applyInArrow(cluster_cell, _CENTROID_SCHEMA)


def _fit_kmeans(
    points: np.ndarray, space: _MetricSpace, n_centroids: int, min_cluster_size: int
) -> np.ndarray:
    """Return unscaled centroids of clusters with at least ``min_cluster_size`` points, or one centroid if none has."""
    scaled = space.scaled(points)

    def assign_clusters(centroids: np.ndarray) -> np.ndarray:
        tiles = np.array_split(
            scaled, math.ceil(len(points) * len(centroids) / TILE_SIZE)
        )
        return np.concatenate(
            [
                _squared_distances(tile, space.scaled(centroids)).argmin(axis=1)
                for tile in tiles
            ]
        )

    centroids = points[:n_centroids]
    for _ in range(KMEANS_ITERATIONS):
        assignments = assign_clusters(centroids)
        centroids = np.array(
            [
                points[assignments == cluster].mean(axis=0)
                for cluster in np.unique(assignments)
            ]
        )
    sizes = np.bincount(assign_clusters(centroids), minlength=len(centroids))
    return (
        centroids[sizes >= min_cluster_size]
        if sizes.max() >= min_cluster_size
        else centroids[:1]
    )


def _assign_child_cells(
    placed: DataFrame,
    n_cells: int,
    centres: DataFrame,
    space: _MetricSpace,
    grid: _GridPartitioner,
) -> DataFrame:
    """Assign each point to the ``n_cells`` nearest children of its current ``cells``."""
    matches_df = grid.match(
        _explode_cells(placed),
        centres,
        partial(_find_local_neighbours, space=space, k=n_cells, skip_self=False),
    )
    assignments_df = (
        _select_top_k(matches_df, n_cells)
        .groupBy("id")
        .agg(F.collect_list("neighbour_id").alias("cells"))
    )
    return materialize(placed.drop("cells").join(assignments_df, "id"))


def _assign_child_cells_broadcast(
    placed: DataFrame, n_cells: int, centres: Broadcast[pa.Table], space: _MetricSpace
) -> DataFrame:
    """Shuffle-free variant of `_assign_child_cells` for levels whose centroids are small enough to broadcast."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent_ids = centres.value["cell"].to_numpy()
        for batch in batches:
            indexed_points = pa.table(
                {"id": np.arange(len(batch)), "point": batch["point"]}
            )
            cells = batch["cells"].flatten().to_numpy()
            row_indices = batch["cells"].value_parent_indices().to_numpy()
            matches = []
            for cell in np.unique(cells):
                cell_points = indexed_points.take(row_indices[cells == cell])
                children = centres.value.filter(parent_ids == cell)
                matches.append(
                    _find_local_neighbours(
                        cell_points, children, space, n_cells, skip_self=False
                    )
                )
            query_idx, child_ids, _ = _first(
                *(column.to_numpy() for column in pa.concat_tables(matches).columns),
                n_cells,
            )
            nearest_cells = pa.ListArray.from_arrays(
                np.searchsorted(query_idx, np.arange(len(batch) + 1)), child_ids
            )
            yield batch.drop_columns("cells").append_column("cells", nearest_cells)

    return materialize(placed.mapInArrow(assign_cells, _ASSIGNMENT_SCHEMA))


def _find_local_neighbours(
    visitors: pa.Table, stored: pa.Table, space: _MetricSpace, k: int, skip_self: bool
) -> pa.Table:
    """Return the k nearest candidates for each query row, excluding the row's own id if ``skip_self`` is set."""
    id_order = np.argsort(stored["id"].to_numpy())
    candidate_ids = stored["id"].to_numpy()[id_order]
    candidates = space.points(stored)[id_order]
    bound_matrix = _build_lower_bound_matrix(space.scaled(candidates))
    matches = []
    for tile in _iter_tiles(visitors, min(len(stored), ROWS_PER_CHUNK)):
        query_ids = tile["id"].to_numpy()
        queries = space.points(tile)
        query_idx, candidate_idx, distance = _find_nearest_pairs(
            queries, candidates, bound_matrix, space, k + skip_self
        )
        if skip_self:
            not_self = query_ids[query_idx] != candidate_ids[candidate_idx]
            query_idx, candidate_idx, distance = _first(
                query_idx[not_self], candidate_idx[not_self], distance[not_self], k
            )
        matches.append(
            pa.table(
                {
                    "id": query_ids[query_idx],
                    "neighbour_id": candidate_ids[candidate_idx],
                    "distance": distance,
                }
            )
        )
    return pa.concat_tables(matches).combine_chunks()


def _find_nearest_pairs(
    queries: np.ndarray,
    candidates: np.ndarray,
    bound_matrix: np.ndarray,
    space: _MetricSpace,
    count: int,
) -> _Pairs:
    """Find each query's ``count`` nearest candidates, pruning each chunk against the best distances found so far."""
    scaled = space.scaled(queries)
    augmented_queries = np.column_stack([scaled, np.ones(len(queries))]).astype(
        np.float32
    )
    norm_bounds = _squared_norm_lower_bounds(scaled)
    matches = []
    n_unranked = 0
    thresholds = np.full((len(queries), 1), np.inf, np.float32)
    # A smaller first chunk initializes the pruning thresholds for the full-size chunks.
    for start, end in pairwise(
        [
            0,
            *range(ROWS_PER_CHUNK // 2, len(candidates), ROWS_PER_CHUNK),
            len(candidates),
        ]
    ):
        unpruned = (
            np.flatnonzero(
                ~(augmented_queries @ bound_matrix[start:end].T > thresholds)
            )
            if start
            else None
        )
        if unpruned is None or len(unpruned) > 8 * count * len(queries):
            query_idx, candidate_idx = _find_candidate_pairs(
                scaled, space.scaled(candidates[start:end]), count
            )
        else:
            query_idx, candidate_idx = np.divmod(unpruned, end - start)
        distance = np.sqrt(
            np.square(
                (queries[query_idx] - candidates[start + candidate_idx]) * space.factors
            ).sum(axis=1)
        )
        matches.append((query_idx, start + candidate_idx, distance))
        n_unranked += len(query_idx)
        if n_unranked >= count * len(queries) or end == len(candidates):
            matches = [_first(*map(np.concatenate, zip(*matches, strict=True)), count)]
            n_unranked = 0
            best_distances = matches[0][2].reshape(len(queries), -1)
            if best_distances.shape[1] == count:
                thresholds[:, 0] = (
                    best_distances[:, -1] ** 2 * (1 + FLOAT32_TOLERANCE_PER_FEATURE)
                    - norm_bounds
                )
    return matches[0]


def _first(
    point: np.ndarray, candidate: np.ndarray, distance: np.ndarray, count: int
) -> _Pairs:
    """Return each point's ``count`` nearest pairs in sorted order, breaking ties by lower candidate index."""
    order = np.lexsort((candidate, distance, point))
    top_idx = order[
        np.arange(len(order)) - np.searchsorted(point[order], point[order]) < count
    ]
    return point[top_idx], candidate[top_idx], distance[top_idx]


def _build_lower_bound_matrix(scaled: np.ndarray) -> np.ndarray:
    """Build rows for which ``row @ [*x, 1]`` plus x's `_squared_norm_lower_bounds` is at most the squared distance."""
    return np.column_stack(
        [
            -2 * scaled.astype(np.float32),
            _squared_norm_lower_bounds(scaled).astype(np.float32),
        ]
    )


def _squared_norm_lower_bounds(scaled: np.ndarray) -> np.ndarray:
    """Return squared norms minus a float32 error margin, or NaN (never pruned) where float32 would overflow."""
    norms = _squared_norms(scaled)
    lower_bounds = (
        norms * (1 - FLOAT32_TOLERANCE_PER_FEATURE * (scaled.shape[1] + 1))
        - FLOAT64_TOLERANCE
    )
    return np.where(norms < np.finfo(np.float32).max / 8, lower_bounds, np.nan)


def _find_candidate_pairs(
    queries: np.ndarray, candidates: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs, sorted by query, that are guaranteed to include each query's ``count`` nearest candidates."""
    sq_distances = _squared_distances(queries, candidates)
    # The minima of a few slices give a tight threshold at a fraction of the cost of ranking all candidates.
    minima = np.minimum.reduceat(
        sq_distances,
        np.arange(0, len(candidates), max(len(candidates) // (8 * count), 1)),
        axis=1,
    )
    kth = min(count, len(candidates)) - 1
    thresholds = np.partition(minima, kth, axis=1)[:, kth] + _rounding_error_bound(
        queries, candidates
    )
    return np.divmod(
        np.flatnonzero(sq_distances <= thresholds[:, None]), len(candidates)
    )


def _squared_distances(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    sq_distances = (-2 * queries) @ candidates.T
    sq_distances += _squared_norms(queries)[:, None]
    sq_distances += _squared_norms(candidates)
    return sq_distances


def _squared_norms(points: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", points, points)


def _rounding_error_bound(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return FLOAT64_TOLERANCE * (
        _squared_norms(queries) + _squared_norms(candidates).max()
    )


def _iter_tiles(table: pa.Table, n_candidates: int) -> Iterator[pa.Table]:
    tile_rows = max(TILE_SIZE // n_candidates, 1)
    return (table.slice(start, tile_rows) for start in range(0, len(table), tile_rows))


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("id").orderBy("distance", "neighbour_id"))
        .alias("neighbour_rank")
    )
    return matches_df.select("id", rank, "neighbour_id", "distance").filter(
        F.col("neighbour_rank") <= k
    )
