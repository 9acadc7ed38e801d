"""Class imbalance treatments: class weights, downsampling and SMOTE.

The input has one row per ``id``, with ``class`` 0 or 1. It is scanned several times, so pass a materialized DataFrame.
Callers can pass precomputed class counts to save a scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe, materialize, union_all
from rarelens.functions.draws import seeded_hash, uniform
from rarelens.functions.values import double_array_sql, feature_array
from rarelens.operators.joins import join_lookup
from rarelens.operators.neighbours import EXACT, SearchConfig, find_nearest_neighbours
from rarelens.operators.rows import ClassCounts, count_classes
from rarelens.operators.running_totals import running_totals
from rarelens.operators.sampling import compute_stratified_boundaries
from rarelens.operators.scaling import Scaling
from rarelens.schema import CLASSES
from rarelens.settings import DEFAULTS

IMBALANCE_TREATMENTS = ("none", "class_weights", "downsample", "smote")

# Each neighbour pair holds two feature vectors, about 500 bytes.
MAX_BROADCAST_PAIRS = 100_000


def validate_treatment(name: str) -> None:
    """Raise ``ValueError`` if ``name`` is not a supported imbalance treatment."""
    if name not in IMBALANCE_TREATMENTS:
        raise ValueError(
            f"Unknown imbalance treatment {name!r}; choose from {', '.join(IMBALANCE_TREATMENTS)}"
        )


def class_weight(counts: ClassCounts) -> Column:
    """Return the balanced weight n / (k * c), given n rows, k classes present and c rows in the row's class."""
    total = sum(counts.values())
    n_classes = sum(count > 0 for count in counts.values())
    weights = (
        total / (n_classes * counts[label]) if counts[label] else None
        for label in CLASSES
    )
    return F.expr(f"{double_array_sql(weights)}[class]")


def class_weights(df: DataFrame, counts: ClassCounts | None = None) -> DataFrame:
    """Add a ``weight`` column that gives each class the same total weight and sums to the row count."""
    return df.withColumn("weight", class_weight(counts or count_classes(df)))


def downsampling_filter(
    df: DataFrame,
    ratio: float = 1.0,
    counts: ClassCounts | None = None,
    seed: int = DEFAULTS.seed,
) -> Column:
    """Build a predicate that selects all minority rows and ``ratio`` times as many random majority rows."""
    counts = counts or count_classes(df)
    minority_class = _get_minority_class(counts)
    sample_size = F.when(
        F.col("class") == minority_class, counts[minority_class]
    ).otherwise(round(counts[minority_class] * ratio))
    (boundaries,) = compute_stratified_boundaries(
        df, ["downsample"], lambda _: [sample_size], seed
    )
    return boundaries.part() == 0


def downsample(
    df: DataFrame,
    ratio: float = 1.0,
    counts: ClassCounts | None = None,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Keep all minority rows and ``ratio`` times as many majority rows. The result is empty if a class is absent."""
    return df.filter(downsampling_filter(df, ratio, counts, seed))


def smote(
    df: DataFrame,
    scaling: Scaling,
    k: int = 5,
    search: SearchConfig = EXACT,
    counts: ClassCounts | None = None,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Generate enough synthetic minority rows to balance the classes (Chawla et al., 2002).

    Row ``new_id`` (-1, -2, ...) is interpolated by a uniform random fraction ``gap`` from minority row ``base_id``
    towards ``neighbour_id``, chosen at random from its k nearest neighbours under ``scaling``. All minority rows are
    used as the base equally often, to within one. Output features are unscaled. The result is empty if there are
    fewer than two minority rows.
    """
    spark = df.sparkSession
    features = scaling.features
    counts = counts or count_classes(df)
    minority_class = _get_minority_class(counts)
    n_minority = counts[minority_class]
    n_synthetic = max(counts.values()) - counts[minority_class]
    if n_minority < 2 or n_synthetic == 0:
        feature_schema = ", ".join(f"`{feature}` double" for feature in features)
        return create_local_dataframe(
            spark,
            [],
            f"new_id long, base_id long, neighbour_id long, gap double, {feature_schema}, class int",
        )

    k = min(k, n_minority - 1)
    minority_df = materialize(
        df.filter(F.col("class") == minority_class).select("id", *features)
    )
    neighbours_df = materialize(
        find_nearest_neighbours(minority_df, scaling, k, search)
    )
    pairs_df = _build_neighbour_pairs(
        minority_df, n_minority, neighbours_df, features, seed
    )
    if n_minority * k <= MAX_BROADCAST_PAIRS:
        candidates_df = (
            spark.range(n_synthetic)
            .withColumn("turn", F.col("id") % n_minority + 1)
            .join(F.broadcast(pairs_df), "turn")
        )
    else:
        # With this many base rows, each generates few synthetic rows, so explode in place to avoid moving the features.
        synthetic_ids = F.sequence(
            F.col("turn") - 1, F.lit(n_synthetic - 1), F.lit(n_minority)
        )
        candidates_df = pairs_df.filter(F.col("turn") <= n_synthetic).withColumn(
            "id", F.explode(synthetic_ids)
        )
    sampled_df = candidates_df.filter(
        F.col("neighbour_rank")
        == F.pmod(seeded_hash("smote:neighbour", seed), F.lit(k)) + 1
    ).withColumns({"new_id": -1 - F.col("id"), "gap": uniform("smote:gap", seed)})
    interpolation_exprs = (
        f"base[{i}] + gap * (neighbour[{i}] - base[{i}]) as `{name}`"
        for i, name in enumerate(features)
    )
    return sampled_df.selectExpr(
        "new_id",
        "base_id",
        "neighbour_id",
        "gap",
        *interpolation_exprs,
        f"{minority_class} as class",
    )


def with_synthetic_rows(
    df: DataFrame, synthetic_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Union the original rows with the `smote` output, which keeps its parent ids and is flagged ``synthetic``."""
    original_df = df.select("id", *features, "class", F.lit(False).alias("synthetic"))
    return union_all(
        [
            original_df,
            synthetic_df.withColumnRenamed("new_id", "id").withColumn(
                "synthetic", F.lit(True)
            ),
        ]
    )


def _get_minority_class(counts: ClassCounts) -> int:
    """Return the class with fewer rows, or the fraud class on a tie."""
    return min(reversed(CLASSES), key=counts.get)


def _build_neighbour_pairs(
    minority_df: DataFrame,
    n_minority: int,
    neighbours_df: DataFrame,
    features: Sequence[str],
    seed: int,
) -> DataFrame:
    """Build (base, neighbour) pairs with both feature vectors. ``turn`` numbers the minority rows in random order."""
    hashed_df = minority_df.select(
        "id",
        feature_array(features).alias("base"),
        seeded_hash("smote:base", seed).alias("draw"),
        F.lit(1).alias("rows"),
    )
    base_df = running_totals(hashed_df, [], "draw", ["rows"]).selectExpr(
        "id", "base", "running_rows as turn"
    )
    neighbour_features_df = minority_df.select(
        F.col("id").alias("neighbour_id"), feature_array(features).alias("neighbour")
    )
    # Rows with identical features share the same few neighbours, which become hot keys and skew the join.
    pairs_df = join_lookup(
        neighbours_df,
        neighbour_features_df,
        ["neighbour_id"],
        max_rows=MAX_BROADCAST_PAIRS,
        n_lookup=n_minority,
    )
    return pairs_df.join(base_df, "id").withColumnRenamed("id", "base_id")
