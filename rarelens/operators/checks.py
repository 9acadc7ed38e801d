"""Data quality checks that validate ingested tables against the schema contract, and splits against their targets.

Invalid data is reported in the results and never raises. Checks return rows of ``check_name``, ``subject``,
``observed``, ``expected`` and ``passed``. A metric that cannot be computed, e.g. for a missing column, is null and
fails its check.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe
from rarelens.functions.values import (
    is_complete,
    is_labelled_sql,
    is_finite_sql,
    concat_matching_names,
)
from rarelens.operators.drift import evaluate_feature_drift, ks_distances
from rarelens.operators.rows import deduplicate_by_key
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.settings import DEFAULTS

# Absorbs floating-point error, so that a difference equal to the tolerance passes.
_EPSILON = 1e-14


def check_table(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Check the row count, the labels and every feature's missing values, in one scan."""
    missing_checks = [
        _no_violations_sql(df, "missing_values", name, is_finite_sql(name))
        for name in contract.features
    ]
    return _run_checks(
        df,
        [
            _min_rows_sql(contract.min_expected_rows),
            _label_domain_sql(df, contract.allowed_classes),
            *missing_checks,
        ],
    )


def check_min_rows(
    df: DataFrame, min_expected_rows: int = DEFAULT_CONTRACT.min_expected_rows
) -> DataFrame:
    """Check that the table has at least the expected number of rows."""
    return _run_checks(df, [_min_rows_sql(min_expected_rows)])


def check_label_domain(
    df: DataFrame, allowed_classes: Sequence[int] = DEFAULT_CONTRACT.allowed_classes
) -> DataFrame:
    """Check that no label is null or outside the allowed classes."""
    return _run_checks(df, [_label_domain_sql(df, allowed_classes)])


def _check_sql(
    name: str, subject: str, observed: str, comparison: str, expected: int
) -> str:
    return (
        f"struct('{name}' as check_name, '{subject}' as subject, bigint({observed}) as observed, "
        f"bigint({expected}) as expected, coalesce({observed} {comparison} {expected}, false) as passed)"
    )


def _min_rows_sql(min_expected_rows: int) -> str:
    return _check_sql("min_rows", "table", "count(*)", ">=", min_expected_rows)


def _label_domain_sql(df: DataFrame, allowed_classes: Sequence[int]) -> str:
    return _no_violations_sql(
        df, "label_domain", "class", is_labelled_sql(allowed_classes)
    )


def _no_violations_sql(df: DataFrame, name: str, column: str, is_valid_sql: str) -> str:
    return _check_sql(
        name,
        column,
        f"count_if(not {is_valid_sql})" if column in df.columns else "null",
        "=",
        0,
    )


def _run_checks(df: DataFrame, checks: Sequence[str]) -> DataFrame:
    return df.agg(F.expr(f"array({', '.join(checks)}) as checks")).select(
        F.inline("checks")
    )


def quality_counts(
    df: DataFrame, by: Sequence[str], contract: Contract = DEFAULT_CONTRACT
) -> DataFrame:
    """Deduplicate by id, then count rows, genuine rows, frauds, invalid labels and incomplete rows per group.

    Rows are projected to a few flags before deduplication, which keeps the shuffle and the streaming state small.
    """
    flags_df = df.select(
        "id", *by, "class", is_complete(contract.features).alias("complete")
    )
    return (
        deduplicate_by_key(flags_df, ["id"])
        .groupBy(*by)
        .agg(
            F.expr("count(*) as n_rows"),
            F.expr("count_if(class = 0) as n_genuine"),
            F.expr("count_if(class = 1) as n_frauds"),
            F.expr(
                f"count_if(not {is_labelled_sql(contract.allowed_classes)}) as n_bad_labels"
            ),
            F.expr("count_if(not complete) as n_incomplete"),
        )
    )


def with_violations(df: DataFrame, contract: Contract = DEFAULT_CONTRACT) -> DataFrame:
    """Add ``n_bad`` and ``bad_columns``: the number and names of the row's columns that violate the contract."""
    violations = {
        feature: f"not {is_finite_sql(feature)}" for feature in contract.features
    }
    violations["class"] = f"not {is_labelled_sql(contract.allowed_classes)}"
    annotated_df = df.withColumn("bad_columns", concat_matching_names(violations))
    return annotated_df.withColumn(
        "n_bad", F.expr("if(bad_columns = '', 0, size(split(bad_columns, ',')))")
    )


def split_counts(df: DataFrame) -> DataFrame:
    """Count ``n_rows`` and ``n_frauds`` per ``split``."""
    return df.groupBy("split").agg(
        F.expr("count(*) as n_rows"), F.expr("count_if(class = 1) as n_frauds")
    )


def split_balance(
    counts_df: DataFrame,
    target_shares: Mapping[str, float],
    split_tolerance: float = DEFAULTS.split_tolerance,
) -> DataFrame:
    """Given `split_counts`, compare each split's row share with its target and its fraud rate with the overall rate."""
    targets_df = create_local_dataframe(
        counts_df.sparkSession,
        target_shares.items(),
        "split string, target_share double",
    )
    all_splits_df = targets_df.join(counts_df, "split", "left").fillna(
        0, ["n_rows", "n_frauds"]
    )
    # The unpartitioned windows are cheap, as there is only one row per split.
    rates_df = all_splits_df.selectExpr(
        "split",
        "n_rows",
        "n_frauds",
        "try_divide(n_rows, sum(n_rows) over ()) as row_share",
        "target_share",
        "try_divide(n_frauds, n_rows) as fraud_rate",
        "try_divide(sum(n_frauds) over (), sum(n_rows) over ()) as overall_rate",
    )

    def is_close(observed: str, expected: str) -> Column:
        return F.coalesce(
            F.abs(F.col(observed) - F.col(expected)) <= split_tolerance + _EPSILON,
            F.lit(False),
        )

    return rates_df.withColumns(
        {
            "share_ok": is_close("row_share", "target_share"),
            "rate_ok": is_close("fraud_rate", "overall_rate"),
        }
    )


def check_split_balance(
    df: DataFrame,
    target_shares: Mapping[str, float],
    split_tolerance: float = DEFAULTS.split_tolerance,
) -> DataFrame:
    """Report `split_balance` as two checks per split. The input must have a ``split`` column."""
    return split_balance(split_counts(df), target_shares, split_tolerance).selectExpr(
        "stack(2, 'split_share', split, row_share, target_share, share_ok,"
        " 'split_fraud_rate', split, fraud_rate, overall_rate, rate_ok)"
        " as (check_name, subject, observed, expected, passed)"
    )


def check_split_drift(
    df: DataFrame, features: Sequence[str], drift_alpha: float = DEFAULTS.drift_alpha
) -> DataFrame:
    """Check that no feature drifts between the train and test splits, correcting alpha for multiple comparisons.

    These checks report ``distance`` and ``critical`` instead of ``observed`` and ``expected``.
    """
    train_test_df = df.filter("split in ('train', 'test')").withColumn(
        "on_right", F.expr("split = 'test'")
    )
    return evaluate_feature_drift(
        ks_distances(train_test_df, features), features, drift_alpha
    ).selectExpr(
        "'drift' as check_name",
        "feature as subject",
        "distance",
        "critical_corrected as critical",
        "coalesce(not drifted_corrected, false) as passed",
    )
