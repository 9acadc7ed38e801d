"""Exploratory data analysis (EDA) jobs for the transaction history. Input rows are not deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import resolve_output_folder, releases_scratch
from rarelens.operators import correlation, outliers, profiling
from rarelens.operators.drift import ks_distances
from rarelens.operators.rows import reindex_by_feature, filter_labelled
from rarelens.schema import FEATURES
from rarelens.sources.tables import read_table
from rarelens.stages.exploration import explore


def eda_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report class balance, column profiles, outliers and correlations, as JSON and as text."""
    return explore(
        _read_transactions(spark, data_dir),
        resolve_output_folder(spark, output, "eda_report"),
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, share and imbalance ratio of each class label, overall and by month."""
    transactions_df = _read_transactions(spark, data_dir)
    id_counts_df = transactions_df.groupBy(
        "id", "class", F.expr("trunc(date(landed_at), 'month') as month")
    ).count()
    monthly_df = id_counts_df.groupBy("month", "class").agg(
        F.expr("sum(count) as n_rows"), F.expr("count(*) as n_ids")
    )
    periods_df = monthly_df.selectExpr(
        "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) as period"
    )
    totals_df = periods_df.groupBy(
        "period", F.expr("coalesce(string(class), 'unlabelled') as class_label")
    ).agg(F.expr("sum(n_rows) as n_rows"), F.expr("sum(n_ids) as n_ids"))
    return profiling.with_class_shares(totals_df, ["period"])


def class_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transaction count, total amount and number of amount outliers per class."""
    return outliers.summarize_amounts_by_class(_read_transactions(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature over the whole table, with exact quartiles."""
    return profiling.profile_columns(_read_transactions(spark, data_dir))


def column_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature per class, with exact quartiles."""
    return profiling.profile_columns(
        filter_labelled(_read_transactions(spark, data_dir)), by=["class"]
    )


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every feature per class with approximate percentiles, in a single scan."""
    return profiling.approximate_percentiles(
        filter_labelled(_read_transactions(spark, data_dir)), by=["class"]
    )


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram per feature and class, with bin edges shared across classes for plotting."""
    return profiling.histograms(
        filter_labelled(_read_transactions(spark, data_dir)), by=["class"]
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of every feature pair and flag highly correlated pairs."""
    return correlation.correlation_matrix(_read_transactions(spark, data_dir))


def correlated_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return only the highly correlated (redundant) feature pairs."""
    return correlation.correlated_pairs(_read_transactions(spark, data_dir))


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by absolute correlation with the fraud label."""
    return correlation.target_correlation(_read_transactions(spark, data_dir))


@releases_scratch
def class_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's KS distance between the classes, which can reveal differences that correlation misses."""
    samples_df = filter_labelled(_read_transactions(spark, data_dir)).withColumn(
        "on_right", F.expr("class = 1")
    )
    distances_df = reindex_by_feature(
        ks_distances(samples_df), FEATURES, ["n_left", "n_right"]
    )
    return distances_df.selectExpr(
        "feature", "n_left as n_genuine", "n_right as n_frauds", "distance"
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's IQR outliers over the whole table."""
    return outliers.count_iqr_outliers(_read_transactions(spark, data_dir))


def iqr_outliers_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's IQR outliers per class, to show whether fraud is concentrated in the tails."""
    return filter_labelled(
        outliers.count_iqr_outliers(_read_transactions(spark, data_dir), by=["class"])
    )


def iqr_outliers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's IQR outliers within each source, using fences from approximate quartiles."""
    return outliers.count_iqr_outliers_within_groups(
        _read_transactions(spark, data_dir), ["source_id"]
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outlier transaction, listing the features outside the IQR fences."""
    transactions_df = _read_transactions(spark, data_dir)
    return outliers.find_outlier_rows(
        transactions_df, outliers.Fences.fit(transactions_df), ["id", "class"]
    )


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transactions")
