"""Feature standardisation using statistics fitted on the training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import collect_summary
from rarelens.functions.values import double_sql, finite_or_null_sql
from rarelens.operators.profiling import compute_moments
from rarelens.schema import FEATURES


@dataclass(frozen=True)
class Scaling:
    """Each feature's mean and sample standard deviation, in feature order. Undefined statistics are None."""

    means: dict[str, float | None]
    stddevs: dict[str, float | None]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str] = FEATURES) -> Scaling:
        """Compute the statistics from each feature's non-missing values in a single scan."""
        means = dict.fromkeys(features)
        stddevs = dict.fromkeys(features)
        for feature, mean, stddev in collect_summary(
            compute_moments(df, features).select("feature", "mean", "stddev")
        ):
            means[feature], stddevs[feature] = mean, stddev
        return cls(means, stddevs)

    @classmethod
    def identity(cls, features: Sequence[str] = FEATURES) -> Scaling:
        """Return a scaling that leaves features unscaled."""
        return cls(dict.fromkeys(features, 0.0), dict.fromkeys(features, 1.0))

    @property
    def features(self) -> list[str]:
        """The feature names, in order."""
        return list(self.means)

    @property
    def factors(self) -> dict[str, float]:
        """The scale factor for each centred feature: 1 / stddev, or 0 if the stddev is zero or undefined."""
        return {
            feature: 1 / stddev if stddev else 0.0
            for feature, stddev in self.stddevs.items()
        }

    def apply(self, df: DataFrame, complete: bool = False) -> DataFrame:
        """Standardise the feature columns, leaving all other columns unchanged.

        Missing values become null. Set ``complete`` to skip that check when the input has no missing features.
        """
        scaled_exprs = {
            name: self._scaled_sql(
                name, f"`{name}`" if complete else finite_or_null_sql(name)
            )
            for name in self.means
        }
        return df.selectExpr(
            *(
                f"{scaled_exprs.get(name, f'`{name}`')} as `{name}`"
                for name in df.columns
            )
        )

    def scaled_array(self) -> Column:
        """Return the standardised features as an array column. Assumes no features are missing."""
        return F.expr(
            f"array({', '.join(self._scaled_sql(name, f'`{name}`') for name in self.means)})"
        )

    def _scaled_sql(self, feature: str, value_sql: str) -> str:
        return f"({value_sql} - {double_sql(self.means[feature] or 0.0)}) * {double_sql(self.factors[feature])}"
