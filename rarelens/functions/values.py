"""Column expressions for feature values. Null, NaN and infinite values are always treated as missing.

Expressions over all features are built as SQL strings, which Spark parses in one call; building them with the Column
API would take hundreds of JVM round trips. They are also limited to a few operations per feature, because the JVM
does not JIT-compile generated methods larger than 8 kB. Longer computations iterate over an array instead.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double_sql(number: float | None) -> str:
    """Build a full-precision SQL double literal."""
    if number is None:
        return "double(null)"
    return f"({float(number)!r}d)" if math.isfinite(number) else f"double('{number}')"


def double_array_sql(numbers: Iterable[float | None]) -> str:
    """Build SQL for an array of doubles."""
    return f"cast(array({', '.join(map(double_sql, numbers))}) as array<double>)"


def is_finite_sql(column: str) -> str:
    """Build a SQL predicate that is true if the column is finite and false otherwise, including for null."""
    return f"coalesce(abs(`{column}`) < double('inf'), false)"


def is_finite(column: str) -> Column:
    """Return true if the column is finite and false otherwise, including for null."""
    return F.expr(is_finite_sql(column))


def finite_or_null_sql(column: str) -> str:
    """Build SQL that replaces the column's NaN and infinite values with null."""
    return f"if(abs(`{column}`) < double('inf'), `{column}`, null)"


def finite_or_null(column: str) -> Column:
    """Replace the column's NaN and infinite values with null."""
    return F.expr(finite_or_null_sql(column))


def is_complete(features: Sequence[str]) -> Column:
    """Return true if no feature is missing, otherwise false. Relies on ``0 * x`` being 0 only for finite ``x``."""
    return F.expr(
        f"coalesce(0d * {' * '.join(f'`{feature}`' for feature in features)} = 0, false)"
    )


def is_labelled_sql(allowed_classes: Sequence[int]) -> str:
    """Build a SQL predicate that is true if ``class`` is an allowed class and false otherwise, including for null."""
    return f"coalesce(class in ({', '.join(map(str, allowed_classes))}), false)"


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{feature}`)' for feature in features)})")


def feature_name(features: Sequence[str], position: str = "position") -> Column:
    """Look up a feature name by its zero-based position."""
    return F.expr(f"array({', '.join(map(repr, features))})[{position}]")


def concat_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return a comma-separated string of the names whose SQL condition is true, in the given order."""
    name_exprs = (
        f"if({condition}, '{name}', null)" for name, condition in conditions.items()
    )
    return F.expr(f"concat_ws(',', {', '.join(name_exprs)})")


def sample_stddev(column: str) -> Column:
    """Compute the sample standard deviation, returning exactly 0 for a constant column.

    Merging partial aggregates can otherwise leave a small floating-point error, and dividing by it would turn a
    constant column into noise.
    """
    return F.expr(
        f"stddev_samp(`{column}`) * if(min(`{column}`) < max(`{column}`), 1, 0)"
    )
