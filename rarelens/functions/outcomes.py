"""Column expressions for evaluating scored rows with ``score``, ``class`` and ``amount`` columns.

A row is flagged when its score is at or above the threshold. A false positive has a fixed cost, and a false negative
costs the transaction amount: zero if the amount is null, and a negative cost if it is negative.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelens.functions.values import double_sql

CONFUSION_CELLS = ("tp", "fp", "fn", "tn")


def is_valid_score() -> Column:
    """Check that a row can be evaluated: its class is 0 or 1 and its score is in [0, 1]."""
    return F.expr("class in (0, 1) and score >= 0 and score <= 1")


def _confusion_conditions(threshold: float | str) -> dict[str, str]:
    """Build a SQL predicate for each confusion matrix cell. Rows with a null threshold are never flagged."""
    threshold_sql = threshold if isinstance(threshold, str) else double_sql(threshold)
    is_flagged = f"coalesce(score >= {threshold_sql}, false)"
    return {
        "tp": f"class = 1 and {is_flagged}",
        "fp": f"class = 0 and {is_flagged}",
        "fn": f"class = 1 and not {is_flagged}",
        "tn": f"class = 0 and not {is_flagged}",
    }


def outcome(threshold: float) -> Column:
    """Return the row's confusion matrix cell: tp, fp, fn or tn."""
    when_clauses = (
        f"when {condition} then '{name}'"
        for name, condition in _confusion_conditions(threshold).items()
    )
    return F.expr(f"case {' '.join(when_clauses)} end")


def confusion_counts(threshold: float | str) -> list[Column]:
    """Return aggregates that count ``tp``, ``fp``, ``fn`` and ``tn``. The threshold is a constant or a column name."""
    return [
        F.expr(f"count_if({condition}) as {name}")
        for name, condition in _confusion_conditions(threshold).items()
    ]


def missed_amount(threshold: float | str) -> Column:
    """Return the row's amount if it is a false negative, otherwise 0."""
    return F.expr(
        f"if({_confusion_conditions(threshold)['fn']}, coalesce(amount, 0), 0)"
    )


def alarm_cost(fp_count: Column, fp_cost_eur: float) -> Column:
    """Return the cost of ``fp_count`` false positives as an exact decimal."""
    return fp_count * F.lit(Decimal(str(fp_cost_eur)))


def row_cost(threshold: float | str, fp_cost_eur: float) -> Column:
    """Return the row's misclassification cost."""
    return alarm_cost(
        F.expr(f"int({_confusion_conditions(threshold)['fp']})"), fp_cost_eur
    ) + missed_amount(threshold)


def confusion_rates() -> dict[str, Column]:
    """Compute ``precision``, ``recall`` and ``f1`` from the confusion counts; each is null if its denominator is 0."""
    return {
        "precision": F.expr("try_divide(tp, tp + fp)"),
        "recall": F.expr("try_divide(tp, tp + fn)"),
        "f1": F.expr("try_divide(2 * tp, 2 * tp + fp + fn)"),
    }


def money(column: str) -> Column:
    """Cast a column of euro amounts to ``decimal(18,2)``, keeping its name."""
    return F.expr(f"cast(`{column}` as decimal(18,2)) as `{column}`")
