"""Detect and redact credentials. Regexes find candidates, and a random forest filters out the false positives.

The forest is trained with Spark ML and then compiled to a single SQL expression evaluated per row, so a scan uses
only built-in functions and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import materialize, scratch_scope
from rarelens.llm.corpus import LABELS, eval_once, label_counts, or_empty, expand_struct
from rarelens.llm.secret_features import extract_candidates, features

REDACTION = "[SECRET]"


@dataclass(frozen=True)
class SecretForest:
    """A random forest whose trees are SQL expressions, each returning 0 or 1 for an array ``x`` of `features`."""

    trees: tuple[str, ...]

    def score(self, values: Column) -> Column:
        """Return the fraction of trees that classify a feature array as a secret."""
        mean_vote = F.expr(f"x -> ({' + '.join(self.trees)}) / {len(self.trees)}")
        return F.call_function("transform", F.array(values), mean_vote)[0]


@scratch_scope()
def fit_secret_forest(
    findings: DataFrame, n_trees: int = 21, max_depth: int = 8, seed: int = 0
) -> SecretForest:
    """Train a forest on labelled findings with ``value``, ``before`` and ``after`` context, ``path`` and ``label``.

    The label is 1 for a secret and 0 for a false positive; other rows are ignored, and null strings are treated as
    empty. If there are no negative examples, the forest classifies every candidate as a secret.
    """
    feature_columns = features(*map(or_empty, ("value", "before", "after", "path")))
    labelled = findings.filter(F.col("label").isin(*LABELS))
    training_data = materialize(
        labelled.select("label", F.array(*feature_columns.values()).alias("features"))
    )
    n_negative, n_positive = label_counts(training_data)
    if not n_negative or not n_positive:
        return SecretForest(("0" if n_negative else "1",))
    forest = RandomForestClassifier(
        numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="0.5", seed=seed
    )
    model = forest.fit(
        training_data.withColumn("features", array_to_vector(F.col("features")))
    )
    return SecretForest(
        tuple(
            _tree_sql(iter(tree.toDebugString.splitlines()[1:])) for tree in model.trees
        )
    )


def scan_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``n_candidates``, ``secrets`` and ``redacted`` (the text with each secret replaced by `REDACTION`).

    A secret is a candidate that scores at least ``threshold``. It is reported by zero-based ``start`` and ``length``
    in code points, plus ``score``, never by value. ``path`` names the column with each document's file path or source.
    A null path is treated as empty. A null text has no candidates and stays null. Texts are never truncated, and rows
    are scanned independently, so duplicate rows get the same result. Other columns are preserved unless they share a
    name with an added column. Empty input gives empty output.
    """
    return expand_struct(docs, _scan(forest, path, threshold))


def redact_secrets(
    docs: DataFrame,
    forest: SecretForest,
    path: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace ``text`` with its redacted form from `scan_secrets`, preserving all rows and other columns."""
    return docs.withColumn("text", _scan(forest, path, threshold)["redacted"])


def _scan(forest: SecretForest, path: str | None, threshold: float) -> Column:
    source_path = or_empty(path) if path else F.lit("")

    def add_score(candidate: Column) -> Column:
        feature_columns = features(
            candidate["value"], candidate["before"], candidate["after"], source_path
        )
        return candidate.withField(
            "score", forest.score(F.array(*feature_columns.values()))
        )

    def redact(candidate: Column) -> Column:
        return F.concat(
            candidate["gap"],
            F.when(candidate["score"] >= threshold, REDACTION).otherwise(
                candidate["value"]
            ),
        )

    def accumulate_spans(acc: Column, candidate: Column) -> Column:
        start = acc["end"] + F.length(candidate["gap"])
        length = F.length(candidate["value"])
        span = F.struct(
            start.alias("start"),
            length.alias("length"),
            candidate["score"].alias("score"),
        )
        spans = F.when(
            candidate["score"] >= threshold, F.array_append(acc["spans"], span)
        ).otherwise(acc["spans"])
        return F.struct((start + length).alias("end"), spans.alias("spans"))

    def build_result(candidates: Column, tail: Column) -> Column:
        empty_spans = F.array().cast(
            "array<struct<start int, length int, score double>>"
        )
        final_state = F.aggregate(
            candidates,
            F.struct(F.lit(0).alias("end"), empty_spans.alias("spans")),
            accumulate_spans,
        )
        redacted_text = F.concat(
            F.array_join(F.transform(candidates, redact), ""), tail
        )
        return F.struct(
            F.size(candidates).alias("n_candidates"),
            final_state["spans"].alias("secrets"),
            F.when(F.col("text").isNotNull(), redacted_text).alias("redacted"),
        )

    return extract_candidates(
        or_empty(),
        lambda candidates, tail: eval_once(
            F.transform(candidates, add_score),
            lambda scored: build_result(scored, tail),
        ),
    )


def _tree_sql(lines: Iterator[str]) -> str:
    """Convert a Spark ML tree's debug string to SQL. A split is a condition, left branch, "Else" and right branch."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return f"{float(line.removeprefix('Predict:')):.0f}"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_sql(lines)
    next(lines)
    return f"if(x[{feature}] <= {threshold}D, {left_sql}, {_tree_sql(lines)})"
