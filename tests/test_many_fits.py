"""Test that models fitted with shared scans match models fitted individually by Spark ML."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarelens import Contract, Settings
from rarelens.operators import many_fits
from rarelens.operators.many_fits import FitSpec, fit_and_score
from rarelens.operators.rows import count_classes
from rarelens.operators.training import fit_model
from tests.helpers import make_synthetic_transactions, to_spark

SETTINGS = Settings(Contract(pca_count=5))


def hard_rows():
    """Build rows with a large offset, a constant, a feature that varies only in held-out rows, and extreme outliers."""
    pdf = make_synthetic_transactions(1500, 100, SETTINGS.features)
    amounts = np.random.default_rng(9).standard_cauchy(len(pdf)) ** 2
    return pdf.assign(
        v2=pdf.v2 + 1e7, v3=0.1, v4=np.where(pdf.id < 1000, pdf.v4, 5.0), amount=amounts
    )


def separable_rows():
    pdf = make_synthetic_transactions(1500, 100, SETTINGS.features)
    return pdf.assign(v1=pdf.v1 + 50 * pdf["class"])


@pytest.mark.parametrize("make_rows", [hard_rows, separable_rows])
def test_shared_scans_match_individual_fits(spark, make_rows):
    df = to_spark(spark, make_rows())
    holdout_filter = F.expr("id < 200")
    fit_configs = [
        (F.expr("id >= 200"), True),
        (F.expr("id >= 200"), False),
        (F.expr("id >= 1000"), True),
    ]
    fit_specs = [
        FitSpec(
            train_filter,
            count_classes(df.where(train_filter)),
            holdout_filter,
            weighted,
        )
        for train_filter, weighted in fit_configs
    ]
    scored = fit_and_score(df, fit_specs, SETTINGS).toPandas()
    for fit_index, (train_filter, weighted) in enumerate(fit_configs):
        reference_model = fit_model(
            df.where(train_filter),
            features=SETTINGS.features,
            weighted=weighted,
            tol=1e-12,
            maxIter=500,
        )
        expected = dict(
            reference_model.score(df.where(holdout_filter))
            .select("id", "score")
            .collect()
        )
        assert scored[scored.fit == fit_index].set_index(
            "id"
        ).score.to_dict() == pytest.approx(expected, abs=2e-3)


def fit_and_count_scans(spark, monkeypatch, pdf, warm_start_rows):
    """Fit one model on all rows and return its scores and scan count, warm-starting if `warm_start_rows` is nonzero."""
    df = to_spark(spark, pdf)
    scan_calls = []
    original_scan = many_fits._scan
    with monkeypatch.context() as patch:
        patch.setattr(
            many_fits, "MAX_ROWS_WITHOUT_GUESS", 0 if warm_start_rows else len(pdf)
        )
        patch.setattr(many_fits, "GUESS_ROWS_PER_CLASS", warm_start_rows)
        patch.setattr(
            many_fits,
            "_scan",
            lambda *args: scan_calls.append(args) or original_scan(*args),
        )
        scored = fit_and_score(
            df, [FitSpec(F.lit(True), count_classes(df), F.lit(True))], SETTINGS
        )
    return scored.toPandas().sort_values("id").score.to_numpy(), len(scan_calls)


def test_warm_start_converges_to_same_model_in_half_the_scans(spark, monkeypatch):
    pdf = make_synthetic_transactions(20_000, 1000, SETTINGS.features)
    (expected, n_cold_scans), (actual, n_warm_scans) = (
        fit_and_count_scans(spark, monkeypatch, pdf, n) for n in (0, 5000)
    )
    np.testing.assert_allclose(actual, expected, atol=1e-4)
    assert 2 * n_warm_scans <= n_cold_scans


@pytest.mark.parametrize("make_rows", [hard_rows, separable_rows])
def test_poor_warm_start_converges_to_full_data_model(spark, monkeypatch, make_rows):
    (expected, _), (actual, _) = (
        fit_and_count_scans(spark, monkeypatch, make_rows(), n) for n in (0, 10)
    )
    np.testing.assert_allclose(actual, expected, atol=2e-3)


def test_other_model_families_score_the_same_rows(spark):
    df = to_spark(spark, separable_rows())
    train_filters = [F.expr("id < 800"), F.expr("id >= 800")]
    fit_specs = [
        FitSpec(train_filter, count_classes(df.where(train_filter)), ~train_filter)
        for train_filter in train_filters
    ]
    scored = fit_and_score(
        df, fit_specs, Settings(SETTINGS.contract, family="forest")
    ).toPandas()
    assert sorted(zip(scored.id, scored.fit, strict=True)) == [
        (id_, id_ < 800) for id_ in range(1600)
    ]
    assert ((scored.score >= 0.5) == scored["class"]).mean() > 0.99
