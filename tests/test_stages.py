"""Tests for stage reports and end-to-end runs from source files to a tuned model."""

import math
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from rarelens import Contract, RunConfig, Settings
from rarelens.plans import evaluation, exploration, ingestion, validation
from rarelens.schema import FEATURES
from rarelens.sources.json_files import load_reports
from rarelens.sources.models import load_model
from rarelens.sources.tables import read_table, table_path
from rarelens.sources.versions import list_active_versions, read_published
from rarelens.stages import workflow
from rarelens.stages.model_validation import validate_model
from tests.deliveries import archive_records, zip_bytes
from tests.helpers import (
    assert_same_rows,
    average_precision,
    write_source_files,
    write_transactions_folder,
    percent_of_half_up,
    read_json_lines,
    make_synthetic_transactions,
    get_published_folder,
    read_report,
    read_table_rows,
    to_spark,
)

SMALL_CONTRACT = Contract(pca_count=2, min_expected_rows=100)


def ks_distance(left, right):
    left, right = np.sort(left), np.sort(right)
    pooled = np.concatenate([left, right])
    return np.abs(
        left.searchsorted(pooled, "right") / len(left)
        - right.searchsorted(pooled, "right") / len(right)
    ).max()


def expected_landed_records(folder):
    return [
        record[1:]
        for row in read_table_rows(folder, "zip_archives")
        for record in archive_records(row["content"])
    ]


def test_eda_report_is_written_as_text_and_loadable_json(
    spark, awkward_dir, target, tmp_path
):
    report_rows = exploration.eda_report(spark, awkward_dir, target).collect()
    folder = get_published_folder(spark, target)
    metrics = load_reports(
        spark, str(folder / "eda_report.json"), str(tmp_path / "history")
    )
    expected = [
        ("eda", f"{row.section}.{row.metric}", row.subject, row.value)
        for row in report_rows
    ]
    assert_same_rows(
        metrics.select("stage", "name", "subject", "value").collect(), expected
    )
    assert ["v4:v5", "-1"] in [
        line.split() for line in (folder / "eda_report.txt").read_text().splitlines()
    ]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_validation_metrics_match_published_split(spark, request, target, folder):
    folder = request.getfixturevalue(folder)
    result = validation.validation_report(spark, folder, target)
    checks = {(row.check_name, row.subject): row for row in result.collect()}
    pdf = (
        pd.read_parquet(table_path(folder, "transactions"))
        .drop_duplicates("id")
        .replace([np.inf, -np.inf], np.nan)
    )
    split = pd.read_parquet(get_published_folder(spark, target) / "split").merge(
        pdf.drop(columns="class")
    )
    assert len(checks) == 66
    assert checks["min_rows", "table"].observed == len(pdf)
    assert checks["label_domain", "class"].observed == len(pdf) - len(split)
    for name, group in split.groupby("split"):
        assert checks["split_share", name].observed == pytest.approx(
            len(group) / len(split)
        )
        assert checks["split_fraud_rate", name][2:4] == pytest.approx(
            (group["class"].mean(), split["class"].mean())
        )
    for feature in FEATURES:
        train, test = (
            split.loc[split.split == name, feature].dropna()
            for name in ("train", "test")
        )
        distance = ks_distance(train, test)
        critical_value = math.sqrt(
            -math.log(0.05 / 29 / 2) / 2 * (1 / len(train) + 1 / len(test))
        )
        assert checks["missing_values", feature].observed == pdf[feature].isna().sum()
        assert checks["drift", feature][2:6] == pytest.approx(
            (None, None, distance, critical_value)
        )
        assert checks["drift", feature].passed == (distance <= critical_value)
    report = read_report(spark, target, "validation_report.json")
    assert {row.verdict for row in checks.values()} == {report["verdict"]} == {False}
    assert report["imbalance_ratio"] == pytest.approx(1 / split["class"].mean() - 1)


def test_clean_table_passes_validation(spark, tmp_path):
    checks = validation.validation_report(
        spark, write_transactions_folder(tmp_path, make_synthetic_transactions(950, 50))
    )
    assert set(checks.select("passed", "verdict").collect()) == {(True, True)}


def test_empty_table_fails_row_count_split_and_drift_checks(spark, empty_dir):
    failed = (
        validation.validation_report(spark, empty_dir).where("not passed").collect()
    )
    expected = {"min_rows": 1, "split_share": 3, "split_fraud_rate": 3, "drift": 29}
    assert Counter(row.check_name for row in failed) == expected


@pytest.mark.parametrize("column", ["v28", "class"])
def test_missing_column_fails_check_without_raising(spark, tmp_path, target, column):
    folder = write_transactions_folder(
        tmp_path, make_synthetic_transactions(950, 50).drop(columns=column)
    )
    checks = validation.validation_report(spark, folder, target).where(
        f"subject = '{column}'"
    )
    assert set(checks.select("observed", "passed", "verdict").collect()) == {
        (None, False, False)
    }
    assert read_report(spark, target, "validation_report.json")["absent_columns"] == [
        column
    ]


def test_every_transaction_is_either_valid_or_quarantined(spark, awkward_dir, target):
    validation.quarantine_invalid_rows(spark, awkward_dir, target)
    df = read_table(spark, awkward_dir, "transactions").distinct()
    valid_df, invalid_df = (
        read_published(spark, target, f"status={status}")
        for status in ("valid", "quarantined")
    )
    assert_same_rows(
        valid_df.union(invalid_df).select(df.columns).collect(), df.collect()
    )


def test_evaluation_report_is_published_with_thresholds_and_curves(
    spark, awkward_dir, target
):
    summary = evaluation.evaluation_report(spark, awkward_dir, target).collect()
    folder = get_published_folder(spark, target)
    for name, column in [("metrics", "pr_auc"), ("thresholds", "best_threshold")]:
        written = {
            line["model"]: line[column] for line in read_json_lines(folder / name)
        }
        assert written == {row.model: row[column] for row in summary}
    assert (
        len(pd.read_parquet(folder / "curves"))
        == evaluation.threshold_curve(spark, awkward_dir).count()
    )


def test_model_validation_report_includes_every_study(spark, data_dir, target):
    metrics = validation.model_validation_report(spark, data_dir, target).toPandas()
    values = metrics.set_index(
        ["section", "metric", "subject"], verify_integrity=True
    ).value.sort_index()
    assert (
        len(read_report(spark, target, "model_validation_report.json")["metrics"])
        == values.count()
        == len(metrics)
    )
    assert metrics.groupby("section").subject.nunique().drop(
        ["data", "calibration"]
    ).to_dict() == {
        "cross_validation": 5,
        "stability": 4,
        "holdout": 1,
        "recall_target": 1,
        "noise": 4,
        "learning_curve": 7,
        "importance": 29,
    }
    assert values["cross_validation", "pr_auc"].mean() >= 0.4
    assert values["recall_target", "recall", "0.9"] >= 0.9
    assert (
        values["calibration", "n_rows"].sum()
        == values["holdout"][["tp", "fp", "fn", "tn"]].sum()
    )
    assert values["learning_curve", "pr_auc", "100%"] == pytest.approx(
        values["holdout", "pr_auc", "test"]
    )


def test_studies_respect_configured_row_caps(spark, target):
    caps = {
        "cap_studies": True,
        "cv_max_rows": 100,
        "stability_max_rows": 80,
        "importance_max_rows": 60,
    }
    settings = Settings(
        SMALL_CONTRACT,
        n_splits=2,
        n_repeats=2,
        subsample_fractions=(1.0,),
        importance_estimators=3,
        **caps,
    )
    metrics = validate_model(
        to_spark(spark, make_synthetic_transactions(300, 60, SMALL_CONTRACT.features)),
        target,
        settings,
    )
    assert (
        metrics.where("section = 'cross_validation' and metric = 'n_rows'")
        .groupBy()
        .sum("value")
        .first()[0]
        == 100
    )


def test_empty_table_fails_model_validation(spark, empty_dir, target):
    validation.model_validation_report(spark, empty_dir, target)
    assert (
        read_report(spark, target, "model_validation_report.json")["verdict"] is False
    )


def test_landed_table_is_validated_without_deduplication(spark, any_dir, target):
    records = expected_landed_records(any_dir)
    violations = {
        ("missing_values", name): sum(row[i] is None for row in records)
        for i, name in enumerate(FEATURES, 1)
    }
    violations["label_domain", "class"] = sum(row[-1] not in (0, 1) for row in records)
    expected = [("min_rows", "table", len(records), 1000, len(records) >= 1000)]
    expected += [(*check, count, 0, count == 0) for check, count in violations.items()]
    verdict = all(row[-1] for row in expected)
    assert_same_rows(
        ingestion.ingest_and_validate(spark, any_dir, target).collect(),
        [(*r, verdict) for r in expected],
    )
    assert (
        len(
            read_report(spark, f"{target}/validation", "validation_report.json")[
                "metrics"
            ]
        )
        == 66
    )


def test_full_run_saves_model_with_threshold_minimising_validation_cost(
    spark, data_dir, target
):
    results = (
        ingestion.run_all_stages(spark, data_dir, target).toPandas().set_index("split")
    )
    class_counts = np.bincount(
        [
            row[-1]
            for row in set(expected_landed_records(data_dir))
            if None not in row and row[-1] in (0, 1)
        ]
    )
    boundaries = [
        percent_of_half_up(class_counts, percent).sum() for percent in (70, 85, 100)
    ]
    assert list(results.n_rows[["train", "val", "test"]].cumsum()) == boundaries

    def compute_cost(pdf, threshold):
        return np.where(
            pdf.score >= threshold, 3 * (1 - pdf["class"]), pdf["class"] * pdf.amount
        ).sum()

    splits = dict(
        list(
            pd.read_parquet(
                get_published_folder(spark, f"{target}/evaluation") / "scores"
            ).groupby("split")
        )
    )
    threshold = min(
        splits["val"].score,
        key=lambda score: (compute_cost(splits["val"], score).round(6), -score),
    )
    for name, pdf in splits.items():
        fp, tp = np.bincount(pdf.loc[pdf.score >= threshold, "class"], minlength=2)
        metrics = compute_cost(pdf, threshold), average_precision(
            pdf["class"], pdf.score
        )
        assert list(results.loc[name]) == pytest.approx(
            [len(pdf), pdf["class"].sum(), threshold, tp, fp, *metrics]
        )
    assert load_model(spark, f"{target}/evaluation").threshold == threshold
    for stage in ("ingestion", "exploration", "validation", "transformation"):
        assert get_published_folder(spark, f"{target}/{stage}").is_dir()


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_run_with_too_few_frauds_skips_training(spark, request, folder):
    assert ingestion.run_all_stages(spark, request.getfixturevalue(folder)).isEmpty()


def test_failed_stage_stops_run_and_restart_skips_completed_ingestion(
    spark, tmp_path, target
):
    text = make_synthetic_transactions(300, 60, SMALL_CONTRACT.features).to_csv(
        index=False, header=list(SMALL_CONTRACT.header)
    )
    write_source_files(tmp_path / "in", [zip_bytes(("rows.csv", text))], ".zip")
    config = RunConfig(
        "zip", str(tmp_path / "in"), target, Settings(SMALL_CONTRACT, treatment="smote")
    )
    Path(target).mkdir(parents=True)
    conflicting_file = Path(target, "exploration")
    conflicting_file.write_text("a file where the stage needs a folder")
    with pytest.raises(Exception, match="exploration"):
        workflow.run_all_stages(spark, config)
    assert {path.name for path in Path(target).iterdir()} == {
        "ingestion",
        "exploration",
    }

    conflicting_file.unlink()
    results = workflow.run_all_stages(spark, config).toPandas()
    assert len(list_active_versions(spark, f"{target}/ingestion")) == 1
    assert results.n_rows.sum() == 360 and (results.pr_auc > 0.7).all()
