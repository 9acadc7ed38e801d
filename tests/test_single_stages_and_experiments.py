"""Tests for standalone stages on raw files and for model selection experiments. All input files are synthetic."""

import json
from dataclasses import replace

import numpy as np
import pytest

from rarelens import Contract, RunConfig, Settings, cli
from rarelens.plans.ingestion import run_tracked_experiment
from rarelens.settings import StagePaths
from rarelens.sources.models import load_model
from rarelens.stages.experiments import read_experiment_history
from rarelens.stages.single_stage import run_single_stage
from rarelens.stages.workflow import run_experiment
from tests.helpers import (
    assert_same_rows,
    average_precision,
    write_source_files,
    make_synthetic_transactions,
    get_published_folder,
    read_report,
)

CONTRACT = Contract(pca_count=1, min_expected_rows=8)
RAW_FILES = [
    '\N{BYTE ORDER MARK}\r\nClass,V1,V1,Amount\r\n0,1,9,2\n0,2,9,4\nClass,V1,V1,Amount\n1,"3",9,6\n1.0,NaN\n',
    "V1,amount,Class\n4,8,2\n100,x,0\njunk",
    "id,V1,Amount,Class\n",
    "\n\n",
    "",
]


@pytest.fixture
def raw_config(tmp_path, target):
    write_source_files(tmp_path / "raw", RAW_FILES, ".csv")
    paths = {
        stage: StagePaths(str(tmp_path / "raw"), f"{target}/{stage}")
        for stage in ("explore", "validate")
    }
    return RunConfig(settings=Settings(CONTRACT), stages=paths)


@pytest.fixture
def config_file(tmp_path, target):
    contract = Contract(pca_count=2)
    make_synthetic_transactions(360, 40, contract.features).to_csv(
        tmp_path / "in.csv", index=False, header=contract.header
    )
    (tmp_path / "run.toml").write_text(
        f"kind = 'csv'\nsource = '{tmp_path}/in.csv'\noutput = '{target}'\n"
        f"[stages.validate]\ninput = '{tmp_path}/in.csv'\nreports = '{target}/alone'\n"
        "[contract]\npca_count = 2\nmin_expected_rows = 400\n"
        "[settings]\nn_splits = 3\nn_repeats = 1\nimportance_estimators = 3\nsubsample_fractions = [1.0]\n"
        "families = ['logistic']\ntreatments = ['class_weights', 'smote']"
    )
    return str(tmp_path / "run.toml")


def test_exploration_aggregates_non_missing_values_across_files(
    spark, raw_config, target
):
    metrics = ("mean", "stddev", "q1", "median", "q3", "outliers")
    stats = {
        "V1": (22, np.std([1, 2, 3, 4, 100], ddof=1), 2, 3, 4, 1),
        "Amount": (4, 2, 3, 4, 5, 0),
    }
    expected = [
        (name, *pair)
        for name, values in stats.items()
        for pair in zip(metrics, values, strict=True)
    ]
    expected += [("Class", "n_genuine", 3), ("Class", "n_frauds", 1)]
    rows = run_single_stage(spark, raw_config, "explore").collect()
    assert_same_rows(
        rows,
        [
            ("explore", subject, metric, float(value), None)
            for subject, metric, value in expected
        ],
    )
    entries = read_report(spark, f"{target}/explore", "eda_report.json")["metrics"]
    assert [
        entry["subject"] for entry in entries if entry["name"] == "pairs.pearson"
    ] == ["V1:Amount"]
    assert (
        "V1:Amount"
        in (
            get_published_folder(spark, f"{target}/explore") / "eda_report.txt"
        ).read_text()
    )


@pytest.mark.parametrize("split_bytes", [2**27, 16])
def test_validation_counts_every_record_and_file(
    spark, raw_config, target, split_bytes
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    rows = run_single_stage(session, raw_config, "validate").drop("stage").collect()
    assert sorted(rows) == [
        ("Amount", "missing_column", 3, False),
        ("Amount", "missing_values", 5, False),
        ("Class", "label_domain", 4, False),
        ("Class", "missing_column", 2, False),
        ("V1", "missing_column", 2, False),
        ("V1", "missing_values", 3, False),
        ("table", "min_rows", 8, True),
    ]
    report = read_report(spark, f"{target}/validate", "validation_report.json")
    assert (report["verdict"], report["imbalance_ratio"]) == (False, 3)
    assert [
        (entry["subject"], entry["name"], entry["value"], entry["passed"])
        for entry in report["metrics"]
    ] == rows


def test_stage_errors_identify_missing_stage_config_or_input(spark, raw_config, target):
    with pytest.raises(ValueError, match="'train'"):
        run_single_stage(spark, raw_config, "train")
    with pytest.raises(ValueError, match="stages.explore"):
        run_single_stage(spark, RunConfig(), "explore")
    with pytest.raises(FileNotFoundError, match="nowhere"):
        run_single_stage(
            spark,
            RunConfig(stages={"explore": StagePaths(f"{target}/nowhere", target)}),
            "explore",
        )


def test_cli_commands_use_config_file(spark, config_file, target):
    assert cli.main(["stage", "validate", config_file]) == 0
    assert (
        read_report(spark, f"{target}/alone", "validation_report.json")[
            "imbalance_ratio"
        ]
        == 9
    )
    assert cli.main(["explore", config_file]) == 0
    assert read_report(spark, f"{target}/exploration", "eda_report.json")["metrics"]
    assert cli.main(["validate-model", config_file]) == 0
    entries = read_report(
        spark, f"{target}/model_validation", "model_validation_report.json"
    )["metrics"]
    assert sum(entry["name"] == "cross_validation.n_rows" for entry in entries) == 3


def test_rerun_appends_trials_to_experiment_history(spark, config_file, target):
    assert [cli.main(["experiment", config_file]) for _ in range(2)] == [0, 0]
    trials = (
        read_experiment_history(spark, f"{target}/training")
        .orderBy("run", "treatment")
        .collect()
    )
    assert [(row.treatment, row.n_train) for row in trials] == [
        ("class_weights", 280),
        ("smote", 504),
    ] * 2
    assert (
        len({row.run for row in trials}) == 2
        and json.loads(trials[0].parameters)["seed"] == 42
    )


def test_trial_metrics_match_recorded_scores(spark, data_dir, target):
    trials = run_tracked_experiment(spark, data_dir, target).collect()
    scores = (
        read_experiment_history(spark, f"{target}/training", "scores")
        .toPandas()
        .groupby(["family", "treatment", "split"])
    )

    def compute_confusion_and_cost(pdf, threshold):
        flagged = pdf.score >= threshold
        is_fraud = pdf["class"] == 1
        counts = [
            (predicted & actual).sum()
            for predicted in (flagged, ~flagged)
            for actual in (is_fraud, ~is_fraud)
        ]
        return *counts, 3 * counts[1] + pdf.amount[is_fraud & ~flagged].sum()

    assert len(trials) == 6
    for trial in trials:
        val, test = (
            scores.get_group((trial.family, trial.treatment, split))
            for split in ("val", "test")
        )
        assert trial[3:5] == pytest.approx(
            [average_precision(pdf["class"], pdf.score) for pdf in (val, test)]
        )
        assert trial.threshold == min(
            val.score,
            key=lambda score: (
                round(compute_confusion_and_cost(val, score)[-1], 6),
                -score,
            ),
        )
        assert trial[6:11] == pytest.approx(
            compute_confusion_and_cost(test, trial.threshold)
        )
    best = max(trials, key=lambda trial: round(trial.val_pr_auc, 9))
    saved_model = load_model(spark, f"{target}/evaluation")
    assert [trial for trial in trials if trial.chosen] == [best]
    assert (saved_model.family, saved_model.threshold) == (best.family, best.threshold)


def test_experiment_splits_complete_records_without_scanning_feature_columns(
    spark, monkeypatch, capsys, tmp_path
):
    def check_split_input(valid_df, *_):
        assert valid_df.columns == ["id", "delivered_id", "v1", "amount", "class"]
        assert sorted(row.delivered_id for row in valid_df.collect()) == [1, 3]
        valid_df.select("id", "class").explain("formatted")
        raise InterruptedError

    monkeypatch.setattr("rarelens.stages.workflow.three_way_split", check_split_input)
    write_source_files(
        tmp_path / "inbox",
        ["id,V1,Amount,Class\n1,1,2,0\n1,1,2,0\n2,,2,0\n3,5,2,1\n4,5,2,9\n"],
        ".csv",
    )
    config = RunConfig(
        "csv", str(tmp_path / "inbox"), str(tmp_path / "output"), Settings(CONTRACT)
    )
    with pytest.raises(InterruptedError):
        run_experiment(spark, config)
    (read_schema,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    )
    assert "id:bigint" in read_schema and "double" not in read_schema


def test_experiment_fails_fast_on_unknown_family_or_treatment(spark, target):
    for overrides in (
        {"families": ("logistic", "oracle")},
        {"treatments": ("oracle",)},
    ):
        with pytest.raises(ValueError, match="oracle"):
            run_experiment(
                spark,
                RunConfig("csv", "nowhere", target, replace(Settings(), **overrides)),
            )


def test_experiment_without_frauds_has_no_trials(spark, empty_dir):
    assert run_tracked_experiment(spark, empty_dir).isEmpty()
