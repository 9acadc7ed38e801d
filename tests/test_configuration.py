"""Tests for config loading, the CLI and storage of intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rarelens import Contract, Settings, cli, execution, load_run_config
from rarelens.sources.versions import read_published
from tests.helpers import make_synthetic_transactions, read_report


def test_example_config_matches_defaults():
    assert (
        load_run_config(Path(__file__).parents[1] / "config.example.toml").settings
        == Settings()
    )


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("drift_alfa = 0.1", "drift_alfa"),
        ("outlier_method = 'zscore'", "zscore"),
        ("test_size = 20", "test_size"),
        ("train_size = 0.9", "test split"),
        ("n_splits = 1", "n_splits"),
        ("smote_search = 'guess'", "guess"),
        ("families = []", "families"),
    ],
)
def test_invalid_setting_raises_descriptive_error(tmp_path, line, message):
    (tmp_path / "run.toml").write_text(
        f"kind = 'csv'\nsource = 'in'\noutput = 'out'\n[settings]\n{line}"
    )
    with pytest.raises(ValueError, match=message):
        load_run_config(tmp_path / "run.toml")


@pytest.mark.parametrize(("min_rows", "status"), [(400, 0), (401, 1)])
def test_validate_command_exit_code_reflects_validation_result(
    spark, tmp_path, target, min_rows, status
):
    contract = Contract(pca_count=2)
    transactions_pdf = make_synthetic_transactions(360, 40, contract.features)
    transactions_pdf.to_csv(
        tmp_path / "in.csv", index=False, header=list(contract.header)
    )
    (tmp_path / "run.toml").write_text(
        f"kind = 'csv'\nsource = '{tmp_path}/in.csv'\noutput = '{target}'\n"
        f"[contract]\npca_count = 2\nmin_expected_rows = {min_rows}"
    )
    assert cli.main(["validate", str(tmp_path / "run.toml")]) == status
    assert read_report(spark, f"{target}/validation", "validation_report.json")[
        "verdict"
    ] == (status == 0)


@pytest.mark.parametrize("job", ["class_balance"])
def test_job_command_publishes_result(spark, awkward_dir, target, job):
    assert cli.main(["job", job, awkward_dir, "--output", target]) == 0
    assert (
        read_published(spark, f"{target}/result").count()
        == cli.JOBS[job](spark, awkward_dir).count()
    )


def test_list_command_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        cli.JOBS
    )


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = execution.shared_folder(spark).removeprefix("file:")
    assert all(
        shared_dir in file
        for file in execution.materialize(spark.range(3)).inputFiles()
    )


def test_cluster_requires_checkpoint_directory():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_summary_rejects_large_dataframe(spark):
    with pytest.raises(ValueError, match="group by fewer"):
        execution.collect_summary(spark.range(10**12))


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def write_scratch_file():
        return Path(
            urlparse(execution.materialize(spark.range(3)).inputFiles()[0]).path
        )

    unscoped_file = write_scratch_file()
    with execution.scratch_scope():
        scoped_files = execution.run_concurrently(
            spark, write_scratch_file, write_scratch_file
        )
        assert all(file.exists() for file in scoped_files)
    assert unscoped_file.exists() and not any(file.exists() for file in scoped_files)


def test_job_with_small_result_cleans_up_intermediate_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "shared_folder", lambda _: str(tmp_path))
    result_df = cli.JOBS["ks_drift"](spark, awkward_dir)
    assert (
        len(list(tmp_path.glob("rarelens/scratch/*"))) == 1 and result_df.count() == 29
    )
