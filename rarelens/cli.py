"""The command line: run the stages from a configuration file, or one ready-made job over a data folder."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from rarelens.plans import (
    drift,
    evaluation,
    exploration,
    ingestion,
    preparation,
    reports,
    scoring,
    training,
    validation,
)
from rarelens.settings import load_run_config
from rarelens.sources.versions import land_table
from rarelens.stages import single_stage, workflow

SHOWN_ROWS = 100


def jobs_of(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The jobs that a module of `rarelens.plans` defines, by name."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return {
        name: job
        for name, job in functions
        if job.__module__ == module.__name__ and not name.startswith("_")
    }


JOBS = {
    name: job
    for module in (
        ingestion,
        validation,
        exploration,
        preparation,
        training,
        evaluation,
        scoring,
        drift,
        reports,
    )
    for name, job in jobs_of(module).items()
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command, and return the exit status."""
    parser = argparse.ArgumentParser(prog="rarelens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        name: str, action: Callable[[argparse.Namespace], int]
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(name, help=action.__doc__)
        added.set_defaults(action=action)
        return added

    command("run", _run).add_argument(
        "config", help="TOML file that names the source, the output and any settings"
    )
    runs = {
        "experiment": _experiment,
        "explore": _explore,
        "validate": _validate,
        "validate-model": _validate_model,
    }
    for name, action in runs.items():
        command(name, action).add_argument("config", help="TOML file, as for run")
    stage = command("stage", _stage)
    stage.add_argument("name", choices=single_stage.STAGES)
    stage.add_argument(
        "config",
        help="TOML file with a table [stages.<name>] that gives the input and the reports",
    )
    job = command("job", _job)
    job.add_argument(
        "name",
        choices=JOBS,
        metavar="name",
        help="one of the jobs that the list command shows",
    )
    job.add_argument("data_dir", help="folder that holds the tables")
    job.add_argument(
        "--output", help="folder to publish the result and the job's other outputs in"
    )
    command("list", _list)

    options = parser.parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rarelens").setLevel(logging.INFO)
    return options.action(options)


def _run(options: argparse.Namespace) -> int:
    """Run all six stages, from delivered files to an evaluated model."""
    config = load_run_config(options.config)
    workflow.run_all_stages(_session(), config).show(SHOWN_ROWS, truncate=False)
    return 0


def _experiment(options: argparse.Namespace) -> int:
    """Run all six stages with every configured family and treatment, and save the best model."""
    workflow.run_experiment(_session(), load_run_config(options.config)).show(
        SHOWN_ROWS, truncate=False
    )
    return 0


def _explore(options: argparse.Namespace) -> int:
    """Ingest, and write the exploration report."""
    workflow.ingest_and_explore(_session(), load_run_config(options.config)).show(
        SHOWN_ROWS, truncate=False
    )
    return 0


def _validate(options: argparse.Namespace) -> int:
    """Ingest and validate; show the failed checks, and exit with status 1 if there are any."""
    return _verdict(
        workflow.ingest_and_validate(_session(), load_run_config(options.config))
    )


def _validate_model(options: argparse.Namespace) -> int:
    """Like validate, and also run cross-validation and all other model studies."""
    return _verdict(
        workflow.ingest_and_validate_model(_session(), load_run_config(options.config))
    )


def _stage(options: argparse.Namespace) -> int:
    """Explore or validate raw CSV files without ingesting them; exit with status 1 if a check fails."""
    return _verdict(
        single_stage.run_single_stage(
            _session(), load_run_config(options.config), options.name
        )
    )


def _verdict(checks: DataFrame) -> int:
    failed = checks.filter("not passed")
    status = 0 if failed.isEmpty() else 1
    (failed if status else checks).show(SHOWN_ROWS, truncate=False)
    return status


def _job(options: argparse.Namespace) -> int:
    """Run one job over a data folder, and show the start of its result."""
    job = JOBS[options.name]
    publishes = options.output and "output" in inspect.signature(job).parameters
    result = job(
        _session(),
        options.data_dir,
        **({"output": options.output} if publishes else {}),
    )
    if options.output:
        result = land_table(result, f"{options.output}/result")
    result.show(SHOWN_ROWS, truncate=False)
    return 0


def _list(_: argparse.Namespace) -> int:
    """List the jobs, with what each does."""
    for name, job in JOBS.items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _session() -> SparkSession:
    return SparkSession.builder.appName("rarelens").getOrCreate()
