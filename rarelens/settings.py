"""Stage parameters and pipeline run configuration."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from typing import Any

from rarelens.schema import DEFAULT_CONTRACT, Contract


@dataclass(frozen=True)
class Settings:
    """Tunable parameters for all stages. Operators accept the same values as keyword arguments."""

    contract: Contract = DEFAULT_CONTRACT
    seed: int = 42

    # Exploration
    correlation_threshold: float = 0.75
    outlier_method: str = "iqr"

    # Splits and drift
    test_size: float = 0.20
    train_size: float = 0.70
    val_size: float = 0.15
    drift_alpha: float = 0.05
    split_tolerance: float = 0.02

    # Training
    family: str = "logistic"
    treatment: str = "class_weights"
    smote_search: str = "approximate"

    # An experiment runs every combination of model family and imbalance treatment.
    families: tuple[str, ...] = ("logistic", "forest", "boosted")
    treatments: tuple[str, ...] = ("class_weights", "smote")

    # Evaluation
    target_recall: float = 0.90
    fp_cost_eur: float = 3.0
    decision_threshold: float = 0.5
    calibration_bins: int = 10

    # Model validation studies; they use every row unless cap_studies is set.
    n_splits: int = 5
    n_repeats: int = 3
    noise_sigmas: tuple[float, ...] = (0.01, 0.05, 0.10, 0.20)
    subsample_fractions: tuple[float, ...] = (0.05, 0.10, 0.20, 0.40, 0.60, 0.80, 1.00)
    importance_estimators: int = 50
    cap_studies: bool = False
    cv_max_rows: int = 50_000
    stability_max_rows: int = 30_000
    importance_max_rows: int = 20_000

    def __post_init__(self) -> None:
        if self.outlier_method != "iqr":
            raise ValueError(
                f"Unsupported outlier_method {self.outlier_method!r}; only 'iqr' is available"
            )
        if self.smote_search not in ("approximate", "exact"):
            raise ValueError(
                f"Unsupported smote_search {self.smote_search!r}; choose 'approximate' or 'exact'"
            )
        if not all(
            0 < len(names) == len(set(names))
            for names in (self.families, self.treatments)
        ):
            raise ValueError(
                "families and treatments must each list at least one name, and none twice"
            )
        for name in ("test_size", "train_size", "val_size", "drift_alpha"):
            if not 0 < getattr(self, name) < 1:
                raise ValueError(
                    f"{name} must lie strictly between 0 and 1, not at {getattr(self, name)}"
                )
        if self.train_size + self.val_size >= 1:
            raise ValueError(
                "train_size and val_size must leave some rows for the test split"
            )
        if self.n_splits < 2 or self.n_repeats < 1:
            raise ValueError(
                "Cross-validation needs n_splits of at least 2 and n_repeats of at least 1"
            )

    @property
    def features(self) -> tuple[str, ...]:
        """The feature columns of the schema contract."""
        return self.contract.features

    @property
    def study_caps(self) -> dict[str, int]:
        """The maximum sample size for each expensive study, applied when ``cap_studies`` is set."""
        return {
            "cv": self.cv_max_rows,
            "stability": self.stability_max_rows,
            "importance": self.importance_max_rows,
        }


DEFAULTS = Settings()


@dataclass(frozen=True)
class StagePaths:
    """The raw CSV input path and report output path for a standalone stage."""

    input: str
    reports: str


@dataclass(frozen=True)
class RunConfig:
    """Configuration for a pipeline run: source format (``csv`` or ``zip``), source path and output path.

    A standalone stage needs only its entry in ``stages``.
    """

    kind: str = ""
    source: str = ""
    output: str = ""
    settings: Settings = DEFAULTS
    stages: Mapping[str, StagePaths] = field(default_factory=dict)


def load_run_config(path: str) -> RunConfig:
    """Read a TOML file: ``kind``, ``source``, ``output``, and tables ``[contract]``, ``[settings]``, ``[stages.*]``."""
    with open(path, "rb") as file:
        config = tomllib.load(file)
    contract = Contract(**_parse_constructor_args(Contract, config.pop("contract", {})))
    settings = Settings(
        contract, **_parse_constructor_args(Settings, config.pop("settings", {}))
    )
    stages = {
        name: StagePaths(**_parse_constructor_args(StagePaths, table))
        for name, table in config.pop("stages", {}).items()
    }
    return RunConfig(
        settings=settings, stages=stages, **_parse_constructor_args(RunConfig, config)
    )


def _parse_constructor_args(config_cls: type, table: dict[str, Any]) -> dict[str, Any]:
    """Convert a TOML table to constructor arguments, rejecting unknown keys so that typos are not ignored."""
    unknown_keys = sorted(
        table.keys() - {config_field.name for config_field in fields(config_cls)}
    )
    if unknown_keys:
        raise ValueError(
            f"Unknown {config_cls.__name__} keys: {', '.join(unknown_keys)}"
        )
    return {
        key: tuple(value) if isinstance(value, list) else value
        for key, value in table.items()
    }
