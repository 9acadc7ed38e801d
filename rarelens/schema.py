"""The schema contract: required input columns and their names after ingestion."""

from __future__ import annotations

from dataclasses import dataclass

GENUINE = 0
FRAUD = 1
CLASSES = (GENUINE, FRAUD)


@dataclass(frozen=True)
class Contract:
    """Input file layout and the constraints that an ingested table must satisfy.

    Ingested columns are named ``id``, ``v1`` to ``vN``, ``amount`` and ``class``, regardless of their source names.
    """

    id_column: str = "id"
    pca_prefix: str = "V"
    pca_count: int = 28
    amount_column: str = "Amount"
    target_column: str = "Class"
    min_expected_rows: int = 1000
    allowed_classes: tuple[int, ...] = CLASSES

    @property
    def header(self) -> tuple[str, ...]:
        """The expected header fields of an input file, in order."""
        pca_columns = (f"{self.pca_prefix}{i}" for i in range(1, self.pca_count + 1))
        return (self.id_column, *pca_columns, self.amount_column, self.target_column)

    @property
    def features(self) -> tuple[str, ...]:
        """The ingested feature column names, in order."""
        return (*(f"v{i}" for i in range(1, self.pca_count + 1)), "amount")

    @property
    def column_types(self) -> dict[str, str]:
        """The SQL type of each ingested column, in header order."""
        return {
            "id": "bigint",
            **dict.fromkeys(self.features, "double"),
            "class": "int",
        }

    @property
    def spellings(self) -> dict[str, str]:
        """A mapping from ingested column names to source header names."""
        return dict(zip(self.column_types, self.header, strict=True))


DEFAULT_CONTRACT = Contract()
FEATURES = DEFAULT_CONTRACT.features
