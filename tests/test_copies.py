"""Tests that synthetic rows are deduplicated without shuffling the rows that have unique IDs."""

import pytest

from rarelens.execution import create_local_dataframe
from rarelens.operators import rows as row_sets


@pytest.mark.parametrize("max_repeated", [100, 1])
def test_deduplication_compares_only_rows_with_duplicate_ids(
    spark, monkeypatch, max_repeated
):
    monkeypatch.setattr(row_sets, "MAX_SHUFFLED_ROWS", 0)
    monkeypatch.setattr(row_sets, "MAX_REPEATED_IDS", max_repeated)
    duplicate_id_rows = [
        (1, 1.0),
        (1, 1.0),
        (1, 2.0),
        (None, 3.0),
        (None, 3.0),
        (None, None),
        (2, 0.0),
        (2, -0.0),
    ]
    df = create_local_dataframe(
        spark,
        [*duplicate_id_rows, (3, -0.0), (4, None), (5, float("nan")), (6, 1.0)],
        "id long, v1 double",
    )
    expected = sorted(map(repr, df.distinct().collect()))
    input_counts = []
    original_distinct = type(df).distinct

    def spy_distinct(input_df):
        input_counts.append(input_df.count())
        return original_distinct(input_df)

    monkeypatch.setattr(type(df), "distinct", spy_distinct)
    assert sorted(map(repr, row_sets.deduplicate_rows(df).collect())) == expected
    assert input_counts == [
        len(duplicate_id_rows) if max_repeated == 100 else df.count()
    ]
