"""Corpus table schemas and shared helpers for preparing operator inputs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import materialize, union_all
from rarelens.operators.joins import join_lookup
from rarelens.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    # Binary (0 or 1) labels for a subset of the documents.
    "labels": "doc_id bigint, quality int, toxic int",
    # Benchmark items that must be excluded from training data.
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

LABELS = (0, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def or_empty(column: str = "text") -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def sanitized_text() -> Column:
    """Make ``text`` safe to pass to Python: replace nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(or_empty()).alias("text")


def text_digest() -> Column:
    """Return the binary SHA-256 digest of ``text``, used as the grouping key for identical texts."""
    return F.unhex(F.sha2(or_empty(), 256))


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split reserved for evaluation. False for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def eval_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, even if ``func`` references it repeatedly or inside a higher-order array function."""
    return F.transform(F.array(value), func)[0]


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating it once. Columns with the same names are replaced."""
    field_names = {
        name.lower() for name in df.select(struct_col).schema[0].dataType.names
    }
    passthrough_cols = [
        _quote_identifier(name)
        for name in df.columns
        if name.lower() not in field_names
    ]
    return df.select(*passthrough_cols, F.inline(F.array(struct_col)))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return (
        unique_column_name(df, f"_{name}")
        if name in map(str.lower, df.columns)
        else name
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts first. Rows with a null ID are dropped.

    Duplicate detection scans only the ID column, and full rows are shuffled only for duplicate IDs.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return docs
    columns = [_quote_identifier(name) for name in docs.columns]
    duplicates = join_lookup(docs, duplicate_ids, ["doc_id"], "left_semi")
    deduped = (
        duplicates.groupBy("doc_id")
        .agg(F.min_by(F.struct(*columns), or_empty()).alias("row"))
        .select("row.*")
    )
    return (
        join_lookup(docs, duplicate_ids, ["doc_id"], "left_anti")
        .select(*columns)
        .union(deduped)
    )


def label_counts(labels: DataFrame) -> list[int]:
    """Return the row counts for ``label`` 0 and 1, in that order."""
    return list(
        labels.agg(*(F.count_if(F.col("label") == label) for label in LABELS)).first()
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_per_label: int
) -> DataFrame:
    """Sample up to ``max_per_label`` documents per label; return each distinct ``text`` with ``label`` and ``draw``.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and conflicts resolve to 1.
    Documents are sampled by ID hash and ``draw`` is a hash of the text, so the result is independent of row order.
    """
    per_label = (
        labels.select("doc_id", "label").dropna().filter(F.col("label") == label)
        for label in LABELS
    )
    sampled_labels = union_all(
        df.orderBy(F.xxhash64("doc_id")).limit(max_per_label) for df in per_label
    )
    texts = docs.select("doc_id", sanitized_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return materialize(
        texts.groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", F.xxhash64("text"))
    )


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
