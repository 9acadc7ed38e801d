"""Synthetic texts and tables for the text operator tests."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarelens.execution import create_local_dataframe
from rarelens.llm.corpus import SCHEMAS
from rarelens.sources.tables import table_path

SYLLABLES = [consonant + vowel for consonant in "bdfgkmnprstvz" for vowel in "aeou"]


def prose(seed, n_words=120):
    """Generate deterministic text from random pseudo-words. Short words recur frequently."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.choice((1, 2, 3)))) for _ in range(n_words)
    )


def with_typos(text, seed, n_typos):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_typos):
        words[index] += f"x{seed}"
    return " ".join(words)


def words_of(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


# Null, empty, whitespace-only, punctuation-only, one-word, non-ASCII and very long texts, plus a single very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "!!! ###",
    "one",
    "Größe 𝒳 日本語。 naïve",
    prose("long", 60_000),
    "z" * 50_000,
]

# Names that collide with the operators' own columns, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "shard",
    "rank",
    "row",
    "label",
    "count",
    "leaks",
    "digest",
    "n_tokens",
    "a.b",
)


def make_documents(spark, texts):
    """Create a documents DataFrame with sequential doc_ids starting at 0."""
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_documents(spark):
    """Create a DataFrame with the edge-case texts, a duplicate row, a null doc_id and conflicting column names."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, prose(50)),
        (50, prose(50)),
        (None, prose(51)),
    ]
    extra_columns_ddl = ", ".join(f"`{name}` string" for name in CONFLICTING_COLUMNS)
    padded_rows = [(*row, None, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows]
    return create_local_dataframe(
        spark,
        padded_rows,
        f"doc_id long, text string, source string, {extra_columns_ddl}",
    )


def make_labels(spark, labels):
    return create_local_dataframe(spark, enumerate(labels), "doc_id long, label int")


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def write_corpus(output_dir, **tables):
    """Write every corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(output_dir, name)
        )
    return str(output_dir)
