"""Pipeline that converts raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``: it processes the previous stage's output and reads labels and benchmark
items from the data folder ``sf_dir``. Every stage except the last preserves its input columns.
Texts are never truncated, nulls and extra columns pass through, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import releases_scratch
from rarelens.llm import jobs
from rarelens.llm.corpus import read_table
from rarelens.llm.decontamination import drop_contaminated
from rarelens.llm.near_duplicates import drop_near_duplicates
from rarelens.llm.packing import pack_pieces
from rarelens.llm.secret_examples import generate_synthetic_findings
from rarelens.llm.secret_scan import fit_secret_forest, redact_secrets
from rarelens.llm.token_pieces import tokenize_pieces, resolve_tokenizer_path
from rarelens.llm.toxicity import drop_toxic, learn_lexicon


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the labels. Null and empty texts are kept."""
    return drop_toxic(
        docs,
        learn_lexicon(docs, jobs.training_labels(spark, sf_dir, "toxic")),
        jobs.TOXICITY_THRESHOLD,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the row with the lowest id in each near-duplicate group.

    Identical rows count as duplicates, null and empty texts form one group, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.benchmark_items(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. No documents are dropped, and null texts stay null."""
    redacted_df = redact_secrets(
        docs, fit_secret_forest(generate_synthetic_findings(spark)), path="source"
    )
    return redacted_df.withColumn(
        "n_chars", F.coalesce(F.length("text"), "n_chars").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's token ``ids``, checksum and position in a sequence."""
    pieces_df = tokenize_pieces(
        docs, resolve_tokenizer_path(jobs.TOKENIZER), jobs.SEQUENCE_TOKENS
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")), jobs.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a data folder.

    Each stage's output is checkpointed as Parquet under ``spark.checkpoint.dir``, so losing an executor never
    recomputes an earlier stage. Each checkpoint is deleted as soon as the next stage's output is written.
    """

    @releases_scratch
    def run_stages(n_stages: int) -> DataFrame:
        docs = (
            run_stages(n_stages - 1)
            if n_stages > 1
            else read_table(spark, sf_dir, "documents")
        )
        _, stage = STAGES[n_stages - 1]
        return stage(spark, docs, sf_dir)

    return run_stages(len(STAGES))
