"""Jobs that run each text operator on the full tables in a data directory, called with ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.llm.compression_quality import fit_compression_classifier, score_quality
from rarelens.llm.corpus import is_held_out, read_table
from rarelens.llm.decontamination import find_leaks, split_off_answers
from rarelens.llm.near_duplicates import near_duplicate_classes
from rarelens.llm.packing import pack_pieces
from rarelens.llm.pseudo_likelihood import score_pseudo_likelihood, train_masked_model
from rarelens.llm.quality_rules import apply_quality_rules, fit_log_ratios
from rarelens.llm.secret_examples import generate_synthetic_findings
from rarelens.llm.secret_scan import fit_secret_forest, scan_secrets
from rarelens.llm.sharding import (
    assign_shards,
    exact_duplicate_edges,
    compute_document_stats,
)
from rarelens.llm.token_pieces import tokenize_pieces, resolve_tokenizer_path
from rarelens.llm.toxicity import learn_lexicon, score_toxicity

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
N_SHARDS = 16
SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"


def training_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Return ``doc_id`` and the given label column as ``label``, excluding held-out documents."""
    return (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items and split them into questions and answers."""
    return split_off_answers(read_table(spark, data_dir, "benchmark"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using compression dictionaries trained on good and bad text."""
    docs = read_table(spark, data_dir, "documents")
    classifier = fit_compression_classifier(
        docs, training_labels(spark, data_dir, "quality")
    )
    return _predictions(score_quality(docs, classifier), QUALITY_THRESHOLD)


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on the corpus, and score every document with it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_pseudo_likelihood(docs, train_masked_model(docs)).drop("text")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into shards of roughly equal byte size, co-locating exact duplicates.

    ``law`` names the balancing metric. ``grown_shard`` is null because changing the shard count requires a full
    reassignment.
    """
    doc_stats = compute_document_stats(read_table(spark, data_dir, "documents"))
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    assigned = assign_shards(
        doc_stats.drop("digest"), exact_duplicate_edges(doc_stats), N_SHARDS
    )
    return assigned.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, with a checksum of its redacted text."""
    forest = fit_secret_forest(generate_synthetic_findings(spark))
    scanned = scan_secrets(
        read_table(spark, data_dir, "documents"), forest, path="source"
    )
    summary_cols = F.size("secrets").alias("n_secrets"), F.crc32("redacted").alias(
        "redacted_crc32"
    )
    return scanned.select("doc_id", "n_candidates", *summary_cols, "secrets")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a weighted lexicon learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, training_labels(spark, data_dir, "toxic"))
    return _predictions(score_toxicity(docs, lexicon), TOXICITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accept or reject each document based on heuristic rules and its similarity to documents labelled good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    positive_labels = training_labels(spark, data_dir, "quality").filter("label = 1")
    return apply_quality_rules(docs, fit_log_ratios(docs, positive_labels)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize documents and pack the chunks into training sequences, with a checksum of each chunk's token IDs."""
    chunks = tokenize_pieces(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER),
        SEQUENCE_TOKENS,
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it contains."""
    annotated = find_leaks(
        read_table(spark, data_dir, "documents"), benchmark_items(spark, data_dir)
    )
    return annotated.select("doc_id", "contaminated", "leaks")


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
