"""Tests for secret detection. All credentials are synthetic test values from a seeded random generator."""

import random
import string

import pytest
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe
from rarelens.llm.secret_examples import generate_synthetic_findings
from rarelens.llm.secret_scan import (
    REDACTION,
    fit_secret_forest,
    redact_secrets,
    scan_secrets,
)
from tests.llm.texts import (
    collect_by_doc_id,
    make_documents,
    make_edge_case_documents,
    prose,
)

FINDING_SCHEMA = "value string, before string, after string, path string, label int"


def make_random_string(length, alphabet=string.ascii_letters + string.digits, seed=0):
    return "".join(random.Random(seed).choices(alphabet, k=length))


DIGEST = make_random_string(40, "0123456789abcdef")
SECRETS = [
    (
        "é𝒳 then ",
        "AKIA" + make_random_string(16, string.ascii_uppercase + "234567"),
        " follows",
    ),
    ('token = "', DIGEST, '"'),
    ("export SERVICE_ACCOUNT_SECRET_KEY=", make_random_string(40), "\n"),
    ("see ", "ghp_" + make_random_string(36), "."),
    ("postgres://admin:", "q7Zx2#Lm9vK4", "@db.invalid/main"),
    (
        "",
        f"-----BEGIN RSA PRIVATE KEY-----\n{make_random_string(64)}\n{make_random_string(30)}==\n-----END RSA PRIVATE KEY-----",
        "",
    ),
]
NON_SECRETS = [
    f"fixed in commit {DIGEST} today",
    "api_key = YOUR_API_KEY_HERE",
    'password = "${DATABASE_PASSWORD}"',
    "token: xxxxxxxxxxxxxxxxxxxxxxxx",
    "an AbstractRequestHandlerFactory and the Donaudampfschifffahrt",
    "request 3f2b8c1e-9d4a-4e7b-a1c5-0b6d2e8f7a93 of order 4000123412341234",
]


@pytest.fixture(scope="module")
def forest(spark):
    return fit_secret_forest(generate_synthetic_findings(spark))


def test_secrets_are_located_and_redacted(spark, forest):
    scanned = collect_by_doc_id(
        scan_secrets(make_documents(spark, map("".join, SECRETS)), forest)
    )
    for doc_id, (before, value, after) in enumerate(SECRETS):
        assert scanned[doc_id].redacted == before + REDACTION + after
        assert [span[:2] for span in scanned[doc_id].secrets] == [
            (len(before), len(value))
        ]


def test_forest_filters_false_positives(spark, forest):
    rows = scan_secrets(make_documents(spark, NON_SECRETS), forest).collect()
    assert all(row.n_candidates for row in rows)
    assert [row.redacted for row in rows] == NON_SECRETS


def test_classifies_held_out_findings(spark, forest):
    held_out_df = generate_synthetic_findings(spark, 260).exceptAll(
        generate_synthetic_findings(spark)
    )
    scanned_df = scan_secrets(
        held_out_df.withColumn("text", F.concat("before", "value", "after")),
        forest,
        "path",
    )
    positive_rates = dict(
        scanned_df.groupBy("label")
        .agg(F.avg((F.size("secrets") > 0).cast("int")))
        .collect()
    )
    assert positive_rates[1] > 0.95 and positive_rates[0] < 0.02


def test_forest_learns_path_features_from_labeled_findings(spark):
    path_labels = {"tests/fixture.py": 0, "config/prod.yaml": 1, None: None}
    findings = [
        (make_random_string(24, seed=n), "key=", None, path, label)
        for n in range(40)
        for path, label in path_labels.items()
    ]
    trained_forest = fit_secret_forest(
        create_local_dataframe(spark, findings, FINDING_SCHEMA)
    )
    text = f"key={make_random_string(24, seed=99)}"
    docs = create_local_dataframe(
        spark, [(text, path) for path in path_labels if path], "text string, at string"
    )
    assert [
        len(row.secrets) for row in scan_secrets(docs, trained_forest, "at").collect()
    ] == [0, 1]


def test_flags_all_candidates_without_training_data(spark):
    untrained_forest = fit_secret_forest(
        create_local_dataframe(spark, [], FINDING_SCHEMA)
    )
    rows = scan_secrets(make_documents(spark, NON_SECRETS), untrained_forest).collect()
    assert all(len(row.secrets) == row.n_candidates for row in rows)


def test_long_text_is_scanned_without_truncation(spark, forest):
    filler = prose(0, 300)
    secret = "".join(SECRETS[1])
    text = f"{filler} {NON_SECRETS[0]} {secret}\n" * 500
    row = scan_secrets(make_documents(spark, [text]), forest).first()
    assert [text[span.start : span.start + span.length] for span in row.secrets] == [
        DIGEST
    ] * 500
    assert row.redacted == text.replace(secret, f'token = "{REDACTION}"')


def test_edge_case_rows_pass_through_unchanged(spark, forest):
    docs = make_edge_case_documents(spark)
    assert redact_secrets(docs, forest, "source").collect() == docs.collect()
    assert not any(
        row.secrets
        for row in scan_secrets(docs.withColumn("secrets", F.lit(1)), forest).collect()
    )
