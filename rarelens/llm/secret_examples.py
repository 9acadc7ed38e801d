"""Synthetic labelled findings, as initial training data for teams that have not yet reviewed any of their own.

All findings are generated from templates: random strings in published credential formats, plus the digests,
identifiers, words and placeholders that cause false positives in scanners. None is, or ever was, a real credential.

The templates are defined as data and rendered by one small SQL expression.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.llm.secret_features import (
    DICTIONARY,
    DIGEST_WORDS,
    EXAMPLE_WORDS,
    SECRET_WORDS,
)

HEXADECIMAL = digits + "abcdef"
ALPHANUMERIC = ascii_letters + digits
BASE64_CHARS = ALPHANUMERIC + "+/"

NON_SECRET_KEYS = ("name", "title", "id", "class", "version", "path", "note", "image")
ASSIGNMENTS = ("=", " = ", ' = "', "='", ": ", '": "')
PROSE_PREFIXES = ("", "and the ", "of it. ", "see ", "with\n", "(", "was, ")

# The last path and the last suffix are used only for negative examples.
PATHS = (
    "",
    "",
    "",
    "src/app.py",
    "notes.txt",
    ".env",
    "config/prod.yaml",
    "tests/test_app.py",
    "docs/setup.md",
)
SUFFIXES = ("", "\n", '"', " and the", ". The", " # example")

_TEMPLATES_SCHEMA = (
    "array<array<struct<options array<string>, fewest int, most int, joint string>>>"
)
_FINDING_SPECS_SCHEMA = f"array<struct<label int, before {_TEMPLATES_SCHEMA}, value {_TEMPLATES_SCHEMA}, any_case boolean>>"


@dataclass(frozen=True)
class _TemplatePart:
    """A segment of ``fewest`` to ``most`` random samples from ``options``, separated by ``joint``."""

    options: tuple[str, ...]
    fewest: int
    most: int
    joint: str


Template = list[_TemplatePart]


@dataclass(frozen=True)
class _FindingSpec:
    """Templates for a finding's context and value. With ``any_case``, half the values are upper or title case."""

    before: list[Template]
    value: list[Template]
    any_case: bool = False


def generate_synthetic_findings(
    spark: SparkSession, n_per_kind: int = 200
) -> DataFrame:
    """Generate ``n_per_kind`` findings per kind, with ``value``, ``before``, ``after``, ``path`` and ``label``."""
    specs = [asdict(spec) | {"label": 1} for spec in _secret_specs()]
    specs += [asdict(spec) | {"label": 0} for spec in _hard_negative_specs()]
    kinds = F.posexplode(
        F.from_json(F.lit(json.dumps(specs)), _FINDING_SPECS_SCHEMA)
    ).alias("number", "kind")
    findings = (
        spark.range(n_per_kind, numPartitions=2)
        .select("id", kinds)
        .withColumn("value", _render_field("value"))
    )

    def random_choice(options: Sequence[str], name: str) -> Column:
        return F.lit(list(options))[
            _random_int(len(options) - F.col("kind.label"), name)
        ].alias(name)

    # Avoid ``upper``: its first call in a JVM takes many seconds to initialise the Unicode case tables.
    upper_case = F.translate("value", ascii_lowercase, ascii_uppercase)
    title_case = F.overlay("value", F.left(upper_case, F.lit(1)), 1)
    random_case = F.elt(
        _random_int(F.lit(4), "case") + 1, "value", "value", upper_case, title_case
    )
    value = (
        F.when(F.col("kind.any_case"), random_case)
        .otherwise(F.col("value"))
        .alias("value")
    )
    before = _render_field("before").alias("before")
    return findings.select(
        value,
        before,
        random_choice(SUFFIXES, "after"),
        random_choice(PATHS, "path"),
        "kind.label",
    )


def _random_int(bound: Column, salt: str, *extra_keys: Column) -> Column:
    """Return a deterministic pseudo-random integer in ``[0, bound)`` for each finding."""
    return F.pmod(F.hash("id", "number", F.lit(salt), *extra_keys), bound)


def _render_field(field: str) -> Column:
    """Render a random template from those that the row's ``kind`` defines for ``field``."""

    def render_part(part: Column, part_index: Column) -> Column:
        options = part["options"]
        n_samples = part["fewest"] + _random_int(
            part["most"] - part["fewest"] + 1, field, part_index
        )
        positions = F.sequence(F.lit(1), n_samples)
        samples = F.transform(
            positions,
            lambda pos: options[_random_int(F.size(options), field, part_index, pos)],
        )
        return F.call_function("array_join", samples, part["joint"])

    templates = F.col("kind")[field]
    return F.array_join(
        F.transform(templates[_random_int(F.size(templates), field)], render_part), ""
    )


def _repeat_choice(
    options: Sequence[str], min_count: int, max_count: int, separator: str = ""
) -> Template:
    return [_TemplatePart(tuple(options), min_count, max_count, separator)]


def _one_of(*options: str) -> Template:
    return _repeat_choice(options, 1, 1)


def _join_templates(separator: str, templates: Sequence[Template]) -> Template:
    return [part for template in templates for part in _one_of(separator) + template][
        1:
    ]


def _assignment_template(
    names: Sequence[str], separators: Sequence[str] = (*ASSIGNMENTS, " ", " is ")
) -> Template:
    return _one_of(*PROSE_PREFIXES) + _one_of(*names) + _one_of(*separators)


def _secret_specs() -> list[_FindingSpec]:
    any_context = [
        _one_of(*PROSE_PREFIXES),
        _one_of(*PROSE_PREFIXES),
        _assignment_template(SECRET_WORDS + NON_SECRET_KEYS),
    ]
    keyword_context = [_assignment_template(SECRET_WORDS)]
    # Short values and values with special characters only become candidates in an assignment.
    assignment_context = [_assignment_template(SECRET_WORDS, ASSIGNMENTS)]

    vendor_prefix = _one_of(
        "ghp_", "gho_", "github_pat_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza"
    )
    pem_header, pem_footer = (
        _one_of(f"-----{marker} PRIVATE KEY-----") for marker in ("BEGIN", "END")
    )
    return [
        _FindingSpec(
            any_context,
            [
                _one_of("AKIA", "ASIA")
                + _repeat_choice(ascii_uppercase + "234567", 16, 16)
            ],
        ),
        _FindingSpec(
            any_context, [vendor_prefix + _repeat_choice(ALPHANUMERIC, 20, 48)]
        ),
        _FindingSpec(
            any_context,
            [
                _one_of("eyJ")
                + _join_templates(".", [_repeat_choice(ALPHANUMERIC, 20, 60)] * 3)
            ],
        ),
        _FindingSpec(
            any_context,
            [
                _join_templates(
                    "\n",
                    [pem_header, _repeat_choice(BASE64_CHARS, 40, 400), pem_footer],
                )
            ],
        ),
        _FindingSpec(
            assignment_context, [_repeat_choice(HEXADECIMAL, 12, 24)], any_case=True
        ),
        _FindingSpec(
            keyword_context, [_repeat_choice(HEXADECIMAL, 24, 64)], any_case=True
        ),
        _FindingSpec(keyword_context, [_repeat_choice(BASE64_CHARS, 16, 64)]),
        _FindingSpec(
            assignment_context,
            [_repeat_choice(ascii_lowercase + 2 * digits + "!#$%*", 10, 24)],
            any_case=True,
        ),
        _FindingSpec(
            assignment_context,
            [_repeat_choice(ALPHANUMERIC + digits + "!#$%*", 10, 24)],
        ),
    ]


def _hard_negative_specs() -> list[_FindingSpec]:
    any_context = [
        _one_of(*PROSE_PREFIXES),
        _assignment_template(SECRET_WORDS + NON_SECRET_KEYS),
    ]
    benign_context = [
        _one_of(*PROSE_PREFIXES),
        _assignment_template(DIGEST_WORDS + NON_SECRET_KEYS),
    ]

    onsets = (
        "",
        "b",
        "ch",
        "d",
        "g",
        "l",
        "m",
        "n",
        "nd",
        "p",
        "r",
        "s",
        "sch",
        "st",
        "t",
        "th",
    )
    long_word = _repeat_choice(
        [onset + vowel for onset in onsets for vowel in "aeiou"] + list(onsets), 5, 14
    )
    uuid = _join_templates(
        "-", [_repeat_choice(HEXADECIMAL, n, n) for n in (8, 4, 4, 4, 12)]
    )
    placeholder = _join_templates(
        "_", [_one_of("your", *EXAMPLE_WORDS), _one_of(*SECRET_WORDS), _one_of("here")]
    )
    env_var = (
        _one_of("${")
        + _repeat_choice([word.upper() for word in DICTIONARY], 2, 3, "_")
        + _one_of("}")
    )
    return [
        _FindingSpec(
            benign_context, [_repeat_choice(HEXADECIMAL, 16, 64)], any_case=True
        ),
        _FindingSpec(
            benign_context, [uuid, _repeat_choice(ascii_uppercase + digits, 16, 26)]
        ),
        _FindingSpec(benign_context, [_repeat_choice(BASE64_CHARS, 16, 200)]),
        _FindingSpec(
            benign_context,
            [_repeat_choice(digits, 8, 20), _repeat_choice(3 * digits + "-/.", 10, 24)],
        ),
        _FindingSpec([_one_of(*PROSE_PREFIXES)], [long_word], any_case=True),
        _FindingSpec(any_context, [long_word], any_case=True),
        _FindingSpec(
            any_context, [_repeat_choice([word.title() for word in DICTIONARY], 2, 5)]
        ),
        _FindingSpec(
            any_context,
            [_repeat_choice(DICTIONARY, 2, 5, sep) for sep in "_-/."],
            any_case=True,
        ),
        _FindingSpec(
            [_assignment_template(SECRET_WORDS)], [placeholder, env_var], any_case=True
        ),
        _FindingSpec(
            any_context, [_repeat_choice(mask_char, 8, 47) for mask_char in "xX*0-_"]
        ),
    ]
