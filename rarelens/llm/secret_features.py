"""SQL expressions that extract candidate secrets from text and compute their classifier features."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarelens.llm.corpus import eval_once

CONTEXT_CHARS = 40

# Words that are common in prose, identifiers and placeholders.
DICTIONARY = """
    access account add api application auth base build cache change check class client code config connection content
    context count create data default delete demo dummy element enter environment error event example factory field
    file find format function get group handler header here home host index info input insert item key length list
    load local login manager message method model name new node number object option output page password path
    placeholder process project property public read replace request response result sample secret server service
    session set size source start state string system table test text the time token type update user util value
    version view with word write your
""".split()

# Context keywords that indicate a credential, a benign digest or id, and an example value, respectively.
SECRET_WORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "credential",
    "bearer",
    "auth",
)
DIGEST_WORDS = (
    "commit",
    "sha1",
    "sha256",
    "md5",
    "checksum",
    "hash",
    "digest",
    "uuid",
    "etag",
    "revision",
    "trace",
)
EXAMPLE_WORDS = ("example", "sample", "dummy", "placeholder", "fake")

# Published prefixes of well-known credential types.
KNOWN_PREFIXES = r"^(?:A[KS]IA|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|AIza|eyJ|-----BEGIN)"

_TOKEN_CHAR = r"[A-Za-z0-9_+/-]"
_SECRET_PATTERNS = (
    # A private key block.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    # A JSON web token.
    rf"eyJ{_TOKEN_CHAR}++\.{_TOKEN_CHAR}++\.{_TOKEN_CHAR}++",
    # An assigned value, quoted or unquoted.
    r"""(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+""",
    r"""(?<=[=:] ?)(?!/)[^\s"'=:@&,;]{8,}+""",
    # A long token anywhere.
    rf"{_TOKEN_CHAR}{{16,}}+",
)
CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?:{'|'.join(_SECRET_PATTERNS)})"


def extract_candidates(
    text: Column, callback: Callable[[Column, Column], Column]
) -> Column:
    """Extract candidate secrets and pass them to ``callback``, along with the text after the last candidate.

    Each candidate has a ``value``, the ``gap`` text since the previous one, and its ``before`` and ``after`` context.
    """

    def process_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, CANDIDATE_PATTERN)).otherwise(
            F.array(text)
        )
        return eval_once(
            gaps,
            lambda gaps: callback(
                _attach_context(values, gaps), F.element_at(gaps, -1)
            ),
        )

    return eval_once(
        F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0), process_matches
    )


def features(
    value: Column, before: Column, after: Column, path: Column
) -> dict[str, Column]:
    """Compute a candidate's numeric features: length, transitions, dictionary coverage, path and context keywords."""
    length = F.greatest(F.length(value), F.lit(1))
    dictionary_pattern = "(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))

    def match_rate(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def is_preceded_by(words: tuple[str, ...]) -> Column:
        return before.rlike(rf"(?i)(?:{'|'.join(words)})\w*\W+(?:\w{{1,3}}\W+)?$")

    feature_columns = {
        "length": length,
        "letter_digit_transitions": match_rate(r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        "case_transitions": match_rate(r"[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
        "vowel_transitions": match_rate(r"(?i)[aeiou](?=[b-df-hj-np-tv-z])"),
        "sign_transitions": match_rate(r"[A-Za-z0-9](?=[^A-Za-z0-9])"),
        "repeats": match_rate(r"(.)(?=\1)"),
        "digits": match_rate(r"[0-9]"),
        "capitals": match_rate(r"[A-Z]"),
        "is_hexadecimal": value.rlike(r"^[0-9A-Fa-f-]++$"),
        "has_known_prefix": value.rlike(KNOWN_PREFIXES),
        "dictionary_coverage": 1
        - F.length(F.regexp_replace(value, dictionary_pattern, "")) / length,
        "in_test_or_manual": path.rlike(
            r"(?i)test|spec|fixture|example|docs?/|\.md$|lock"
        ),
        "in_configuration": path.rlike(
            r"(?i)\.env|config|settings|credential|\.ya?ml$|\.properties$"
        ),
        "after_secret_word": is_preceded_by(SECRET_WORDS)
        | before.rlike(r"://[^\s/:]+:$"),
        "after_digest_word": is_preceded_by(DIGEST_WORDS),
        "is_assigned": before.rlike(r"""[=:] ?["']?$"""),
        "near_example_word": F.concat_ws(" ", before, after).rlike(
            rf"(?i)(?<![.@])\b(?:{'|'.join(EXAMPLE_WORDS)})\b"
        ),
    }
    return {name: feature.cast("double") for name, feature in feature_columns.items()}


def _attach_context(values: Column, gaps: Column) -> Column:
    def build_candidate(value: Column, index: Column) -> Column:
        # A config key can be long enough to be a candidate itself, so include the previous candidate in the context.
        before = F.right(
            F.concat_ws("", F.get(values, index - 1), gaps[index]), F.lit(CONTEXT_CHARS)
        )
        after = F.left(gaps[index + 1], F.lit(CONTEXT_CHARS))
        return F.struct(
            value.alias("value"),
            gaps[index].alias("gap"),
            before.alias("before"),
            after.alias("after"),
        )

    return F.transform(values, build_candidate)
