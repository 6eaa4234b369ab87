"""Tests for secret scanning. All keys, tokens and passwords are synthetic."""

import random
import re
import string

import pytest

from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text
from tickloom.llm.secret_scan import (
    MIN_NOVELTY,
    SecretScanner,
    find_secrets,
    frequent_identifiers,
)

BASE62 = string.ascii_letters + string.digits


def random_string(seed: int, length: int, alphabet: str = BASE62) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def base_spans(text: str, assign_group: int = 2) -> list[tuple]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        *(
            ("assign", *match.span(assign_group))
            for match in re.finditer(assign_pattern, text)
            if len(match[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    ]
    return sorted(spans, key=lambda span: span[1])


def novel_strings(text: str, identifiers=()) -> list[str]:
    return [
        text[start:end]
        for kind, start, end in SecretScanner(identifiers, MIN_NOVELTY).scan(text)
        if kind == "novel"
    ]


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "abc",
        "AKIA",
        "A1B2C3D4",
        "0123456789ab",
        "\U0001f600",
    ]
    rows = [
        *((doc_id, "".join(rng.choices(parts, k=60))) for doc_id in range(300)),
        (400, "token=token: abcdefgh"),
        (401, f"{random_text(1, 200_000)} password=hunter22"),
        *edge_case_rows(),
    ]
    actual = find_secrets(make_corpus_df(spark, rows, "secrets", "results")).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert [
            tuple(span) for span in row.secrets if span.kind != "novel"
        ] == base_spans(row.text or "")


def test_spans_use_code_point_offsets_and_break_ties_by_kind(spark):
    (row,) = find_secrets(
        make_corpus_df(spark, [(1, "\U0001f600 token=" + "a1" * 12)])
    ).collect()
    assert list(map(tuple, row.secrets)) == [("assign", 8, 32), ("hex", 8, 32)]


@pytest.mark.parametrize(
    "place",
    [
        "Authorization: Bearer {}\n",
        'client = connect(signing_key="{}", retries=3)',
        "postgres://reporter:{}@db.example.test/sales",
        "the passphrase is {} for now",
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----",
    ],
)
def test_flags_random_strings_in_sensitive_contexts_as_novel(place):
    keys = [
        random_string(seed, length)
        for seed, length in enumerate([16, 20, 32, 40, 64, 200] * 5)
    ]
    texts = [
        f"{random_text(seed, seed * 3)} {place.format(key)} {random_text(seed, seed)}"
        for seed, key in enumerate(keys)
    ]
    assert list(map(novel_strings, texts)) == [[key] for key in keys]


def test_whole_match_does_not_suppress_key_overlapping_its_keyword():
    text = f"Bearer {random_string(1, 80)}/token: hunter22"
    assert SecretScanner((), MIN_NOVELTY).scan(text) == [
        ("novel", 7, 93),
        ("assign", 95, 103),
    ]
    assert SecretScanner((), MIN_NOVELTY, whole_matches=True).scan(text) == [
        ("novel", 7, 93),
        ("assign", 88, 103),
    ]


def test_detects_every_occurrence_of_vendor_prefixed_key():
    key = "ghp_" + random_string(1, 36)
    assert novel_strings(f"use {key}\nor {key}") == [key, key]


@pytest.mark.parametrize(
    "text",
    [
        "signing_key = getDefaultCredentialsProvider2",
        "session: YourAccessTokenHere",
        "Bearer xxxxxxxxxxxxxxxxxxxxXXXXXXXX0000",
        "auth abcdefghijklmnopqrstuvwxyz0123456789",
        "def loadQuarterlyLedger(): pass\nprimary_key = loadQuarterlyLedger2",
        f"the build {random_string(1, 32)} passed",
        f"key\n{random_string(2, 32)}",
        f"the key {random_text(3, 50)}",
    ],
)
def test_ignores_predictable_strings_and_non_sensitive_contexts(text):
    assert novel_strings(text) == []


def test_frequent_corpus_identifiers_are_not_novel(spark):
    name = "quixoticZebraJumpVortex"
    docs = make_corpus_df(
        spark, [*((n, f"{name}({n}) key_{n}") for n in range(3)), (4, "rare_name")]
    )
    identifiers = frequent_identifiers(docs)
    assert identifiers == [name]
    assert novel_strings(f"sort_key = {name}") == [name]
    assert novel_strings(f"sort_key = {name}", identifiers) == []


def test_empty_input_returns_no_rows(spark):
    assert (
        find_secrets(
            make_corpus_df(spark, []), frequent_identifiers(make_corpus_df(spark, []))
        ).collect()
        == []
    )


def test_keyword_context_extends_only_to_end_of_line():
    keys = [random_string(seed, 40) for seed in range(20)]
    assert (
        novel_strings(f"api_keys = {keys}\nthe build {random_string(99, 32)} passed")
        == keys
    )
    padded_key = random_string(1, 43) + "="
    assert novel_strings(
        f"Bearer {padded_key}\nthe build {random_string(99, 32)} passed"
    ) == [padded_key]


@pytest.mark.parametrize(
    "place",
    ["signing_key:\n  {}", "SESSION_SIGNING_SALT=\r\n{}", 'auth = (\n\n    "{}"\n)'],
)
def test_detects_secret_in_multiline_assignment(place):
    key = random_string(1, 40)
    assert novel_strings(
        f"{place.format(key)}\nthe build {random_string(2, 32)} passed"
    ) == [key]
