"""Tests for pattern-based and randomness-based secret detection. All keys and passwords here are fake."""

import random
from string import ascii_letters, digits

import numpy as np
import pytest
from pyspark.sql import functions as F

from hazegrid.llm.randomness import (
    ENCODINGS,
    combined_p_value,
    infer_encoding,
    run_battery,
    with_structure_flag,
)
from hazegrid.llm.secret_scan import redact_secrets, scan_secrets
from tests.building import make_df, collect_rows, collect_values
from tests.llm import brute_force
from tests.llm.building import (
    EDGE_CASE_ROWS,
    corpus,
    documents,
    sort_rows,
    make_edge_case_documents,
    prose,
    with_clashing_columns,
)

pytestmark = pytest.mark.usefixtures("spark")

BASE62 = digits + ascii_letters


def made_up_key(seed: int, length: int = 32, alphabet: str = BASE62) -> str:
    return "".join(random.Random(seed).choices(alphabet, k=length))


def collect_secret_spans(*texts: str) -> list[list[tuple]]:
    rows = collect_rows(scan_secrets(corpus(*texts)), "doc_id", "spans")
    return [
        [(span["kind"], span["start"], span["end"]) for span in spans]
        for _, spans in rows
    ]


def run_randomness_tests(tokens: list[str], alphabet: str) -> list[tuple]:
    tokens_df = make_df("number int, token string", list(enumerate(tokens)))
    tokens_df = tokens_df.withColumn(
        "battery", run_battery(F.col("token"), F.lit(alphabet))
    )
    return [
        row[1:]
        for row in collect_rows(
            tokens_df.select("number", "battery.*", combined_p_value(F.col("battery")))
        )
    ]


def test_base_spans_match_brute_force():
    fragments = [
        "Token",
        "API_KEY",
        "passwd",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "🌫",
        "\n",
    ]
    fragments += ["AKIA", "0123ABCD", "abcdef01"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=80)) for _ in range(150)]
    texts += [
        "token=secret: abcdefghijklm",
        "token=abcdefghijk",
        "AKIA" + "B" * 13,
        "AKIA" + "B" * 14,
        "a" * 15,
    ]
    expected = [brute_force.find_base_secrets(text) for text in texts]
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert [
        [span for span in spans if span[0] != "random"]
        for spans in collect_secret_spans(*texts)
    ] == expected


def test_infers_narrowest_encoding():
    expected = {
        "0f" * 8: "hex",
        "Z7" * 8: "base32",
        "aZ9" * 6: "base62",
        "a+" * 10: "base64",
        "a_" * 10: "base64url",
    }
    expected |= {
        "1" * 24: "decimal",
        "1" * 16: "hex",
        "word" * 5: "base36",
        "a+_" * 9: None,
    }
    expected |= {
        "aZ" * 8: "base62",
        "aZ" * 12: "letters",
        "Z" * 63: "base32",
        "z" * 64: "lower_case",
        "1" * 15: None,
    }
    inferred_df = make_df("token string", [(token,) for token in expected]).select(
        "*", infer_encoding(F.col("token"))["name"]
    )
    assert dict(collect_rows(inferred_df)) == expected


@pytest.mark.parametrize(
    ("length", "alphabet"), [(24, BASE62), (64, "0123456789abcdef")]
)
def test_random_token_rejection_rate_is_near_significance_level(length, alphabet):
    p_values = np.array(
        run_randomness_tests(
            [made_up_key(seed, length, alphabet) for seed in range(1500)], alphabet
        )
    )
    rejection_rates = (p_values < 0.05).mean(axis=0)
    assert (0.015 < rejection_rates).all() and (rejection_rates < 0.09).all()


def test_each_randomness_test_detects_its_target_pattern():
    repeated = "Ab3" * 8
    letters_only = "qzwxecrvtbynumikolpa"
    alternating = "0Z1Y2X3W4V5U6T7S8R9Q"
    ascending = BASE62[::2]
    for test_index, p_values in enumerate(
        run_randomness_tests([repeated, letters_only, alternating, ascending], BASE62)
    ):
        assert p_values[test_index] < 0.001 and p_values[-1] < 0.004


def test_thresholds_follow_benjamini_hochberg_per_length():
    short_p_values = [0.02, 0.3, 0.6, 0.9]
    long_p_values = [1e-40, 0.001, 0.02, 0.9]
    rows = [("hex", 16, i, p) for i, p in enumerate(short_p_values)] + [
        ("hex", 16, 0, 0.02)
    ] * 50
    rows += [("hex", 40, i, p) for i, p in enumerate(long_p_values)] + [
        (None, 5, 0, None)
    ]
    p_values_df = make_df(
        "encoding string, length int, token_hash bigint, p_value double", rows
    )
    flagged_df = with_structure_flag(p_values_df, 0.05).filter("structured")
    assert collect_rows(flagged_df, "length", "p_value") == [
        (40, 1e-40),
        (40, 0.001),
        (40, 0.02),
    ]


def test_detects_bare_keys_and_ignores_benign_long_tokens():
    keys = [
        made_up_key(seed, 70, encoding.alphabet)
        for encoding in ENCODINGS
        for seed in range(5)
    ]
    benign_text = "Donaudampfschifffahrt AbstractSingletonProxyFactory state-of-the-art-systems /usr/local/share/documents"
    benign_spans, *key_spans = collect_secret_spans(
        f"{benign_text} {'X' * 40} {'-' * 30} {prose(1)}",
        *(f"é {key}." for key in keys),
    )
    assert benign_spans == []
    assert sum(
        any(span[1:] == (2, 72) for span in spans) for spans in key_spans
    ) >= 0.95 * len(keys)


@pytest.mark.parametrize("length", [16, 20])
def test_detects_short_key_without_digits(length):
    assert collect_secret_spans(made_up_key(1, length, ascii_letters)) == [
        [("random", 0, length)]
    ]


def test_token_matching_no_encoding_is_scanned_by_segment():
    left_key = made_up_key(1, 16)
    right_key = made_up_key(2, 16)
    expected_by_text = {
        f"https://example.org/v1/{left_key}-_{right_key}/items": "https://example.org/v1/*/items",
        f"my-files/{left_key}+{right_key}/x": "my-files/*/x",
        f"find+{left_key}_{right_key}+now": "find+*+now",
        f"a/{left_key}": "a/*",
        f"é {left_key}/+{right_key}": "é *",
    }
    assert collect_rows(
        redact_secrets(corpus(*expected_by_text), "*"), "doc_id", "text"
    ) == list(enumerate(expected_by_text.values()))
    assert collect_secret_spans(f"token=v1/{left_key}-{right_key}") == [
        [("assign", 0, 42)]
    ]


def test_pattern_matched_value_is_reported_once():
    assert collect_secret_spans(f"secret = '{made_up_key(1)}=='") == [
        [("assign", 0, 44)]
    ]


def test_handles_edge_case_rows():
    many_keys_text = " é ".join(
        made_up_key(seed, 20, "abcdef01") for seed in range(3000)
    )
    extra_rows = [
        (None, f"x {'f' * 100_000}"),
        (8, many_keys_text),
        (8, many_keys_text),
    ]
    scanned_df = scan_secrets(
        make_edge_case_documents().union(with_clashing_columns(documents(extra_rows)))
    )
    assert scanned_df.count() == len(set(EDGE_CASE_ROWS + extra_rows))
    span_summary_df = scanned_df.filter("size(spans) > 0").selectExpr(
        "doc_id", "size(spans)", "element_at(spans, -1).end"
    )
    assert collect_rows(span_summary_df) == [
        (None, 1, 100_002),
        (8, 3000, len(many_keys_text)),
    ]


def test_handles_empty_input():
    assert collect_values(scan_secrets(corpus()), "doc_id") == []


def test_redaction_masks_values_once_and_preserves_other_text(both_paths):
    key = made_up_key(3)
    hex_token = "0123456789abcdef"
    assert collect_secret_spans(key) == [[("random", 0, 32)]]
    expected_by_text = {
        f"🌫 Token = '{key}' and {key}.": "🌫 Token = '*' and *.",
        f"password:x-{hex_token}-y {hex_token}": "password:* *",
        f"{hex_token}AKIA{'B' * 14}": "*",
        "token=short\n": "token=short\n",
    }
    assert collect_rows(
        redact_secrets(corpus(*expected_by_text), "*"), "doc_id", "text"
    ) == list(enumerate(expected_by_text.values()))


def test_redaction_handles_edge_case_rows_and_empty_input():
    docs_with_secrets = make_edge_case_documents().withColumn(
        "text", F.concat("text", F.lit(" secret=made-up-value"))
    )
    redacted_df = redact_secrets(docs_with_secrets.withColumn("starts", F.lit(7)))
    expected = [
        (doc_id, None if text is None else f"{text} secret=[SECRET]", 7)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert redacted_df.columns == [*docs_with_secrets.columns, "starts"]
    assert collect_rows(redacted_df, "doc_id", "text", "starts") == sort_rows(expected)
    assert collect_rows(redact_secrets(corpus())) == [] and collect_values(
        redact_secrets(corpus("")), "text"
    ) == [""]
