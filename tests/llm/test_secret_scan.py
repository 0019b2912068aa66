"""Test secret scanning. All credentials in this module are fake."""

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from airgauge.llm import queries, secret_scan
from airgauge.llm.tables import read_table
from tests.llm.support import EDGE_CASE_ROWS, corpus, make_edge_case_corpus, prose

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_known_spans(text, whole=False):
    spans = [
        (kind, *match.span(0 if whole else group))
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_p_value(token, alphabet):
    """Compute the combined p-value of the randomness tests directly from the token's symbols."""

    def normal_sf(z):
        return math.erfc(z / math.sqrt(2)) / 2

    def chi_squared_p_value(bins):
        observed = np.array(
            [sum(symbol in bin_symbols for symbol in token) for bin_symbols in bins]
        )
        expected = np.array(
            [len(token) * len(bin_symbols) / alphabet_size for bin_symbols in bins]
        )
        dof = max(1, len(bins) - 1)
        cube_root = (((observed - expected) ** 2 / expected).sum() / dof) ** (1 / 3)
        return normal_sf((cube_root - 1 + 2 / (9 * dof)) / math.sqrt(2 / (9 * dof)))

    alphabet_size = len(alphabet)
    num_pairs = len(token) - 1
    num_bins = min(len(alphabet), len(token) // 4)
    fine_bins = [
        alphabet[n * alphabet_size // num_bins : (n + 1) * alphabet_size // num_bins]
        for n in range(num_bins)
    ]
    char_classes = re.findall("[^A-Za-z]+|[A-Z]+|[a-z]+", alphabet)
    centred = (
        np.array([alphabet.index(symbol) for symbol in token]) - (alphabet_size - 1) / 2
    )
    lag_products = centred[:-1] * centred[1:]
    p_values = [
        min(
            1, 2 * chi_squared_p_value(fine_bins), 2 * chi_squared_p_value(char_classes)
        ),
        2
        * normal_sf(
            abs(2 * (lag_products < 0).sum() - num_pairs) / math.sqrt(num_pairs)
        ),
        2
        * normal_sf(
            abs(lag_products.sum())
            / np.arange(alphabet_size).var()
            / math.sqrt(num_pairs)
        ),
    ]
    return max(1e-30, min(3 * p / rank for rank, p in enumerate(sorted(p_values), 1)))


def reference_random_tokens(tokens, fdr=0.01):
    """Return the tokens not rejected by Benjamini-Hochberg, using a full sort of each stratum."""
    strata, random_tokens = defaultdict(list), set()
    for token in tokens:
        encodings = secret_scan.ENCODINGS.values()
        alphabet = next(
            symbols for pattern, symbols in encodings if re.fullmatch(pattern, token)
        )
        if len(alphabet) ** len(token) >= 2**80:
            rounded_p_value = 10 ** (
                math.ceil(20 * math.log10(reference_p_value(token, alphabet))) / 20
            )
            strata[alphabet, len(token).bit_length()].append((rounded_p_value, token))
    for stratum in map(sorted, strata.values()):
        significant = [
            p
            for rank, (p, _) in enumerate(stratum, 1)
            if p <= fdr * rank / len(stratum)
        ]
        random_tokens |= {
            token for p, token in stratum if p > max(significant, default=0)
        }
    return random_tokens


def scan_secret_spans(spark, texts):
    rows = sorted(secret_scan.find_secrets(corpus(spark, texts)).collect())
    return [[tuple(span) for span in row.spans] for row in rows]


def test_known_patterns_match_reference_regex_scan(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        " ",
        "AKIA",
        "😀é",
        "\n",
    ]
    fragments += ["abc", "0123456789ab", "ZZ9PLURAL2ALPHA7"]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(300)]
    texts += ["token=token :abcdefg", "secret=" + "a" * 24, "é token=abcdef " * 3000]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan_secret_spans(spark, texts)
    ]
    assert actual == [find_known_spans(text) for text in texts]
    assert actual[-3:-1] == [[], [("assign", 7, 31), ("hex", 7, 31)]]


def test_flags_random_tokens_and_ignores_non_random_tokens(spark):
    rng = random.Random(2)
    encodings = ("upper hex", "base32", "base36", "base62", "base64", "base64url")
    keys = [
        "".join(rng.choices(secret_scan.ENCODINGS[encoding][1], k=length))
        for encoding in encodings
        for length in (24, 40, 300)
        for _ in range(15)
    ]
    non_random_tokens = [
        "Donaudampfschifffahrtsgesellschaft",
        "getUserAccountBalanceFromServer",
        "usr/local/share/applications/defaults",
        "MAXIMUM_NUMBER_OF_RETRY_ATTEMPTS",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "0123456789ABCDEF0123456789ABCDEF",
        "g1" * 20,
        "-" * 50,
    ]
    actual = scan_secret_spans(
        spark, [f"é {token}." for token in keys + non_random_tokens]
    )
    hits = [spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual)]
    assert np.mean(hits) > 0.97
    assert actual[len(keys) :] == [[]] * len(non_random_tokens)


def test_random_spans_match_reference_implementation(spark):
    rng, tokens = random.Random(3), []
    for encoding in ("upper hex", "base32", "base36", "base62", "base64", "mixed"):
        alphabet = secret_scan.ENCODINGS[encoding][1]
        for _ in range(120):
            skew = rng.choice([0, 1, 2, 4])
            weights = [math.exp(skew * i / len(alphabet)) for i in range(len(alphabet))]
            symbols = rng.choices(alphabet, weights, k=rng.randint(20, 200))
            num_sorted = rng.choice([0, 0, len(symbols) // 2])
            tokens.append("".join(sorted(symbols[:num_sorted]) + symbols[num_sorted:]))
    tokens = [token for token in tokens if not find_known_spans(token)]
    random_tokens = reference_random_tokens(tokens)
    assert 0.2 < len(random_tokens) / len(tokens) < 0.8
    expected = [
        [("random", 2, 2 + len(token))] * (token in random_tokens) for token in tokens
    ]
    assert scan_secret_spans(spark, [f"é {token}." for token in tokens]) == expected


def test_token_matching_known_pattern_is_reported_once(spark):
    key = hashlib.sha1(b"made up").hexdigest()
    assert scan_secret_spans(spark, [f"see {key}"]) == [[("hex", 4, 44)]]


def test_each_randomness_test_is_calibrated_and_detects_its_target_pattern(spark):
    rng = random.Random(3)
    alphabet = "0123456789abcdef"
    non_random_tokens = ["".join(rng.choices("0f", k=64)), "0819" * 16, alphabet * 4]
    tokens = non_random_tokens + [
        "".join(rng.choices(alphabet, k=64)) for _ in range(2000)
    ]
    p_values_col = secret_scan.run_randomness_tests(col("text"), lit(alphabet))
    p_values = np.array(
        [
            row[1]
            for row in sorted(
                corpus(spark, tokens).select("doc_id", p_values_col).collect()
            )
        ]
    )
    assert p_values[:3].diagonal().max() < 1e-4
    assert (p_values[3:] < 0.05).mean(axis=0) == pytest.approx([0.05] * 3, abs=0.02)


def test_long_token_is_tested_without_truncation(spark):
    rng = random.Random(5)
    alphabet = "0123456789ABCDEF"
    token = "".join(rng.choices(alphabet, k=1_000_000))
    centred = np.array([alphabet.index(symbol) for symbol in token]) - 7.5
    z_score = centred[1:] @ centred[:-1] / (255 / 12 * math.sqrt(len(token) - 1))
    p_values_col = secret_scan.run_randomness_tests(col("text"), lit(alphabet))
    p_value = corpus(spark, [token]).select(p_values_col["serial"]).first()[0]
    assert p_value == pytest.approx(math.erfc(abs(z_score) / math.sqrt(2)), abs=1e-6)


def test_threshold_is_computed_per_length_stratum(spark):
    borderline_token = "0A1B2C3D4E5F69788796F0E1"
    (baseline_spans,) = scan_secret_spans(spark, [borderline_token])
    rng = random.Random(4)
    keys_by_length = {
        n: ["".join(rng.choices("0123456789ABCDEF", k=n)) for _ in range(300)]
        for n in (24, 80)
    }
    assert (
        baseline_spans
        == scan_secret_spans(spark, [borderline_token, *keys_by_length[80]])[0]
        == []
    )
    assert scan_secret_spans(spark, [borderline_token, *keys_by_length[24]])[0] == [
        ("random", 0, 24)
    ]


def test_handles_edge_cases_and_empty_input(spark):
    text = f"{prose(1, 60_000)} passwd: hunter22"
    actual = secret_scan.find_secrets(
        make_edge_case_corpus(spark, [*EDGE_CASE_ROWS, (10, text)])
    ).collect()
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [(row.doc_id, *row.spans[0]) for row in actual if row.spans] == [
        (10, *find_known_spans(text)[0])
    ]
    assert secret_scan.find_secrets(make_edge_case_corpus(spark, [])).isEmpty()


def test_query_hashes_known_pattern_spans(spark, data_dir):
    texts_by_id = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts_by_id) and any(row.spans for row in rows)
    for row in rows:
        spans = find_known_spans(texts_by_id[row.doc_id], whole=True)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row[1:4] == tuple(
            serialized_spans.count(rule[0]) for rule in REFERENCE_RULES
        )


def test_query_reports_full_assignment_span_and_applies_min_length_to_value(
    spark, tmp_path
):
    expected = {
        "😀 Api_Key' : 'abcdef'": "assign:2:20",
        "password = abcde": "",
        "secret=" + "a" * 24: "assign:0:31,hex:7:31",
        "token=AKIA" + "Z" * 16: "assign:0:26,access:6:26",
        "0" * 23 + "apikey=ghijkl": "hex:0:24,assign:23:36",
    }
    corpus(spark, list(expected)).write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert [row.spans for row in rows] == list(expected.values())
    for row in rows:
        assert row.base_sha256 == hashlib.sha256(row.spans.encode()).hexdigest()
        assert row[1:4] == tuple(row.spans.count(rule[0]) for rule in REFERENCE_RULES)
