"""Secret detection with known patterns and randomness tests, using only DataFrame functions.

A generated key is a uniformly random string over its encoding's alphabet, unlike words, paths and
identifiers. Every long token is checked against this null hypothesis with three tests: symbol
uniformity (chi-squared), runs, and serial correlation. Tokens for which randomness is rejected are
dropped, and the rest are reported.

The p-value threshold is set by the Benjamini-Hochberg procedure over the whole corpus, stratified
by encoding and power-of-two length bucket because the tests' power grows with length. At most about
``false_discovery_rate`` of the dropped tokens are actually random.
"""

import math
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    cbrt,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    desc,
    exp,
    floor,
    get,
    greatest,
    inline,
    instr,
    least,
    lit,
    log10,
    log2,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from airgauge.functions.columns import bind_once
from airgauge.llm.frames import materialize, sanitized_text
from airgauge.operators.scaling import repartition_if_small


class SecretRule(NamedTuple):
    """A known secret pattern. Capture ``group`` holds the secret and must end the match."""

    kind: str
    pattern: str
    group: int
    min_length: int


RULES = (
    SecretRule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", "[0-9a-f]{24,}", 0, 24),
)

# The tests lack power on shorter tokens, and a token with fewer bits is too weak to be a key.
RANDOM_TOKEN_RULE = SecretRule("random", "[A-Za-z0-9+/_-]{20,}", 0, 20)
MIN_ENTROPY_BITS = 80

_DIGITS = "0123456789"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Token pattern and alphabet per encoding, narrowest first. Letters without a digit count as base62.
ENCODINGS = {
    "decimal": ("[0-9]+", _DIGITS),
    "hex": ("[0-9a-f]+", _DIGITS + _LOWER[:6]),
    "upper hex": ("[0-9A-F]+", _DIGITS + _UPPER[:6]),
    "base32": (r"(?=.*\d)[2-7A-Z]+", _DIGITS[2:8] + _UPPER),
    "upper base36": (r"(?=.*\d)[0-9A-Z]+", _DIGITS + _UPPER),
    "base36": (r"(?=.*\d)[0-9a-z]+", _DIGITS + _LOWER),
    "base62": ("[0-9A-Za-z]+", _DIGITS + _UPPER + _LOWER),
    "base64": ("[+/0-9A-Za-z]+", "+/" + _DIGITS + _UPPER + _LOWER),
    "base64url": ("[-_0-9A-Za-z]+", "-_" + _DIGITS + _UPPER + _LOWER),
    "mixed": (".+", "+/-_" + _DIGITS + _UPPER + _LOWER),
}

# P-values are rounded up to log-scale buckets and ranked by count to avoid sorting all tokens.
LEVELS_PER_DECADE = 20
MIN_P_VALUE = 1e-30
EXPECTED_PER_CELL = 4

# Long tokens are processed in chunks that overlap by one character, never as a single array.
_CHUNK_PATTERN = "(?=(.{2,4097})).{1,4096}"

# Normal tail approximation from Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def find_secrets(
    docs: DataFrame, false_discovery_rate: float = 0.01, *, whole_matches: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the secret ``spans`` (``kind``, ``start``, ``end``) for each input row.

    Offsets are zero-based code points with an exclusive end. Spans are sorted by start and then by
    ``RULES`` order. A span covers only the secret, unless ``whole_matches`` extends it to the name
    the secret is assigned to. A token that passes the randomness tests is reported with kind
    ``random``, unless a rule's span already covers it.

    Null or empty text has no spans, and long text is scanned in full. Null and duplicate ids are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    text = col("text")
    rule_spans = [
        transform(
            _find_rule_matches(text, rule, whole_matches),
            lambda match: match.dropFields("secret"),
        )
        for rule in RULES
    ]
    scored_tokens = transform(
        _find_rule_matches(text, RANDOM_TOKEN_RULE), _score_token_randomness
    )
    candidates = F.filter(scored_tokens, lambda token: token["can_be_key"])
    scanned_df = materialize(
        repartition_if_small(
            docs.select("doc_id", sanitized_text().alias("text"))
        ).select(
            "doc_id", concat(*rule_spans).alias("known"), candidates.alias("tokens")
        )
    )

    thresholds = _compute_rejection_thresholds(
        scanned_df.select(inline("tokens")), false_discovery_rate
    )
    random_tokens = F.filter(
        "tokens",
        lambda token: coalesce(
            token["level"] < thresholds[token["stratum"]], lit(True)
        ),
    )
    random_spans = transform(
        random_tokens, lambda token: token.dropFields("can_be_key", "stratum", "level")
    )
    return scanned_df.select(
        "doc_id", _merge_spans(col("known"), random_spans).alias("spans")
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return the ``uniformity``, ``runs`` and ``serial`` p-values of a token over an alphabet."""
    radix = F.length(alphabet)
    num_pairs = octet_length(token) - 1

    def multiply_adjacent(values: Column) -> Column:
        left, right = (F.slice(values, start, size(values) - 1) for start in (1, 2))
        return zip_with(left, right, lambda a, b: a * b)

    def aggregate_products(products: Column) -> Column:
        # A negative product marks the end of a run of symbols from one half of the alphabet.
        run_ends = size(F.filter(products, lambda product: product < 0))
        return struct(
            run_ends.alias("run_ends"), _array_sum(products).alias("products")
        )

    def compute_chunk_stats(chunk: Column) -> Column:
        centered = transform(
            split(chunk, ""), lambda c: instr(alphabet, c) - (radix + 1) / 2
        )
        return bind_once(bind_once(centered, multiply_adjacent), aggregate_products)

    def compute_p_values(stats: Column) -> Column:
        runs_z = (2 * _array_sum(stats["run_ends"]) - num_pairs) / sqrt(num_pairs)
        serial_z = _array_sum(stats["products"]) / (
            (radix * radix - 1) / 12 * sqrt(num_pairs)
        )
        return struct(
            _uniformity_p_value(token, alphabet).alias("uniformity"),
            (2 * _normal_upper_tail(F.abs(runs_z))).alias("runs"),
            (2 * _normal_upper_tail(F.abs(serial_z))).alias("serial"),
        )

    return bind_once(
        transform(
            regexp_extract_all(token, lit(_CHUNK_PATTERN), 1), compute_chunk_stats
        ),
        compute_p_values,
    )


def _find_rule_matches(
    text: Column, rule: SecretRule, whole_matches: bool = False
) -> Column:
    """Return a rule's leftmost non-overlapping matches with offsets, skipping too-short secrets."""

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(bind_once(lengths, _running_sums), matches, build_span)
        valid_spans = F.filter(
            spans, lambda s: F.length(s["secret"]) >= rule.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    def build_span(end: Column, match: Column) -> Column:
        secret = (
            regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        return struct(
            lit(rule.kind).alias("kind"),
            (end - F.length(match if whole_matches else secret)).alias("start"),
            end.alias("end"),
            secret.alias("secret"),
        )

    return bind_once(regexp_extract_all(text, lit(rule.pattern), 0), locate_matches)


def _score_token_randomness(match: Column) -> Column:
    """Return a token's span with its stratum and p-value ``level`` (higher is less random)."""
    token = match["secret"]
    encoding = coalesce(
        *[
            when(token.rlike(f"^{pattern}$"), array(lit(name), lit(alphabet)))
            for name, (pattern, alphabet) in ENCODINGS.items()
        ]
    )

    def score_token(encoding: Column) -> Column:
        name = encoding[0]
        alphabet = encoding[1]
        length = octet_length(token)
        p_value = greatest(
            bind_once(run_randomness_tests(token, alphabet), _simes_p_value),
            lit(MIN_P_VALUE),
        )
        return (
            match.dropFields("secret")
            .withField(
                "can_be_key", length * log2(F.length(alphabet)) >= MIN_ENTROPY_BITS
            )
            .withField(
                "stratum", concat_ws("/", name, floor(log2(length)).cast("string"))
            )
            .withField("level", floor(-log10(p_value) * LEVELS_PER_DECADE))
        )

    return bind_once(encoding, score_token)


def _uniformity_p_value(token: Column, alphabet: Column) -> Column:
    """Combine chi-squared p-values over character classes and over the finest usable cells."""
    radix = F.length(alphabet)
    num_cells = least(radix, floor(octet_length(token) / EXPECTED_PER_CELL))

    def get_cell_symbols(index: Column) -> Column:
        start = floor(index * radix / num_cells)
        end = floor((index + 1) * radix / num_cells)
        return substr(alphabet, start + 1, end - start)

    def chi_squared_term(cell: Column) -> Column:
        length = octet_length(token)
        symbols = split(cell, "")
        observed = transform(
            symbols, lambda c: length - octet_length(replace(token, c))
        )
        expected = length / radix * F.length(cell)
        return F.pow(_array_sum(observed) - expected, 2) / expected

    def compute_p_value(cells: Column) -> Column:
        # Wilson-Hilferty: the cube root of a chi-squared variable is approximately normal.
        dof = greatest(size(cells) - 1, lit(1))
        root = cbrt(_array_sum(transform(cells, chi_squared_term)) / dof)
        variance = 2 / (9 * dof)
        return _normal_upper_tail((root - 1 + variance) / sqrt(variance))

    char_classes = regexp_extract_all(alphabet, lit("[^A-Za-z]+|[A-Z]+|[a-z]+"), 0)
    fine_cells = transform(sequence(lit(0), num_cells - 1), get_cell_symbols)
    return least(
        2 * array_min(transform(array(char_classes, fine_cells), compute_p_value)),
        lit(1.0),
    )


def _normal_upper_tail(z_score: Column) -> Column:
    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        series = reduce(
            lambda acc, c: (acc + c) * t, reversed(_TAIL_COEFFICIENTS), lit(0.0)
        )
        tail_prob = series * exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return when(z >= 0, tail_prob).otherwise(1 - tail_prob)

    return bind_once(z_score, approximate_tail)


def _simes_p_value(tests: Column) -> Column:
    """Combine p-values with Simes' method, which unlike a product is valid for correlated tests."""
    sorted_p_values = sort_array(
        array(tests["uniformity"], tests["runs"], tests["serial"])
    )
    return array_min(transform(sorted_p_values, lambda p, index: p * 3 / (index + 1)))


def _compute_rejection_thresholds(tokens_df: DataFrame, fdr: float) -> Column:
    """Map each stratum to its lowest rejected level. Fewer than 300 strata are collected."""
    stratum_window = Window.partitionBy("stratum")
    rank = F.sum("count").over(stratum_window.orderBy(desc("level")))
    p_value = F.pow(lit(10.0), -col("level") / LEVELS_PER_DECADE)
    thresholds_df = (
        tokens_df.groupBy("stratum", "level")
        .count()
        .withColumn(
            "rejected", p_value <= fdr * rank / F.sum("count").over(stratum_window)
        )
        .filter("rejected")
        .groupBy("stratum")
        .min("level")
    )
    entries = [lit(value) for row in thresholds_df.collect() for value in row]
    return create_map(*entries).cast("map<string, bigint>")


def _merge_spans(rule_spans: Column, random_spans: Column) -> Column:
    """Combine and sort all spans, dropping random-token spans covered by an earlier span."""
    kinds = lit([rule.kind for rule in (*RULES, RANDOM_TOKEN_RULE)])
    keyed_spans = transform(
        concat(rule_spans, random_spans),
        lambda span: struct(
            span["start"], array_position(kinds, span["kind"]), span.alias("span")
        ),
    )

    def drop_covered_spans(spans: Column) -> Column:
        return bind_once(
            _scan(spans["end"], greatest),
            lambda running_max_end: F.filter(
                spans,
                lambda span, i: (span["kind"] != RANDOM_TOKEN_RULE.kind)
                | (span["end"] > coalesce(get(running_max_end, i - 1), lit(0))),
            ),
        )

    return bind_once(sort_array(keyed_spans)["span"], drop_covered_spans)


def _running_sums(values: Column) -> Column:
    return _scan(values, lambda left, right: left + right)


def _scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan with doubling strides. Appending one by one would be quadratic."""

    def apply_stride(totals: Column, step: Column) -> Column:
        stride = F.pow(lit(2), step).cast("int")
        return transform(
            totals,
            lambda total, i: coalesce(combine(total, get(totals, i - stride)), total),
        )

    steps = sequence(lit(0), floor(log2(size(values) + 1)))
    return aggregate(steps, values, apply_stride)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
