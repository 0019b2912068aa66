"""BPE pre-tokenization: splitting text into pre-tokens that are encoded independently.

The letter and number classes depend on the Unicode version, which varies between regex engines. The
rank files target tiktoken, so the classes are taken from its engine. Each non-ASCII character is
mapped to an ASCII proxy of the same class, and the pattern is matched against the proxies.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken

# The pre-tokenization pattern that the rank files expect, and its ASCII-only equivalent.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PIECE = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?\d+| ?[^\sA-Za-z\d]+|\s+(?!\S)|\s+"
)

# None of the proxy characters is matched as a literal by the pattern.
_STAND_INS = {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}
_OTHER = "?"

# A pre-token always ends where whitespace follows non-whitespace, regardless of context.
_FIRM_END = rb"\S(?=\s)"

# A pre-token also ends after a run of letters or digits, so text without spaces can be sliced too.
_SLICE_END = re.compile(_FIRM_END + rb"|[A-Za-z](?=[^A-Za-z])|\d(?=\D)")
SLICE_LENGTH = 1 << 18

# Lazily initialized. A functools cache would be pickled by name instead of shipped with the task.
_TABLE: list[np.ndarray] = []


def split(text: str) -> pa.BinaryArray:
    """Return the ``SPLIT_PATTERN`` matches as UTF-8 bytes. Together they cover the whole text."""
    matches = _PIECE.findall(_to_ascii_proxies(text))
    data = text.encode()
    offsets = np.append(
        0, np.fromiter(map(len, matches), np.int64, len(matches)).cumsum()
    )
    if not text.isascii():
        is_char_start = (np.frombuffer(data, np.uint8) & 0xC0) != 0x80
        offsets = np.append(np.flatnonzero(is_char_start), len(data))[offsets]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(matches), buffers)


def iter_slices(text: str) -> Iterator[str]:
    """Yield slices of about ``SLICE_LENGTH`` characters that preserve the text's pre-tokens."""
    start = 0
    for offset in range(SLICE_LENGTH, len(text), SLICE_LENGTH):
        if match := _SLICE_END.search(
            _to_ascii_proxies(text[offset : offset + SLICE_LENGTH])
        ):
            yield text[start : offset + match.end()]
            start = offset + match.end()
    yield text[start:]


def first_stable_boundary(text: str) -> int:
    """Return the first context-independent pre-token boundary, or ``len(text)`` if none exists."""
    match = re.search(_FIRM_END, _to_ascii_proxies(text))
    return match.end() if match else len(text)


def last_stable_boundary(text: str) -> int:
    """Return the last context-independent pre-token boundary, or 0 if none exists."""
    match = re.match(rb".*" + _FIRM_END, _to_ascii_proxies(text), re.DOTALL)
    return match.end() if match else 0


def _to_ascii_proxies(text: str) -> bytes:
    return (
        text.encode()
        if text.isascii()
        else _get_ascii_proxy_table()[_code_points(text)].tobytes()
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _get_ascii_proxy_table() -> np.ndarray:
    if not _TABLE:
        _TABLE.append(_classify_code_points())
    return _TABLE[0]


def _classify_code_points() -> np.ndarray:
    """Map code points to ASCII proxies. With no merges, tiktoken returns only the matched bytes."""
    non_ascii = (
        np.r_[0x80:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    table = np.full(0x110000, ord(_OTHER), np.uint8)
    table[:0x80] = np.arange(0x80)
    for pattern, proxy in _STAND_INS.items():
        encoding = tiktoken.Encoding(
            "", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        table[_code_points(bytes(encoding.encode_ordinary(non_ascii)).decode())] = ord(
            proxy
        )
    return table
