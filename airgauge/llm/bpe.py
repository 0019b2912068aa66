"""Byte-level BPE by dynamic programming over prefixes.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible:
encoded in isolation, it yields the same two tokens. Each prefix of a pre-tokenized piece therefore
has one valid last token, the one that ends there and is compatible with the last token of the
preceding prefix. Backtracking through a table of these tokens gives the encoding of any prefix, and
appending bytes never changes an existing entry.
"""

import base64
import os
import struct
import sys
from array import array
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from airgauge.llm.frames import map_rows, pieces, sanitized_text
from airgauge.llm.splitting import (
    first_stable_boundary,
    last_stable_boundary,
    iter_slices,
    split,
)
from airgauge.operators.scaling import repartition_if_small

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Token IDs are stored in the packed format that training data loaders memory-map.
ID_TYPE = np.dtype("<u4")

# Approximate per-task limits on buffered piece bytes and cached token-pair compatibility results.
MAX_WAITING_BYTES = 8 << 20
MAX_ENTRIES = 340_000

_PIECES_AT_ONCE = 1 << 14
_ENCODED = "doc_id bigint, ids binary"
_START = -1


def read_vocabulary(path: str | None = None) -> list[bytes]:
    """Read a rank file's tokens in rank order. Relative paths resolve against ``$TOKENIZER_DIR``."""
    vocab_path = Path(os.environ.get("TOKENIZER_DIR", ""), path or DEFAULT_VOCABULARY)
    lines = [line.split() for line in vocab_path.read_bytes().splitlines() if line]
    tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
    return [tokens_by_rank.get(rank, b"") for rank in range(max(tokens_by_rank) + 1)]


class MergeRules:
    """BPE merge rules for a vocabulary that covers every byte and is ranked in merge order."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError("The vocabulary must have a token for every byte.")
        # Rank of the merge that creates each token, or -1 for single bytes, which need no merge.
        self._births = [
            rank if len(token) > 1 else -1 for rank, token in enumerate(tokens)
        ]
        self._halves: dict[int, tuple[int, int] | None] = {}

    def can_form(self, token_id: int) -> bool:
        """Check whether merging a token's bytes yields that token, caching its final merge pair."""
        token_bytes = self.tokens[token_id]
        if len(token_bytes) > 1 and token_id not in self._halves:
            self._halves[token_id] = None
            for split_at in range(1, len(token_bytes)):
                pair = self.ranks.get(token_bytes[:split_at]), self.ranks.get(
                    token_bytes[split_at:]
                )
                if (
                    None not in pair
                    and all(
                        self._births[part] < token_id and self.can_form(part)
                        for part in pair
                    )
                    and self.stay_apart(*pair, token_id)
                ):
                    self._halves[token_id] = pair
        return len(token_bytes) == 1 or self._halves[token_id] is not None

    def stay_apart(self, left: int, right: int, rank_limit: int = sys.maxsize) -> bool:
        """Check that no merge ranked below ``rank_limit`` crosses the boundary between two tokens.

        Both tokens must have passed :meth:`can_form`. Undoes their merges in reverse order and
        checks each pair at the boundary.
        """
        tokens, merge_ranks = self.tokens, self._births
        while self.ranks.get(tokens[left] + tokens[right], rank_limit) >= rank_limit:
            if merge_ranks[left] > merge_ranks[right]:
                rank_limit, left = left, self._halves[left][1]
            elif merge_ranks[right] >= 0:
                # Equal-rank merges apply left to right, so the cross-boundary merge wins a tie.
                rank_limit = right + 1
                right = self._halves[right][0]
            else:
                return True
        return False


class PrefixTable:
    """Incrementally updated table of the last token of every prefix of the current piece."""

    def __init__(self, merges: MergeRules) -> None:
        self.merges = merges
        self.piece, self.last_tokens = b"", [_START]
        # For each prefix, the length of its longest suffix that is also a prefix of some token.
        self._open_lengths = [0]
        token_prefixes = (
            token[:end] for token in merges.ranks for end in range(1, len(token) + 1)
        )
        self._endings: dict[bytes, list | None] = dict.fromkeys(token_prefixes)
        self._fits: dict[int, bool] = {}

    def update(self, piece: bytes) -> None:
        """Update the table for a new piece, reusing the entries for the common prefix."""
        common_length = min(len(piece), len(self.piece))
        diff_bits = int.from_bytes(piece[:common_length]) ^ int.from_bytes(
            self.piece[:common_length]
        )
        common_length -= (diff_bits.bit_length() + 7) // 8
        last_tokens = self.last_tokens
        suffix_lengths = self._open_lengths
        del last_tokens[common_length + 1 :], suffix_lengths[common_length + 1 :]

        self.piece, suffix_cache, pair_cache = piece, self._endings, self._fits
        start = common_length - suffix_lengths[-1]
        for end in range(common_length + 1, len(piece) + 1):
            while (suffix := piece[start:end]) not in suffix_cache:
                start += 1
            for token_id, length in suffix_cache[suffix] or self._tokens_ending(suffix):
                is_compatible = pair_cache.get(
                    last_tokens[end - length] << 32 | token_id
                )
                if (
                    is_compatible
                    or is_compatible is None
                    and self._judge(last_tokens[end - length], token_id)
                ):
                    break
            last_tokens.append(token_id)
            suffix_lengths.append(end - start)

    def ids(self) -> list[int]:
        """Return the token IDs of the current piece."""
        ids = []
        end = len(self.piece)
        last_tokens = self.last_tokens
        tokens = self.merges.tokens
        while end:
            ids.append(last_tokens[end])
            end -= len(tokens[last_tokens[end]])
        return ids[::-1]

    def _tokens_ending(self, suffix: bytes) -> list[tuple[int, int]]:
        candidates = [
            (self.merges.ranks.get(suffix[-n:]), n) for n in range(len(suffix), 0, -1)
        ]
        reachable = [
            (rank, n)
            for rank, n in candidates
            if rank is not None and self.merges.can_form(rank)
        ]
        self._endings[suffix] = reachable
        return reachable

    def _judge(self, left: int, right: int) -> bool:
        if len(self._fits) >= MAX_ENTRIES:
            self._fits.clear()
        is_compatible = self._fits[left << 32 | right] = (
            left == _START or self.merges.stay_apart(left, right)
        )
        return is_compatible


class Tokenizer:
    """Encode text to packed token IDs and decode them. Special tokens are not supported."""

    def __init__(self, tokens: Sequence[bytes]) -> None:
        self.merges = MergeRules(tokens)
        self._spellings = pa.array(tokens, pa.large_binary())
        self._table: PrefixTable | None = None

    def encode(self, text: str) -> bytes:
        """Encode one text as packed token IDs."""
        return next(self.encode_all([text]))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Yield packed token IDs per text. Pieces are batched and deduplicated before encoding."""
        for _, encoded_slices in groupby(self._encode_slices(texts), itemgetter(0)):
            yield b"".join(ids for _, ids in encoded_slices)

    def decode(self, ids: bytes) -> bytes:
        """Decode packed token IDs to bytes. An out-of-vocabulary ID raises an error."""
        return _concat_bytes(self._spellings, np.frombuffer(ids, ID_TYPE))

    def edit(self, ids: bytes, start: int, end: int, replacement: str) -> bytes:
        """Replace code points ``[start, end)`` and return the IDs, re-encoding only affected words."""
        text = self.decode(ids).decode()
        prefix = text[:start]
        suffix = text[max(start, end) :]
        left = last_stable_boundary(prefix)
        right = first_stable_boundary(suffix)
        reencoded_ids = self.encode(prefix[left:] + replacement + suffix[:right])

        lengths = pc.binary_length(self._spellings.take(np.frombuffer(ids, ID_TYPE)))
        offsets = np.append(0, np.cumsum(lengths))
        edit_bounds = [
            len(prefix[:left].encode()),
            offsets[-1] - len(suffix[right:].encode()),
        ]
        splice_start, splice_end = (
            np.searchsorted(offsets, edit_bounds) * ID_TYPE.itemsize
        )
        return ids[:splice_start] + reencoded_ids + ids[splice_end:]

    def _encode_slices(self, texts: Iterable[str]) -> Iterator[tuple[int, bytes]]:
        """Yield the source text's index and the packed token IDs for each slice."""
        text_indices = []
        buffered_slices = []
        buffered_bytes = 0
        for text_index, text in enumerate(texts):
            for slice_pieces in map(split, iter_slices(text)):
                text_indices.append(text_index)
                buffered_slices.append(slice_pieces)
                buffered_bytes += slice_pieces.get_total_buffer_size()
                if buffered_bytes >= MAX_WAITING_BYTES:
                    yield from zip(text_indices, self._assemble(buffered_slices))
                    text_indices = []
                    buffered_slices = []
                    buffered_bytes = 0
        if buffered_slices:
            yield from zip(text_indices, self._assemble(buffered_slices))

    def _assemble(self, slices: list[pa.Array]) -> Iterator[bytes]:
        dict_array = pa.concat_arrays(slices).dictionary_encode()
        order = pc.sort_indices(dict_array.dictionary)
        encodings = self._encode_sorted(dict_array.dictionary.take(order))
        inverse_order = np.argsort(order)
        indices_by_slice = np.split(
            dict_array.indices.to_numpy(), np.cumsum(list(map(len, slices)))[:-1]
        )
        return (
            _concat_bytes(encodings, inverse_order[indices])
            for indices in indices_by_slice
        )

    def _encode_sorted(self, unique_pieces: pa.Array) -> pa.Array:
        # Adjacent sorted pieces share a prefix, so only the differing suffix is recomputed.
        table = self._table = self._table or PrefixTable(self.merges)
        packed, offsets = bytearray(), array("q", [0])
        for start in range(0, len(unique_pieces), _PIECES_AT_ONCE):
            for piece in unique_pieces.slice(start, _PIECES_AT_ONCE).to_numpy(
                zero_copy_only=False
            ):
                table.update(piece)
                ids = (
                    [self.merges.ranks[piece]]
                    if piece in self.merges.ranks
                    else table.ids()
                )
                packed += struct.pack(f"<{len(ids)}I", *ids)
                offsets.append(len(packed))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(packed)]
        return pa.Array.from_buffers(pa.large_binary(), len(unique_pieces), buffers)


def encode_texts(
    docs_df: DataFrame, tokenizer: Tokenizer, verify: bool = False
) -> DataFrame:
    """Tokenize each row into ``doc_id``, ``n_tokens`` and ``ids`` (packed little-endian uint32).

    With ``verify``, the job fails unless the IDs decode back to the input text.

    Null text is treated as empty, and long text is not truncated. Rows are encoded independently,
    so null and duplicate ``doc_id`` values are preserved and empty input gives empty output. Other
    columns are ignored.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encodings = tokenizer.encode_all(text.as_py() for text in batch["text"])
            for chunk in pieces([batch]):
                ids = list(islice(encodings, chunk.num_rows))
                decoded = (tokenizer.decode(token_ids).decode() for token_ids in ids)
                if verify and list(decoded) != chunk["text"].to_pylist():
                    raise ValueError("A text's ids do not decode to that text.")
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": pa.array(ids, pa.binary())}
                )

    texts_df = repartition_if_small(
        docs_df.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    )
    return texts_df.mapInArrow(encode_batches, _ENCODED).select(
        "doc_id", _token_count(), "ids"
    )


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Replace the ``ids`` column with a ``decoded`` column of the decoded bytes.

    Null ``ids`` are treated as empty. Rows are decoded independently, so duplicates are preserved
    and empty input gives empty output. An existing ``decoded`` column is overwritten, and all
    other columns pass through.
    """
    passthrough = F.struct("*").withField("ids", lit(0)).alias("others")
    input_df = encoded_df.drop("decoded").select(passthrough, coalesce("ids", lit(b"")))
    schema = f"{input_df.select('others').schema.toDDL()}, decoded binary"
    decoded_df = map_rows(
        input_df, lambda fields, ids: (fields, tokenizer.decode(ids)), schema
    )
    return decoded_df.select("others.*", "decoded").drop("ids")


def apply_edits(edits_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Apply edits and return the same ``doc_id``, ``n_tokens`` and ``ids`` as a full re-encode.

    Each row holds a text's stored ``ids`` and the ``replacement`` for code points ``start`` to
    ``end``. A null start appends, a null end inserts and a null replacement deletes. Null ``ids``
    are treated as empty text. Each row is an independent edit, even if its ``doc_id`` is duplicated
    or null. Other columns are ignored, and empty input gives empty output.
    """

    def apply_edit(
        doc_id: int, ids: bytes | None, start: int, end: int, text: str
    ) -> tuple:
        start = sys.maxsize if start is None else start
        return doc_id, tokenizer.edit(ids or b"", start, end or 0, text or "")

    input_df = edits_df.select("doc_id", "ids", "start", "end", "replacement")
    return map_rows(input_df, apply_edit, _ENCODED).select(
        "doc_id", _token_count(), "ids"
    )


def _concat_bytes(values: pa.Array, indices: np.ndarray) -> bytes:
    selected = values.take(indices)
    return selected.buffers()[2][: selected.total_values_length].to_pybytes()


def _token_count() -> Column:
    return (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens")
