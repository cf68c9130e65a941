"""Byte-level BPE: a backtracking encoder and a decoder.

Two tokens are compatible if applying BPE merges to their concatenated bytes yields the same pair.
Exactly one tokenization of a piece has all adjacent pairs compatible, and it is the one standard
BPE produces. The encoder finds it by taking the longest matches from an Aho-Corasick automaton and
backtracking to shorter ones as needed. No position is abandoned twice, so it runs in linear time.
"""

import base64
import math
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm import tasks
from tapelake.llm.frames import with_struct_fields
from tapelake.llm.pieces import ChunkCache, split_into_chunks, pretokenize

_NO_TOKEN = -1
_PAIR_CACHE_SIZE = 2**17


def encode(
    docs: DataFrame,
    ranks_path: str,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each text as ``ids_column``, replacing any column with that name.

    ``ranks_path`` is a ``.tiktoken`` file on the driver. The ids match what ``tiktoken`` produces
    for the untruncated text with ``pieces.PRETOKENIZE_PATTERN`` and no special tokens. Null or
    empty text yields no ids. Rows are encoded independently, including duplicates, and empty input
    yields empty output.
    """
    spark = docs.sparkSession
    encoder_bc = spark.sparkContext.broadcast(Encoder(read_ranks(ranks_path)))
    encode_udf = tasks.make_arrow_udf(
        spark, lambda texts: encoder_bc.value.encode_texts(texts), "array<int>"
    )
    return repartition_if_small(docs).withColumn(
        ids_column, encode_udf(tasks.to_utf8(text_column))
    )


def decode(
    df: DataFrame,
    ranks_path: str,
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Decode token ids into ``bytes_column``, replacing any column with that name.

    The result is binary because a truncated sequence may end mid-character. A null or empty array
    decodes to empty bytes. An array containing a null or out-of-vocabulary id decodes to null.
    """
    spark = df.sparkSession
    vocab_bc = spark.sparkContext.broadcast(_tokens_by_id(read_ranks(ranks_path)))
    decode_udf = tasks.make_arrow_udf(
        spark, lambda ids: _decode_token_ids(ids, vocab_bc.value), "binary"
    )
    ids = F.coalesce(F.col(ids_column), F.array().cast("array<int>"))
    return df.withColumn(bytes_column, decode_udf(ids))


def round_trip(
    docs: DataFrame, ranks_path: str, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single UDF, so each task needs only one Python worker."""
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    tokenizer_bc = spark.sparkContext.broadcast((Encoder(ranks), _tokens_by_id(ranks)))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        encoder, vocab = tokenizer_bc.value
        ids = encoder.encode_texts(texts)
        return tasks.struct_array(token_ids=ids, decoded=_decode_token_ids(ids, vocab))

    round_trip_udf = tasks.make_arrow_udf(
        spark, encode_and_decode, "token_ids array<int>, decoded binary"
    )
    return with_struct_fields(
        repartition_if_small(docs), round_trip_udf(tasks.to_utf8(text_column))
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ranks from a ``.tiktoken`` file, which must include all 256 single-byte tokens."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not a byte-level vocabulary.")
    return ranks


class Encoder:
    """BPE encoder backed by a table of token ranks. The automaton is built lazily on first use."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        # The automaton only accepts strings, so use Latin-1 to map each byte to one character.
        self._ranks = {
            token.decode("latin-1"): rank for token, rank in ranks.items() if token
        }
        self._tokens = {rank: token for token, rank in self._ranks.items()} | {
            _NO_TOKEN: ""
        }
        self._memo, self._compatibility = ChunkCache(), {}

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text."""
        unique_chunks, chunk_indices, offsets = split_into_chunks(texts)
        packed_ids = pa.array(
            self._memo.results(unique_chunks, self._packed_ids), pa.binary()
        )
        data, byte_offsets = tasks.flatten_bytes(packed_ids.take(chunk_indices))
        return tasks.list_array(data.view(np.int32), byte_offsets[offsets] // 4)

    def encode_piece(self, piece: bytes) -> list[int]:
        """Return the token ids of one non-empty pre-tokenized piece."""
        text = piece.decode("latin-1")
        if text in self._ranks:
            return [self._ranks[text]]
        vocab = self._tokens
        longest_prefix = self._shorter
        is_compatible = self._compatible
        longest_match = [_NO_TOKEN] * (len(text) + 1)
        for last_index, token_id in self._automaton.iter(text):
            longest_match[last_index + 1 - len(vocab[token_id])] = token_id
        stack = [_NO_TOKEN]
        dead_ends = set()
        position = 0
        token_id = longest_match[0]
        while position < len(text):
            end = position + len(vocab[token_id])
            if end not in dead_ends and is_compatible(stack[-1], token_id):
                stack.append(token_id)
                position, token_id = end, longest_match[end]
                continue
            while (token_id := longest_prefix[token_id]) == _NO_TOKEN:
                dead_ends.add(position)
                token_id = stack.pop()
                position -= len(vocab[token_id])
        return stack[1:]

    def _compatible(self, *pair: int) -> bool:
        if (is_compatible := self._compatibility.get(pair)) is None:
            if len(self._compatibility) >= _PAIR_CACHE_SIZE:
                self._compatibility.clear()
            is_compatible = self._compatibility[pair] = self._survive_merging(*pair)
        return is_compatible

    def _survive_merging(self, left: int, right: int) -> bool:
        pair = [
            self._tokens[token_id]
            for token_id in (left, right)
            if token_id != _NO_TOKEN
        ]
        parts = list("".join(pair))
        while len(parts) > 1:
            ranks = [
                self._ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if min(ranks) == math.inf:
                break
            merge_index = ranks.index(min(ranks))
            parts[merge_index : merge_index + 2] = [
                parts[merge_index] + parts[merge_index + 1]
            ]
        return parts == pair

    def _packed_ids(self, chunk: bytes) -> bytes:
        return b"".join(
            [array("i", self.encode_piece(piece)) for piece in pretokenize(chunk)]
        )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            automaton.add_word(token, rank)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[int, int]:
        """Map each token id to the id of its longest proper prefix in the vocabulary."""
        longest_prefix = {}
        for token, rank in self._ranks.items():
            prefix = token[:-1]
            while prefix and prefix not in self._ranks:
                prefix = prefix[:-1]
            longest_prefix[rank] = self._ranks.get(prefix, _NO_TOKEN)
        return longest_prefix


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Return token bytes indexed by id, with nulls for unused ids and a trailing null sentinel."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [id_to_token.get(rank) for rank in range(max(id_to_token) + 2)], pa.binary()
    )


def _decode_token_ids(ids: pa.Array, vocab: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(vocab) - 1
    tokens = vocab.take(
        np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
    )
    offsets = tasks.lengths_to_offsets(ids.value_lengths().to_numpy())
    data, byte_offsets = tasks.flatten_bytes(tokens)
    decoded = tasks.binary_array(data, byte_offsets[offsets])
    if not tokens.null_count:
        return decoded
    is_invalid = (
        tasks.segment_sums(tokens.is_null().to_numpy(zero_copy_only=False), offsets) > 0
    )
    return decoded.take(pa.array(np.arange(len(ids)), mask=is_invalid))
