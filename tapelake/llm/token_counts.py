"""Count byte-level BPE tokens without materializing them.

Each pre-tokenized piece is stored as a linked list of symbols, with adjacent pairs in a min-heap
keyed by merge rank. The lowest-ranked pair is popped and merged until the heap is empty. The token
count is the initial number of symbols minus the number of merges.
"""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm import tasks
from tapelake.llm.pieces import ChunkCache, split_into_chunks, pretokenize


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` to ``docs``, replacing existing columns with those names.

    ``tokenizer_path`` is a driver-local path to a byte-level BPE file in ``tokenizers`` format.
    Counts match that library's without truncation, padding or added special tokens. A special
    token in the text counts as one token. Both counts are 0 for null or empty text.
    Rows are counted independently, including duplicates. Empty input returns no rows.
    """
    spark = docs.sparkSession
    counter = spark.sparkContext.broadcast(MergeCounter.from_file(tokenizer_path))
    count_udf = tasks.make_arrow_udf(
        spark, lambda texts: counter.value.count_texts(texts), "long"
    )
    text = tasks.to_utf8(text_column)
    return repartition_if_small(docs).withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_udf(text)}
    )


class MergeCounter:
    """BPE token counter built from a tokenizer's rank-ordered merges and special tokens."""

    def __init__(
        self, merges: list[tuple[bytes, bytes]], special_tokens: list[bytes]
    ) -> None:
        self._ranks = {pair: rank for rank, pair in enumerate(merges)}
        self._memo = ChunkCache()
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = (
            re.compile(b"|".join(map(re.escape, longest_first)))
            if special_tokens
            else None
        )

    @classmethod
    def from_file(cls, path: str) -> "MergeCounter":
        """Load a ``tokenizers`` file, raising ``ValueError`` unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_bytes())
        model = config["model"]
        pre_tokenizer = config.get("pre_tokenizer") or {}
        added_tokens = config.get("added_tokens") or []
        unsupported_options = [
            config.get("normalizer"),
            pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True),
            pre_tokenizer.get("add_prefix_space"),
            *(
                model.get(option)
                for option in ("dropout", "end_of_word_suffix", "ignore_merges")
            ),
            *(
                token.get(flag)
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported_options) or "merges" not in model:
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        raw_merges = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        char_map = _byte_level_char_map()
        merges = [
            tuple(symbol.translate(char_map).encode("latin-1") for symbol in pair)
            for pair in raw_merges
        ]
        return cls(merges, [token["content"].encode() for token in added_tokens])

    def count_texts(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        parts = [
            self._special.split(text) if self._special else [text]
            for text in texts.tolist()
        ]
        unique_chunks, chunk_ids, offsets = split_into_chunks(
            pa.array(parts, pa.list_(pa.binary())).flatten()
        )
        counts = np.array(
            self._memo.results(unique_chunks, self._count_chunk), np.int64
        )
        # Every part except the last in each text is followed by one special token.
        tokens_per_part = tasks.segment_sums(counts[chunk_ids], offsets) + 1
        return pa.array(
            tasks.segment_sums(
                tokens_per_part, tasks.lengths_to_offsets(list(map(len, parts)))
            )
            - 1
        )

    def count_piece(self, piece: bytes) -> int:
        """Return the token count of ``piece`` after merging. On ties, the leftmost pair merges first."""
        get_rank, count = self._ranks.get, len(piece)
        # The trailing empty symbol is the sentinel for both ends of the linked list.
        symbols = [piece[pos : pos + 1] for pos in range(count + 1)]
        next_pos = list(range(1, count + 2))
        prev_pos = list(range(-1, count))
        pair_ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
        heapify(heap)
        while heap:
            rank, left = heappop(heap)
            right = next_pos[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            merged = symbols[left] = symbols[left] + symbols[right]
            before, after = prev_pos[left], next_pos[right]
            symbols[right], next_pos[left], prev_pos[after] = b"", after, left
            count -= 1
            if (rank := get_rank((symbols[before], merged))) is not None:
                heappush(heap, (rank, before))
            if (rank := get_rank((merged, symbols[after]))) is not None:
                heappush(heap, (rank, left))
        return count

    def _count_chunk(self, chunk: bytes) -> int:
        return sum(map(self.count_piece, pretokenize(chunk)))


def _byte_level_char_map() -> dict[int, int]:
    """Map code points from U+0100 up to the space and non-printable Latin-1 bytes they encode."""
    non_printable = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == 0x20
    ]
    return dict(enumerate(non_printable, start=0x100))
