"""Pre-tokenization: split texts into the pieces that a byte-level tokenizer merges separately.

Running a regular expression over an entire corpus is too slow. Texts are therefore first split
into chunks at boundaries where the pattern is guaranteed to split, and each distinct chunk is
processed once. Most chunks are a single word.
"""

import os
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from tapelake.llm.tasks import binary_array, flatten_bytes

# The pre-tokenization pattern used by the GPT-2 family of vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# In UTF-8, all non-ASCII whitespace starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_MEMO_ENTRIES, _MEMO_CHUNK_BYTES = 600_000, 48


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {filename}.")
    return os.path.join(directory, filename)


def split_into_chunks(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Split ``texts`` and return the distinct chunks, dictionary indices and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    prev_byte = data[:-2]
    current_byte = data[1:-1]
    next_byte = data[2:]
    next_is_non_space = next_byte > 0x20
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        next_is_non_space &= next_byte != lead_byte
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(current_byte) + 1] = (
        (((current_byte == 0x20) | (current_byte == 0x0A)) & next_is_non_space)
        | (is_letter[:-2] & ~is_letter[1:-1] & (current_byte < 0x80))
        | ((prev_byte == 0x0A) & is_letter[1:-1])
    )
    # Never split before a text's last byte: the lookahead there reads into the next text.
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = binary_array(data, boundaries).dictionary_encode()
    return (
        encoded.dictionary.to_pylist(),
        encoded.indices.to_numpy(),
        boundaries.searchsorted(offsets),
    )


def pretokenize(chunk: bytes) -> list[bytes]:
    """Split a chunk into the matches of ``PRETOKENIZE_PATTERN``."""
    if chunk.removeprefix(b" ").isalpha():
        return [chunk]
    matches = _splitter().pre_tokenize_str(chunk.decode(errors="replace"))
    return [piece.encode() for piece, _ in matches]


class ChunkCache:
    """A cache of per-chunk results that stores only short chunks and is cleared when full."""

    def __init__(self) -> None:
        self._known = {}

    def results(self, chunks: list[bytes], compute: Callable[[bytes], object]) -> list:
        """Return the result for each chunk, calling ``compute`` on a cache miss."""
        if len(self._known) >= _MEMO_ENTRIES:
            self._known.clear()
        results = list(map(self._known.get, chunks))
        for index, chunk in enumerate(chunks):
            if results[index] is None:
                results[index] = compute(chunk)
                if len(chunk) <= _MEMO_CHUNK_BYTES:
                    self._known[chunk] = results[index]
        return results


@cache
def _splitter() -> pre_tokenizers.Split:
    """Build the splitter with ``tokenizers``, as other regex engines classify letters differently."""
    return pre_tokenizers.Split(Regex(PRETOKENIZE_PATTERN), "isolated")
