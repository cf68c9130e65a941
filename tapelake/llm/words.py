"""Word splitting and hashing. Words are delimited by ASCII whitespace."""

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tapelake.llm.tasks import binary_array

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def word_count(text: str | Column) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the non-whitespace bytes."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and the offsets delimiting each text's words."""
    is_word_byte = word_byte_mask(data)
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = offsets[offsets < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]
    word_bytes = data[is_word_byte]
    words = binary_array(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    )
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
    )
    return hashes[encoded.indices.to_numpy()], np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive ``hashes``, ordered by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values
