"""Word shingle sets for measuring text similarity.

ASCII letters are lowercased. A text's shingles are its distinct n-grams of ``width`` words. A
shorter text has a single shingle containing all its words, and a text with no words has none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from tapelake.llm.tasks import flatten_bytes, lengths_to_offsets, concat_ranges
from tapelake.llm.words import window_hashes, word_hashes


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the shingles of one text as tuples of words, without hashing."""
    words = text.lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
    data, offsets = flatten_bytes(texts)
    hashed_words, offsets = word_hashes(
        np.frombuffer(data.tobytes().lower(), np.uint8), offsets
    )
    word_counts = np.diff(offsets)
    # Zero-pad each text so that a short text still produces one full-width shingle.
    padded = np.insert(hashed_words, np.repeat(offsets[1:], width - 1), 0)
    starts = offsets[:-1] + np.arange(len(word_counts)) * (width - 1)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = window_hashes(padded, width)[concat_ranges(starts, shingle_counts)]
    offsets = lengths_to_offsets(shingle_counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = np.ones(len(hashes) + 1, bool)
    is_first_occurrence[1:-1] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence)
    return hashes[unique_indices[:-1]], np.searchsorted(unique_indices, offsets)
