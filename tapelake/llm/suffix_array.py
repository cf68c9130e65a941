"""Suffix array construction with SA-IS (Nong, Zhang and Chan), and permuted LCP arrays."""

import numpy as np

from tapelake.llm.tasks import lengths_to_offsets, concat_ranges, segment_sums

# Suffix 0 has no predecessor to induce, so 0 can also serve as the empty-slot marker.
_EMPTY, _PENDING = 0, -1
_VECTORIZE_THRESHOLD = 64


def build_suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data`` in lexicographic order."""
    return _sort_suffixes(np.append(data.astype(np.int32) + 1, np.int32(0)))[1:]


def build_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor in ``suffix_array``.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous offset.
    Only the other pairs are compared (Karkkainen, Manzini and Puglisi, "Permuted LCP Array").
    """
    size = len(data)
    positions = np.arange(len(data), dtype=np.int32)
    predecessors = np.full(size, size, np.int32)
    predecessors[suffix_array[1:]] = suffix_array[:-1]
    prev_bytes = np.concatenate(([-1], data[:-1], [-2]), dtype=np.int16)
    irreducible = np.flatnonzero(prev_bytes[:size] != prev_bytes[predecessors])
    match_ends = np.zeros(size, np.int32)
    match_ends[irreducible] = irreducible + _match_lengths(
        data, irreducible, predecessors[irreducible]
    )
    return np.maximum.accumulate(match_ends) - positions


def _sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Run SA-IS on ``text``, which must end with a unique 0 sentinel."""
    counts = np.bincount(text)
    if counts.max() == 1:
        return np.argsort(text).astype(np.int32)
    run_ends = np.flatnonzero(text[1:] != text[:-1])
    is_ascending = np.repeat(
        text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)
    )
    is_s_type = np.append(is_ascending, True)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    suffix_array = _induced_sort(text, is_s_type, counts, lms_positions)
    lms_ranks = _rank_lms_substrings(
        text, lms_positions, suffix_array[is_lms[suffix_array]]
    )
    return _induced_sort(
        text, is_s_type, counts, lms_positions[_sort_suffixes(lms_ranks)]
    )


def _induced_sort(
    text: np.ndarray,
    is_s_type: np.ndarray,
    counts: np.ndarray,
    lms_suffixes: np.ndarray,
) -> np.ndarray:
    """Induce the order of all suffixes from the order of the leftmost S-type (LMS) suffixes."""
    size, bucket_ends = len(text), np.cumsum(counts)
    l_type_counts = np.bincount(text[~is_s_type], minlength=len(counts))
    type_counts = np.column_stack((l_type_counts, counts - l_type_counts)).ravel()
    is_l_slot = np.repeat(np.tile([True, False], len(counts)), type_counts)
    suffix_array = np.where(is_l_slot, np.int32(_PENDING), np.int32(_EMPTY))
    _append_to_buckets(
        suffix_array[::-1],
        size - bucket_ends,
        lms_suffixes[::-1],
        text[lms_suffixes[::-1]],
    )
    _scan(
        suffix_array,
        bucket_ends - counts,
        np.append(np.int32(0), text[:-1] * ~is_s_type[:-1]),
    )
    suffix_array[1:][~is_l_slot[1:]] = _PENDING
    _scan(
        suffix_array[::-1],
        size - bucket_ends,
        np.append(np.int32(0), text[:-1] * is_s_type[:-1]),
    )
    return suffix_array


def _scan(
    suffix_array: np.ndarray, heads: np.ndarray, prev_symbols: np.ndarray
) -> None:
    """For each suffix ``i`` in order, insert ``i - 1`` into bucket ``prev_symbols[i]``, if nonzero.

    All slots before the next pending one are resolved, so they are processed as one batch.
    """
    slots = memoryview(suffix_array)
    next_free = memoryview(heads)
    prev_symbols_view = memoryview(prev_symbols)
    cursor = num_resolved = 0
    while cursor < len(suffix_array):
        lookahead = suffix_array[
            cursor : cursor + min(2 * num_resolved + 4 * _VECTORIZE_THRESHOLD, 2**16)
        ]
        is_pending = lookahead == _PENDING
        num_resolved = int(is_pending.argmax()) or len(lookahead)
        if num_resolved >= _VECTORIZE_THRESHOLD:
            symbols = prev_symbols[lookahead[:num_resolved]]
            to_induce = np.flatnonzero(symbols)
            _append_to_buckets(
                suffix_array, heads, lookahead[to_induce] - 1, symbols[to_induce]
            )
            cursor += num_resolved
            continue
        for suffix in slots[cursor : cursor + _VECTORIZE_THRESHOLD]:
            if symbol := prev_symbols_view[suffix]:
                slots[next_free[symbol]] = suffix - 1
                next_free[symbol] += 1
        cursor += _VECTORIZE_THRESHOLD


def _append_to_buckets(
    suffix_array: np.ndarray,
    heads: np.ndarray,
    suffixes: np.ndarray,
    symbols: np.ndarray,
) -> None:
    """Insert ``suffixes`` at the bucket heads for their ``symbols``, preserving input order."""
    indices = np.arange(len(symbols))
    keys = np.sort(symbols.astype(np.int64) << 32 | indices)
    symbols, group_starts = keys >> 32, indices.copy()
    group_starts[1:] *= symbols[1:] != symbols[:-1]
    slots = heads[symbols] + indices - np.maximum.accumulate(group_starts)
    suffix_array[slots] = suffixes[keys & 0xFFFFFFFF]
    heads[symbols] = slots + 1


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring. Identical substrings share a rank."""
    lms_indices = np.zeros(len(text), np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices[sorted_lms]
    lengths = (np.diff(lms_positions, append=len(text) - 1) + 1)[lms_indices]
    pairs = np.flatnonzero(lengths[1:] == lengths[:-1])
    pair_lengths = lengths[pairs]
    mismatches = (
        text[concat_ranges(sorted_lms[pairs], pair_lengths)]
        != text[concat_ranges(sorted_lms[pairs + 1], pair_lengths)]
    )
    is_new_rank = np.ones(len(sorted_lms), bool)
    is_new_rank[pairs + 1] = (
        segment_sums(mismatches, lengths_to_offsets(pair_lengths)) > 0
    )
    ranks = np.empty(len(sorted_lms), np.int32)
    ranks[lms_indices] = np.cumsum(is_new_rank) - 1
    return ranks


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of offsets, comparing in growing blocks."""
    padded = np.append(data, np.zeros(len(data) + 8, np.uint8))
    max_lengths = len(data) - np.maximum(left, right)
    lengths = np.zeros(len(left), np.int64)
    active, width = np.arange(len(left)), 8
    while len(active):
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)
        matched = lengths[active]
        mismatches = windows[left[active] + matched] != windows[right[active] + matched]
        has_mismatch = mismatches.any(axis=1)
        lengths[active] += np.where(has_mismatch, mismatches.argmax(axis=1), width)
        active = active[~has_mismatch & (lengths[active] < max_lengths[active])]
        width = max(8, min(2 * width, len(data), 2**22 // (len(active) + 1)))
    return np.minimum(lengths, max_lengths)
