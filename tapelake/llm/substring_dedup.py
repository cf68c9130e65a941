"""Substring deduplication using suffix arrays over shards of the corpus.

A window is a substring of the minimum match length. To process shards independently, identical
windows must be routed to the same shard:

1. A window's anchor (minimizer) is the minimum hash of its byte n-grams. Identical windows share an
   anchor, and consecutive windows usually do too. A window with a unique anchor is unique.
2. Each repeated anchor gets a partition key, ``home``: one of the text sections containing it.
   Consecutive windows with the same key are shuffled as one span; identical spans are deduplicated.
3. The groups are packed into shards, and each shard's suffix array identifies duplicate windows.
4. A group too large for one shard is split into parts. The parts exchange a 128-bit digest of each
   distinct window, so duplicates across parts are still detected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm import frames, tasks
from tapelake.llm.suffix_array import build_permuted_lcp, build_suffix_array
from tapelake.llm.words import GOLDEN_GAMMA, mix64
from tapelake.operators.hot_keys import with_group_totals

# Windows per section. Caps the size of a candidate span regardless of document length.
_SECTION_WINDOWS = 2**15
# A run is the set of windows in one document whose start offsets are in ``[start, stop)``.
_RUN_COLUMNS = ("doc", "version", "start", "stop")
_RUN_SCHEMA = ", ".join(f"{name} long" for name in _RUN_COLUMNS)
_OCCURRENCE_DTYPE = np.dtype(
    [("digest", "S16"), ("doc", "i8"), ("version", "i8"), ("start", "i4")]
)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    shard_bytes: int = 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove duplicate substrings, adding or replacing ``removed_spans`` and ``kept_bytes``.

    A UTF-8 byte is removed if it is part of a ``min_bytes``-long substring that also occurs at
    another position in any text, including its own. All occurrences are removed. ``removed_spans``
    lists the maximal removed ranges by ``start`` and ``stop``. ``kept_bytes`` concatenates the
    rest, and is binary because a span may end mid-character. ``shard_bytes`` limits task memory
    and does not affect the result.

    Null text is treated as empty. Matches never cross text boundaries, texts are never truncated,
    and duplicate rows match each other. IDs may be null or non-unique. Empty input returns no rows.
    """
    if min_bytes < 1 or shard_bytes < 1:
        raise ValueError("Strings and shards need at least one byte.")
    key = frames.document_key(id_column, text_column)
    texts = docs.select(
        *frames.alias_columns(key), tasks.to_utf8(text_column).alias("text")
    )
    candidates = frames.reliable_checkpoint(_find_candidate_spans(texts, min_bytes))
    exact_duplicates = with_group_totals(
        candidates.select(
            *_RUN_COLUMNS, F.unhex(F.sha2("content", 256)).alias("digest")
        ),
        ["digest"],
        {"copies": F.count("*")},
        spread_by=_RUN_COLUMNS,
        having=F.col("copies") > 1,
    )
    runs = exact_duplicates.select(*_RUN_COLUMNS).union(
        _find_repeated_runs(candidates, min_bytes, shard_bytes)
    )
    span = F.struct("start", (F.col("stop") + min_bytes - 1).alias("stop"))
    spans = runs.groupBy(*key).agg(F.sort_array(F.collect_set(span)).alias("spans"))
    docs_with_spans = frames.join_results(
        docs,
        spans,
        key,
        lambda result: F.struct(result["spans"].alias("removed_spans")),
    )
    return_type = (
        "removed_spans array<struct<start: long, stop: long>>, kept_bytes binary"
    )
    remove_spans_udf = tasks.make_arrow_udf(
        docs.sparkSession, _remove_spans, return_type
    )
    return frames.with_struct_fields(
        docs_with_spans, remove_spans_udf(tasks.to_utf8(text_column), "removed_spans")
    )


def _find_candidate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return runs of potentially duplicate windows, each with its ``home`` key and ``content``."""
    spark = texts.sparkSession
    return_type = (
        "array<struct<start: long, stop: long, anchor: long, recurs: boolean>>"
    )
    anchor_runs_udf = tasks.make_arrow_udf(
        spark, partial(_anchor_runs, width), return_type
    )
    anchored = repartition_if_small(texts).select(
        "doc", "version", anchor_runs_udf("text").alias("runs")
    )
    section_id = F.xxhash64(
        "doc", "version", F.floor(F.col("start") / _SECTION_WINDOWS)
    )
    candidate_runs = with_group_totals(
        frames.reliable_checkpoint(anchored).select("doc", "version", F.inline("runs")),
        ["anchor"],
        {"home": F.min(section_id), "shared": (F.count("*") > 1) | F.bool_or("recurs")},
        spread_by=_RUN_COLUMNS,
        having=F.col("shared"),
    )
    runs = F.sort_array(F.collect_set(F.struct("start", "stop", "home")))
    runs_by_doc = frames.reliable_checkpoint_lookup(
        candidate_runs.groupBy("doc", "version").agg(runs.alias("runs"))
    )
    return_type = "array<struct<start: long, stop: long, home: long, content: binary>>"
    merge_runs_udf = tasks.make_arrow_udf(
        spark, partial(_merge_runs, width), return_type
    )
    candidates = texts.join(runs_by_doc, ["doc", "version"]).withColumn(
        "runs", merge_runs_udf("text", "runs")
    )
    return candidates.select("doc", "version", F.inline("runs"))


def _find_repeated_runs(
    candidates: DataFrame, width: int, shard_bytes: int
) -> DataFrame:
    """Return runs of duplicate windows within candidate spans that have no exact duplicate."""
    location_aggs = (F.min(name).alias(name) for name in _RUN_COLUMNS)
    distinct = candidates.groupBy("home", "content").agg(
        F.count("*").alias("copies"), *location_aggs
    )
    content_bytes = F.sum(F.octet_length("content"))
    distinct, total_bytes = frames.reliable_checkpoint_with_metric(
        distinct, content_bytes
    )
    spans_to_search = with_group_totals(
        distinct,
        ["home"],
        {"parts": F.ceil(content_bytes / shard_bytes), "open": F.min("copies") == 1},
        spread_by=_RUN_COLUMNS,
        having=F.col("open"),
    )
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    shard_results = frames.reliable_checkpoint(
        spans_to_search.withColumn("part", F.pmod(F.xxhash64("content"), "parts"))
        .repartition(max(parallelism, total_bytes // 2**22), "home", "part")
        .sortWithinPartitions("home", "part")
        .mapInArrow(
            partial(_search_shards, width, shard_bytes),
            f"{_RUN_SCHEMA}, home long, part long, sightings binary",
        )
    )
    grouped_occurrences = shard_results.filter("home IS NOT NULL").groupBy(
        "home", "part"
    )
    cross_part_runs = grouped_occurrences.applyInArrow(
        _find_duplicate_occurrences, _RUN_SCHEMA
    )
    return (
        shard_results.filter("home IS NULL")
        .select(*_RUN_COLUMNS)
        .union(cross_part_runs)
    )


def _anchor_runs(width: int, texts: pa.Array) -> pa.Array:
    data, offsets = tasks.flatten_bytes(texts)
    runs = [np.empty((4, 0), np.int64)]
    run_counts = np.zeros(len(texts), np.int64)
    for text_idx, text in enumerate(np.split(data, offsets[1:-1])):
        for section_start in range(0, len(text) - width + 1, _SECTION_WINDOWS):
            runs.append(
                _section_runs(
                    text[section_start : section_start + _SECTION_WINDOWS + width - 1],
                    width,
                )
            )
            runs[-1][:2] += section_start
            run_counts[text_idx] += runs[-1].shape[1]
    start, stop, anchor, recurs = np.hstack(runs)
    fields = tasks.struct_array(
        start=start, stop=stop, anchor=anchor, recurs=recurs > 0
    )
    return tasks.list_array(fields, tasks.lengths_to_offsets(run_counts))


def _section_runs(data: np.ndarray, width: int) -> np.ndarray:
    """Return each run's start, stop and anchor, and whether the anchor recurs within the run."""
    hashes = data.astype(np.uint64)
    ngram_size = 1
    multiplier = int(GOLDEN_GAMMA)
    while 4 * ngram_size <= width:
        hashes = hashes[:-ngram_size] * np.uint64(multiplier) + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
        multiplier = multiplier**2 % 2**64
    hashes = anchors = mix64(hashes).view(np.int64)
    covered = 1
    ngrams_per_window = width - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        anchors = np.minimum(anchors[:-step], anchors[step:])
        covered = covered + step
    is_boundary = np.concatenate(([True], anchors[1:] != anchors[:-1], [True]))
    bounds = np.flatnonzero(is_boundary)
    anchor_recurs = (hashes[ngrams_per_window - 1 :] == anchors) & ~is_boundary[:-1]
    starts = bounds[:-1]
    return np.array(
        [
            starts,
            bounds[1:],
            anchors[starts],
            np.logical_or.reduceat(anchor_recurs, starts),
        ]
    )


def _merge_runs(width: int, texts: pa.Array, runs: pa.Array) -> pa.Array:
    text_indices = runs.value_parent_indices().to_numpy()
    start, stop, partition_key = (
        field.to_numpy() for field in runs.flatten().flatten()
    )
    can_merge = (
        (np.diff(text_indices) == 0)
        & (start[1:] == stop[:-1])
        & (partition_key[1:] == partition_key[:-1])
    )
    can_merge &= start[1:] % _SECTION_WINDOWS > 0
    is_first = np.append(True, ~can_merge)
    is_last = np.append(~can_merge, True)
    text_indices, start, stop, text_bytes = (
        text_indices[is_first],
        start[is_first],
        stop[is_last],
        texts.to_pylist(),
    )
    content = pa.array(
        text_bytes[idx][a : b + width - 1]
        for idx, a, b in zip(text_indices, start, stop)
    )
    fields = tasks.struct_array(
        start=start, stop=stop, home=partition_key[is_first], content=content
    )
    return tasks.list_array(
        fields, np.searchsorted(text_indices, np.arange(len(texts) + 1))
    )


def _search_shards(
    width: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of duplicate windows, plus the occurrence records to shuffle for split groups."""
    columns = [(name, pa.int64()) for name in (*_RUN_COLUMNS, "home", "part")]
    schema = pa.schema([*columns, ("sightings", pa.binary())])
    rows = (row for batch in batches for row in batch.to_pylist())
    shard = []
    shard_size = 0
    for _, group in groupby(rows, lambda row: (row["home"], row["part"])):
        part = list(group)
        part_size = sum(len(span["content"]) for span in part)
        if shard and shard_size + part_size > shard_bytes:
            yield pa.RecordBatch.from_pylist(list(_search_shard(shard, width)), schema)
            shard, shard_size = [], 0
        shard += part
        shard_size += part_size
    if shard:
        yield pa.RecordBatch.from_pylist(list(_search_shard(shard, width)), schema)


def _search_shard(spans: list[dict], width: int) -> Iterator[dict]:
    data = np.frombuffer(b"".join(span["content"] for span in spans), np.uint8)
    suffix_array = build_suffix_array(data)
    class_ids = np.empty(len(data), np.int32)
    class_ids[suffix_array] = np.cumsum(
        build_permuted_lcp(data, suffix_array)[suffix_array] < width
    )
    # Exclude substrings that cross a span boundary, since they are not valid windows.
    offsets = tasks.lengths_to_offsets([len(span["content"]) for span in spans])
    window_counts = np.diff(offsets) - width + 1
    class_ids = class_ids[tasks.concat_ranges(offsets[:-1], window_counts)]
    copies = np.repeat([span["copies"] for span in spans], window_counts)
    is_duplicate = np.bincount(class_ids, copies)[class_ids] > 1
    representatives = np.zeros(len(data) + 1, np.int32)
    representatives[class_ids] = np.arange(len(class_ids))
    is_representative = representatives[class_ids] == np.arange(len(class_ids))

    split_points = np.cumsum(window_counts)[:-1]
    results = zip(
        spans,
        np.split(is_duplicate, split_points),
        np.split(is_representative, split_points),
    )
    for (partition_key, num_parts), group in groupby(
        results, lambda row: (row[0]["home"], row[0]["parts"])
    ):
        occurrences = []
        for span, duplicate_mask, representative_mask in group:
            if span["copies"] == 1:
                edges = np.flatnonzero(
                    np.diff(duplicate_mask, prepend=False, append=False)
                )
                for start, stop in (span["start"] + edges).reshape(-1, 2).tolist():
                    yield dict(
                        zip(_RUN_COLUMNS, (span["doc"], span["version"], start, stop))
                    )
            if num_parts > 1:
                occurrences.append(
                    _build_occurrences(span, duplicate_mask, representative_mask, width)
                )
        if occurrences:
            yield from _partition_occurrences(
                np.concatenate(occurrences), partition_key, num_parts
            )


def _build_occurrences(
    span: dict, is_duplicate: np.ndarray, is_selected: np.ndarray, width: int
) -> np.ndarray:
    """Return each selected window's digest and location. Known duplicates get a ``start`` of -1."""
    positions = np.flatnonzero(is_selected)
    content = span["content"]
    occurrences = np.empty(len(positions), _OCCURRENCE_DTYPE)
    occurrences["digest"] = [
        xxhash.xxh3_128_digest(content[pos : pos + width]) for pos in positions.tolist()
    ]
    occurrences["doc"], occurrences["version"] = span["doc"], span["version"]
    occurrences["start"] = np.where(
        is_duplicate[positions], -1, span["start"] + positions
    )
    return occurrences


def _partition_occurrences(
    occurrences: np.ndarray, partition_key: int, num_parts: int
) -> Iterator[dict]:
    target_parts = occurrences["digest"].copy().view(np.int64)[::2] % num_parts
    order = np.argsort(target_parts)
    part_ids, part_starts = np.unique(target_parts[order], return_index=True)
    for part, records in zip(
        part_ids.tolist(), np.split(occurrences[order], part_starts[1:])
    ):
        yield {"home": partition_key, "part": part, "sightings": records.tobytes()}


def _find_duplicate_occurrences(received: pa.Table) -> pa.Table:
    occurrences = np.frombuffer(
        b"".join(received["sightings"].to_pylist()), _OCCURRENCE_DTYPE
    )
    _, digest_ids, counts = np.unique(
        occurrences["digest"], return_inverse=True, return_counts=True
    )
    duplicates = occurrences[(counts[digest_ids] > 1) & (occurrences["start"] >= 0)]
    doc, version, start = (
        duplicates[name].astype(np.int64) for name in _RUN_COLUMNS[:3]
    )
    return pa.table([doc, version, start, start + 1], names=list(_RUN_COLUMNS))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed_spans, kept_bytes = [], []
    for text, text_spans in zip(texts.to_pylist(), spans.to_pylist()):
        merged = []
        for span in text_spans or ():
            if merged and span["start"] <= merged[-1]["stop"]:
                merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
            else:
                merged.append(span)
        starts = [0, *(span["stop"] for span in merged)]
        stops = [*(span["start"] for span in merged), len(text)]
        removed_spans.append(merged)
        kept_bytes.append(
            b"".join(text[start:stop] for start, stop in zip(starts, stops))
        )
    removed_spans = pa.array(removed_spans, spans.type)
    return tasks.struct_array(
        removed_spans=removed_spans, kept_bytes=pa.array(kept_bytes)
    )
