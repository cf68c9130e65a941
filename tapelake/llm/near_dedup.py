"""Near-duplicate detection using locality-sensitive hashing (LSH) on SetSketch registers.

1. Documents with identical shingle sets are linked up front and reduced to one representative.
2. Documents whose sketches match in a band share a bucket. Each member is paired only with the
   bucket's most central member, so the number of candidate pairs is linear in the bucket size.
3. Candidate pairs that pass the sketch filter are verified against their full shingle sets.
4. If a bucket still spans several components, ``mixed_buckets`` generates the candidate pairs that
   could merge them, and step 3 verifies those. Bucket sizes are never capped.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm import tasks
from tapelake.llm.components import connected_components
from tapelake.llm.frames import (
    reliable_checkpoint,
    reliable_checkpoint_lookup,
    reliable_checkpoint_with_metric,
    with_struct_fields,
)
from tapelake.llm.mixed_buckets import find_cross_group_candidates
from tapelake.llm.setsketch import SetSketch
from tapelake.llm.shingles import hash_shingles, shingle_set
from tapelake.operators.hot_keys import (
    unique_column_name,
    salted_join,
    with_group_totals,
)
from tapelake.operators.narrowing import semi_join


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near-duplicates and return each row's id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if the Jaccard similarity of their shingles is at least ``threshold``.
    ``component_id`` is the smallest id in a document's connected component, and ``kept`` is true if
    that is its own id. There are no false positives; see ``SetSketch`` for the false negative rate.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    have no component and are kept. Rows that share an id are treated as one document with the links
    of all their texts. Texts are never truncated, other columns are ignored, and empty input gives
    an empty result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "The threshold must lie in (0, 1], and a shingle needs a word."
        )
    sketch = SetSketch(threshold)
    texts = docs.select(
        F.col(id_column).cast("long").alias("node"),
        tasks.to_utf8(text_column).alias("text"),
    )
    signature_udf = tasks.make_arrow_udf(
        docs.sparkSession,
        partial(_compute_signatures, sketch, shingle_words),
        "size long, digest binary, buckets array<long>",
    )
    signatures = reliable_checkpoint(
        with_struct_fields(repartition_if_small(texts), signature_udf("text")).drop(
            "text"
        )
    )
    linkable = signatures.filter("size > 0 AND node IS NOT NULL")
    exact_duplicates = with_group_totals(
        linkable.select("node", "digest"),
        ["digest"],
        {"first": F.min("node"), "last": F.max("node")},
        spread_by=["node"],
        having=F.col("first") < F.col("last"),
    )
    representatives = linkable.groupBy("digest", "buckets").agg(
        F.min("node").alias("node")
    )
    links = _find_verified_links(
        reliable_checkpoint(representatives.drop("digest")),
        texts,
        sketch,
        shingle_words,
    )
    components = connected_components(
        exact_duplicates.select("node", "first").union(links)
    )
    component_id = F.coalesce("component", "node")
    return signatures.join(components, "node", "left").select(
        F.col("node").alias(id_column),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("node")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all their columns.

    Rows with the same id and text are deduplicated. That step only compares rows that share an id.
    """
    groups = find_near_duplicate_groups(
        docs, threshold, shingle_words, id_column, text_column
    )
    lookup_key = unique_column_name(docs, "listed")
    id_counts = groups.groupBy(F.col(id_column).alias(lookup_key), "kept").count()
    flagged_ids, n_repeated_ids = reliable_checkpoint_with_metric(
        id_counts.filter("NOT kept OR count > 1"), F.count_if("kept")
    )

    def join_on_id(ids: DataFrame, how: str) -> DataFrame:
        same_id = F.col(id_column).eqNullSafe(F.col(lookup_key))
        return docs.join(
            reliable_checkpoint_lookup(ids.select(lookup_key)), same_id, how
        )

    unique_id_docs = join_on_id(flagged_ids, "left_anti")
    if not n_repeated_ids:
        return unique_id_docs
    repeated_id_docs = join_on_id(flagged_ids.filter("kept"), "left_semi")
    return unique_id_docs.union(
        repeated_id_docs.dropDuplicates([id_column, text_column])
    )


def _find_verified_links(
    representatives: DataFrame, texts: DataFrame, sketch: SetSketch, width: int
) -> DataFrame:
    """Return enough verified links to connect all similar, distinct sets that share a bucket."""
    star_pairs = _build_star_pairs(representatives)
    pairs = star_pairs.select("node", "partner").distinct()
    candidate_nodes = star_pairs.select(
        F.explode(F.array("node", "partner")).alias("node")
    )
    sketch_udf = tasks.make_arrow_udf(
        texts.sparkSession,
        partial(_compute_sketches, sketch, width),
        "size long, registers binary",
    )
    members = semi_join(texts, candidate_nodes, ["node"]).distinct()
    members = reliable_checkpoint(with_struct_fields(members, sketch_udf("text")))
    components = connected_components(_verify_pairs(pairs, members, sketch, width))

    unresolved, n_unresolved = reliable_checkpoint_with_metric(
        members.join(_find_unresolved_nodes(star_pairs, components), "node"),
        F.count("*"),
    )
    if not n_unresolved:
        return components
    pairs = find_cross_group_candidates(unresolved, sketch.threshold, width)
    return components.union(_verify_pairs(pairs, unresolved, sketch, width))


def _build_star_pairs(representatives: DataFrame) -> DataFrame:
    """Pair the most central member (``partner``) of each ``bucket`` with every other (``node``).

    The most central member is the one with the largest total bucket size. Among variants of one
    text, that is the original or its closest variant.
    """
    memberships = representatives.select("node", F.explode("buckets").alias("bucket"))
    collisions = with_group_totals(
        memberships,
        ["bucket"],
        {"members": F.count("*")},
        ["node"],
        having=F.col("members") > 1,
    )
    weighted = reliable_checkpoint(
        collisions.withColumn(
            "weight", F.sum("members").over(Window.partitionBy("node"))
        )
    )
    center_agg = {"partner": F.max(F.struct("weight", "node"))["node"]}
    star_pairs = with_group_totals(weighted, ["bucket"], center_agg, ["node"])
    return reliable_checkpoint(
        star_pairs.filter("node != partner").select("bucket", "node", "partner")
    )


def _find_unresolved_nodes(star_pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for nodes sharing a bucket with an uncompared component."""
    labelled = star_pairs.join(components, "node", "left").select(
        "bucket", "node", F.coalesce("component", "node").alias("component")
    )
    mixed_agg = {"mixed": F.min("component") != F.max("component")}
    unresolved = with_group_totals(
        labelled, ["bucket"], mixed_agg, ["node"], having=F.col("mixed")
    )
    return unresolved.select("node", "component").distinct()


def _verify_pairs(
    pairs: DataFrame, members: DataFrame, sketch: SetSketch, width: int
) -> DataFrame:
    """Return the pairs that pass the sketch filter and then the exact Jaccard similarity check."""
    spark = pairs.sparkSession
    sketch_filter_udf = tasks.make_arrow_udf(
        spark, partial(_passes_sketch_filter, sketch), "boolean"
    )
    jaccard_udf = tasks.make_arrow_udf(
        spark, partial(_jaccard_similarities, width), "double"
    )
    sketch_pairs = _join_pair_members(
        pairs, members.select("node", "registers", "size")
    )
    candidates = sketch_pairs.filter(
        sketch_filter_udf("registers", "partner_registers", "size", "partner_size")
    )
    text_pairs = _join_pair_members(
        candidates.select("node", "partner"), members.select("node", "text")
    )
    verified = text_pairs.filter(
        jaccard_udf("text", "partner_text") >= sketch.threshold
    )
    return verified.select("node", "partner")


def _join_pair_members(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Join both members' columns onto ``pairs``, salting the partner join to handle skew."""
    partners = members.toDF(
        "partner", *(f"partner_{name}" for name in members.columns[1:])
    )
    return salted_join(
        reliable_checkpoint(pairs.join(members, "node")),
        partners,
        ["partner"],
        ["node"],
    )


def _compute_signatures(sketch: SetSketch, width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_shingles(texts, width)
    digests = [
        xxhash.xxh3_128_digest(doc_hashes)
        for doc_hashes in np.split(hashes, offsets[1:-1])
    ]
    band_keys = sketch.band_keys(sketch.registers(hashes, offsets))
    buckets = tasks.list_array(
        band_keys.ravel(), np.arange(len(offsets)) * sketch.bands
    )
    return tasks.struct_array(
        size=np.diff(offsets), digest=pa.array(digests), buckets=buckets
    )


def _compute_sketches(sketch: SetSketch, width: int, texts: pa.Array) -> pa.Array:
    hashes, offsets = hash_shingles(texts, width)
    registers = tasks.pack_matrix(sketch.registers(hashes, offsets))
    return tasks.struct_array(size=np.diff(offsets), registers=registers)


def _passes_sketch_filter(
    sketch: SetSketch, left: pa.Array, right: pa.Array, *sizes: pa.Array
) -> pa.Array:
    registers = (
        tasks.unpack_matrix(side, np.uint16, sketch.size) for side in (left, right)
    )
    return pa.array(sketch.compare(*registers, *(side.to_numpy() for side in sizes))[1])


def _jaccard_similarities(width: int, left: pa.Array, right: pa.Array) -> pa.Array:
    similarities = []
    for text_pair in zip(left.to_pylist(), right.to_pylist()):
        left_set, right_set = (shingle_set(text, width) for text in text_pair)
        n_common = len(left_set & right_set)
        similarities.append(
            n_common / max(len(left_set) + len(right_set) - n_common, 1)
        )
    return pa.array(similarities, pa.float64())
