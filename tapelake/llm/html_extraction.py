"""Extract the main text of web pages by maximum subsequence segmentation (Pasternack and Roth, 2009).

Each word is scored with the probability that a word of its kind is content, and each tag with the
log probability that a tag of its kind lies within the content. A single pass finds the contiguous
region with the highest total score. The probabilities are learned from labelled pages.
"""

import math
from collections import Counter
from collections.abc import Mapping
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm import tasks
from tapelake.llm.frames import bounded_sample
from tapelake.llm.html_pages import (
    HEADING_TAGS,
    ITEM_TAGS,
    PARAGRAPH_TAGS,
    TextBlock,
    Element,
    parse_page,
)

# A feature is a (zone, kind) pair. The zone is "inside" or "outside" if the page has article
# markup, otherwise "near" or "far" if its title heads a section, and otherwise "plain".
Feature = tuple[str, str]
Weights = Mapping[Feature, float]

# Prior content probabilities for each word kind, tag kind and zone.
_WORD_PRIORS = {
    "title": 0.95,
    "heading": 0.6,
    "paragraph": 0.9,
    "item": 0.6,
    "loose": 0.3,
}
_WORD_PRIORS |= {"link": 0.02}
_TAG_PRIORS = {"<inline>": 0.95, "<link>": 0.7, "<paragraph>": 0.95, "<item>": 0.8}
_TAG_PRIORS |= {"<loose>": 0.7, "<container>": 0.01, "<furniture>": 0.3}
_ZONE_PRIORS = {"inside": 1 - 1e-6, "outside": 1e-6, "far": 0.1}
_PRIOR_STRENGTH = 50
_MIN_TAG_PROBABILITY = 0.005
_MENU_LINKS = 3


def learn_weights(
    pages: DataFrame,
    sample_pages: int = 1000,
    html_column: str = "html",
    label_column: str | None = None,
) -> Weights:
    """Learn feature weights from at most ``sample_pages`` distinct labelled pages.

    ``label_column`` holds a page's ground-truth main text, or null. If omitted, labels are derived
    from ``<article>`` or ``<main>`` markup. Each page is also counted as if it had no such markup,
    so that the weights generalise to pages without it. Empty input returns the prior weights.
    """
    if label_column:
        labelled = pages.filter(F.col(label_column).isNotNull())
    else:
        labelled = pages.filter(F.col(html_column).rlike(r"(?i)<(article|main)\b"))
    label = F.col(label_column) if label_column else F.lit(None).cast("string")
    labelled = labelled.select(
        tasks.to_utf8(html_column).alias("html"), label.alias("label")
    )
    return_type = (
        "array<struct<zone: string, kind: string, content: long, total: long>>"
    )
    count_udf = tasks.make_arrow_udf(
        pages.sparkSession, _count_features_batch, return_type
    )
    page_counts = bounded_sample(labelled, sample_pages).select(
        count_udf("html", "label").alias("tally")
    )
    totals = (
        page_counts.select(F.inline("tally"))
        .groupBy("zone", "kind")
        .sum("content", "total")
    )
    return weights_from_counts(
        {(zone, kind): counts for zone, kind, *counts in totals.collect()}
    )


def extract_main_text(
    pages: DataFrame,
    weights: Weights,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add each page's main text as ``text_column``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    in page order with a blank line. Boilerplate and runs of link-only blocks within the region are
    dropped. Ties between regions go to the first. A null, empty or boilerplate-only page produces
    an empty string. Malformed and very long pages are parsed in full. Rows are processed
    independently, including duplicates, and empty input returns no rows.
    """
    extract_udf = tasks.make_arrow_udf(
        pages.sparkSession, partial(_extract_text_batch, dict(weights)), "string"
    )
    return repartition_if_small(pages).withColumn(
        text_column, extract_udf(tasks.to_utf8(html_column))
    )


def weights_from_counts(counts: Mapping[Feature, tuple[int, int]]) -> Weights:
    """Compute weights from each feature's (content, total) counts, smoothed with the priors."""
    weights = {}
    for zone in ("plain", "near", *_ZONE_PRIORS):
        for kind, prior in (_WORD_PRIORS | _TAG_PRIORS).items():
            content_count, total_count = counts.get((zone, kind), (0, 0))
            pseudocount = _ZONE_PRIORS.get(zone, prior) * _PRIOR_STRENGTH
            probability = (content_count + pseudocount) / (
                total_count + _PRIOR_STRENGTH
            )
            is_word = kind in _WORD_PRIORS
            weights[zone, kind] = (
                probability
                if is_word
                else math.log(max(probability, _MIN_TAG_PROBABILITY))
            )
    return weights


def extract_page_text(markup: str, weights: Weights) -> str:
    """Extract the main text of a single page."""
    sequence = parse_page(markup)
    features = zip(sequence, _zones_by_cue(sequence)[0], _classify_items(sequence))
    scores = [
        (
            0
            if isinstance(item, TextBlock) and not _is_text(item)
            else weights[zone, kind] * _token_count(item)
        )
        for item, zone, kind in features
    ]
    blocks = filter(_is_text, sequence[find_max_score_region(scores)])
    runs = [
        (link_only, list(run))
        for link_only, run in groupby(blocks, lambda b: b.link_words == b.words)
    ]
    content_runs = (
        run for link_only, run in runs if not link_only or len(run) < _MENU_LINKS
    )
    return "\n\n".join(block.text for run in content_runs for block in run)


def find_max_score_region(scores: list[float]) -> slice:
    """Return the first maximum-sum slice of ``scores``, or an empty slice if no sum is positive."""
    best_sum = 0.0
    best_region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for stop, score in enumerate(scores, start=1):
        running_sum += score
        if running_sum <= 0:
            running_sum, start = 0.0, stop
        elif running_sum > best_sum:
            best_sum = running_sum
            best_region = slice(start, stop)
    return best_region


def _classify_items(sequence: list[Element | TextBlock]) -> list[str]:
    """Return each item's kind, treating the block tag with the most words as a paragraph tag."""
    words_by_tag = Counter()
    for block in filter(_is_text, sequence):
        if block.element.near_title:
            words_by_tag[block.element.block.name] += block.words - block.link_words
    paragraph_tags = PARAGRAPH_TAGS | {name for name, _ in words_by_tag.most_common(1)}
    return [
        (
            _classify_block(item, paragraph_tags)
            if isinstance(item, TextBlock)
            else _classify_tag(item, paragraph_tags)
        )
        for item in sequence
    ]


def _classify_block(block: TextBlock, paragraph_tags: set[str]) -> str:
    name = block.element.block.name
    if name == "h1":
        return "title"
    if 5 * block.link_words > 4 * block.words:
        return "link"
    if name in HEADING_TAGS:
        return "heading"
    return (
        "paragraph"
        if name in paragraph_tags
        else "item" if name in ITEM_TAGS else "loose"
    )


def _classify_tag(element: Element, paragraph_tags: set[str]) -> str:
    name = element.name
    if element.furniture:
        return "<furniture>"
    if element.block is not element:
        return "<link>" if name == "a" else "<inline>"
    if (
        name in PARAGRAPH_TAGS
        or name in HEADING_TAGS
        or (name in paragraph_tags and element.has_text)
    ):
        return "<paragraph>"
    return (
        "<item>"
        if name in ITEM_TAGS
        else "<loose>" if element.has_text else "<container>"
    )


def _zones_from_markup(sequence: list[Element | TextBlock]) -> list[str] | None:
    """Assign zones from article markup, if any. A title just before the article counts as inside."""
    article_indices = [
        i for i, item in enumerate(sequence) if _element(item).in_article
    ]
    if not article_indices:
        return None
    first, last = article_indices[0], article_indices[-1]
    preceding = [i for i in range(first) if _is_text(sequence[i])]
    if (
        preceding
        and not sequence[first].titled
        and sequence[preceding[-1]].element.block.name == "h1"
    ):
        first = preceding[-1]
    return ["inside" if first <= i <= last else "outside" for i in range(len(sequence))]


def _zones_by_cue(sequence: list[Element | TextBlock]) -> list[list[str]]:
    """Return one zone assignment per available structural cue, most informative first."""
    title_zones = ["near" if _element(item).near_title else "far" for item in sequence]
    assignments = [
        _zones_from_markup(sequence),
        title_zones if "far" in title_zones else None,
    ]
    return [*filter(None, assignments), ["plain"] * len(sequence)]


def _element(item: Element | TextBlock) -> Element:
    return item.element if isinstance(item, TextBlock) else item


def _is_text(item: Element | TextBlock) -> bool:
    return isinstance(item, TextBlock) and not item.element.furniture


def _token_count(item: Element | TextBlock) -> int:
    return item.words if isinstance(item, TextBlock) else 1


def _extract_text_batch(weights: Weights, pages: pa.Array) -> pa.Array:
    decoded_pages = (page.decode(errors="replace") for page in pages.to_pylist())
    return pa.array(
        [extract_page_text(markup, weights) for markup in decoded_pages], pa.string()
    )


def _count_features_batch(pages: pa.Array, labels: pa.Array) -> pa.Array:
    decoded_pages = (page.decode(errors="replace") for page in pages.to_pylist())
    fields = {
        "zone": pa.string(),
        "kind": pa.string(),
        "content": pa.int64(),
        "total": pa.int64(),
    }
    return pa.array(
        map(_count_page_features, decoded_pages, labels.to_pylist()),
        pa.list_(pa.struct(fields)),
    )


def _count_page_features(
    markup: str, label: str | None
) -> list[tuple[str, str, int, int]]:
    """Count each feature's occurrences within the labelled region and across the whole page."""
    sequence = parse_page(markup)
    markup_zones = _zones_from_markup(sequence) or []
    kinds = _classify_items(sequence)
    text_indices = [i for i, item in enumerate(sequence) if _is_text(item)]
    if label is None:
        content_indices = [
            i for i in text_indices if markup_zones and markup_zones[i] == "inside"
        ]
    else:
        label_lines = {" ".join(line.split()) for line in label.splitlines()}
        content_indices = [i for i in text_indices if sequence[i].text in label_lines]
    content_counts = Counter()
    total_counts = Counter()
    for zones in _zones_by_cue(sequence) if content_indices else ():
        for i, (item, zone, kind) in enumerate(zip(sequence, zones, kinds)):
            total_counts[zone, kind] += _token_count(item)
            content_counts[zone, kind] += _token_count(item) * (
                content_indices[0] <= i <= content_indices[-1]
            )
    return [
        (*feature, content_counts[feature], count)
        for feature, count in total_counts.items()
    ]
