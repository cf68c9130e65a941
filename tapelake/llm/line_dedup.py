"""Remove boilerplate lines using log template mining.

Lines are routed through a fixed-depth tree (He et al., "Drain: An Online Log Parsing Approach
with Fixed Depth Tree"): first by token count, then by their leading tokens. Within a leaf, each
line keeps its most frequent tokens and the rest become variable fields. Unlike in an online
parser, the templates do not depend on input order.

Only built-in functions are used. Lines are shuffled as hashes; text is looked up for just one
example of each distinct masked line, and only in leaves large enough to hold a recurring template.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm.frames import (
    document_key,
    alias_columns,
    reliable_checkpoint,
    join_results,
)
from tapelake.operators.hot_keys import join_lookup, with_group_totals
from tapelake.operators.narrowing import semi_join

# Tokens masked as variable up front: numbers, dates, ids, email addresses and URLs.
_VARIABLE_TOKEN = r"(?<![^ ])[^ ]*?(?:[0-9@]|://)[^ ]*+"
_LINE_KEY_COLUMNS = ("doc", "version", "line_no")


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    similarity_percent: int = 70,
    leading_tokens: int = 2,
    keep_first: bool = False,
    passage_tokens: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove the lines whose template occurs in at least ``min_documents`` documents.

    Tokens with a digit, ``@`` or ``://`` are masked, unless that would leave the line without
    letters. Lines that share a template then match on token count, on their ``leading_tokens``, on
    at least one more token, and on ``similarity_percent`` of all tokens. Tokens tied on frequency
    all stay fixed. With ``keep_first``, the first line of each template is kept in the document
    with the smallest id, so heavily duplicated text is reduced to one copy rather than removed.

    A line longer than ``passage_tokens`` is assumed not to recur by chance. If two documents share
    it exactly after masking, all but its first occurrence are removed too. Leave this disabled
    before near-duplicate detection, which needs both copies intact.

    Remaining lines are unchanged. ``n_lines`` and ``n_removed_lines`` are added, replacing any
    existing columns of those names. Blank lines are always kept, a null text stays null with zero
    lines, and a text with every line removed becomes empty. Lines and texts are never truncated.
    Rows with the same id and text count as one document and get the same result; null ids sort
    first. Empty input returns no rows.
    """
    if min_documents < 2 or leading_tokens < 1 or not 0 < similarity_percent <= 100:
        raise ValueError(
            "A template needs two documents, a leading token and 1 to 100 percent."
        )
    doc_key = document_key(id_column, text_column)
    texts = docs.select(*alias_columns(doc_key), F.col(text_column).alias("text"))
    raw_lines = repartition_if_small(texts).select(
        *doc_key, F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    is_passage = (
        F.lit(False) if passage_tokens is None else F.col("length") > passage_tokens
    )
    routed = _route_to_leaves(
        raw_lines.filter(F.col("line").rlike(r"\S")), leading_tokens
    )
    routed = reliable_checkpoint(
        routed.select(
            *_LINE_KEY_COLUMNS, "leaf", "wording", is_passage.alias("is_passage")
        )
    )
    candidate_lines = _lines_in_frequent_leaves(routed, min_documents)
    templates = _extract_templates(
        candidate_lines.filter("varied"), raw_lines, similarity_percent, leading_tokens
    )
    line_templates = join_lookup(
        candidate_lines, templates, ["wording"], _LINE_KEY_COLUMNS, "left"
    ).select(*_LINE_KEY_COLUMNS, F.coalesce("template", "wording").alias("template"))
    lines_to_drop = _find_frequent_lines(
        reliable_checkpoint(line_templates), "template", min_documents, keep_first
    )
    if passage_tokens is not None:
        passages = routed.filter("is_passage")
        lines_to_drop = lines_to_drop.union(
            _find_frequent_lines(passages, "wording", 2, keep_first=True)
        )

    def build_output(result: Column) -> Column:
        text = F.col(text_column)
        removed_line_nos = result["line_nos"]
        return F.struct(
            F.when(removed_line_nos.isNull(), text)
            .otherwise(_remove_lines(text, removed_line_nos))
            .alias(text_column),
            F.coalesce(_count_parts(text, "\n"), F.lit(0))
            .cast("long")
            .alias("n_lines"),
            F.coalesce(F.array_size(removed_line_nos), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
        )

    removals_by_doc = lines_to_drop.groupBy(*doc_key).agg(
        F.collect_set("line_no").alias("line_nos")
    )
    return join_results(docs, removals_by_doc, doc_key, build_output)


def _find_frequent_lines(
    lines: DataFrame, group_column: str, min_documents: int, keep_first: bool
) -> DataFrame:
    """Return the keys of lines whose group spans at least ``min_documents`` documents."""
    frequent_lines = with_group_totals(
        lines,
        [group_column],
        {
            "documents": F.count_distinct("doc", "version"),
            "first": F.min(F.struct(*_LINE_KEY_COLUMNS)),
        },
        spread_by=_LINE_KEY_COLUMNS,
        having=F.col("documents") >= min_documents,
    )
    if keep_first:
        frequent_lines = frequent_lines.filter(
            F.struct(*_LINE_KEY_COLUMNS) != F.col("first")
        )
    return frequent_lines.select(*_LINE_KEY_COLUMNS)


def _lines_in_frequent_leaves(routed: DataFrame, min_lines: int) -> DataFrame:
    """Return the key and ``wording`` hash of each line in a leaf with at least ``min_lines`` lines.

    ``varied`` is true if the leaf holds more than one distinct hash.
    """
    candidate_lines = with_group_totals(
        routed,
        ["leaf"],
        {"lines": F.count("*"), "varied": F.min("wording") != F.max("wording")},
        spread_by=_LINE_KEY_COLUMNS,
        having=F.col("lines") >= min_lines,
    )
    return reliable_checkpoint(
        candidate_lines.select(*_LINE_KEY_COLUMNS, "wording", "varied")
    )


def _extract_templates(
    lines: DataFrame, raw_lines: DataFrame, similarity_percent: int, leading_tokens: int
) -> DataFrame:
    """Map each ``wording`` to its ``template``: a hash of its leaf and its fixed tokens."""
    example_keys = (
        lines.groupBy("wording")
        .agg(F.min(F.struct(*_LINE_KEY_COLUMNS)).alias("at"))
        .select("at.*")
    )
    examples = semi_join(raw_lines, example_keys, _LINE_KEY_COLUMNS).select("line")
    tokens = (
        reliable_checkpoint(_route_to_leaves(examples, leading_tokens))
        .select(
            "leaf",
            "wording",
            "length",
            F.posexplode(F.split("line", " ")).alias("at", "word"),
        )
        .select("wording", "length", F.xxhash64("leaf", "at", "word").alias("token"))
    )
    # A line with too few shared tokens gets no template here; the caller falls back to its hash.
    shared_tokens = with_group_totals(
        tokens,
        ["token"],
        {"support": F.count("*")},
        ["wording"],
        having=F.col("support") > 1,
    )
    min_fixed_tokens = F.greatest(
        F.ceil(F.col("length").cast("long") * similarity_percent / 100),
        F.lit(leading_tokens + 1),
    )
    rank = F.rank().over(Window.partitionBy("wording").orderBy(F.desc("support")))
    return (
        shared_tokens.withColumns({"rank": rank, "needed": min_fixed_tokens})
        .filter("rank <= needed")
        .groupBy("wording", "needed")
        .agg(F.bit_xor("token").alias("template"), F.count("*").alias("fixed"))
        .filter("fixed >= needed")
        .select("wording", "template")
    )


def _route_to_leaves(lines: DataFrame, leading_tokens: int) -> DataFrame:
    """Mask each ``line`` and add its token count (``length``), ``leaf`` and hash (``wording``)."""
    line = F.col("line")
    # Most lines need neither regex replacement, and these checks are far cheaper than running them.
    needs_cleanup = (
        line.rlike(r"[\x09-\x0D0-9@]") | line.contains("  ") | line.contains("://")
    )
    collapsed = F.trim(F.regexp_replace(line, r"\s+", " "))
    masked = F.regexp_replace(collapsed, _VARIABLE_TOKEN, "<*>")
    normalised = F.when(~needs_cleanup, F.trim(line)).when(
        masked.rlike(r"\p{L}"), masked
    )
    token_count = _count_parts(line, " ")
    return lines.withColumn("line", normalised.otherwise(collapsed)).withColumns(
        {
            "length": token_count,
            "leaf": F.xxhash64(
                token_count, F.substring_index(line, " ", leading_tokens)
            ),
            "wording": F.xxhash64(line),
        }
    )


def _count_parts(text: Column, separator: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(separator))) + 1


def _remove_lines(text: Column, line_nos: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_nos
        )
        return F.array_join(
            F.transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    # Wrap the lines in a single-element array so the split runs once, not once per line.
    return F.transform(F.array(F.split(text, "\n")), join_remaining_lines)[0]
