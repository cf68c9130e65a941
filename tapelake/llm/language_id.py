"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is parsed from left to right into the longest phrases that occur in a sample of a language.
Fewer phrases mean lower entropy relative to that language. Each sample is indexed as a suffix
automaton, so parsing takes one table lookup per byte and language.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.execution import repartition_if_small
from tapelake.llm import tasks
from tapelake.llm.frames import bounded_sample, with_struct_fields

UNDETERMINED = "und"

# A passage is a sentence, or about 200 characters of a longer one.
_PASSAGE = r"\S[^.!?\n]{0,200}\S{0,50}"
_MAX_LANGUAGES = 1024
# Texts are split into chunks (lanes) of this size for vectorised parsing. Phrases never span lanes.
_LANE_BYTES = 512
# Cost of encoding a phrase beyond its position in the sample: its length, or an unseen byte.
_PHRASE_BITS = 8


def train(
    labelled: DataFrame,
    documents_per_language: int = 1000,
    bytes_per_language: int = 2**16,
    total_bytes: int = 2**20,
    text_column: str = "text",
    language_column: str = "lang",
) -> "LanguageModel":
    """Train a model on a bounded sample of the rows with a language and at least one letter.

    Samples up to ``documents_per_language`` distinct texts, then takes shuffled passages from them
    round-robin until a language reaches ``bytes_per_language`` or its equal share of
    ``total_bytes``. A task needs about 300 bytes of memory per sample byte. Passages found in
    several languages are taken last, since such boilerplate would bias any text containing it
    towards one of them. With no usable rows the model is empty; more than 1,024 languages raise
    ``ValueError``.
    """
    valid_docs = labelled.select(
        F.col(language_column).cast("string").alias("language"),
        F.col(text_column).alias("text"),
    ).filter(F.col("language").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sampled_docs = bounded_sample(valid_docs, documents_per_language, per="language")
    passage = F.explode(F.regexp_extract_all("text", F.lit(_PASSAGE), 0))
    passages = (
        sampled_docs.withColumn("document", F.xxhash64("text"))
        .select("language", "document", passage.alias("passage"))
        .groupBy("language", "passage")
        .agg(F.min("document").alias("document"))
        .withColumn("languages", F.count("*").over(Window.partitionBy("passage")))
    )
    hash_order_window = Window.partitionBy("language", "document").orderBy(
        F.xxhash64("passage")
    )
    round_robin_window = Window.partitionBy("language").orderBy(
        "languages", "turn", "document"
    )
    passage_bytes = F.octet_length("passage")
    samples = (
        passages.withColumn("turn", F.row_number().over(hash_order_window))
        .withColumn(
            "start", F.sum(passage_bytes).over(round_robin_window) - passage_bytes
        )
        .filter(F.col("start") < bytes_per_language)
        .groupBy("language")
        .agg(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("start", "passage"))).passage, " "
            )
        )
        .orderBy("language")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(samples) > _MAX_LANGUAGES:
        raise ValueError(
            f"{language_column} holds more than {_MAX_LANGUAGES} languages."
        )
    max_sample_bytes = min(bytes_per_language, total_bytes // max(len(samples), 1))
    data, offsets = _normalise_texts(
        pa.array([sample for _, sample in samples], pa.string())
    )
    texts = (
        text[:max_sample_bytes].tobytes() for text in np.split(data, offsets[1:-1])
    )
    return LanguageModel({row.language: text for row, text in zip(samples, texts)})


def identify_language(
    docs: DataFrame, model: "LanguageModel", text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``docs``, replacing any existing columns of those names.

    Prediction uses the full text and no other column. It picks the language with the lowest phrase
    count, weighted by the bit cost of a phrase in a sample of that size; ties go to the first by
    name. ``score`` is that language's softmax probability over the negated weighted counts. Texts
    that are null or have no letters get ``und`` and 0, as do all texts if the model is empty.
    Duplicate rows get the same result, and empty input returns no rows.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(LanguageModel(model.samples))
    predict_udf = tasks.make_arrow_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(
        repartition_if_small(docs), predict_udf(tasks.to_utf8(text_column))
    )


@dataclass(frozen=True)
class LanguageModel:
    """A sample of normalised text for each language. Automata are built lazily on first use."""

    samples: dict[str, bytes]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return ``lang_pred`` and ``score`` for an array of UTF-8 texts."""
        texts = pa.array(
            [text.decode(errors="replace") for text in texts.tolist()], pa.string()
        )
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        if self.samples and has_letters.any():
            position_bits = np.array(
                [math.log2(len(text) + 1) for text in self.samples.values()]
            )
            weights = (position_bits + _PHRASE_BITS) / (
                position_bits.mean() + _PHRASE_BITS
            )
            costs = self.phrases(texts)[has_letters] * weights
            predictions[has_letters] = np.array(list(self.samples), object)[
                costs.argmin(axis=1)
            ]
            scores[has_letters] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        return tasks.struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )

    def phrases(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts, with one row per text and one column per language."""
        data, offsets = _normalise_texts(texts)
        lengths = np.diff(offsets)
        padding = -lengths % _LANE_BYTES
        lanes = np.insert(data, np.repeat(offsets[1:], padding), 0).reshape(
            -1, _LANE_BYTES
        )
        bytes_by_step = np.ascontiguousarray(lanes.T)
        lane_offsets = tasks.lengths_to_offsets((lengths + padding) // _LANE_BYTES)
        # No sample contains a zero byte, so each padding byte adds exactly one phrase.
        counts_by_language = (parser.phrases(bytes_by_step) for parser in self._parsers)
        counts = [
            tasks.segment_sums(lane_counts, lane_offsets)
            for lane_counts in counts_by_language
        ]
        return np.column_stack(counts) - padding[:, None]

    @cached_property
    def _parsers(self) -> list["_Parser"]:
        return [_Parser(sample) for sample in self.samples.values()]


class _Parser:
    """A suffix automaton stored as a dense table, where a missing transition starts a new phrase.

    The first rows, one per symbol, are copies of the states after a phrase's first symbol.
    Symbol 0 represents all bytes absent from the sample. States are stored as table offsets.
    """

    def __init__(self, sample: bytes) -> None:
        alphabet = sorted(set(sample))
        self._symbols = np.zeros(256, np.uint8)
        self._symbols[alphabet] = np.arange(1, len(alphabet) + 1)
        self._width = num_symbols = len(alphabet) + 1
        edges = _build_suffix_automaton(
            self._symbols[list(sample)].tolist(), num_symbols
        )
        table = np.vstack((np.where(edges[0, :, None] > 0, edges[edges[0]], 0), edges))
        table = np.where(
            table > 0, table + num_symbols, np.arange(num_symbols, dtype=np.int32)
        )
        self._table = (table * num_symbols).ravel()

    def phrases(self, bytes_by_step: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of a byte matrix."""
        states, counts = np.zeros((2, bytes_by_step.shape[1]), np.int32)
        for step_bytes in bytes_by_step:
            states = self._table.take(states + self._symbols.take(step_bytes))
            counts += states < self._width**2
        return counts


def _build_suffix_automaton(symbols: list[int], num_symbols: int) -> np.ndarray:
    """Build a suffix automaton's transition table. State 0 is the root; a 0 entry means no edge."""
    table = np.zeros((2 * len(symbols) + 1, num_symbols), np.int32)
    edges = memoryview(table)
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for symbol in symbols:
        state, last = last, len(suffix_links)
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and not edges[state, symbol]:
            edges[state, symbol], state = last, suffix_links[state]
        if state < 0:
            continue
        next_state = suffix_links[last] = edges[state, symbol]
        if lengths[next_state] > lengths[state] + 1:
            clone = len(suffix_links)
            table[clone] = table[next_state]
            suffix_links.append(suffix_links[next_state])
            lengths.append(lengths[state] + 1)
            suffix_links[next_state] = suffix_links[last] = clone
            while state >= 0 and edges[state, symbol] == next_state:
                edges[state, symbol], state = clone, suffix_links[state]
    return table[: len(suffix_links)]


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad each text, collapsing runs of ASCII non-letters to one space."""
    data, offsets = tasks.flatten_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    is_word_byte = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_word_byte.copy()
    keep_mask[1:] |= is_word_byte[:-1]
    keep_mask[offsets[:-1]] = True
    normalised = data * is_word_byte + np.uint8(0x20) * ~is_word_byte
    return normalised[keep_mask], tasks.lengths_to_offsets(
        tasks.segment_sums(keep_mask, offsets)
    )
