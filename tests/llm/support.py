"""Synthetic documents and pure-Python reference implementations of shared operator logic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id long, text string"

# Synthetic edge cases that commonly break text processing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "non breaking spaces　are\u0085no\x1cseparators",
    "nul\x00inside and \x7f",
    "日本語のテキスト 🙂🙂 é é",
    "\n\nlines\n\n\nand  gaps \r\n",
    "x" * 3000,
    "ha " * 1000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate seeded random words, varied enough that word 5-grams do not repeat in practice."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghiklmnoprstuäé", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` words replaced by random ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng.getrandbits(32), 1)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts):
    """Create a DataFrame from ``texts``, using each text's index as its ``doc_id``."""
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)


def collect_column(df, column: str, key: str = "doc_id") -> list:
    """Collect the values of ``column``, ordered by ``key``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[key])]


def connected_component_labels(num_nodes: int, edges) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [min(component) for component in components]
