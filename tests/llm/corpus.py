"""Small synthetic corpora and brute-force reference implementations of the text operations."""

import os
import random
import re
import string
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundshelf.runtime import create_small_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Synthetic texts written to exercise edge cases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "\n",
        " \t\r\n\x0b\x0c ",
        "a",
        "A",
        "one two",
        "One  TWO\n",
        "x" * 3000,
    ),
    *(
        "  leading and trailing  ",
        "it's we've I'd 'll's",
        "wait... what,, no.'s",
        "1 22 3.5,6",
    ),
    *("Éclair éclair E\u0301clair ΣΑΣ İı ß", "日本語のテキスト 한국어"),
    *("\U0001f3bb\U0001f3bb \U0001f9d1\u200d\U0001f680", "not\uffffa character"),
    *(
        "no\u00a0 break \u2003\n wide\u3000 \u0085 space\u2028\n",
        "nul\x00 byte\x00\x00 \x1c\x1f .",
    ),
    *("tabs\t\tand\r\nlines\n\n\n  end", "a" + " " * 15 + "b" + " " * 41 + "c"),
    *("<s> </s> <unk> <0x41>", "stop <|endoftext|> go<|endoftext|>.", "mark▁ ▁▁ er ▁"),
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block bucket cell column_0 component copies count digest group ids keep_id kept label length "
    "metadata offset part piece quality registers role route row score sequence_id start weight"
).split()


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text with roughly Zipfian word frequencies, as in natural language."""
    ranks = (int(vocab_size ** rng.random()) for _ in range(n_words))
    return " ".join(
        "".join("taneisorlu"[int(digit)] for digit in str(7 * r)) for r in ranks
    )


def replace_random_words(rng: random.Random, text: str, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), n_replacements):
        tokens[index] = f"new{rng.randrange(10**9)}"
    return " ".join(tokens)


def make_edge_case_rows(n_regular: int = 40) -> list[tuple]:
    """Build ``(doc_id, text)`` rows with random IDs: edge cases, regular texts and one huge text."""
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, rng.randrange(1, 300)) for _ in range(n_regular)),
    ]
    texts.append(generate_text(rng, 40_000))
    return list(zip(rng.sample(range(-50, 5000), len(texts)), texts))


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 3
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    df = create_small_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def tokenizer_file(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def unpack_token_ids(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(text)
    starts = range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    return {tuple(tokens[start : start + shingle_size]) for start in starts}


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def connected_components(nodes: list[int], edges: list[tuple]) -> dict[int, int]:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def near_duplicate_components(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Compare all document pairs and return ``(doc_id, n_shingles, component_id, kept)`` rows."""
    shingle_sets = {doc_id: shingles(text, shingle_size) for doc_id, text in rows}
    edges = [
        (a, b)
        for a, left in shingle_sets.items()
        for b, right in shingle_sets.items()
        if a < b and left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    component_ids = connected_components(list(shingle_sets), edges)
    return [
        (id_, len(shingle_sets[id_]), component_ids[id_], component_ids[id_] == id_)
        for id_, _ in rows
    ]
