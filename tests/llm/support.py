"""Small test corpora and pure-Python reference implementations. All texts are synthetic."""

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"

_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wa ze".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t\r ",
    "x",
    "12345 !!!",
    "it's   they'll\n\nWe'VE 'em '",
    "a<|endoftext|>b <|endoftext|> <|endoftext",
    "Straße ÉCOLE naïve é    日本語のテキスト 😀\x00\x1c\x85",
    "a" * 30_001,
    "word " * 300_000,
]


def generate_words(rng: Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    return table(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "score Ids decoded n_tokens n_hits lang_pred kept component id row key group words size "
        "label shard slot rank part code item vector count col a.b"
    )
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def find_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in node_ids}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def edit_distance(pattern: Sequence, text: Sequence, anywhere: bool = False) -> int:
    """Return the Levenshtein distance to ``text``, or to its closest substring if ``anywhere``."""
    row = [0 if anywhere else length for length in range(len(text) + 1)]
    for pattern_symbol in pattern:
        prev_row, row = row, [row[0] + 1]
        for i, text_symbol in enumerate(text):
            row.append(
                min(
                    prev_row[i] + (pattern_symbol != text_symbol),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
