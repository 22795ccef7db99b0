"""Small test corpora. All texts defined here are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import dataset, make_df, read_table_rows

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "One",
    "nul\x00inside and a no-break\xa0space\x1c\x85 here",
    "Größe ÄÖÜ İstanbul ſ K 東京は晴れ 🙂👩‍👩‍👧 é ﻿ �",
    "it's  we'll\n\n  they'RE 12345 3.14 <|endoftext|> trailing  ",
    "x" * 70_000,
    "again and " * 20_000,
]


def generate_words(seed: int, length: int) -> list[str]:
    """Generate random words, so that different seeds share no long word sequence."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(length)]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` randomly chosen words replaced."""
    replacements = dict(
        zip(
            random.Random(seed).sample(range(len(words)), num_edits),
            generate_words(-seed, num_edits),
        )
    )
    return [replacements.get(index, word) for index, word in enumerate(words)]


def with_edge_case_rows(
    texts: Iterable[str | None],
) -> list[tuple[int | None, str | None]]:
    """Assign IDs to ``texts`` and the edge-case texts, then append a duplicate row, a duplicate ID and a null ID."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, "another text under an id that is taken"),
        (None, "a text without any id at all"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)


def load_dataset_texts(scale: str = "sf0.001") -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in read_table_rows(dataset(scale), "documents")
    ]
