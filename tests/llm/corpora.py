"""Helpers for building small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "north": "sk ja fj or ei va lu nd ø tt".split(),
    "south": "ci ao la mi zo ne ra to à pe".split(),
    "east": "ша ко ви ду ле ны ро за ть ми".split(),
}


def random_words(seed: int, count: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def random_text(seed: int, count: int, language: str = "north") -> str:
    return " ".join(random_words(seed, count, language))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with tokens unique to the seed and position."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_corpus_df(
    spark: SparkSession, rows: list[tuple], *conflicting_columns: str
) -> DataFrame:
    """Build a ``doc_id``, ``text`` DataFrame with extra columns that collide with an operator's internal names."""
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING")
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in conflicting_columns)
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows covering null, empty and blank texts, null and duplicate ids, duplicate rows, and unusual characters."""
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n"),
        (None, None),
        (None, random_text(-1001, 60)),
        (None, random_text(-1002, 60)),
        *[(first_id + 3, random_text(-1003, 60))] * 2,
        (first_id + 4, random_text(-1004, 60)),
        (first_id + 4, random_text(-1005, 60)),
        (-(2**63), "\x00 É́ \U0001f600 İ ß x y \x1c"),
    ]
