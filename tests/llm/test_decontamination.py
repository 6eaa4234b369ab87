import random
import re

import pytest

from tests.comparison import assert_same_rows, values
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text, random_words
from tickloom.llm import decontamination
from tickloom.llm.decontamination import benchmark_overlap, drop_contaminated


def split(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(
    docs: list[tuple], items: list[tuple], window_words: int = 13
) -> list[tuple]:
    ngram_index: dict[tuple, set] = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - window_words + 1, bool(words))):
            ngram_index.setdefault(
                tuple(words[start : start + window_words]), set()
            ).add(item_id)
    report = []
    for doc_id, text in docs:
        words = split(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        report.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids),
                0 < len(words) <= 20 * len(matched_positions),
            )
        )
    return report


def make_benchmark_df(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").selectExpr(
        "*", "0 AS item_no", "0 AS doc_id"
    )


ITEM = random_words(1, 40)
ITEMS = [
    *[(1, " ".join(ITEM))] * 2,
    (2, " ".join(ITEM[10:30] + random_words(2, 10))),
    (10, "Who wrote it?"),
    (11, "Zebra"),
    (11, random_text(3, 13)),
    (None, random_text(4, 20)),
    (12, None),
    (13, "?!"),
]
DOCS = [
    (1, f"{random_text(10, 30)} {' '.join(ITEM)}"),
    (2, ", ".join(ITEM[3:16]).replace("sk", "SK") + "."),
    (3, " ".join(ITEM[3:15])),
    (4, " ".join(ITEM[:12] + ["break"] + ITEM[12:24])),
    (5, " ".join(ITEM[:13] + random_words(11, 247))),
    (6, " ".join(ITEM[:13] + random_words(11, 248))),
    (7, "zebra crossing: who wrote-it, who wrote"),
    (8, " ".join(reversed(ITEM))),
    (9, f"{random_text(12, 120_000)} {random_text(3, 13)}"),
    *[(10, random_text(4, 20))] * 2,
    (None, "ZEBRA"),
    *edge_case_rows(),
]


def test_overlap_matches_brute_force(spark):
    docs = make_corpus_df(spark, DOCS, "digest", "token", "n_words", "item_id")
    assert_same_rows(
        benchmark_overlap(docs, make_benchmark_df(spark, ITEMS)),
        brute_force(DOCS, ITEMS),
    )


@pytest.mark.parametrize(("window_words", "filter_words"), [(7, 1 << 22), (3, 1)])
def test_repetitive_texts_match_brute_force_even_with_saturated_filter(
    spark, monkeypatch, window_words, filter_words
):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    docs = [
        (doc_id, " ".join(rng.choices("abc", k=rng.randint(0, 60))))
        for doc_id in range(60)
    ]
    items = [
        (item_id, " ".join(rng.choices("abc", k=rng.randint(2, 14))))
        for item_id in range(20)
    ]
    overlap_df = benchmark_overlap(
        make_corpus_df(spark, docs), make_benchmark_df(spark, items), window_words
    )
    assert_same_rows(overlap_df, brute_force(docs, items, window_words))


def test_only_contaminated_rows_are_dropped(spark):
    docs = make_corpus_df(spark, DOCS[:8] + [(20, None)], "digest", "contaminated")
    clean_df = drop_contaminated(docs, make_benchmark_df(spark, ITEMS))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id") == [3, 4, 6, 8, 20]


def test_handles_empty_corpus_or_benchmark(spark):
    assert_same_rows(
        benchmark_overlap(
            make_corpus_df(spark, DOCS[:3]), make_benchmark_df(spark, [])
        ),
        brute_force(DOCS[:3], []),
    )
    assert benchmark_overlap(
        make_corpus_df(spark, []), make_benchmark_df(spark, ITEMS)
    ).isEmpty()
