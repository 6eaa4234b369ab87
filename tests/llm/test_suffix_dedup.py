from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import to_sorted_records
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tickloom.llm.suffix_dedup import remove_repeats
from tickloom.llm.suffix_sort import find_anchor_runs, find_unique_windows

REPETITIVE_TEXTS = st.lists(
    st.text("ab\0", max_size=60).map(str.encode), min_size=1, max_size=6
)


def windows(text: bytes, depth: int) -> list[bytes]:
    return [text[start : start + depth] for start in range(len(text) - depth + 1)]


def brute_force(rows: list[tuple], depth: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(window for text in texts for window in windows(text, depth))
    results = Counter()
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for start, window in enumerate(windows(text, depth)):
            if window_counts[window] > 1:
                removed_mask[start : start + depth] = True
        runs = [
            list(offsets)
            for is_removed, offsets in groupby(
                range(len(text)), removed_mask.__getitem__
            )
            if is_removed
        ]
        spans = tuple((run[0], run[-1] + 1) for run in runs)
        results[
            doc_id,
            len(text),
            spans,
            np.frombuffer(text, np.uint8)[~removed_mask].tobytes(),
        ] += 1
    return results


def collect_row_counts(df) -> Counter:
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("depth", "bucket_suffixes"), [(200, 65_536), (200, 150), (23, 20), (1, 1)]
)
def test_removed_bytes_match_brute_force(spark, depth, bucket_suffixes):
    passage = random_text(1, 90)
    line = random_text(2, 14)
    original = random_text(3, 400, "east")
    ascii_text = "".join(filter(str.isascii, random_text(4, 200)))
    rows = [
        *(
            (i, f"{random_text(100 + i, 40)} {passage} {random_text(200 + i, 40)}")
            for i in range(25)
        ),
        *(
            (100 + i, f"{random_text(300 + i, 40)} {line} {random_text(400 + i, 40)}")
            for i in range(25)
        ),
        *((200 + i, replace_random_words(original, i, 9)) for i in range(6)),
        *(
            (300 + i, f"{sep}{ascii_text[:199]}{sep}{ascii_text[300:500]}{sep}")
            for i, sep in enumerate("#$")
        ),
        (400, "z" * 200),
        (401, "y" * 201),
        (402, "abc" * 700),
        (403, random_text(5, 50) * 2),
        (404, ascii_text[600:750]),
        (405, ascii_text[750:900]),
        (406, ascii_text[600:900]),
        (407, f"{random_text(6, 90_000)} {passage}"),
        *edge_case_rows(),
    ]
    docs = make_corpus_df(spark, rows, "content", "starts", "owner_id", "kept")
    assert collect_row_counts(
        remove_repeats(docs, depth, bucket_suffixes)
    ) == brute_force(rows, depth)


def test_empty_input_returns_no_rows(spark):
    assert to_sorted_records(remove_repeats(make_corpus_df(spark, []))) == []


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(1, 12), st.integers(1, 12))
def test_runs_partition_windows_and_duplicates_share_radix_digit_but_not_run(
    texts, length_a, length_b
):
    depth = max(length_a, length_b)
    anchor_bytes = min(length_a, length_b)
    digits_by_window, positions = defaultdict(set), []
    for text_idx, start, end, digit in zip(
        *find_anchor_runs(texts, depth, anchor_bytes)
    ):
        run_windows = windows(texts[text_idx], depth)[start:end]
        assert len(set(run_windows)) == end - start
        positions += [(text_idx, offset) for offset in range(start, end)]
        for window in run_windows:
            digits_by_window[window].add(digit)
    assert positions == [
        (i, offset)
        for i, text in enumerate(texts)
        for offset in range(len(text) - depth + 1)
    ]
    assert all(len(digits) == 1 for digits in digits_by_window.values())


@settings(deadline=None, database=None)
@given(REPETITIVE_TEXTS, st.integers(1, 20))
def test_radix_sort_returns_exactly_the_unique_windows(texts, depth):
    texts = [text for text in texts if len(text) >= depth]
    window_counts = Counter(window for text in texts for window in windows(text, depth))
    ranges = zip(*find_unique_windows(texts, np.zeros(len(texts), int), depth))
    unique_windows = [
        window
        for text_idx, start, end in ranges
        for window in windows(texts[text_idx], depth)[start:end]
    ]
    assert unique_windows == [
        window for window, count in window_counts.items() if count == 1
    ]
