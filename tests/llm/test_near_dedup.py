import re
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, values
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tickloom.llm import near_dedup
from tickloom.llm.minhash import LSHForest, Leaf, Sketch, parity_bits, prefix_neighbours
from tickloom.llm.near_dedup import drop_near_duplicates, near_duplicates
from tickloom.primitives.joins import BROADCAST_ROWS_SETTING


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force(rows: list[tuple], threshold_percent: int) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    clusters = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            clusters = [
                clusters[i] if cluster == clusters[j] else cluster
                for cluster in clusters
            ]
    doc_ids = {
        cluster: [
            row[0]
            for row, label in zip(rows, clusters)
            if label == cluster and row[0] is not None
        ]
        for cluster in clusters
    }
    canonical_ids = [min(doc_ids[cluster], default=None) for cluster in clusters]
    return [
        (row[0], len(shingle_set), canonical_id, row[0] == canonical_id)
        for row, shingle_set, canonical_id in zip(rows, shingle_sets, canonical_ids)
    ]


def numbered(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def adversarial_rows() -> list[tuple]:
    original = random_text(1, 150)
    long_text = random_text(2, 100_000)
    return [
        (500, original),
        *((i, replace_random_words(original, i, 1 + i % 4)) for i in range(120)),
        *((200 + i, numbered(6 * i, 6 * i + 100)) for i in range(30)),
        *(
            (300 + i, f"{random_text(3, 70)} {random_text(10 + i, 12)}")
            for i in range(40)
        ),
        *((400 + i, random_text(4, 30)) for i in range(20)),
        (600, numbered(1000, 1024)),
        (601, numbered(1000, 1021)),
        (602, numbered(2000, 2024)),
        (603, numbered(2000, 2020)),
        *enumerate(["Two\tWORDS", "two  words\n", "two words more", "É", "é"], 700),
        (800, long_text),
        (801, replace_random_words(long_text, 1, 500)),
        (None, replace_random_words(original, 999, 1)),
        *edge_case_rows(),
    ]


@pytest.mark.parametrize("percent", [80, 85])
def test_clusters_match_brute_force(spark, percent):
    docs = make_corpus_df(
        spark, adversarial_rows(), "digest", "node", "regions", "kept"
    )
    assert_same_rows(
        near_duplicates(docs, LSHForest(percent / 100)),
        brute_force(adversarial_rows(), percent),
    )


def test_second_pass_alone_finds_all_edges_across_tiles_without_broadcast(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set(BROADCAST_ROWS_SETTING, "-1")
    monkeypatch.setattr(near_dedup, "_TILE_NODES", 16)
    monkeypatch.setattr(
        near_dedup,
        "_neighbour_pairs",
        lambda *_: session.createDataFrame([], "one LONG, other LONG"),
    )
    assert_same_rows(
        near_duplicates(make_corpus_df(session, adversarial_rows()), LSHForest(0.85)),
        brute_force(adversarial_rows(), 85),
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    text = random_text(1, 200)
    rows = [
        (5, text),
        (5, text),
        (5, replace_random_words(text, 1, 1)),
        (7, text),
        (None, text),
        (8, "other"),
        (9, None),
        (10, None),
    ]
    docs = make_corpus_df(
        spark, [*rows, (11, "twice"), (11, "twice")], "row", "key", "stays"
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert values(deduplicated_df, "doc_id") == [5, 8, 9, 10, 11]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(make_corpus_df(spark, [])).isEmpty()


@settings(deadline=None, database=None)
@given(st.integers(1, 700), st.integers(0, 60), st.integers(0, 60))
def test_sketch_has_no_false_negatives_at_threshold(overlap, num_dropped, num_added):
    texts = numbered(0, overlap + num_dropped + 4), numbered(
        num_dropped, overlap + num_dropped + num_added + 4
    )
    similarity = overlap / (overlap + num_dropped + num_added)
    shingle_sets = LSHForest().hashed_sets([text.encode() for text in texts])
    left, right = (
        Sketch(parity_bits(shingle_set), len(shingle_set), similarity)
        for shingle_set in shingle_sets
    )
    assert left.may_match(right)


def test_region_collision_rate_matches_lsh_probability():
    forest = LSHForest(0.85)
    texts = [
        numbered(1000 * pair, 1000 * pair + stop).encode()
        for pair in range(600)
        for stop in (104, 89)
    ]
    regions, _ = forest.places(forest.hashed_sets(texts))
    collisions = regions[::2] == regions[1::2]
    assert collisions.mean() == pytest.approx(0.85**5, abs=0.02)
    assert collisions.any(axis=1).all()


def test_candidate_pair_count_is_linear_in_dense_region_size():
    original = random_text(1, 150)
    forest = LSHForest()
    _, paths = forest.places(
        forest.hashed_sets(
            [replace_random_words(original, seed, 1).encode() for seed in range(2000)]
        )
    )
    leaves = [
        Leaf(path, node, None) for node, path in enumerate(sorted(paths[:, 0].tolist()))
    ]
    assert (
        len(leaves) - 1
        <= sum(1 for _ in prefix_neighbours(leaves, 16))
        <= 9 * len(leaves)
    )
