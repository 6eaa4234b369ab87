import os
import random
import sys
from pathlib import Path

import pytest
import tiktoken

from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text
from tickloom.llm.byte_bpe import SPLIT_PATTERN, decode, encode, read_ranks

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def edge_case_texts() -> list[str]:
    rng = random.Random(1)
    all_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    test_chars = all_chars[:0x34000]
    return [
        "I'll say it's  2024's\r\n\n  best day <|endoftext|> <unk> ▁ Ā ",
        "a" * 5000 + " " * 3000 + "=" * 3000,
        random_text(1, 200_000, "east"),
        *(
            "'s".join(test_chars[start : start + 4096])
            for start in range(0, len(test_chars), 4096)
        ),
        *("".join(rng.choices("ab 's\n\t1.é漢\x1c\x85", k=200)) for _ in range(50)),
    ]


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, vocabulary):
    ranks = read_ranks(Path(os.environ["TOKENIZER_DIR"], vocabulary))
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rows = [*enumerate(edge_case_texts()), *edge_case_rows()]
    result_rows = decode(
        encode(make_corpus_df(spark, rows, "token_ids", "decoded", "results"), ranks),
        ranks,
    ).collect()
    assert len(result_rows) == len(rows)
    assert [
        row.doc_id
        for row in result_rows
        if row.token_ids != reference_encoding.encode_ordinary(row.text or "")
    ] == []
    assert [
        row.doc_id for row in result_rows if row.decoded != (row.text or "").encode()
    ] == []


def test_merges_lowest_rank_first_and_skips_merges_for_pre_tokens_in_vocabulary(spark):
    ranks = SINGLE_BYTES | {b"bc": 300, b"ab": 400, b"aa": 500, b"xyz": 600}
    encoded_df = encode(
        make_corpus_df(spark, [(1, "abc"), (2, "aaa"), (3, "xyz"), (4, "xyzx")]), ranks
    ).orderBy("doc_id")
    assert [row.token_ids for row in encoded_df.collect()] == [
        [97, 300],
        [500, 97],
        [600],
        list(b"xyzx"),
    ]


def test_null_and_unknown_ids_decode_to_null(spark):
    token_id_lists = [[104, 105], [], None, [104, None], [-1], [256], [301]]
    encoded_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id INT, token_ids ARRAY<INT>"
    )
    decoded_df = decode(encoded_df, SINGLE_BYTES | {b"ab": 300}).orderBy("doc_id")
    assert [row.decoded for row in decoded_df.collect()] == [b"hi", b"", *[None] * 5]


def test_rejects_incomplete_vocabulary_and_handles_empty_input(spark):
    with pytest.raises(ValueError, match="every single byte"):
        encode(make_corpus_df(spark, []), {b"a": 0})
    assert (
        decode(encode(make_corpus_df(spark, []), SINGLE_BYTES), SINGLE_BYTES).collect()
        == []
    )
