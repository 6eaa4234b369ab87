"""Byte-level BPE tokenization using a SentencePiece model built directly from merge ranks.

Byte-level BPE repeatedly merges the adjacent pair whose concatenated bytes have the lowest rank, while
SentencePiece merges the pair with the highest score. The two are equivalent when each byte maps to one
character, scores are negated ranks and normalization is disabled. No training or shuffle is required.
"""

import base64
import re
import struct
from collections.abc import Callable, Iterator, Mapping
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import sentencepiece
from pyspark.sql import DataFrame

from tickloom.llm.columns import text_bytes
from tickloom.llm.tasks import Blocks, Results, with_kernel_columns
from tickloom.llm.words import lengths_to_offsets

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies (about 50,000 tokens).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and numbers added after Unicode 16. These must be treated as symbols to match tiktoken.
_RECENT_CHARACTERS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT = (
    "["
    + re.sub(r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _RECENT_CHARACTERS)
    + "]"
)

# Map byte b to code point U+0100 + b. None of these characters is whitespace or special to SentencePiece.
_BYTE_TO_UTF8 = np.frombuffer(
    "".join(chr(0x100 + byte) for byte in range(256)).encode(), np.uint16
)
# Each distinct pre-token is encoded once per block, so larger blocks reduce repeated work.
_ENCODE_BYTES = 4 * 1024 * 1024

Ranks = Mapping[bytes, int]


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file in which each line has a base64-encoded token followed by its rank."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(
    docs: DataFrame, ranks: Ranks, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize the full text and add the token ranks as ``token_ids``, encoding each pattern match independently.

    Null or empty text yields no tokens. Special-token strings are treated as ordinary text. Rows are
    encoded independently, so duplicates are preserved and empty input produces empty output.
    """
    encoder = _make_encoder(ranks, split_pattern)

    def kernel(blocks: Blocks) -> Results:
        return ([token_ids] for token_ids in encoder(blocks))

    return with_kernel_columns(
        docs, kernel, "token_ids ARRAY<INT>", _ENCODE_BYTES, text=text_bytes()
    )


def decode(encoded: DataFrame, ranks: Ranks) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A null array or a null or unknown ID yields null."""
    tokens = _tokens_by_rank(ranks)

    def kernel(blocks: Blocks) -> Results:
        return ([_decode_token_ids(block["token_ids"], tokens)] for block in blocks)

    return with_kernel_columns(encoded, kernel, "decoded BINARY", token_ids="token_ids")


def round_trip(
    docs: DataFrame, ranks: Ranks, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Return the result of ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
    encoder = _make_encoder(ranks, split_pattern)
    tokens = _tokens_by_rank(ranks)

    def kernel(blocks: Blocks) -> Results:
        return (
            (token_ids, _decode_token_ids(token_ids, tokens))
            for token_ids in encoder(blocks)
        )

    return with_kernel_columns(
        docs,
        kernel,
        "token_ids ARRAY<INT>, decoded BINARY",
        _ENCODE_BYTES,
        text=text_bytes(),
    )


def sentencepiece_model(tokens: list[bytes], ranks: Ranks) -> bytes:
    """Build a serialized ``ModelProto`` whose piece ``i`` is ``tokens[i]``. The required ``<unk>`` piece comes last."""
    if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
        raise ValueError(
            f"A byte-level vocabulary needs every single byte, but lacks {missing}."
        )
    # Field numbers and enum values come from SentencePiece's public protobuf schema.
    piece, trainer_spec, normalizer_spec = 1, 2, 3
    text, score, piece_type, unknown_type = 1, 2, 3, 2
    model_type, bpe = 3, 2
    name = 1
    add_dummy_prefix = 3
    remove_extra_whitespaces = 4
    escape_whitespaces = 5

    pieces = [
        _encode_protobuf({text: _map_bytes_to_utf8(token), score: -float(ranks[token])})
        for token in tokens
    ]
    pieces.append(_encode_protobuf({text: b"<unk>", piece_type: unknown_type}))
    identity_normalizer = _encode_protobuf(
        {
            name: b"identity",
            add_dummy_prefix: 0,
            remove_extra_whitespaces: 0,
            escape_whitespaces: 0,
        }
    )
    specs = _encode_protobuf(
        {
            trainer_spec: _encode_protobuf({model_type: bpe}),
            normalizer_spec: identity_normalizer,
        }
    )
    return b"".join(_encode_protobuf({piece: entry}) for entry in pieces) + specs


def _make_encoder(
    ranks: Ranks, split_pattern: str
) -> Callable[[Blocks], Iterator[pa.Array]]:
    """Return a function that encodes a task's ``text`` blocks as token IDs. The model is built once, not per task."""
    tokens = sorted(filter(None, ranks), key=ranks.get)
    model = sentencepiece_model(tokens, ranks)
    vocabulary = pa.array(tokens, pa.binary())
    token_ranks = np.array([ranks[token] for token in tokens], np.int32)

    def encode_blocks(blocks: Blocks) -> Iterator[pa.Array]:
        split_regex = regex.compile(split_pattern)
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for block in blocks:
            texts = (
                text.decode(errors="replace") for text in block["text"].to_pylist()
            )
            pre_tokens_per_doc = [
                pa.array(_pre_tokenize(text, split_regex), pa.binary())
                for text in texts
            ]
            pre_tokens = pa.concat_arrays(pre_tokens_per_doc).dictionary_encode()
            piece_ids = _pieces(pre_tokens.dictionary, vocabulary, processor).take(
                pre_tokens.indices
            )
            offsets = piece_ids.offsets.take(
                lengths_to_offsets(list(map(len, pre_tokens_per_doc)))
            )
            yield pa.ListArray.from_arrays(
                offsets, token_ranks.take(piece_ids.values.to_numpy())
            )

    return encode_blocks


def _tokens_by_rank(ranks: Ranks) -> pa.Array:
    """Build a rank-to-token lookup array, with nulls for unused ranks and a trailing null sentinel for unknown IDs."""
    rank_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(
        [rank_to_token.get(rank) for rank in range(max(rank_to_token) + 2)], pa.binary()
    )


def _decode_token_ids(token_ids: pa.Array, tokens: pa.Array) -> pa.Array:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tokens) - 1
    pieces = tokens.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    offsets = lengths_to_offsets(
        token_ids.value_lengths().fill_null(0).to_numpy()
    ).astype(np.int32)
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=token_ids.is_null()), b""
    )


def _pieces(
    pre_tokens: pa.Array,
    vocabulary: pa.Array,
    processor: sentencepiece.SentencePieceProcessor,
) -> pa.Array:
    """Return the piece IDs of each pre-token. An exact vocabulary match maps to one piece, bypassing BPE merges."""
    offsets = 2 * lengths_to_offsets(pc.binary_length(pre_tokens).to_numpy()).astype(
        np.int32
    )
    data = _map_bytes_to_utf8(b"".join(pre_tokens.to_numpy(zero_copy_only=False)))
    mapped_strings = pa.StringArray.from_buffers(
        len(pre_tokens), pa.py_buffer(offsets), pa.py_buffer(data)
    )
    vocab_indices = pc.index_in(pre_tokens, vocabulary)
    merged_ids = iter(
        processor.encode(
            mapped_strings.filter(vocab_indices.is_null()).to_pylist(), num_threads=1
        )
    )
    piece_ids = [
        next(merged_ids) if index < 0 else [index]
        for index in vocab_indices.fill_null(-1).to_numpy().tolist()
    ]
    return pa.array(piece_ids, pa.list_(pa.int32()))


def _pre_tokenize(text: str, split_regex: "regex.Pattern") -> list[str]:
    if re.search(r"[^\x00-\u0557]", text) and re.search(_RECENT, text):
        offsets = accumulate(
            map(
                len,
                split_regex.findall(re.sub(_RECENT, "\N{REPLACEMENT CHARACTER}", text)),
            ),
            initial=0,
        )
        return [text[start:end] for start, end in pairwise(offsets)]
    return split_regex.findall(text, concurrent=False)


def _map_bytes_to_utf8(data: bytes) -> bytes:
    """Map each byte to its two-byte UTF-8 character in ``_BYTE_TO_UTF8``."""
    return _BYTE_TO_UTF8.take(np.frombuffer(data, np.uint8)).tobytes()


def _encode_protobuf(fields: Mapping[int, int | float | bytes]) -> bytes:
    """Serialize a mapping of field numbers to values in the Protocol Buffers wire format."""
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            ]
        elif isinstance(value, float):
            parts += [_encode_varint(field_number << 3 | 5), struct.pack("<f", value)]
        else:
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
