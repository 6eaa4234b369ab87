"""Detect secrets in text using three fixed regexes and a compression test for strings in sensitive contexts.

A generated key cannot be predicted from its context or from common identifiers. Each candidate is therefore
appended to its surrounding text and compressed with Zstandard, using a dictionary of identifiers. Its *novelty*
is the increase in compressed size, divided by the increase for the same characters shuffled. The score is about
1 for a key over any alphabet, and much lower for names, paths and placeholders.
"""

import random
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import text_bytes
from tickloom.llm.tasks import Blocks, Results, with_kernel_columns

NOVEL = "novel"
MIN_NOVELTY = 0.9

# Maps each kind to (regex, minimum secret length). The regex's last group captures the secret.
BASE_KINDS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}

# Words that are common in identifiers and in placeholders for secrets.
COMMON_IDENTIFIERS = """
    access account address admin api app application auth authentication authorization base bearer bucket buffer
    build cache callback certificate change client cloud config configuration connection content context cookie
    create credential credentials current data database decode default delete description development directory
    dummy element enabled encode encryption endpoint environment error event example expires factory field file
    format from function generate get handler hash header here host identifier index input insert instance internal
    key length load local location login manager master message method model name number object options output
    parameter password path placeholder policy prefix primary private process production profile project property
    provider public query read redacted refresh region replace request required resource response result sample
    secret security server service session settings signature signing source storage store string system template
    test timeout token type update user username valid value variable version your
""".split()

# Marks the rest of a line as sensitive: a secret-related keyword, a vendor key prefix, or a username in a URL.
_SENSITIVE_PATTERN = (
    r"(?i:key|secret|token|pass(?:word|wd|phrase)|pwd|credential|auth|bearer|signature|session|cookie|webhook)"
    r"|\b(?:gh[oprsu]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|eyJ)|://[^\s:/@]{1,64}:"
)
_PRIVATE_KEY_PATTERN = (
    r"PRIVATE KEY[A-Z ]{0,8}-----\s*+([A-Za-z0-9+/=\s]*[A-Za-z0-9+/=])"
)
_CANDIDATE_PATTERN = r"[A-Za-z0-9+/_~-]{12,}(?:\.[A-Za-z0-9+/_~-]{6,})*={0,2}"
_CHARACTER_CLASSES = r"[0-9]", r"[a-z]", r"[A-Za-z0-9][A-Z]"
_IDENTIFIER_PATTERN = r"\b[a-z]{2,20}+(?:_[a-z]{2,20}+|[A-Z][a-z]{2,20}+){1,6}+\b"
# Characters allowed between an assignment operator and a value that starts on the next line.
_OPENING_DELIMITERS = " \t\r\"'([{|>\\"
_REST_OF_LINE = re.compile(r".*")
_NEXT_LINE = re.compile(r"\s*.*")
_CONTEXT_CHARS = 256
# Entropy of a random hex digit, in bytes. Sets a floor on the baseline for strings with smaller alphabets.
_MIN_BYTES_PER_CHAR = 0.5


class Secret(NamedTuple):
    kind: str
    start: int
    end: int


def frequent_identifiers(
    docs: DataFrame, top_n: int = 2000, min_doc_freq: int = 3
) -> list[str]:
    """Return the ``top_n`` snake_case and camelCase identifiers by document frequency.

    Each must appear in at least ``min_doc_freq`` documents. Only identifiers made of plain words match,
    which excludes generated keys even if they leaked into many documents.
    """
    names = docs.select(
        F.explode(
            F.array_distinct(
                F.regexp_extract_all("text", F.lit(_IDENTIFIER_PATTERN), 0)
            )
        ).alias("name")
    )
    doc_freqs = names.groupBy("name").count().where(F.col("count") >= min_doc_freq)
    return [row.name for row in doc_freqs.orderBy(F.desc("count"), "name").take(top_n)]


def find_secrets(
    docs: DataFrame,
    identifiers: Sequence[str] = (),
    min_novelty: float = MIN_NOVELTY,
    whole_matches: bool = False,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) structs, ordered by start and then kind.

    Offsets are in code points and ``end`` is exclusive. ``BASE_KINDS`` matches are leftmost and non-overlapping
    within a kind, and are dropped if the secret is too short. An assignment's span covers its value, or runs from
    the keyword to the end of the value if ``whole_matches`` is set. A string that overlaps none of these secrets
    is reported as ``novel`` if it appears in a sensitive context, mixes letters with digits or upper with lower
    case, and scores at least ``min_novelty``. ``identifiers`` extends the built-in compression dictionary.

    Null or empty text has no secrets, and long text is never truncated. Rows are scanned independently, so
    duplicate rows are preserved and empty input produces empty output.
    """

    def kernel(blocks: Blocks) -> Results:
        scanner = SecretScanner(identifiers, min_novelty, whole_matches)
        for block in blocks:
            yield [scanner.scan_block(block["text"])]

    schema = "secrets ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT>>"
    return with_kernel_columns(docs, kernel, schema, text=text_bytes())


class SecretScanner:
    def __init__(
        self,
        identifiers: Sequence[str],
        min_novelty: float,
        whole_matches: bool = False,
    ):
        self._min_novelty = min_novelty
        self._whole_matches = whole_matches
        self._base = {
            kind: (re.compile(pattern, re.ASCII), min_len)
            for kind, (pattern, min_len) in BASE_KINDS.items()
        }
        self._sensitive = re.compile(_SENSITIVE_PATTERN, re.ASCII)
        self._anything = "|".join(
            f"(?:{pattern})"
            for pattern in (_SENSITIVE_PATTERN, *dict(BASE_KINDS.values()))
        )
        words = "_".join(COMMON_IDENTIFIERS)
        case_variants = [
            words,
            words.upper(),
            words.replace("_", "-"),
            words.title().replace("_", ""),
        ]
        sequences = [
            "abcdefghijklmnopqrstuvwxyz",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
            "01234567890123456789abcdef",
        ]
        dict_content = " ".join(
            [*reversed(identifiers), *sequences, *case_variants]
        ).encode()
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        self._compressor = zstandard.ZstdCompressor(
            level=19, dict_data=dictionary, write_content_size=False
        )

    def scan_block(self, texts: pa.Array) -> list[list[Secret]]:
        """Scan a block of texts, prefiltering with one combined regex to skip those that match no pattern."""
        match_mask = pc.match_substring_regex(texts, self._anything).to_pylist()
        return [
            self.scan(text.as_py().decode(errors="replace")) if hit else []
            for text, hit in zip(texts, match_mask)
        ]

    def scan(self, text: str) -> list[Secret]:
        matches = list(self._base_matches(text))
        base_secrets = [
            Secret(kind, *(span if self._whole_matches else value_span))
            for kind, span, value_span in matches
        ]
        value_spans = sorted(value_span for _, _, value_span in matches)
        starts = [start for start, _ in value_spans]
        max_ends = [0, *accumulate((end for _, end in value_spans), max)]
        novel_secrets = [
            Secret(NOVEL, start, end)
            for start, end in self._candidates(text)
            if max_ends[bisect_left(starts, end)] <= start
            and self.novelty(text, start, end) >= self._min_novelty
        ]
        return sorted(base_secrets + novel_secrets, key=lambda secret: secret.start)

    def novelty(self, text: str, start: int, end: int) -> float:
        """Score how incompressible a span is given its context, ignoring copies of the span in that context."""
        candidate = text[start:end]
        surrounding_text = (
            text[max(0, start - _CONTEXT_CHARS) : start]
            + text[end : end + _CONTEXT_CHARS]
        )
        # Zstandard stores barely compressible input raw, so add a prefix that makes the context alone compressible.
        context = "_".join(COMMON_IDENTIFIERS[:16]) + surrounding_text.replace(
            candidate, ""
        )
        shuffled = "".join(random.Random(0).sample(candidate, len(candidate)))
        context_size, actual_size, shuffled_size = (
            len(self._compressor.compress((context + suffix).encode()))
            for suffix in ("", candidate, shuffled)
        )
        return (actual_size - context_size) / max(
            shuffled_size - context_size, _MIN_BYTES_PER_CHAR * len(candidate)
        )

    def _base_matches(
        self, text: str
    ) -> Iterator[tuple[str, tuple[int, int], tuple[int, int]]]:
        """Yield (kind, match span, secret span) for each match whose secret meets the minimum length."""
        for kind, (pattern, min_len) in self._base.items():
            for match in pattern.finditer(text):
                start, end = match.span(pattern.groups)
                if end - start >= min_len:
                    yield kind, match.span(), (start, end)

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        private_key_bounds = [
            offset
            for match in re.finditer(_PRIVATE_KEY_PATTERN, text)
            for offset in match.span(1)
        ]
        sensitive_bounds = [
            offset for span in self._sensitive_spans(text) for offset in span
        ]
        for match in re.finditer(_CANDIDATE_PATTERN, text):
            if (
                sum(
                    bool(re.search(char_class, match[0]))
                    for char_class in _CHARACTER_CLASSES
                )
                < 2
            ):
                continue
            follows_keyword = bisect_right(sensitive_bounds, match.start()) % 2
            in_private_key = bisect_left(private_key_bounds, match.end()) % 2
            if in_private_key or follows_keyword or self._sensitive.match(match[0]):
                yield match.span()

    def _sensitive_spans(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield spans from a keyword to end of line, extended to the next non-blank line while a value is expected."""
        end = 0
        while keyword := self._sensitive.search(text, end):
            start = keyword.start()
            end = _REST_OF_LINE.match(text, keyword.end()).end()
            while end < len(text) and self._awaits_value(text[start:end]):
                start, end = _NEXT_LINE.match(text, end).span()
            yield keyword.end(), end

    def _awaits_value(self, line: str) -> bool:
        """Return whether a line ends in ``:`` or ``=``, excluding Base64 padding."""
        line = line.rstrip(_OPENING_DELIMITERS)
        if not line.endswith("="):
            return line.endswith(":")
        trailing_candidates = [
            match[0]
            for match in re.finditer(_CANDIDATE_PATTERN, line)
            if match.end() == len(line)
        ]
        return not trailing_candidates or bool(
            self._sensitive.search(trailing_candidates[0])
        )
