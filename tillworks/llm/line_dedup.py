"""Deduplicate passages by hashing lines or paragraphs and keeping the first occurrence of each.

Only digests and offsets are grouped. Texts are shuffled once, to join with the spans to remove.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal
from zlib import crc32

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillworks.llm.grouping import ROW_KEY, row_key
from tillworks.llm.tasks import doc_id, map_rows, map_slices

MIN_CLAUSE_WORDS = 4
WINNOWING_WINDOW_WORDS = 8

_SEPARATOR_PATTERNS = {"line": re.compile(r"\n"), "paragraph": re.compile(r"\n\s*\n")}
_CLAUSE_END_PATTERN = re.compile(r"[.!?,;:]\s+")
_WORD_PATTERN = re.compile(r"\S+")
_OCCURRENCES_SCHEMA = """digest binary, rank double, row_id long, row_hash int, is_beaten boolean,
    start int, end int, n_words int"""
_RESULT_SCHEMA = (
    "text string, removed array<struct<start: long, end: long, n_words: long>>"
)

# A text span: (start offset, end offset, word count).
Span = tuple[int, int, int]


@dataclass(frozen=True)
class TextSplitter:
    """Splits a text into the units that are hashed for deduplication.

    With ``in_parts``, long lines or paragraphs are split into content-defined chunks, whose
    boundaries depend only on nearby words. A duplicate line or paragraph is still removed in full,
    and a passage pasted into the middle of one is also detected, except for a few words at each end.
    """

    kind: Literal["line", "paragraph"] = "line"
    in_parts: bool = True

    def of(self, text: str) -> Iterator[tuple[bytes, Span]]:
        """Yield each unit's digest and span, normalising case, whitespace and Unicode to hash it."""
        for start, end in pairwise([0, *self._ends(text)]):
            raw = text[start:end]
            if words := _normalise_text(raw).split():
                span = end - len(raw.lstrip()), start + len(raw.rstrip()), len(words)
                yield xxh3_128_digest(" ".join(words).encode()), span

    def _ends(self, text: str) -> Iterator[int]:
        separator_ends = (
            match.end() for match in _SEPARATOR_PATTERNS[self.kind].finditer(text)
        )
        for start, end in pairwise([0, *separator_ends, len(text)]):
            if not self.in_parts:
                yield end
                continue
            for clause in pairwise(
                [start, *_find_clause_boundaries(text, start, end), end]
            ):
                yield from _find_winnowing_boundaries(text, *clause)
                yield clause[1]


def remove_repeated_lines(
    docs: DataFrame,
    units: TextSplitter = TextSplitter(),
    min_words: int = 25,
    rank: Column | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Remove duplicate passages across the corpus, keeping the first occurrence of each.

    Returns one row per input row: ``doc_id``, the ``carry`` columns, the deduplicated ``text`` and
    ``removed``.

    A unit is a duplicate unless it is the first with its digest, ordered by the numeric ``rank``
    (ascending, nulls last), then ``doc_id`` (nulls last), then offset. A run of consecutive
    duplicates is removed if it has at least ``min_words`` words, which preserves common phrases in
    otherwise unique text. With whole-line units and ``min_words=1``, every duplicate line is
    removed. ``removed`` holds half-open spans in code points of the original text, and the new text
    is exactly what remains.

    Null and empty texts are unchanged, and a fully removed text is kept as an empty string. Rows
    with the same id, rank and text are treated as one document and all get the same result.
    """
    rank = F.lit(0.0) if rank is None else F.nanvl(rank.cast("double"), F.lit(math.inf))
    keyed_docs = docs.select(
        F.coalesce(rank, F.lit(math.inf)).alias("rank"),
        *row_key(),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
        F.struct(doc_id(), *carry).alias("carried"),
    )
    texts = keyed_docs.select("rank", *ROW_KEY, "text").dropna(subset="text")
    occurrences = map_slices(
        texts, lambda batch: _extract_occurrences(batch, units), _OCCURRENCES_SCHEMA
    )
    # In-batch duplicates need no ranking, so partition them by document to avoid hot-digest skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.col("is_beaten"), F.col("row_id"))
    )
    occurrence_rank = F.dense_rank().over(digest_window.orderBy("rank", *ROW_KEY))
    duplicates = (
        occurrences.withColumn("place", occurrence_rank)
        .filter("is_beaten OR place > 1")
        .groupBy("rank", *ROW_KEY)
        .agg(F.collect_set(F.array("start", "end", "n_words")).alias("repeats"))
    )

    def deduplicate_text(
        text: str | None, duplicate_spans: list[Span] | None
    ) -> tuple[str | None, list[Span]]:
        spans = [
            _extend_span_over_separator(text, *run)
            for run in _merge_adjacent_spans(text, duplicate_spans or [])
            if run[2] >= min_words
        ]
        return (_remove_spans(text, spans) if spans else text), spans

    joined = keyed_docs.join(duplicates, ["rank", *ROW_KEY], "left")
    deduplicated = map_rows(
        joined, deduplicate_text, _RESULT_SCHEMA, ["text", "repeats"], ["carried"]
    )
    return deduplicated.select("carried.*", "text", "removed")


def _normalise_text(text: str) -> str:
    return unicodedata.normalize("NFKC", text).casefold()


def _find_clause_boundaries(text: str, start: int, end: int) -> list[int]:
    """Return split offsets after punctuation.

    Short clauses often repeat by chance, so they are merged with an adjacent clause.
    """
    boundaries = []
    for match in _CLAUSE_END_PATTERN.finditer(text, start, end):
        if _has_min_words(text[start : match.end()], MIN_CLAUSE_WORDS):
            boundaries.append(match.end())
        start = match.end()
    return (
        boundaries
        if boundaries and _has_min_words(text[boundaries[-1] : end], MIN_CLAUSE_WORDS)
        else boundaries[:-1]
    )


def _find_winnowing_boundaries(text: str, start: int, end: int) -> list[int]:
    """Return split offsets in a long clause, before the minimum-hash word of each sliding window."""
    if not _has_min_words(
        text[start:end], WINNOWING_WINDOW_WORDS + 2 * MIN_CLAUSE_WORDS - 1
    ):
        return []
    words = list(_WORD_PATTERN.finditer(text, start, end))[
        MIN_CLAUSE_WORDS : 1 - MIN_CLAUSE_WORDS
    ]
    word_hashes = [
        (crc32(_normalise_text(word[0]).encode()), word.start()) for word in words
    ]
    window_starts = range(len(word_hashes) - WINNOWING_WINDOW_WORDS + 1)
    return sorted(
        {min(word_hashes[i : i + WINNOWING_WINDOW_WORDS])[1] for i in window_starts}
    )


def _has_min_words(text: str, count: int) -> bool:
    return len(text.split(None, count - 1)) == count


def _extract_occurrences(batch: pa.RecordBatch, units: TextSplitter) -> list:
    """Extract every unit in a batch, flagging those that duplicate an earlier unit in the batch."""
    occurrences, seen = [], set()
    for *doc_key, text in sorted(
        set(zip(*(column.to_pylist() for column in batch.columns)))
    ):
        for digest, span in units.of(text):
            is_duplicate = digest in seen
            occurrences.append(
                (None if is_duplicate else digest, *doc_key, is_duplicate, *span)
            )
            seen.add(digest)
    return list(zip(*occurrences))


def _merge_adjacent_spans(text: str | None, spans: list[Span]) -> list[Span]:
    """Merge spans that are separated only by whitespace."""
    merged: list[Span] = []
    for start, end, n_words in sorted(spans):
        if merged and not _WORD_PATTERN.search(text, merged[-1][1], start):
            start, _, prev_n_words = merged.pop()
            n_words += prev_n_words
        merged.append((start, end, n_words))
    return merged


def _extend_span_over_separator(text: str, start: int, end: int, n_words: int) -> Span:
    """Extend a span over the adjacent whitespace with fewer newlines.

    The other separator is kept so that the surrounding lines are not joined.
    """
    gap_start = start
    next_word = _WORD_PATTERN.search(text, end)
    while gap_start and text[gap_start - 1].isspace():
        gap_start -= 1
    if not next_word:
        return gap_start, end if gap_start else len(text), n_words
    if gap_start and text.count("\n", gap_start, start) <= text.count(
        "\n", end, next_word.start()
    ):
        return gap_start, end, n_words
    return start, next_word.start(), n_words


def _remove_spans(text: str, spans: list[Span]) -> str:
    starts, ends, _ = zip(*spans)
    return "".join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )
