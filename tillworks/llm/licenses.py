"""Detect license notices and SPDX tags with a single Aho-Corasick pass over each text."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.license_expressions import (
    PERMISSIVENESS,
    UNKNOWN_PERMISSIVENESS,
    MalformedExpressionError,
    evaluate_expression,
)
from tillworks.llm.tasks import doc_id, map_rows, text_bytes

# Maps license notice phrases to their license family.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "cc by nc sa": "cc-by-nc-sa",
    "cc by nc nd": "cc-by-nc-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc0 1 0": "cc0",
    "into the public domain": "public-domain",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "open database license": "odbl",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "alle rechte vorbehalten": "reserved",
    "todos los derechos reservados": "reserved",
    "tous droits réservés": "reserved",
}
SPDX_TAG = "spdx license identifier"

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(bytes([byte])) else 0x20 for byte in range(256)
).lower()
_TAG_VALUE_PATTERN = re.compile(rb"[ \t\"']*[:=]?[ \t\"']*([0-9A-Za-z.+() \t-]*)")
_SCHEMA = """n_words long, findings array<struct<word: long, n_words: int, phrase: string,
    labels: array<string>, expression: string, freedom: double, is_nested: boolean>>"""


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each document for license notices and SPDX tags.

    Returns one row per input row: ``doc_id``, ``n_words``, ``findings``, ``labels`` and ``freedom``.

    Words are runs of ASCII alphanumerics and non-ASCII characters, with A-Z lowercased. A phrase
    matches wherever its words appear consecutively, including overlapping matches. Each finding's
    ``word`` is the zero-based index of its first word. For an SPDX tag, ``expression`` is the
    evaluated expression that follows on the same line, or null with the label ``malformed`` if it
    is invalid. A match inside a longer one is flagged ``is_nested``: it keeps its label but does
    not affect the score. ``freedom`` is the lowest permissiveness score of the non-nested findings.

    A null or empty text has no words. A text without findings has no labels and a score of 0.5.
    Each row is scanned in full and independently, so null ids and duplicate rows pass through and
    no shuffle is needed.
    """
    automaton = ahocorasick.Automaton()
    for phrase in [*notices, SPDX_TAG]:
        words = _tokenize(phrase.encode())
        automaton.add_word(_join_padded(words), (phrase, len(words)))
    automaton.make_automaton()

    def scan_text(text: bytes) -> tuple[int, list[tuple]]:
        words = _tokenize(text)
        matches = sorted(
            _find_phrase_matches(automaton, _join_padded(words)),
            key=lambda m: (m[0], -m[1]),
        )
        return len(words), list(_build_findings(text, matches, notices))

    top_level_findings = F.filter("findings", lambda finding: ~finding.is_nested)
    return map_rows(docs, scan_text, _SCHEMA, [text_bytes()], [doc_id()]).withColumns(
        {
            "labels": F.array_sort(F.array_distinct(F.flatten("findings.labels"))),
            "freedom": F.coalesce(
                F.array_min(top_level_findings.freedom), F.lit(UNKNOWN_PERMISSIVENESS)
            ),
        }
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_NORMALISATION_TABLE).split()


def _join_padded(words: list[bytes]) -> str:
    """Join words with spaces and pad both ends, so that only whole words match."""
    return f" {b' '.join(words).decode('latin-1')} "


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, padded_text: str
) -> Iterator[tuple[int, int, str]]:
    """Yield the start word index, word count and phrase of each match."""
    prev_end = words_before = 0
    for end, (phrase, n_words) in automaton.iter(padded_text):
        words_before += padded_text.count(" ", prev_end, end)
        prev_end = end
        yield words_before - n_words, n_words, phrase


def _build_findings(
    text: bytes, matches: list[tuple], notices: Mapping[str, str]
) -> Iterator[tuple]:
    word_ends: list[int] = []
    max_end_word = 0
    for start_word, n_words, phrase in matches:
        if phrase == SPDX_TAG:
            word_ends = word_ends or [
                match.end() for match in _WORD_PATTERN.finditer(text)
            ]
            license_info = _parse_spdx_tag(text, word_ends[start_word + n_words - 1])
        else:
            label = notices[phrase]
            license_info = (
                [label],
                label,
                PERMISSIVENESS.get(label, UNKNOWN_PERMISSIVENESS),
            )
        yield start_word, n_words, phrase, *license_info, start_word + n_words <= max_end_word
        max_end_word = max(max_end_word, start_word + n_words)


def _parse_spdx_tag(text: bytes, start: int) -> tuple[list[str], str | None, float]:
    value = _TAG_VALUE_PATTERN.match(text, start)[1].decode().rstrip(" \t.-")
    try:
        terms = evaluate_expression(value)
    except MalformedExpressionError:
        return ["malformed"], None, UNKNOWN_PERMISSIVENESS
    return sorted(terms.families), terms.expression, terms.freedom
