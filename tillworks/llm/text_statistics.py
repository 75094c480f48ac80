"""Text quality counts and ratios, computed with native Spark expressions and no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 3
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]"

# Maps each ratio name to its (numerator, denominator) columns.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` with the counts and ``RATIOS`` computed over each row's full text.

    All statistics are 0 for null or empty text. Words are split on ASCII whitespace, and
    ``word_chars`` counts their code points. Blank lines are ignored, and ``n_dup_lines`` counts
    lines that duplicate an earlier one. ``n_repeat_words`` counts words covered by a trigram that
    occurs more than once in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    tokenized = docs.select(
        F.col("doc_id").cast("long"),
        text.alias("text"),
        F.array_remove(F.split(text, _WHITESPACE_PATTERN), "").alias("words"),
        F.filter(
            F.split(text, "\n"), lambda line: line.rlike(_NON_WHITESPACE_PATTERN)
        ).alias("lines"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_stops": F.regexp_count("text", F.lit("[.!?]")),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_digits": F.regexp_count("text", F.lit("[0-9]")),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _evaluate_once(F.col("words"), _repeated_words),
    }
    counts = tokenized.select(
        "doc_id", *(expr.cast("long").alias(name) for name, expr in count_exprs.items())
    )
    return counts.withColumns(
        {
            name: F.coalesce(F.try_divide(*operands), F.lit(0.0))
            for name, operands in RATIOS.items()
        }
    )


def _repeated_words(words: Column) -> Column:
    """Count the words covered by a repeated n-gram.

    Sorting by hash narrows the n-grams to a few candidates. Sorting those by their words then
    rules out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
    candidates = _filter_duplicates_by_key(
        F.transform(starts, pack_hash_and_start), lambda x: F.shiftright(x, 32)
    )
    repeated = _filter_duplicates_by_key(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram.words
    )
    word_positions = F.transform(
        repeated, lambda ngram: F.sequence(ngram.start, ngram.start + WINDOW_WORDS - 1)
    )
    count = F.size(F.array_distinct(F.flatten(word_positions)))
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the array elements whose key is not unique. Equal keys must be adjacent once sorted."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(F.get(sorted_values, i - 1)))
            | (key(value) == key(F.get(sorted_values, i + 1))),
        )

    return _evaluate_once(F.sort_array(values), keep_adjacent_duplicates)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``func``.

    An expression referenced directly inside a lambda would be re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]
