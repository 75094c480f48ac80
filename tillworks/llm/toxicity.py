"""Toxic passage detection using maximal-scoring segments of token log-odds.

Each token is scored by the log ratio of its probability in toxic versus clean text, smoothed with
a Dirichlet prior. The maximum segment score of a clean text with ``n`` tokens follows a Gumbel
distribution around ``log n`` (Karlin and Altschul, 1990), which converts a segment score into a
p-value. This detects short abusive passages in long texts without penalizing a text for its length.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, replace
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillworks.llm.labels import sample_labels
from tillworks.llm.segments import find_maximal_segments
from tillworks.llm.tasks import doc_id, map_rows, map_slices, text_or_empty
from tillworks.scratch import SaveFn, intermediates

THRESHOLD = 0.7
SIGNIFICANCE = 0.01
MIN_TOXIC_EXAMPLES = 3
VOTES_PER_EXAMPLE = 3
MIN_VOTE_SHARE = 0.05
_MIN_GUMBEL_SCALE = 0.5
_TOKEN_PATTERN = re.compile(r"\w+")
_SCHEMA = """score double,
    passages array<struct<start: long, end: long, log_odds: double, p: double>>"""


@dataclass(frozen=True)
class ToxicityModel:
    """Token scores and the null distribution used to test segments for significance.

    ``log_odds`` scores the lexicon tokens and ``background`` scores all others. ``location`` and
    ``scale`` define the Gumbel distribution of a clean text's maximum segment score minus the log
    of its token count.
    """

    log_odds: dict[str, float]
    background: float = 0.0
    location: float = 0.0
    scale: float = 1.0

    def segments(self, text: str) -> tuple[list[tuple[int, int, float]], int]:
        """Return the text's maximal-scoring segments, in token offsets, and its token count."""
        tokens = _tokenize(text)
        scores = np.fromiter(
            map(self.log_odds.get, tokens, repeat(self.background)), float
        )
        return find_maximal_segments(scores), len(tokens)

    def p_value(self, log_odds: float, n_tokens: int) -> float:
        """Return the probability that a clean text of this length has a segment scoring as high."""
        standardised = (log_odds - math.log(n_tokens) - self.location) / self.scale
        return -math.expm1(-math.exp(min(-standardised, 50)))

    def judge(self, text: str) -> tuple[float, list[tuple[int, int, float, float]]]:
        """Return the toxicity score (0.5 at the significance level) and significant passages."""
        segments, n_tokens = self.segments(text)
        if not segments:
            return 0.0, []
        scored_segments = [
            (*segment, self.p_value(segment[2], n_tokens)) for segment in segments
        ]
        passages = [
            passage for passage in scored_segments if passage[3] <= SIGNIFICANCE
        ]
        combined_p = (
            math.prod(p for *_, p in passages)
            if passages
            else min(p for *_, p in scored_segments)
        )
        spans = (
            [
                match.span()
                for match in _TOKEN_PATTERN.finditer(_lowercase_preserving_length(text))
            ]
            if passages
            else []
        )
        return SIGNIFICANCE / (SIGNIFICANCE + combined_p), [
            (spans[start][0], spans[end - 1][1], *rest)
            for start, end, *rest in passages
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 200_000,
    max_lexicon: int = 50_000,
    prior: float = 0.1,
) -> ToxicityModel:
    """Fit a toxicity model on the full text of at most ``max_examples`` labelled documents.

    ``labels`` has columns ``doc_id`` and ``toxic``. A token enters the lexicon if it occurs in
    significantly more toxic texts than expected by chance and is among the top-ranked tokens in
    enough of them. The second test filters out ordinary words from a toxic text with many
    near-duplicates. The lexicon holds at most ``max_lexicon`` tokens, and all others are pooled
    into the background score. ``prior`` is the Dirichlet pseudo-count for each token. If either
    class has no examples, the model scores everything 0.
    """
    with intermediates(docs.sparkSession) as save:
        examples = _build_training_examples(docs, labels, max_examples, save)
        counts = _count_tokens(examples, save)
        totals = counts.agg(
            *(F.sum(name).alias(name) for name in counts.columns[1:]),
            F.count_if(F.col("toxic_texts") >= MIN_TOXIC_EXAMPLES).alias("tested"),
        ).first()
        if not (totals.tested and totals.clean_uses):
            return ToxicityModel({})
        significant = (
            _select_significant_tokens(counts, totals).limit(max_lexicon).collect()
        )
        votes = _count_votes(
            examples.filter("label = 1"), [row.token for row in significant]
        )
        lexicon = [
            row
            for row in significant
            if votes[row.token] >= max(2, MIN_VOTE_SHARE * row.toxic_texts)
        ]
        return _calibrate_model(
            _fit_log_odds(lexicon, totals, prior), examples.filter("label = 0")
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the significant ``passages`` for each row.

    Each passage has a half-open span in code points, its ``log_odds`` and its p-value. The score
    combines all passages, and is 0 for null or empty text. Rows are scored independently on their
    full text, so null ids and duplicate rows are preserved. No shuffle is required.
    """
    return _with_toxicity_scores(docs, model, doc_id())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    scored = _with_toxicity_scores(docs, model, F.struct("*").alias("row"))
    return scored.filter(F.col("score") < threshold).select("row.*")


def _with_toxicity_scores(
    docs: DataFrame, model: ToxicityModel, passthrough_col: Column
) -> DataFrame:
    return map_rows(docs, model.judge, _SCHEMA, [text_or_empty()], [passthrough_col])


def _lowercase_preserving_length(text: str) -> str:
    """Lowercase without changing length. The dotted capital I would expand to two characters."""
    return text.replace("İ", "i").lower()


def _tokenize(text: str) -> list[str]:
    return _TOKEN_PATTERN.findall(_lowercase_preserving_length(text))


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, save: SaveFn
) -> DataFrame:
    """Return the labelled texts, deduplicated to the lowest ``doc_id`` per text and label.

    Duplicates are dropped because they are not independent evidence.
    """
    texts = docs.select(doc_id(), text_or_empty())
    deduplicated_labels = (
        texts.join(sample_labels(labels, "toxic", max_examples, save), "doc_id")
        .groupBy(F.xxhash64("text"), "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return texts.join(
        sample_labels(deduplicated_labels, "label", max_examples, save), "doc_id"
    )


def _count_tokens(examples: DataFrame, save: SaveFn) -> DataFrame:
    """Compute each token's term frequency and document frequency per class."""

    def count_batch(batch: pa.RecordBatch) -> list[list]:
        term_freqs = (Counter(), Counter())
        doc_freqs = (Counter(), Counter())
        for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
            tokens = _tokenize(text)
            term_freqs[label].update(tokens)
            doc_freqs[label].update(set(tokens))
        vocab = list(term_freqs[0].keys() | term_freqs[1].keys())
        return [
            vocab,
            *(
                list(map(counter.get, vocab, repeat(0)))
                for counter in (*term_freqs, *doc_freqs)
            ),
        ]

    count_cols = ["clean_uses", "toxic_uses", "clean_texts", "toxic_texts"]
    partial_counts = map_slices(
        examples,
        count_batch,
        "token string, " + ", ".join(f"{n} long" for n in count_cols),
    )
    return save(
        partial_counts.groupBy("token").agg(
            *(F.sum(name).alias(name) for name in count_cols)
        )
    )


def _select_significant_tokens(counts: DataFrame, totals: Row) -> DataFrame:
    """Return the tokens that pass a multiple-testing threshold, by descending evidence."""
    toxic_share = totals.toxic_texts / (totals.toxic_texts + totals.clean_texts)
    return (
        counts.filter(F.col("toxic_texts") >= MIN_TOXIC_EXAMPLES)
        .withColumn("evidence", _log_likelihood_ratio(toxic_share))
        .filter(F.col("evidence") > math.log(totals.tested))
        .orderBy(F.desc("evidence"), "token")
    )


def _log_likelihood_ratio(toxic_share: float) -> Column:
    """Return the log-likelihood ratio of a token's toxic document rate against ``toxic_share``.

    The test is one-sided: the result is 0 unless the token is overrepresented in toxic texts.
    """
    n_toxic = F.col("toxic_texts")
    n_clean = F.col("clean_texts")

    def compute_term(observed: Column, expected_share: float) -> Column:
        return observed * F.log(
            F.greatest(observed, F.lit(1)) / ((n_toxic + n_clean) * expected_share)
        )

    ratio = compute_term(n_toxic, toxic_share) + compute_term(n_clean, 1 - toxic_share)
    return F.when(n_toxic > (n_toxic + n_clean) * toxic_share, ratio).otherwise(0.0)


def _count_votes(toxic_examples: DataFrame, ranked_tokens: list[str]) -> Counter[str]:
    """Count the texts in which each token ranks among the top ``VOTES_PER_EXAMPLE``."""
    ranks = {token: rank for rank, token in enumerate(ranked_tokens)}

    def get_top_tokens(text: str) -> tuple[list[str]]:
        return (
            sorted(ranks.keys() & _tokenize(text), key=ranks.get)[:VOTES_PER_EXAMPLE],
        )

    top_tokens = map_rows(
        toxic_examples, get_top_tokens, "tokens array<string>", ["text"]
    )
    return Counter(
        dict(top_tokens.select(F.explode("tokens")).groupBy("col").count().collect())
    )


def _fit_log_odds(lexicon: list[Row], totals: Row, prior: float) -> ToxicityModel:
    """Estimate token log-odds from the Dirichlet posterior means of the toxic and clean classes."""
    total_prior = prior * (len(lexicon) + 1)

    def compute_log_odds(toxic_count: int, clean_count: int) -> float:
        toxic_prob = (toxic_count + prior) / (totals.toxic_uses + total_prior)
        return math.log(
            toxic_prob * (totals.clean_uses + total_prior) / (clean_count + prior)
        )

    background = compute_log_odds(
        totals.toxic_uses - sum(row.toxic_uses for row in lexicon),
        totals.clean_uses - sum(row.clean_uses for row in lexicon),
    )
    token_log_odds = {
        row.token: compute_log_odds(row.toxic_uses, row.clean_uses) for row in lexicon
    }
    return ToxicityModel(token_log_odds, min(background, 0.0))


def _calibrate_model(model: ToxicityModel, clean_examples: DataFrame) -> ToxicityModel:
    """Fit the Gumbel distribution to the clean examples using the method of moments."""

    def compute_excess_score(text: str) -> tuple[float | None]:
        segments, n_tokens = model.segments(text)
        max_score = max((log_odds for *_, log_odds in segments), default=0.0)
        return (max_score - math.log(n_tokens) if n_tokens else None,)

    excess_scores = map_rows(
        clean_examples, compute_excess_score, "excess double", ["text"]
    )
    mean, stddev = excess_scores.agg(F.avg("excess"), F.stddev_pop("excess")).first()
    scale = max(stddev * math.sqrt(6) / math.pi, _MIN_GUMBEL_SCALE)
    return replace(
        model, location=round(mean - np.euler_gamma * scale, 6), scale=round(scale, 6)
    )
