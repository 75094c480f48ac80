from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import random_prose
from tests.support.compare import rows
from tillworks.llm.pieces import PieceModel, decode_pieces
from tillworks.scratch import materialize

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
TOXIC = range(0, 200, 10)
REPEATED = 5
COPY = 201
NEAR_COPY = 202
QUOTING = 203


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> tuple[str, dict]:
    """Write a corpus of clean, toxic, duplicate and edge-case rows. The toxic word is synthetic."""
    rng = random.Random(1)
    texts = {
        doc_id: "\n".join(random_prose(rng, 6) for _ in range(3))
        for doc_id in range(200)
    }
    texts |= {doc_id: f"{texts[doc_id]} Grokk, grokk!" for doc_id in TOXIC}
    texts |= {
        COPY: texts[1],
        NEAR_COPY: texts[2] + " More.",
        204: None,
        205: "",
        None: random_prose(rng, 3),
    }
    texts[QUOTING] = random_prose(rng, 9) + "\n" + texts[3].split("\n")[1]
    records = [
        (
            doc_id,
            text,
            None,
            "web" if doc_id and doc_id < 150 else None,
            text and len(text) or 0,
            "clash",
        )
        for doc_id, text in texts.items()
    ]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([*records, records[REPEATED]], SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in range(160)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir), texts


def test_stage_outputs_are_correct_and_match_end_to_end_run(spark, corpus):
    corpus_dir, texts = corpus
    outputs = [spark.read.parquet(f"{corpus_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))
    assert all(output.columns == corpus_pipeline.COLUMNS for output in outputs[1:-1])
    original, non_toxic, deduped, trimmed, mixed = (
        Counter(rows(output, "doc_id", "text")) for output in outputs[:-1]
    )

    assert {doc_id for doc_id, _ in original - non_toxic} == set(TOXIC)
    assert {doc_id for doc_id, _ in non_toxic - deduped} == {REPEATED, COPY, NEAR_COPY}
    unique_text = texts[QUOTING].split("\n")[0]
    assert (list(deduped - trimmed), list(trimmed - deduped)) == (
        [(QUOTING, texts[QUOTING])],
        [(QUOTING, unique_text)],
    )
    assert outputs[3].filter(f"doc_id = {QUOTING}").first().n_chars == len(unique_text)
    assert trimmed - mixed and all(doc_id < 150 for doc_id, _ in trimmed - mixed)
    assert mixed - trimmed and all(
        doc_id is None or doc_id >= 150 for doc_id, _ in mixed - trimmed
    )

    decoded_df = decode_pieces(outputs[-1], PieceModel.load())
    assert Counter(rows(decoded_df)) == Counter(
        (doc_id, text or "") for doc_id, text in mixed.elements()
    )
    assert rows(corpus_pipeline.run(spark, corpus_dir)) == rows(outputs[-1])


def test_all_stages_handle_empty_input(spark, corpus):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, corpus[0]))
    assert docs.count() == 0


def test_publish_resumes_from_failed_stage(spark, corpus, tmp_path, monkeypatch):
    started_stages = []

    def make_filter_stage(name: str, condition: str):
        def stage(spark, docs, sf_dir):
            started_stages.append(name)
            return docs.filter(condition)

        return name, stage

    first_stage = make_filter_stage("low", "doc_id < 4")
    failing_stage = make_filter_stage("odd", "raise_error('made-up outage') IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="made-up outage"):
        corpus_pipeline.publish(spark, corpus[0], str(tmp_path))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("odd", "doc_id % 2 = 1")],
    )
    tables = corpus_pipeline.publish(spark, corpus[0], str(tmp_path))
    assert started_stages == ["low", "odd", "odd"]
    assert rows(tables["odd"], "doc_id") == [(1,), (3,)]
