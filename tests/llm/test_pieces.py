from __future__ import annotations

import os
from itertools import chain, cycle, islice

import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import make_documents_df, read_sample_table
from tests.support.compare import collect_by_key, rows
from tillworks.llm.pieces import DEFAULT_MODEL, PieceModel, decode_pieces, encode_pieces
from tillworks.llm.viterbi import StreamingViterbi

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    "a\tb\r\n\0",
    "<s> <0x41> </s>",
    "😀 ① 漢字",
    "=" * 30_000,
    " " * 999,
]


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load()


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def viterbi(model) -> StreamingViterbi:
    return model.viterbi()


def full_lattice_viterbi(
    text: str, costs: dict[str, float], fallback_cost: float
) -> list[str]:
    best_paths = [(0.0, [])]
    for end in range(1, len(text) + 1):
        candidates = [
            (best_paths[start][0] + costs[piece], best_paths[start][1] + [piece])
            for start in range(end)
            if (piece := text[start:end]) in costs
        ]
        fallback = best_paths[-1][0] + fallback_cost, best_paths[-1][1] + [
            text[end - 1]
        ]
        best_paths.append(
            min([fallback, *candidates], key=lambda candidate: candidate[0])
        )
    return best_paths[-1][1]


@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(1, 9), min_size=1
    ),
    st.text("aaabbc", max_size=80),
)
def test_streaming_unigram_matches_full_lattice_viterbi(weights, text):
    costs = {piece: weight + 0.5 for piece, weight in weights.items()}
    unigram = PieceModel(
        {piece: (0, -cost) for piece, cost in costs.items()}, [], {}, 0
    )
    streamed = chain.from_iterable(unigram.viterbi().segment(text))
    assert list(streamed) == full_lattice_viterbi(text, costs, max(costs.values()) + 10)


@given(st.text(" =-.aelnrst\né漢😀", min_size=1, max_size=200))
def test_streaming_bpe_matches_sentencepiece(model, viterbi, library, text):
    pieces = chain.from_iterable(viterbi.segment(" " + text))
    assert [
        token_id for piece in pieces for token_id in model.ids_of(piece)
    ] == library.encode(text)


def test_emits_pieces_incrementally_from_unbounded_stream(viterbi):
    pieces = chain.from_iterable(viterbi.segment(cycle("streamswithoutanyspaces")))
    assert "".join(islice(pieces, 500)).startswith("streamswithoutanyspaces" * 20)


def test_token_ids_match_sentencepiece_and_round_trip(spark, data_dir, model, library):
    texts = [
        row["text"] for row in read_sample_table(data_dir, "documents")
    ] + EDGE_CASE_TEXTS
    encoded_df = encode_pieces(make_documents_df(spark, texts), model)
    assert rows(encoded_df) == [
        (doc_id, ids, len(ids), True)
        for doc_id, ids in enumerate(library.encode(texts))
    ]
    assert collect_by_key(decode_pieces(encoded_df, model), "doc_id", "text") == dict(
        enumerate(texts)
    )


def test_handles_edge_case_rows_and_literal_whitespace_marker(spark, model):
    encoded_df = encode_pieces(
        make_documents_df(spark, [(None, "a▁b"), (1, None), (2, "x"), (2, "x")]), model
    )
    assert rows(decode_pieces(encoded_df, model)) == [
        (None, "a▁b"),
        (1, ""),
        (2, "x"),
        (2, "x"),
    ]


def test_decodes_null_special_and_invalid_token_ids(spark, model, library):
    id_lists = [
        None,
        [1, *library.encode("hi"), 2],
        [None],
        [-5],
        [10**6],
        [model.byte_ids[0xFF]],
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<int>"
    )
    texts = [text.strip() for _, text in rows(decode_pieces(encoded_df, model))]
    assert texts == ["", "hi", "⁇", "⁇", "⁇", "�"]
