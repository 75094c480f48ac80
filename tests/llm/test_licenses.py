from __future__ import annotations

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import make_documents_df, read_sample_table
from tests.support.compare import collect_by_key, rows
from tillworks.llm import queries
from tillworks.llm.license_expressions import (
    PERMISSIVENESS,
    MalformedExpressionError,
    evaluate_expression,
)
from tillworks.llm.licenses import BASE_NOTICES, scan_licenses

SUMMARY_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels"]


def digest_by_brute_force(text: str | None) -> tuple:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    matches = [
        (pos, label)
        for pos in range(len(words))
        for phrase, label in BASE_NOTICES.items()
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_notices_match_brute_force(spark, data_dir, tmp_path):
    texts = [row["text"] for row in read_sample_table(data_dir, "documents")] + [
        None,
        "",
        "CC_BY cc-by\ncc\tBY",
        "acc by, cc byé, cc by, ÇC BY",
        "all rights all rights reserved: General Public License",
        "filler " * 200_000 + "cc by",
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_key(
        queries.license_scan(spark, str(tmp_path)), "doc_id", *SUMMARY_COLUMNS
    )
    assert actual == dict(enumerate(map(digest_by_brute_force, texts)))


def test_derives_labels_and_permissiveness_from_spdx_tags_and_longest_notice(spark):
    docs = make_documents_df(
        spark,
        [
            "é // SPDX-License-Identifier: (MIT OR GPL-2.0-only) AND MPL-2.0\nint main;",
            "<!-- SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0 -->",
            "SPDX-License-Identifier: MIT AND\nApache-2.0",
            "Under the GNU Lesser General Public License.",
            "MIT License. All rights reserved.",
            None,
        ],
    )
    assert collect_by_key(scan_licenses(docs), "doc_id", "labels", "freedom") == {
        0: (["gpl", "mit", "mpl"], 0.7),
        1: (["gpl"], 0.7),
        2: (["malformed"], 0.5),
        3: (["gpl", "lgpl"], 0.7),
        4: (["mit", "reserved"], 0.0),
        5: ([], 0.5),
    }


def test_preserves_duplicate_rows_and_null_ids(spark):
    docs = make_documents_df(spark, [(1, "cc by"), (1, "cc by"), (None, "x")])
    assert rows(scan_licenses(docs), "doc_id", "n_words") == [(None, 1), (1, 2), (1, 2)]


@pytest.mark.parametrize(
    ("written", "normal", "freedom"),
    [
        ("MIT or GPL-3.0 and CC-BY-NC-4.0", "mit OR gpl-3.0 AND cc-by-nc-4.0", 0.9),
        ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", "(mit OR gpl-3.0) AND cc-by-nc-4.0", 0.2),
        ("((0BSD)) AND GPL-3.0 WITH x", "0bsd AND gpl-3.0 WITH x", 0.7),
        ("LicenseRef-mine", "licenseref-mine", 0.5),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit", 0.9),
    ],
    ids=["precedence", "parentheses", "exception", "unknown", "deep"],
)
def test_normalizes_and_scores_expressions(written, normal, freedom):
    assert evaluate_expression(written)[:2] == (normal, freedom)


@pytest.mark.parametrize(
    "written",
    [
        "",
        "()",
        "MIT ISC",
        "OR MIT",
        "(MIT",
        "MIT)",
        "(MIT OR ISC) WITH x",
        "MIT WITH x WITH y",
    ],
)
def test_rejects_malformed_expressions(written):
    with pytest.raises(MalformedExpressionError):
        evaluate_expression(written)


def _compound_expressions(sides):
    return st.tuples(sides, st.sampled_from([("AND", min), ("OR", max)]), sides).map(
        lambda t: (f"({t[0][0]} {t[1][0]} {t[2][0]})", t[1][1](t[0][1], t[2][1]))
    )


@given(
    st.recursive(st.sampled_from(list(PERMISSIVENESS.items())), _compound_expressions)
)
def test_raw_and_normalized_expressions_match_expression_tree_score(tree):
    expression, expected_score = tree
    assert (
        evaluate_expression(expression).freedom
        == evaluate_expression(evaluate_expression(expression).expression).freedom
        == expected_score
    )
