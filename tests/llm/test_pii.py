"""Test PII patterns against reference regexes and the CRF tagger against exhaustive search. All PII is synthetic."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import pii
from tastemill.llm.crf import Crf
from tastemill.llm.pii_examples import EXAMPLES_SCHEMA, generate_labelled_examples
from tastemill.sources.storage import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


PII_DEFINITIONS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}
FRAGMENTS = [
    *"a_@@..+- ()é\n0",
    "@b.c",
    "1.2.",
    "255",
    "256",
    "0001",
    "4111 1111 1111 1111",
    "+1 555",
    "0000000",
]


@settings(deadline=None, database=None, derandomize=True, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_pattern_spans_match_reference_definitions(text):
    expected = [
        (len(text[: match.start()].encode()), len(text[: match.end()].encode()), kind)
        for kind, (pattern, is_valid) in PII_DEFINITIONS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    assert list(pii.find_pattern_spans(text.encode())) == expected


@pytest.fixture
def small_crf():
    rng = np.random.default_rng(0)
    model = Crf(rng.normal(size=(6, 3)), rng.normal(size=(3, 3)))
    return model, rng.integers(6, size=(2, 12)), np.array([0, 3, 3, 4, 9, 12])


def compute_path_scores(model, features):
    emissions = model.emissions(features)
    return {
        path: emissions[range(len(path)), path].sum()
        + model.transitions[(0, *path), (*path, 0)].sum()
        for path in product(range(3), repeat=len(emissions))
    }


@pytest.mark.parametrize("lead", [0, 1, 2, 3, 5])
def test_viterbi_finds_best_path_regardless_of_label_0_bias(small_crf, lead):
    model, features, offsets = small_crf
    model.weights[:, 0] += lead / 2
    scores = [
        compute_path_scores(model, seq)
        for seq in np.split(features, offsets[1:-1], axis=1)
        if seq.size
    ]
    expected = [
        label
        for path_scores in scores
        for label in max(path_scores, key=path_scores.get)
    ]
    assert model.decode(features, offsets).tolist() == expected


def test_gradients_match_finite_differences(small_crf):
    model, features, offsets = small_crf
    rng = np.random.default_rng(1)
    labels = rng.integers(3, size=12)

    def compute_loss():
        sequences = [
            (compute_path_scores(model, features[:, a:b]), labels[a:b])
            for a, b in zip(offsets, offsets[1:])
            if b > a
        ]
        return sum(
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(path)]
            for scores, path in sequences
        )

    for name, gradient in model.gradients(features, offsets, labels).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_before = compute_loss()
        getattr(model, name)[:] += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


@pytest.fixture(scope="module")
def tagger(spark):
    return pii.fit_tagger(generate_labelled_examples(spark))


def test_span_precision_and_recall_on_held_out_examples(spark, tagger):
    rows = collect_rows(
        generate_labelled_examples(spark, 1000, seed=1).select(
            "spans", pii.detect_pii_spans("text", tagger)
        )
    )
    expected, predicted = (
        {
            (i, span["start"], span["end"])
            for i, spans in enumerate(column)
            for span in spans
        }
        for column in zip(*rows)
    )
    assert len(expected & predicted) > 0.93 * len(expected) and len(
        expected & predicted
    ) > 0.93 * len(predicted)


def test_spans_use_code_point_offsets_and_patterns_may_overlap(spark, tagger):
    text = (
        "😀é Dr. Quillow: 1.2.3.4@mail.example, +4111 1111 1111 14\n"
        + "x" * 300_000
        + " a@b.c"
    )
    ((spans,),) = collect_rows(
        documents(spark, [(1, text)]).select(pii.detect_pii_spans("text", tagger))
    )
    assert [
        (span["kind"], text[span["start"] : span["end"]], span["by_pattern"])
        for span in spans
    ] == [
        ("name", "Quillow", False),
        ("email", "1.2.3.4@mail.example", True),
        ("ip", "1.2.3.4", True),
        ("phone", "+4111 1111 1111 14", True),
        ("card", "4111 1111 1111 14", True),
        ("email", "a@b.c", True),
    ]


def test_redaction_changes_only_pii(spark, tagger):
    pii_text = "Ünal, my name is Emma Quillow. Write to e@x.org\nor 12 Larch Street, password=Zorbex42 or 10.0.0.1@x.org"
    redacted_text = "Ünal, my name is [NAME]. Write to [EMAIL]\nor [ADDRESS], password=[SECRET] or [EMAIL]"
    clean_rows = make_edge_case_documents() + [
        (100 + seed, generate_text(seed, 400)) for seed in range(100)
    ]
    df = with_conflicting_columns(documents(spark, [*clean_rows, (99, pii_text)]))
    result = pii.redact(df, tagger)
    assert result.dtypes == df.dtypes
    expected = [
        (doc_id, text, len(text or ""))
        for doc_id, text in [*clean_rows, (99, redacted_text)]
    ]
    assert_same_rows(result.select("doc_id", "text", "n_chars"), expected)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None), ("no spans", None), ("bad", [{"kind": None, "start": 0}, None])],
    ],
)
def test_tagger_without_valid_examples_redacts_only_pattern_matches(spark, rows):
    untrained_tagger = pii.fit_tagger(create_local_df(spark, rows, EXAMPLES_SCHEMA))
    result = pii.redact(
        documents(spark, [(1, "Dr. Quillow a@b.c"), (2, None), (3, "")]).drop(
            "n_chars"
        ),
        untrained_tagger,
    )
    assert_same_rows(result.select("text"), [("Dr. Quillow [EMAIL]",), (None,), ("",)])
