"""Test document quality metrics against a pure Python reference implementation."""

import random
import re
from collections import Counter
from functools import reduce
from operator import and_, or_

import pytest

from tastemill.llm import quality
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows

# Synthetic low-quality texts, keyed by the rule each one should fail.
LOW_QUALITY_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_phrases": generate_text(2, 30).replace("\n", " ") * 4,
    "symbols": generate_text(3).replace(" ", " | "),
    "repeated_lines": generate_text(4, 300) + "\nBuy this." * 12,
    "shouting": generate_text(5).upper(),
    "few_letters": " ".join(f"{number * 7919}" for number in range(1, 99)),
    "short_words": " ".join(f"{a}{b}" for a in "abcdefgh" for b in "abcdefgh"),
    "long_words": " ".join(word * 5 for word in generate_text(6).split()),
    "unfinished_lines": generate_text(7).replace(".", ""),
}


def measure(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def junk(spark):
    return documents(
        spark,
        enumerate(
            [*LOW_QUALITY_TEXTS.values(), generate_text(8, 50), generate_text(9, 2000)]
        ),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = ["a", "b", "A", "é😀", "<|>", " ", " ", " ", "\n", "\n", "\r", "\xa0"]
    rows = make_edge_case_documents() + [
        (100 + n, "".join(rng.choices(fragments, k=n))) for n in range(200)
    ]
    metrics_df = quality.build_quality_metrics(
        with_conflicting_columns(documents(spark, rows))
    )
    result = metrics_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(result, [(doc_id, *measure(text or "")) for doc_id, text in rows])


def test_each_rule_flags_low_quality_text_and_passes_clean_text(junk):
    evaluated_df = quality.apply_policy(
        quality.build_quality_metrics(junk), quality.STRICT
    )
    reasons = [
        text.split(",")
        for _, text in sorted(collect_rows(evaluated_df.select("doc_id", "reasons")))
    ]
    assert all(
        rule in failed for rule, failed in zip(LOW_QUALITY_TEXTS, reasons)
    ) and reasons[len(LOW_QUALITY_TEXTS) :] == [[""], [""]]


def test_new_policies_reuse_stored_metrics_without_source_text(spark, junk, tmp_path):
    quality.load_or_build_quality_metrics(spark, junk, str(tmp_path))
    metrics_df = quality.load_or_build_quality_metrics(
        spark, documents(spark, []), str(tmp_path)
    )
    policies = (quality.BASE, quality.STANDARD, quality.STRICT)
    assert [
        quality.apply_policy(metrics_df, policy).where("kept").count()
        for policy in policies
    ] == [9, 3, 2]


def test_ablations_match_policy_with_each_rule_toggled(junk):
    metrics_df = quality.build_quality_metrics(junk.union(junk))
    metric_rows = collect_rows(metrics_df.select("failure_bits", "n_words"))
    mask = sum(
        1 << i for i, rule in enumerate(quality.RULES) if rule in quality.STANDARD.rules
    )
    for i, row in enumerate(quality.ablations(metrics_df).collect()):
        changed = [
            n_words
            for bits, n_words in metric_rows
            if bool(bits & mask) != bool(bits & (mask ^ 1 << i))
        ]
        failing = [bits for bits, _ in metric_rows if bits >> i & 1]
        assert (row.n_failed, row.n_decided, row.words_decided) == (
            len(failing),
            len(changed),
            sum(changed),
        )
        assert not failing or (row.always_with, row.ever_with) == (
            reduce(and_, failing),
            reduce(or_, failing),
        )


def test_filter_preserves_schema_and_computes_metrics_once_without_udf_or_shuffle(
    spark, tmp_path
):
    with_conflicting_columns(
        documents(spark, make_edge_case_documents())
    ).write.parquet(str(tmp_path / "documents"))
    df = spark.read.parquet(str(tmp_path / "documents"))
    filtered_df = quality.filter_by_policy(df)
    assert filtered_df.dtypes == df.dtypes
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in (6, 6, 7, 8, 8, None, None, -9, 2**62)],
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Exchange|Python", plan
    )


def test_handles_empty_input_and_rejects_unknown_rule(spark):
    metrics_df = quality.build_quality_metrics(documents(spark, []))
    assert collect_rows(metrics_df) == [] and {
        row.n_failed for row in quality.ablations(metrics_df).collect()
    } == {0}
    with pytest.raises(ValueError, match="taste"):
        quality.Policy("v9", ["taste"])
