"""Test the document separator scan against a brute-force loop over the tokens."""

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from tastemill.llm import token_counts
from tastemill.llm.token_counts import aggregate_by_file, scan_documents
from tests.support import assert_same_rows, collect_rows

END = 256


def make_token_files():
    rng = np.random.default_rng(0)
    # Two adjacent tokens with ID 1 contain the separator's byte pattern at an unaligned offset.
    mixed = rng.choice([1, 1, 1, 7, END], 900).tolist()
    return {
        "mixed": mixed,
        "long": [END] + [1] * 700 + [END],
        "open": [5, END, 6, 6],
        "none": [3] * 40,
        "empty": [],
    }


def brute_force_token_counts():
    for name, tokens in make_token_files().items():
        ends = [i for i, token in enumerate(tokens) if token == END]
        if tokens and tokens[-1] != END:
            ends.append(len(tokens))
        for doc_index, (prev_end, end) in enumerate(zip([-1, *ends], ends)):
            yield name, doc_index, prev_end + 1, end - prev_end - 1, end < len(tokens)


@pytest.mark.parametrize(
    "token_type, block_tokens", [("<u2", 1 << 22), ("<u2", 7), (">u4", 1)]
)
def test_scan_matches_brute_force_regardless_of_block_size(
    spark, tmp_path, monkeypatch, token_type, block_tokens
):
    monkeypatch.setattr(token_counts, "STRETCH_BLOCKS", 4)
    for name, tokens in make_token_files().items():
        np.array(tokens, token_type).tofile(tmp_path / name)
    result = scan_documents(spark, str(tmp_path), END, token_type, block_tokens)
    result = result.withColumn("file", F.substring_index("file", "/", -1))
    assert_same_rows(result, brute_force_token_counts())
    assert collect_rows(aggregate_by_file(result).where("file = 'open'")) == [
        ("open", 2, 3, 2)
    ]


def test_handles_empty_directory_and_rejects_truncated_file_and_invalid_separator(
    spark, tmp_path
):
    assert collect_rows(scan_documents(spark, str(tmp_path), END)) == []
    (tmp_path / "torn").write_bytes(b"abc")
    with pytest.raises(PythonException, match="within a token"):
        scan_documents(spark, str(tmp_path), END)
    with pytest.raises(ValueError, match="separator"):
        scan_documents(spark, str(tmp_path), 70_000)
