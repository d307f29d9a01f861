"""Rule-based quality filtering: metrics are computed once, and policies and ablations use the failure bitmask.

Only built-in Spark expressions are used. Computing metrics needs no shuffle, and the metrics table stores no text.
Applying a new policy or measuring the impact of a rule never rescans the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.sources.storage import is_write_complete

# Failure condition for each rule. A rule's position is its bit index in persisted metrics, so only append new rules.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "too_many_words": "n_words > 100000",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
}
_RULE_BITS = {rule: 1 << index for index, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules used to reject documents."""

    version: str
    rules: Sequence[str]

    def __post_init__(self):
        if unknown_rules := [rule for rule in self.rules if rule not in RULES]:
            raise ValueError(f"Unknown quality rules: {', '.join(unknown_rules)}")

    def violations(self, failure_bits: Column) -> Column:
        """Mask ``failure_bits`` to the rules this policy enforces."""
        return failure_bits.bitwiseAND(sum({_RULE_BITS[rule] for rule in self.rules}))

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with these failure bits passes the policy."""
        return self.violations(failure_bits) == 0


BASE = Policy("v1", ("too_few_words", "repeated_phrases"))
STANDARD = Policy(
    "v2",
    (
        *BASE.rules,
        "symbols",
        "repeated_lines",
        "shouting",
        "few_letters",
        "short_words",
        "long_words",
    ),
)
STRICT = Policy("v3", (*STANDARD.rules, "too_many_words", "unfinished_lines"))


def build_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, quality metrics and ``failure_bits`` for every row, including duplicate and null ids.

    Words are split on ASCII whitespace, and null text is treated as empty. Other columns are not read.

    - ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_letters`` and ``n_capitals``.
    - ``n_lines`` (non-blank), ``n_dup_lines`` (equal to an earlier line), ``n_finished_lines`` (ending a sentence).
    - ``n_repeat_words``: words covered by trigrams that repeat within the text, including the first occurrence.
    """
    return _evaluate_rules(documents, F.col("doc_id")).withColumnRenamed(
        "carried", "doc_id"
    )


def load_or_build_quality_metrics(
    spark: SparkSession, documents: DataFrame, path: str
) -> DataFrame:
    """Read the metrics table at ``path``, first building it from ``documents`` if it is missing or incomplete."""
    if not is_write_complete(spark, path):
        build_quality_metrics(documents).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add the ``policy`` version, a ``kept`` flag and the rejection ``reasons`` for each document."""
    bits = F.col("failure_bits")
    reasons = (
        F.when(policy.violations(bits).bitwiseAND(bit) != 0, rule)
        for rule, bit in _RULE_BITS.items()
    )
    return metrics_df.withColumns(
        {
            "policy": F.lit(policy.version),
            "kept": policy.keeps(bits),
            "reasons": F.concat_ws(",", *reasons),
        }
    )


def ablations(metrics_df: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return one row per rule with its impact under ``policy``, computed in a single pass over the bitmasks.

    ``n_failed`` counts documents that fail the rule. ``n_decided`` and ``words_decided`` count the documents and
    words recovered by dropping it if it is ``enforced``, or rejected by adding it otherwise. ``always_with`` and
    ``ever_with`` are bitmasks of the rules that fail on all, or on any, of the documents that fail this one.
    """
    bits = F.col("failure_bits")
    totals = metrics_df.groupBy(bits).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )

    def summarize(rule: str, bit: int) -> Column:
        failed = bits.bitwiseAND(bit) != 0
        is_sole_failure = failed & policy.keeps(bits.bitwiseAND(~bit))
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(rule in policy.rules).alias("enforced"),
            F.zeroifnull(F.sum(F.when(failed, F.col("documents")))).alias("n_failed"),
            F.zeroifnull(F.sum(F.when(is_sole_failure, F.col("documents")))).alias(
                "n_decided"
            ),
            F.zeroifnull(F.sum(F.when(is_sole_failure, F.col("words")))).alias(
                "words_decided"
            ),
            F.bit_and(F.when(failed, bits)).alias("always_with"),
            F.bit_or(F.when(failed, bits)).alias("ever_with"),
        )

    return totals.agg(
        F.array(*map(summarize, _RULE_BITS, _RULE_BITS.values())).alias("rules")
    ).select(F.inline("rules"))


def filter_by_policy(documents: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Rules are evaluated per row, so no join is needed."""
    return (
        _evaluate_rules(documents, F.struct("*"))
        .where(policy.keeps(F.col("failure_bits")))
        .select("carried.*")
    )


def _evaluate_rules(documents: DataFrame, passthrough_col: Column) -> DataFrame:
    # Java regex whitespace is ASCII-only. Strip a-z first so character class counts scan a much shorter string.
    text = F.col("text")
    lines = F.col("lines")
    non_az = F.col("unusual")
    parts = (
        documents.select(
            passthrough_col.alias("carried"),
            F.coalesce("text", F.lit("")).alias("text"),
        )
        .withColumn("words", F.regexp_extract_all(text, F.lit(r"\S+"), 0))
        .withColumn(
            "lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("printed", F.concat_ws("", "words"))
        .withColumn("unusual", F.regexp_replace("printed", "[a-z]+", ""))
        .transform(_with_repeated_windows)
    )
    repeated_positions = F.flatten(
        F.transform("repeated_at", lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    metrics = {
        "n_words": F.size("words"),
        "word_chars": F.length("printed"),
        "n_symbols": _count_characters(non_az, "#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
        "n_letters": F.length("printed")
        - F.length(non_az)
        + _count_characters(non_az, r"\p{L}\p{M}"),
        "n_capitals": _count_characters(non_az, r"\p{Lu}"),
        "n_lines": F.size(lines),
        "n_finished_lines": F.size(F.filter(lines, _ends_a_sentence)),
    }
    # Use a generator as an optimization barrier: Catalyst would inline plain projections into every rule and filter.
    metrics_struct = F.struct(
        *(value.cast("long").alias(name) for name, value in metrics.items())
    )
    metrics_df = parts.select("carried", F.inline(F.array(metrics_struct)))
    failures = (
        F.expr(RULES[rule]).cast("long") * bit for rule, bit in _RULE_BITS.items()
    )
    return metrics_df.withColumn("failure_bits", reduce(Column.bitwiseOR, failures))


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]+", ""))


def _ends_a_sentence(line: Column) -> Column:
    return F.right(F.rtrim(line, F.lit(" \t\v\f\r\"')]”’»")), F.lit(1)).isin(
        *".!?…。！？"
    )


def _with_repeated_windows(parts: DataFrame) -> DataFrame:
    """Add ``repeated_at``, the start positions of trigrams that occur more than once in ``words``.

    Sorting makes equal trigrams adjacent. All trigrams are first sorted as packed integers (hash in the high bits,
    position in the low bits); only the few with a duplicate hash are then sorted and compared as strings.
    """
    words = F.col("words")

    def pack_trigram(pos: Column) -> Column:
        return F.shiftleft(
            F.xxhash64(words[pos], words[pos + 1], words[pos + 2]), 32
        ).bitwiseOR(pos)

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2]).alias(
                "phrase"
            ),
            pos.alias("at"),
        )

    def find_duplicates(col_name: str, eq) -> Column:
        return F.filter(
            col_name,
            lambda item, i: eq(item, F.get(col_name, i - 1))
            | eq(item, F.get(col_name, i + 1)),
        )

    positions = F.when(
        F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)
    ).otherwise(F.array())
    candidates = find_duplicates(
        "by_hash", lambda a, b: F.shiftright(a.bitwiseXOR(b), 32) == 0
    )
    return (
        parts.withColumn("by_hash", F.sort_array(F.transform(positions, pack_trigram)))
        .withColumn("by_phrase", F.sort_array(F.transform(candidates, unpack_trigram)))
        .withColumn(
            "repeated_at",
            find_duplicates("by_phrase", lambda a, b: a["phrase"] == b["phrase"])["at"],
        )
    )
