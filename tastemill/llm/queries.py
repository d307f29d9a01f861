"""Predefined ``(spark, data_dir)`` queries over the corpus tables, with equivalent SQL where possible."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.llm import jobs, pii, quality
from tastemill.llm.contamination import contamination_report, find_leaks
from tastemill.llm.near_copies import similarity_classes
from tastemill.llm.pii_examples import generate_labelled_examples
from tastemill.llm.repeats import remove_repeats
from tastemill.llm.tables import read_corpus_table, repartition_if_small
from tastemill.sources.storage import scratch_path

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _build_phrases_sql(width: int) -> str:
    """Build SQL for the n-gram (``phrase``) of up to ``width`` words at each position of ``texts.words``."""
    return f"""
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {width - 1} FOLLOWING) AS phrase,
        place + {width} <= size AS is_whole
    FROM (SELECT row_no, doc_id, len(words) AS size, unnest(range(size)) AS place, unnest(words) AS word FROM texts)"""


def _load_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


ARCHIVED_PAYLOADS_SQL = f"""
WITH payloads AS (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS digest,
        max(page_id) OVER (PARTITION BY payload) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
SELECT page_id, payload_bytes,
    array_to_string(list_transform(range(32), lambda i:
        '{ascii_uppercase}234567'[1 + (('0x' || substr(digest, 1 + i // 4 * 5, 5))::BIGINT >> (15 - i % 4 * 5)) % 32]
    ), '') AS payload_digest,
    if(page_id IS DISTINCT FROM original, 'revisit', 'response') AS record_type,
    if(page_id IS DISTINCT FROM original, original, NULL) AS refers_to
FROM payloads"""


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index all pages, then look up each URL and read its records back by byte range."""
    pages = read_corpus_table(spark, data_dir, "pages")
    crawl_path = scratch_path(spark, "crawl")
    jobs.archive_pages(pages, crawl_path)
    records = jobs.fetch_urls(pages, crawl_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


QUALITY_MEASUREMENTS_SQL = rf"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text, {_WORDS_SQL} AS words,
        list_filter(split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    FROM ({_build_phrases_sql(3)}) WHERE is_whole
), repeats AS (
    SELECT row_no, count(DISTINCT place + step) AS n
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, phrase) > 1), range(3) AS steps(step)
    GROUP BY row_no
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        length(regexp_replace(text, '[^#*$%&|<>]+', '', 'g')) AS n_symbols,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words, len(lines) AS n_lines,
        length(regexp_replace(text, '[^\pL\pM]+', '', 'g')) AS n_letters,
        length(regexp_replace(text, '\P{{Lu}}+', '', 'g')) AS n_capitals,
        len(list_filter(lines, lambda l: regexp_matches(l, '[.!?…。！？][\x20\x09-\x0D"'')\]”’»]*$'))) AS n_finished
    FROM texts LEFT JOIN repeats USING (row_no)
), judged AS (
    SELECT *, [
        n_words < 50, 2 * n_repeat_words > n_words, 10 * n_symbols > n_words, 5 * n_dup_lines > 2 * n_lines,
        2 * n_capitals > n_letters, 5 * n_letters < 3 * word_chars, word_chars < 3 * n_words, word_chars > 12 * n_words,
        n_words > 100000, 25 * n_finished < 3 * n_lines] AS failed
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    failed[1] OR failed[2] AS base_failed, NOT list_bool_or(failed[:8]) AS kept,
    list_sum(list_transform(failed, lambda f, i: f::INTEGER << (i - 1)))::BIGINT AS failure_bits, 'v2' AS policy,
    coalesce(array_to_string(list_where({list(quality.STANDARD.rules)}, failed[:8]), ','), '') AS reasons
FROM judged"""


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's persisted quality metrics and its results under the base and standard policies."""
    metrics = quality.load_or_build_quality_metrics(
        spark, _load_texts(spark, data_dir), scratch_path(spark, "ledger")
    )
    results = quality.apply_policy(metrics).withColumn(
        "base_failed", ~quality.BASE.keeps(F.col("failure_bits"))
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "failure_bits",
        "policy",
        "reasons",
    )


RULE_ABLATIONS_SQL = f"""
WITH rules AS (
    SELECT unnest({list(quality.RULES)}) AS rule, 1 << unnest(range({len(quality.RULES)})) AS own_bit
), failures AS (
    SELECT *, failure_bits & 255 & (~own_bit) = 0 AS decided
    FROM rules LEFT JOIN ({QUALITY_MEASUREMENTS_SQL}) ON failure_bits & own_bit > 0
)
SELECT rule, own_bit < 256 AS enforced, count(failure_bits) AS n_failed, count(*) FILTER (decided) AS n_decided,
    coalesce(sum(n_words) FILTER (decided), 0)::BIGINT AS words_decided,
    bit_and(failure_bits) AS always_with, bit_or(failure_bits) AS ever_with
FROM failures GROUP BY rule, own_bit"""


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents and words affected by adding each rule to, or dropping it from, the standard policy."""
    return quality.ablations(
        quality.build_quality_metrics(_load_texts(spark, data_dir))
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text using a labeller trained on the built-in layouts."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return jobs.extract_articles(repartition_if_small(pages))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 3. Labels are binary, so the toxic class is split into three tiers."""
    return jobs.score_toxicity(
        _load_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "labels"),
        "toxic",
        tiers=3,
    )


WORDS_WITHOUT_REPEATS_SQL = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words FROM documents
), windows AS (
    FROM ({_build_phrases_sql(13)}) WHERE is_whole
), removed AS (
    SELECT DISTINCT row_no, place + step AS place
    FROM (FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)), range(13) AS steps(step)
), kept AS (
    SELECT row_no, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_no, unnest(range(len(words))) AS place, unnest(words) AS word FROM texts)
    ANTI JOIN removed USING (row_no, place)
    GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row_no)"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows seen in earlier documents; return word counts and a digest of each remaining text."""
    deduplicated_df = remove_repeats(
        read_corpus_table(spark, data_dir, "documents"), width=13
    )
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


SIMILARITY_COMPONENTS_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, {_WORDS_SQL} AS words
    FROM (SELECT doc_id, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS text FROM documents)
), held AS MATERIALIZED (
    SELECT row_no, phrase AS shingle, count(*) OVER (PARTITION BY row_no) AS size
    FROM ({_build_phrases_sql(3)}) WHERE is_whole OR place = 0 GROUP BY row_no, phrase
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT row_no, doc_id FROM texts UNION SELECT other, doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id, (SELECT count(*) FROM held WHERE row_no = texts.row_no) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE row_no = texts.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE row_no = texts.row_no) AS n_links
FROM texts"""


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree, at a 90% Jaccard threshold on 3-word shingles."""
    components = similarity_classes(
        read_corpus_table(spark, data_dir, "documents"), width=3, percent=90
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of pattern-matched PII spans, plus all spans including the tagger's."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    spans = pii.detect_pii_spans(
        "text", pii.fit_tagger(generate_labelled_examples(spark))
    )
    base = F.filter("spans", lambda span: span["by_pattern"])
    digest = F.sha2(format_spans(base), 256).alias("base_sha256")
    all_spans = format_spans(F.col("spans")).alias("spans")
    spans_df = _load_texts(spark, data_dir).select("doc_id", spans.alias("spans"))
    return spans_df.select(
        "doc_id", *map(count_spans, pii.BASE_KINDS), digest, all_spans
    )


def unigram_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    return jobs.encode(_load_texts(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing edits to at most 20% of an item's words."""
    leaks = find_leaks(
        _load_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_report(read_corpus_table(spark, data_dir, "documents"), leaks)
