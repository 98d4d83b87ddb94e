"""Queries that run the corpus operators on a data directory. Each takes ``(spark, data_dir)``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    to_json,
    transform,
)

from receiptlens.llm.credentials import scan_secrets
from receiptlens.llm.decontamination import find_contamination
from receiptlens.llm.exact_dedup import find_exact_duplicates
from receiptlens.llm.filter_audit import audit_filters
from receiptlens.llm.language import (
    fit_language_model,
    identify_languages,
    extract_page_features,
)
from receiptlens.llm.licenses import scan_licenses
from receiptlens.llm.packing import pack_chunks
from receiptlens.llm.pii import find_personal_data
from receiptlens.llm.simhash import find_near_duplicates
from receiptlens.llm.substring_dedup import remove_repeated_passages
from receiptlens.llm.token_ids import tokenize_and_chunk
from receiptlens.llm.toxicity import fit_toxicity_model, score_toxicity
from receiptlens.llm.url_filter import Rule, filter_urls
from receiptlens.sources.tables import table_path

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table such as ``documents``, ``pages`` or ``benchmark`` from the data directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked by URL rule, falling back to its path template."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's highest-coverage license and the spans of all its license notices."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    max_coverage = array_max("matches.coverage")
    best_match = get(
        F.filter("matches", lambda match: match.coverage == max_coverage), 0
    )
    return scanned.select(
        "doc_id",
        size("matches").cast("bigint").alias("n_matches"),
        best_match.license.alias("license"),
        max_coverage.alias("coverage"),
        _format_spans(col("matches"), "license").alias("spans"),
    )


EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                     'abcdefghijklmnopqrstuvwxyz') AS content
    FROM documents
    WHERE doc_id IS NOT NULL
)
SELECT doc_id,
       max(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY content)
"""


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group, marking the largest id as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and its near-duplicate group."""
    groups = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of its remaining text."""
    cleaned = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    zero = lit(0).cast("bigint")
    n_removed = aggregate(
        "removed", zero, lambda total, span: total + span.end - span.start
    )
    return cleaned.select(
        "doc_id",
        (length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    scanned = scan_secrets(read_table(spark, data_dir, "documents"))
    status_counts = [
        _count_spans(col("spans"), "status", status) for status in ("live", "example")
    ]
    return scanned.select(
        "doc_id", *_span_summary(("assign", "access", "hex")), *status_counts
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a model trained on the labelled documents."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    features = extract_page_features(read_table(spark, data_dir, "pages"))
    return identify_languages(features, model).withColumnRenamed("doc_id", "page_id")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark items it contains and their spans."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    max_overlap = array_max("matches.overlap")
    best_match = get(F.filter("matches", lambda match: match.overlap == max_overlap), 0)
    return find_contamination(docs, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("bigint").alias("n_items"),
        *(
            best_match[name].alias(name)
            for name in ("item_id", "evidence", "overlap", "cosine")
        ),
        _format_spans(col("matches"), "item_id").alias("spans"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII spans."""
    scanned = find_personal_data(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", *_span_summary(("email", "ip", "card", "phone")))


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return the packed position of each chunk of ``docs``, replacing token ids with a checksum."""
    chunks = tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids"))
    return pack_chunks(chunks.drop("ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its position in a sequence of at most 2,048 tokens."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


FILTER_INTERACTIONS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS content,
           regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words
    FROM documents
    WHERE doc_id IS NOT NULL
),
judged AS (
    SELECT part,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic,
           if(len(words) < 200, 'A', '')
           || if(2 * len(list_distinct(words)) < len(words), 'B', '')
           || if(100 * len(regexp_extract_all(content, '[A-Z]')) > 3 * length(content), 'C', '')
           || if(regexp_matches(content, '[#$%&*|]'), 'D', '')
           || if(doc_id > min(doc_id) OVER (PARTITION BY content), 'E', '') AS failed
    FROM split
),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
steps AS (
    SELECT a.x || b.x || c.x || d.x || e.x AS filter_order, unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5
),
applied AS (
    SELECT *, filter_order[step] AS letter,
           coalesce(list_min([n FOR n IN range(1, 6) IF contains(failed, filter_order[n])]), 6)
               AS removed_at
    FROM judged, steps
),
counted AS (
    SELECT part, filter_order, step, letter,
           count(*) FILTER (removed_at > step) AS kept,
           count(*) FILTER (removed_at = step) AS removed,
           count(*) FILTER (removed_at < step AND contains(failed, letter)) AS redundant,
           count(*) FILTER (failed = letter) AS unique_fails,
           count(*) FILTER (removed_at = step AND good) AS good_lost,
           count(*) FILTER (removed_at = step AND toxic) AS toxic_lost
    FROM applied
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM counted
"""


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed by each of five filters, per language and filter order."""
    labels = read_table(spark, data_dir, "labels")
    return audit_filters(spark, table_path(data_dir, "documents"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, fit_toxicity_model(docs, labels.where(~is_held_out)))
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        to_json("evidence").alias("evidence"),
    )


def _span_summary(base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the base spans' counts and digest, and for all spans formatted as text."""
    base_spans = F.filter("spans", lambda span: span.is_base)
    return [
        *(_count_spans(base_spans, "kind", kind) for kind in base_kinds),
        sha2(_format_spans(base_spans, "kind"), 256).alias("base_sha256"),
        _format_spans(col("spans"), "kind").alias("spans"),
    ]


def _count_spans(spans: Column, field: str, value: str) -> Column:
    matching = F.filter(spans, lambda span: span[field] == value)
    return size(matching).cast("bigint").alias(f"n_{value}")


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span[label_field], span.start, span.end)
    )
    return array_join(formatted, ",")
