"""Identify document languages by combining evidence from the text, HTML markup and URL.

By Bayes' rule, the posterior of a language is proportional to the product of

- the likelihood of the text, from byte trigram counts in labelled documents,
- the likelihood of the declared language, from the accuracy of declarations in this corpus, and
- a prior from the host's other pages, smoothed toward those of its domain, which are in turn
  smoothed toward those of its domain suffix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_position,
    coalesce,
    col,
    count_if,
    get,
    greatest,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    trim,
    when,
    zeroifnull,
    zip_with,
)

from receiptlens.llm.batches import changes, split_batches
from receiptlens.llm.frames import (
    select_document_texts,
    column_or_null,
    salted_join,
    sanitize_text,
)
from receiptlens.llm.urls import url_host
from receiptlens.llm.words import (
    SPACE,
    replace_punctuation_with_spaces,
    flatten_lowercase,
)
from receiptlens.scratch import materialize_as_parquet
from receiptlens.vectors import sum_vectors

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Country-code TLDs associated with each language.
DOMAIN_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "zh": ("cn", "tw"),
}

# Common two-label public suffixes, under which unrelated sites register.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.ar",
    "com.au",
    "net.au",
    "org.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "ne.jp",
    "co.kr",
    "com.mx",
    "co.nz",
    "com.pl",
    "com.tw",
    "co.za",
)

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
# Each byte appears in three trigrams, so their likelihoods count it three times.
_OVERLAP = 3
_SUFFIX_ODDS = 10.0
_MIN_KNOWN_TRIGRAM_FRACTION = 0.25

_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?[\s:]lang\s*+=\s*+["']?([a-z]{2,3})\b"""
# Unclosed scripts, styles and comments are stripped to the end of the page. The nav, aside and
# footer elements are stripped with their content only if they are closed.
_OPEN_TAG_END_PATTERN = r"(?:\s[^<>]*+)?(?<!/)>"
_BOILERPLATE_PATTERN = (
    rf"(?is)<(script|style){_OPEN_TAG_END_PATTERN}.*?(?:</\1\s*>|\z)"
    rf"|<(nav|aside|footer){_OPEN_TAG_END_PATTERN}(?:[^<]++|<(?!/?\2[\s>]))*+</\2\s*>"
    r"|<!--.*?(?:-->|\z)|<[^<>]*+>|&#?\w++;"
)


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed byte trigrams for each of the ``languages``."""

    languages: Sequence[str]
    log_probabilities: np.ndarray
    is_familiar: np.ndarray

    @property
    def is_taught(self) -> bool:
        """Whether the model was fitted on any labelled text."""
        return list(self.languages) != [UNDETERMINED]


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit a byte trigram model on all ``labelled`` rows (``text``, ``lang``) that have a language."""
    texts = labelled.select(
        sanitize_text("text").alias("text"),
        _parse_language_code(col("lang")).alias("lang"),
    )
    texts = texts.where(~col("lang").isin("", UNDETERMINED))
    distinct_languages = (
        texts.select("lang").distinct().orderBy("lang").limit(MAX_LANGUAGES + 1)
    )
    languages = [row.lang for row in distinct_languages.collect()]
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    if not languages:
        return LanguageModel(
            [UNDETERMINED], np.zeros((1, _BUCKETS)), np.zeros(_BUCKETS, bool)
        )

    def count_trigrams(batches):
        counts = np.zeros(len(languages) * _BUCKETS)
        for batch in split_batches(batches):
            text_indices, buckets, weights = _extract_trigrams(batch["text"])
            language_indices = pc.index_in(
                batch["lang"], pa.array(languages)
            ).to_numpy()
            np.add.at(
                counts, language_indices[text_indices] * _BUCKETS + buckets, weights
            )
        return counts

    counts = sum_vectors(texts, count_trigrams, len(languages) * _BUCKETS).reshape(
        -1, _BUCKETS
    )
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smoothing toward the all-language mean limits one outlier word's effect at any corpus size.
    smoothed = 0.98 * frequencies + 0.02 * frequencies.mean(axis=0) + 1e-9
    return LanguageModel(
        languages, np.log(smoothed).astype(np.float32), counts.any(axis=0)
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Convert ``pages`` (``page_id``, ``url``, ``html``) to :func:`identify_languages` input."""
    html = sanitize_text("html")
    return pages.select(
        col("page_id").alias("doc_id"),
        regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
        regexp_replace(url_host(sanitize_text("url")), r"^.*@|:[0-9]*$", "").alias(
            "host"
        ),
        regexp_extract(html, _HTML_LANG_PATTERN, 1).alias("declared"),
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.6,
    smoothing: float = 10.0,
    multi_label_suffixes: Sequence[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Predict the language of ``docs`` (``doc_id``, ``text``, optional ``host`` and ``declared``).

    Each level of the prior is smoothed toward its parent with a pseudo-count of ``smoothing``
    documents, and excludes the document itself. A host's suffix is its last label or one of the
    ``multi_label_suffixes``, and its domain is the suffix plus one more label.

    Returns one row per input row: ``doc_id``, ``language``, its probability ``confidence``,
    ``text_language`` (predicted from the text alone) and ``accepted``. A text that is null, has no
    letters or resembles none of the model's languages gets ``und`` with confidence 0, as does every
    text if the model was fitted without labels. Such rows and those below ``min_confidence`` are
    not accepted. A missing host or declaration contributes no evidence, and ties are broken
    alphabetically. Texts are never truncated, and duplicate rows get the same result. Rows with a
    null id and extra columns are ignored; empty input produces empty output.
    """
    languages = lit(list(model.languages))
    texts = select_document_texts(
        docs, column_or_null(docs, "host"), column_or_null(docs, "declared")
    ).withColumns(
        {
            "host": coalesce(lower("host"), lit("")),
            "declared": _parse_language_code(col("declared")),
        }
    )
    scored = texts.mapInArrow(
        lambda batches: _compute_likelihoods(batches, model),
        "doc_id bigint, host string, declared string, likelihood array<double>",
    )
    scored = materialize_as_parquet(scored, "likelihoods")
    text_language = _most_likely_language(languages, col("likelihood"))

    is_declared = array_contains(languages, col("declared"))
    declared_docs = scored.where(is_declared & col("likelihood").isNotNull())
    num_matches, total = declared_docs.agg(
        count_if(text_language == col("declared")), F.count("*")
    ).first()
    odds = (
        (num_matches + 4) / (total - num_matches + 1) * max(len(model.languages) - 1, 1)
    )
    declared_likelihood = transform(
        languages,
        lambda language: when(language == col("declared"), odds).otherwise(1.0),
    )

    joint_scores = _with_host_prior(
        scored, model.languages, smoothing, multi_label_suffixes
    ).withColumn(
        "joint",
        _multiply_vectors(
            _multiply_vectors(col("prior"), declared_likelihood), col("likelihood")
        ),
    )
    confidence = coalesce(
        F.round(array_max("joint") / _sum_vector(col("joint")), 6), lit(0.0)
    )
    return joint_scores.select(
        "doc_id",
        _most_likely_language(languages, col("joint")).alias("language"),
        confidence.alias("confidence"),
        text_language.alias("text_language"),
        (col("joint").isNotNull() & (confidence >= min_confidence)).alias("accepted"),
    )


def _parse_language_code(tag: Column) -> Column:
    """Extract the primary language subtag, such as ``pt`` from ``pt-BR``."""
    return regexp_extract(lower(trim(tag)), "^[^-_]*", 0)


def _extract_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, bucket and weight of each distinct byte trigram centred on a letter.

    The weight is logarithmic in the count, so a repeated word can't dominate a text's score.
    """
    data, offsets = flatten_lowercase(texts)
    data = replace_punctuation_with_spaces(data)
    data[data <= ord("9")] = SPACE
    byte_windows = np.ndarray(
        len(data), "<u4", b" " + data.tobytes() + b"  ", strides=(1,)
    )
    buckets = ((byte_windows & 0xFFFFFF) * np.uint32(0x9E3779B1)) >> (32 - _BUCKET_BITS)
    dtype = np.uint32 if len(texts) <= 1 << (32 - _BUCKET_BITS) else np.uint64
    keys = (
        np.repeat(np.arange(len(texts), dtype=dtype) << _BUCKET_BITS, np.diff(offsets))
        | buckets
    )
    keys = np.sort(keys.compress(data != SPACE))
    run_starts = np.flatnonzero(changes(keys))
    weights = 1 + np.log(np.diff(run_starts, append=len(keys)))
    unique_keys = keys[run_starts].astype(np.int64)
    return unique_keys >> _BUCKET_BITS, unique_keys & (_BUCKETS - 1), weights


def _compute_likelihoods(batches: Iterator[pa.RecordBatch], model: LanguageModel):
    """Replace each text with likelihoods that sum to 1, or null if too few trigrams are known."""
    for batch in split_batches(batches):
        text_indices, buckets, weights = _extract_trigrams(batch["text"])
        tables = (model.is_familiar, *model.log_probabilities)
        known_weight, *log_likelihoods = (
            np.bincount(text_indices, weights * table[buckets], len(batch))
            for table in tables
        )
        log_likelihoods = np.column_stack(log_likelihoods) / _OVERLAP
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        likelihood = pa.ListArray.from_arrays(
            np.arange(0, odds.size + 1, odds.shape[1], dtype=np.int32),
            (odds / odds.sum(axis=1, keepdims=True)).ravel(),
            mask=pa.array(
                known_weight
                <= _MIN_KNOWN_TRIGRAM_FRACTION
                * np.bincount(text_indices, weights, len(batch))
            ),
        )
        yield batch.drop_columns("text").append_column("likelihood", likelihood)


def _with_host_prior(
    scored: DataFrame,
    languages: Sequence[str],
    smoothing: float,
    multi_label_suffixes: Sequence[str],
) -> DataFrame:
    """Add ``prior`` by rolling counts up by host, domain and suffix, then joining them back."""

    def sum_elementwise(column: str, alias: str) -> Column:
        sums = (zeroifnull(F.sum(col(column)[i])) for i in range(len(languages)))
        return array(*sums).alias(alias)

    def extract_suffix(column: str, extra_labels: int = 0) -> Column:
        short, long = (
            substring_index(column, ".", -labels - extra_labels) for labels in (1, 2)
        )
        return when(
            substring_index(column, ".", -2).isin(*multi_label_suffixes), long
        ).otherwise(short)

    hosts = scored.groupBy("host").agg(sum_elementwise("likelihood", "in_host"))
    hosts = materialize_as_parquet(
        hosts.withColumn("domain", extract_suffix("host", extra_labels=1)), "hosts"
    )
    domains = hosts.groupBy("domain").agg(sum_elementwise("in_host", "in_domain"))
    domains = materialize_as_parquet(
        domains.withColumn("suffix", extract_suffix("domain")), "domains"
    )
    suffixes = domains.groupBy("suffix").agg(sum_elementwise("in_domain", "in_suffix"))
    domains = salted_join(domains, suffixes, ["suffix"], ["domain"])
    hosts = salted_join(hosts, domains, ["domain"], ["host"])
    df = salted_join(scored, hosts, ["host"], ["doc_id"])

    tld = substring_index("suffix", ".", -1)
    tld_matches = [
        tld.isin(*DOMAIN_SUFFIXES.get(language, ())) for language in languages
    ]
    base_prior = array(
        *(when(is_match, _SUFFIX_ODDS).otherwise(1.0) for is_match in tld_matches)
    )
    df = df.withColumn("prior", base_prior)
    levels = ("in_suffix", "in_domain", "in_host", "likelihood")
    for level, child_level in zip(levels, levels[1:]):
        # Subtract the child level's documents, which are counted there, to avoid double counting.
        sibling_counts = zip_with(
            level, child_level, lambda total, child: greatest(total - child, lit(0.0))
        )
        df = df.withColumn("scale", smoothing / _sum_vector(col("prior"))).withColumn(
            "prior",
            zip_with(
                sibling_counts,
                "prior",
                lambda count, prior: count + prior * col("scale"),
            ),
        )
    return df


def _multiply_vectors(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda a, b: a * b)


def _sum_vector(vector: Column) -> Column:
    return aggregate(vector, lit(0.0), lambda total, value: total + value)


def _most_likely_language(languages: Column, scores: Column) -> Column:
    best = get(languages, array_position(scores, array_max(scores)).cast("int") - 1)
    return coalesce(best, lit(UNDETERMINED))
