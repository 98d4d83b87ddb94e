"""Detect secrets and use owner counts to distinguish copied examples from live credentials."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    count_distinct,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from receiptlens.llm.batches import split_batches
from receiptlens.llm.frames import select_document_texts, salted_join
from receiptlens.scratch import materialize_as_parquet


class Detector(NamedTuple):
    """A regex rule whose capture group must contain at least ``min_length`` characters.

    Matches are leftmost and non-overlapping. Matches from base detectors are always reported;
    other matches are reported only when classified as live.
    """

    kind: str
    pattern: str
    min_length: int
    is_base: bool = False


# Patterns must be valid in both Python and RE2, which pre-filters texts with no match.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        is_base=True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 18, is_base=True),
    Detector("hex", r"([0-9a-f]{16,})", 16, is_base=True),
    Detector(
        "prefixed",
        r"((?:gh[pousr]_|glpat-|xox[abpr]-|[rs]k_live_|AIza)[A-Za-z0-9_-]+)",
        20,
    ),
    Detector("bearer", r"(?i:bearer) +([A-Za-z0-9+/_.=~-]+)", 16),
    Detector("url", r"://[^\s:/@]+:([^\s/@]+)@", 8),
    Detector(
        "private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]+)", 40
    ),
    Detector("random", r"([A-Za-z0-9+_-]{28,}=*)", 28),
)

_PLACEHOLDER = re.compile(
    r"example|sample|dummy|change_?me|your|x{5}|0{8}|1234567", re.IGNORECASE
)
_MIN_ENTROPY_BITS = 2.8

# The version is a checksum that distinguishes different texts with the same id.
_DOCUMENT_KEY = ["doc_id", "version"]
_SCAN_COLUMNS = (
    "doc_id bigint, version int, repository string, owner string, found array<struct<"
    "kind: string, start: bigint, end: bigint, is_base: boolean, looks_live: boolean, "
    "digest: string>>"
)
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": "string",
            "start": "int64",
            "end": "int64",
            "is_base": "bool",
            "looks_live": "bool",
            "digest": "string",
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    max_owners: int = 2,
    max_repositories: int = 50,
) -> DataFrame:
    """Find credentials in ``docs`` (``doc_id``, ``text``, and the owner and repository columns).

    Candidate values are hashed during the scan, so no secret is shuffled or stored. Hashes are
    counted across the corpus to assign each candidate a ``status``:

    - ``example``: shared by more than ``max_owners`` owners, or by multiple owners across more than
      ``max_repositories`` repositories. A key with a single owner is never an example.
    - ``live``: any other high-entropy value with letters and digits and no placeholder pattern.
    - ``placeholder``: everything else.

    Returns one row per input row, with ``doc_id`` and ``spans`` (sorted by start, then detector).
    Spans include all base matches and any other live candidates, each with ``kind``, ``start``,
    ``end`` (code point offsets of the full match, end exclusive), ``is_base``, ``status``,
    ``owners`` and ``repositories``. Null or empty texts have no spans, and long texts are not
    truncated. Null owners count as one owner, and null repositories as one repository. Duplicate
    rows get identical results. Rows without an id and extra columns are ignored. Empty input
    produces empty output.
    """
    texts = select_document_texts(
        docs,
        F.hash("text").alias("version"),
        coalesce(col(repository).cast("string"), lit("")).alias("repository"),
        coalesce(col(owner).cast("string"), lit("")).alias("owner"),
    )
    scanned_df = materialize_as_parquet(
        texts.mapInArrow(_scan_batches, _SCAN_COLUMNS), "secrets"
    )
    candidates_df = scanned_df.select(
        "*", posexplode("found").alias("place", "span")
    ).select(*_DOCUMENT_KEY, "repository", "owner", "place", "span.*")
    by_owner_df = candidates_df.groupBy("digest", "owner").agg(
        count_distinct("repository").alias("held")
    )
    ownership_df = by_owner_df.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("held").alias("repositories")
    )
    is_example = (col("owners") > max_owners) | (
        (col("owners") > 1) & (col("repositories") > max_repositories)
    )
    heuristic_status = when(col("looks_live"), "live").otherwise("placeholder")
    status = when(is_example, "example").otherwise(heuristic_status)
    # Deduplicate before the join: identical rows get the same salt, so salting can't spread them.
    deduped_df = candidates_df.drop("repository", "owner").distinct()
    classified_df = salted_join(
        deduped_df, ownership_df, ["digest"], _DOCUMENT_KEY
    ).withColumn("status", status)

    span = struct(
        "place", "kind", "start", "end", "is_base", "status", "owners", "repositories"
    )
    sorted_spans = transform(
        array_sort(collect_set(span)), lambda x: x.dropFields("place")
    )
    reported_df = classified_df.where(col("is_base") | (col("status") == "live"))
    spans_df = reported_df.groupBy(*_DOCUMENT_KEY).agg(sorted_spans.alias("spans"))
    return scanned_df.join(spans_df, _DOCUMENT_KEY, "left").select(
        "doc_id", coalesce("spans", array()).alias("spans")
    )


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)
    for batch in split_batches(batches, 8 * 1024 * 1024):
        prefilter_mask = pc.match_substring_regex(
            batch["text"], combined_pattern
        ).to_pylist()
        matches = [
            _candidates(text.as_py()) if may_match else []
            for text, may_match in zip(batch["text"], prefilter_mask)
        ]
        yield batch.drop_columns("text").append_column(
            "found", pa.array(matches, _CANDIDATES_TYPE)
        )


def _candidates(text: str) -> list[tuple]:
    """Return all base matches, plus others whose value is not fully covered by earlier matches."""
    matches, covered = [], bytearray(len(text))
    for kind, pattern, min_length, is_base in DETECTORS:
        for match in re.finditer(pattern, text, re.ASCII):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= min_length and (is_base or not all(covered[start:end])):
                covered[start:end] = b"\1" * len(value)
                digest = hashlib.sha256("".join(value.split()).encode()).hexdigest()
                matches.append(
                    (kind, *match.span(), is_base, _is_likely_secret(value), digest)
                )
    return sorted(matches, key=lambda candidate: candidate[1])


def _is_likely_secret(value: str) -> bool:
    char_probabilities = [count / len(value) for count in Counter(value).values()]
    return (
        any(map(str.isdigit, value))
        and any(map(str.isalpha, value))
        and -sum(p * math.log2(p) for p in char_probabilities) >= _MIN_ENTROPY_BITS
        and not _PLACEHOLDER.search(value)
    )
