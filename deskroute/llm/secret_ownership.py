"""Detect credentials and classify them as live or copied examples based on ownership across the corpus.

A value shared by many owners comes from a tutorial or template. A value with a single owner is probably that owner's
credential, regardless of how many repositories contain it. Scan tasks emit only digests, never the raw values.
"""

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
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from deskroute.llm.batches import iter_text_chunks
from deskroute.llm.corpus import select_texts
from deskroute.operators.skew import salted_lookup
from deskroute.sources.storage import materialize


class Detector(NamedTuple):
    """A detection rule for one kind of secret. The value is the last capture group, or the whole match if there is none.

    ``names_credential`` is true if the match itself identifies the value as a credential, not just a random string.
    """

    kind: str
    pattern: str
    least_length: int
    names_credential: bool = True


# Assignments, cloud access keys, bare hexadecimal, known vendor token prefixes, HTTP bearer tokens, passwords in URLs.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 18),
    Detector("hex", r"[0-9a-f]{16,}", 16, names_credential=False),
    Detector(
        "vendor",
        r"\b(?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza|eyJ)[A-Za-z0-9_.-]*[A-Za-z0-9_-]",
        24,
    ),
    Detector("bearer", r"Bearer ([A-Za-z0-9+/_.=-]*[A-Za-z0-9=])", 20),
    Detector("url", r"://[A-Za-z0-9_.%-]+:([A-Za-z0-9+_.=%!$*~-]+)@", 8),
)
EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 10

_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|changeme|placeholder|dummy|redacted|your[_-]|(.)\1{5}",
    re.IGNORECASE,
)
_MIN_ENTROPY_BITS_PER_CHAR = 2.5

_CANDIDATE_TYPE = pa.struct(
    [("kind", pa.string())]
    + [(name, pa.int64()) for name in ("start", "end", "value_start", "value_end")]
    + [("digest", pa.binary()), ("looks_live", pa.bool_())]
)
_SCAN_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("owner", pa.string()),
        ("repository", pa.string()),
        ("candidates", pa.list_(_CANDIDATE_TYPE)),
    ]
)


def looks_random(value: str) -> bool:
    """Return whether a value has enough entropy to be a real credential and does not match a placeholder pattern."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(frequency * math.log2(frequency) for frequency in frequencies)
    return entropy >= _MIN_ENTROPY_BITS_PER_CHAR and not _PLACEHOLDER_PATTERN.search(
        value
    )


def _find_candidates(text: str) -> list[tuple]:
    candidates = []
    for detector in DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            group = match.lastindex or 0
            if len(value := match[group]) >= detector.least_length:
                digest = hashlib.sha256(value.encode()).digest()
                looks_live = detector.names_credential and looks_random(value)
                candidates.append(
                    (
                        detector.kind,
                        *match.span(),
                        *match.span(group),
                        digest,
                        looks_live,
                    )
                )
    return candidates


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    combined_pattern = "|".join(detector.pattern for detector in DETECTORS)
    for chunk in iter_text_chunks(batches, 8 << 20):
        candidates = [[]] * chunk.num_rows
        # Prefilter with Arrow's regex engine, which rules out most texts many times faster than ``re``.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(chunk["text"], combined_pattern)
        ).to_pylist():
            candidates[row] = _find_candidates(chunk["text"][row].as_py())
        yield chunk.drop_columns("text").append_column(
            "candidates", pa.array(candidates, pa.list_(_CANDIDATE_TYPE))
        )


def _aggregate_ownership(
    candidates: DataFrame, owner_threshold: int, repository_threshold: int
) -> DataFrame:
    """Return each digest's owner count, repository count and verdict, aggregating in stages to avoid hot-key skew."""
    looks_live = F.max("looks_live").alias("looks_live")
    by_repository = candidates.groupBy("digest", "owner", "repository").agg(looks_live)
    by_owner = by_repository.groupBy("digest", "owner").agg(
        looks_live, F.count("*").alias("repositories")
    )
    by_digest = by_owner.groupBy("digest").agg(
        looks_live,
        F.count("*").alias("n_owners"),
        F.sum("repositories").alias("n_repositories"),
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= owner_threshold) | (
        (n_owners > 1) & (n_repositories >= repository_threshold)
    )
    verdict = (
        when(is_example, "example").when(col("looks_live"), "live").otherwise("inert")
    )
    return by_digest.select(
        "digest", n_owners, n_repositories, verdict.alias("verdict")
    )


def scan_secrets(
    docs: DataFrame,
    owner: str,
    repository: str,
    owner_threshold: int = EXAMPLE_OWNER_THRESHOLD,
    repository_threshold: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id`` and the secret ``findings`` for each row. ``owner`` and ``repository`` are column names.

    Each finding has the ``start`` and ``end`` of the match and of its value (code points, end exclusive), its ``kind``,
    the SHA-256 ``digest`` of the value, the value's corpus-wide ``n_owners`` and ``n_repositories``, and
    a ``verdict``:

    * ``example``: at least ``owner_threshold`` owners, or multiple owners and at least ``repository_threshold`` repos;
    * ``live``: not an example, looks random, and is identified as a credential in at least one document;
    * ``inert``: everything else, such as placeholders and checksums.

    Findings are sorted by start, end and kind. Null and empty texts have no findings; long texts are scanned in full.
    A null owner or repository counts as one distinct value. Duplicate rows and rows with null ids are preserved, and
    repeated values within a repository count once. Empty input returns no rows. Other columns are ignored.
    """
    ownership_cols = docs[owner].cast("string").alias("owner"), docs[repository].cast(
        "string"
    ).alias("repository")
    scan_results = select_texts(docs, *ownership_cols).mapInArrow(
        _scan_batches, from_arrow_schema(_SCAN_SCHEMA)
    )
    # Materialize so that row ids stay stable across task retries.
    scanned = materialize(scan_results.withColumn("row", monotonically_increasing_id()))
    candidates = scanned.select(
        "row", "doc_id", "owner", "repository", inline("candidates")
    )
    classified = salted_lookup(
        candidates,
        _aggregate_ownership(candidates, owner_threshold, repository_threshold),
        ["digest"],
        "row",
    )
    finding = struct(
        "start",
        "end",
        "kind",
        "value_start",
        "value_end",
        "digest",
        "n_owners",
        "n_repositories",
        "verdict",
    )
    flagged = classified.groupBy("row", "doc_id").agg(
        sort_array(collect_list(finding)).alias("findings")
    )
    clean = scanned.where(size("candidates") == 0).select(
        "doc_id", array().alias("findings")
    )
    return flagged.drop("row").unionByName(clean)
