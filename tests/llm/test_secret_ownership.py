"""Tests for ownership-based secret classification and span detection against reference regexes."""

import hashlib
import random
import re

from deskroute.llm.queries import secret_spans
from deskroute.llm.secret_ownership import scan_secrets
from deskroute.sources.inputs import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_long_row,
    with_conflicting_columns,
)

# All credentials in this module are fake test data.
OWN = "Zq81mKp0xW3vTe9r"
TUTORIAL = "Hn4Lw7Yc2Bd6Js5u"
FORKED = "Rt5Gv8Xe1Ua3Ni7k"
CHECKSUM = "9f86d081884c7d659a2feaa0"
NAMED_ELSEWHERE = "5e884898da28047151d0e56f"

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def test_ownership_separates_examples_from_live_credentials(spark):
    rows = [
        *((1, f"token = {OWN}", "ann", f"repo{i}") for i in range(12)),
        *(
            (2, f"Password: '{TUTORIAL}'", owner, "repo")
            for owner in ("ann", "bob", None, None)
        ),
        *(
            (3, f"postgres://app:{FORKED}@db", f"owner{i % 2}", f"repo{i}")
            for i in range(10)
        ),
        (4, f"commit {CHECKSUM}", "ann", "repo"),
        (5, f"just {NAMED_ELSEWHERE}", "bob", "notes"),
        (6, f"secret={NAMED_ELSEWHERE}", "bob", "code"),
        (7, "api_key=your_key_goes_here", "ann", None),
        (None, f"ghp_{OWN}{FORKED}.", "cy", "repo"),
    ]
    docs_df = with_conflicting_columns(
        create_small_df(
            spark, rows, "doc_id long, text string, user string, project string"
        )
    )
    scanned_rows = scan_secrets(docs_df, owner="user", repository="project").collect()
    assert len(scanned_rows) == len(rows)
    assert {
        (row.doc_id, f.verdict, f.n_owners, f.n_repositories)
        for row in scanned_rows
        for f in row.findings
    } == {
        (1, "live", 1, 12),
        (2, "example", 3, 3),
        (3, "example", 2, 10),
        (4, "inert", 1, 1),
        (5, "live", 1, 2),
        (6, "live", 1, 2),
        (7, "inert", 1, 1),
        (None, "live", 1, 1),
    }


def find_secret_spans(spark, input_dir, rows: list[tuple]):
    documents(spark, rows).selectExpr("*", "'one owner' AS source").write.parquet(
        f"{input_dir}/documents.parquet"
    )
    return secret_spans(spark, str(input_dir))


def test_base_spans_match_reference_regexes(spark, tmp_path):
    def find_reference_spans(text: str) -> list[str]:
        matches = [
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, (pattern, group, min_length)) in enumerate(
                PATTERNS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        return [span for *_, span in sorted(matches)]

    rng = random.Random(5)
    fragments = [
        "toKen=",
        "toKen=",
        "APIKEY' : \"",
        "secret",
        "=",
        " ",
        "😀",
        "\n",
        "AKIA",
        "Q7ZP2M9",
        "0a1b2c3d",
    ]
    fragments.append("AKIAW4T8LXC")
    rows = [(i, "".join(rng.choices(fragments, k=25))) for i in range(400)]
    rows += [*EDGE_CASE_ROWS, rows[0], (9100, f"{generate_long_row()[1]} passwd={OWN}")]
    expected = []
    for doc_id, text in rows:
        spans = find_reference_spans(text or "")
        counts = [sum(span.startswith(kind) for span in spans) for kind in PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                ",".join(spans),
            )
        )
    assert all(sum(row[column] for row in expected) > 20 for column in (1, 2, 3))
    result = find_secret_spans(spark, tmp_path, rows).collect()
    base_span_rows = [
        (
            *row[:5],
            ",".join(s for s in row.spans.split(",") if not s.startswith("live")),
        )
        for row in result
    ]
    assert to_multiset(base_span_rows) == to_multiset(expected)


def test_live_secret_adds_exactly_one_live_span(spark, tmp_path):
    row = find_secret_spans(spark, tmp_path, [(1, f"😀 token={CHECKSUM}")]).first()
    assert (row.spans, row.n_live, row.n_example) == (
        "assign:2:32,hex:8:32,live:8:32",
        1,
        0,
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert find_secret_spans(spark, tmp_path, []).collect() == []
