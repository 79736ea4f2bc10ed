import hashlib
import random
import re

import pytest

from pricewright.llm.queries import find_secrets, read_corpus_table
from pricewright.llm.secret_scan import (
    GENERIC_RULES,
    Rule,
    SecretLedger,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import without_python
from tests.support import collect_sorted_rows, collect_column

# All credentials in this file are fake, for testing only.
HEX = "0123456789abcdef0123"
ACCESS = "AKIA" + "EXAMPLE0" * 2

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}


def brute_force(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_spans_match_brute_force(table):
    rng = random.Random(0)
    fragments = [
        HEX,
        HEX[:15],
        ACCESS,
        "AKIA",
        "token",
        "PassWD",
        "api_key",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ]
    texts = [None, "", HEX, HEX, "token: secret: abcdefghijklmn", f"😀 {HEX} " * 20_000]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    scanned_df = scan_secrets(
        table(
            "text string, secrets int, blob_id int", *((text, 1, 2) for text in texts)
        )
    )
    assert [
        list(map(tuple, spans)) for spans in collect_column(scanned_df, "secrets")
    ] == list(map(brute_force, texts))


def test_detects_known_credential_formats(table):
    examples = {
        "private_key": "-----BEGIN TEST PRIVATE KEY-----\nTk9UIEEgS0VZ\n-----END TEST PRIVATE KEY-----",
        "github_token": "ghp_" + "X" * 36,
        "slack_token": "xoxb-" + "X" * 12,
        "web_token": ".".join(["eyJ" + "X" * 10] * 3),
        "url_password": "://someone:not-real@",
    }
    scanned_df = scan_secrets(
        table("text string", *(f"see {text} here" for text in examples.values()))
    )
    assert collect_column(scanned_df, "secrets") == [
        [(kind, 4, 4 + len(text))] for kind, text in examples.items()
    ]


def test_only_unseen_blobs_and_rule_versions_are_scanned(spark, table, tmp_path):
    ledger_path = tmp_path / "ledger"
    revisions = [("a.txt", 1, HEX), ("a.txt", 2, "clean"), ("copy of a.txt", 1, HEX)]

    def scan(rows: list[tuple], rules: tuple[Rule, ...]) -> tuple[list[int], int]:
        scanned_df = scan_secrets(
            table("path string, revision int, text string", *rows), ledger_path, rules
        )
        n_blob_rule_pairs = (
            SecretLedger(spark, ledger_path)
            .read()
            .selectExpr("sum(size(versions))")
            .first()[0]
        )
        return list(map(len, collect_column(scanned_df, "secrets"))), n_blob_rule_pairs

    assert scan(revisions, GENERIC_RULES) == ([1, 0, 1], 2 * 3)
    assert scan(revisions, GENERIC_RULES) == ([1, 0, 1], 2 * 3)
    revisions.append(("b.txt", 1, ACCESS))
    assert scan(revisions, GENERIC_RULES) == ([1, 0, 1, 1], 3 * 3)
    assert scan(revisions, (*GENERIC_RULES[:2], Rule("hex", "[0-9a-f]{32,}"))) == (
        [0, 0, 0, 1],
        3 * 4,
    )


def test_deduplicates_findings_from_repeated_ledger_entries(spark, table, tmp_path):
    docs = table("text string", HEX)
    ledger = SecretLedger(spark, tmp_path / "ledger")
    ledger.update(docs)
    ledger.read().write.mode("append").parquet(str(tmp_path / "ledger"))
    assert collect_column(ledger.attach_findings(docs), "secrets") == [[("hex", 0, 20)]]


def test_redaction_merges_overlapping_spans_and_preserves_other_data(table):
    cases = {
        f'😀 token = "{HEX}" é': '😀 #" é',
        f"{HEX}{ACCESS}": "#",
        f"{HEX} and {ACCESS}": "# and #",
        f"{HEX}, " * 5000: "#, " * 5000,
    }
    rows = [(text, -1, "other") for text in [*cases, "clean", "", None]]
    docs = table("text string, n_chars long, secrets string", *rows)
    redacted_df = redact_secrets(docs, length="n_chars", placeholder="#")
    assert redacted_df.dtypes == [
        ("id", "bigint"),
        ("text", "string"),
        ("n_chars", "bigint"),
        ("secrets", "string"),
    ]
    expected_redacted = [(text, len(text), "other") for text in cases.values()]
    assert [row[1:] for row in collect_sorted_rows(redacted_df)] == [
        *expected_redacted,
        *rows[len(cases) :],
    ]


def test_empty_table(table):
    assert redact_secrets(table("text string")).collect() == []


def test_rejects_duplicate_rules(spark):
    with pytest.raises(ValueError, match="none twice"):
        SecretLedger(spark, "unused", GENERIC_RULES * 2)


def test_corpus_matches_brute_force(spark, medium_dir):
    def summarize_findings(text: str) -> tuple:
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PATTERNS]
        return (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    rows = collect_sorted_rows(
        read_corpus_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    with without_python(spark):
        assert collect_sorted_rows(find_secrets(spark, medium_dir)) == [
            (doc_id, *summarize_findings(text)) for doc_id, text in rows
        ]
