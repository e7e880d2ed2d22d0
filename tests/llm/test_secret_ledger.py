"""Tests for secret scanning. All credentials here are synthetic test data."""

import random
import re
from collections import Counter
from dataclasses import replace

from tallyhouse.llm.queries import document_secrets
from tallyhouse.llm.secret_ledger import BASE_RULES, SecretLedger
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, summarize_spans

SECRET_KINDS = ("assign", "access", "hex")
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2


def find_reference_spans(text):
    matches = [
        ("assign", m) for m in re.finditer(ASSIGNMENT_PATTERN, text) if len(m[2]) >= 6
    ]
    matches += [
        ("access", m) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
    ]
    matches += [("hex", m) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(((kind, *m.span()) for kind, m in matches), key=lambda span: span[1])


def test_findings_match_reference_implementation(spark, source_of, as_if_huge):
    rng = random.Random(0)
    fragments = "token|ApiKey|ſecret|PASSWD|=|: | |'|\"|AKIA|EXAMPLE0|abc123def456|🙂|\n|x".split(
        "|"
    )
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(200_000, 0)} {ACCESS_KEY}",
        *["token=abcdef"] * 200,
    ]
    result = sorted(
        document_secrets(spark, source_of(documents=[*enumerate(texts)])).collect()
    )
    expected = [
        (n, *summarize_spans(find_reference_spans(text or ""), SECRET_KINDS))
        for n, text in enumerate(texts)
    ]
    assert [row[:5] for row in result] == expected
    assert all(sum(row[f"n_{kind}"] for row in result) > 3 for kind in SECRET_KINDS)


def test_extended_rules_add_spans_without_changing_base_results(spark, source_of):
    text = "db://ann:made-up@host token=eyJmYWtl.eyJub3QiOiJyZWFsIn0.c2lnbmF0dXJl"
    (row,) = document_secrets(spark, source_of(documents=[(1, text)])).collect()
    assert row.spans == "url_login:2:17,assign:22:69,web_token:28:69"
    assert row[1:5] == summarize_spans([("assign", 22, 69)], SECRET_KINDS)


def test_incremental_scan_only_processes_new_blob_rule_pairs(spark, tmp_path):
    def run_scan(rows, rules):
        ledger = SecretLedger(spark, str(tmp_path / "ledger"), rules)
        versions_df = spark.createDataFrame(
            rows, "path string, revision int, text string"
        )
        result = ledger.scan(versions_df, ["path", "revision"]).collect()
        kinds_by_version = {
            (row.path, row.revision): [secret.kind for secret in row.secrets]
            for row in result
        }
        return kinds_by_version, sum(
            len(entry.rules) for entry in ledger.entries().collect()
        )

    history = [("a", 1, ACCESS_KEY), ("a", 2, "clean"), ("b", 1, ACCESS_KEY)]
    expected = {("a", 1): ["access"], ("a", 2): [], ("b", 1): ["access"]}
    assert run_scan(history, BASE_RULES) == (expected, 6)
    assert run_scan(history, BASE_RULES) == (expected, 6)

    history += [("moved", 3, ACCESS_KEY), ("a", 3, "secret: abcdef")]
    expected |= {("moved", 3): ["access"], ("a", 3): ["assign"]}
    assert run_scan(history, BASE_RULES) == (expected, 9)

    stricter_rules = [replace(BASE_RULES[0], min_length=8), *BASE_RULES[1:]]
    assert run_scan(history, stricter_rules) == (expected | {("a", 3): []}, 12)


def test_preserves_rows_with_null_and_duplicate_keys(spark, frame_of, tmp_path):
    docs = frame_of(
        documents=[(None, ACCESS_KEY), (None, ACCESS_KEY), (None, None), (1, "")]
    )
    result = SecretLedger(spark, str(tmp_path / "ledger")).scan(
        docs, ["doc_id", "blob"]
    )
    counts = Counter(
        (row.doc_id, row.blob, len(row.secrets)) for row in result.collect()
    )
    assert counts == {(None, "extra", 1): 2, (None, "extra", 0): 1, (1, "extra", 0): 1}


def test_heavily_duplicated_row_is_scanned_once(spark, tmp_path, as_if_huge):
    versions_df = spark.range(0, 900, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS path",
        f"if(id % 3 = 0, '{ACCESS_KEY}', string(id)) AS text",
    )
    ledger = SecretLedger(spark, str(tmp_path / "ledger"))
    result = ledger.scan(versions_df, ["path"]).collect()
    assert Counter((row.path is None, len(row.secrets)) for row in result) == {
        (True, 1): 300,
        (False, 0): 600,
    }
    assert ledger.entries().count() == 601


def test_empty_input_returns_no_rows(spark, source_of):
    assert document_secrets(spark, source_of(documents=[])).collect() == []
