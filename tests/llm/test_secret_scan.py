import base64
import random
import re
import string

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import Column, lit

from lakehaul.llm import secret_scan
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_docs_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import create_df

# All credentials in this file are fake test values.
ACCESS = "AKIA" + "Q7" * 8
HEX = "0f3a" * 6
KEY = "xK9mQ2vZ7pLw4RtB8nYc3JdH"
SAMPLES_SCHEMA = "sample string, is_secret boolean"


@pytest.fixture(scope="module")
def model(spark):
    docs_df = create_docs_df(
        spark,
        [(doc_id, generate_text(doc_id, 100)) for doc_id in range(50)]
        + make_edge_case_rows(100),
    )
    return secret_scan.train_secret_model(secret_scan.build_training_samples(docs_df))


def find_spans_with_regex(text, group=2):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        (*m.span(group), "assign")
        for m in re.finditer(assignment_pattern, text, re.A | re.I)
        if len(m[2]) >= 6
    ]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return [
        (kind, start, end)
        for start, end, kind in sorted(spans, key=lambda span: span[0])
    ]


def findings(spark, model, rows):
    result_df = secret_scan.find_secrets(
        create_docs_df(spark, rows).withColumn("secrets", lit(1)), model
    )
    return result_df, sort_rows(
        (row.doc_id, [tuple(span) for span in row.secrets])
        for row in result_df.collect()
    )


def test_minimum_lengths_span_offsets_and_tie_ordering(spark, model):
    expected_by_text = {
        f'📁é Token = "{HEX}"': [("assign", 12, 36), ("hex", 12, 36)],
        "API_KEY:abcde passwd='abcdef'": [("assign", 22, 28)],
        f"{ACCESS} {'a' * 23}": [("access", 0, 20)],
        "toKen=abcdefg token=ab password\n=abcdefg": [],
        f"see {KEY}== or defaultRequestHandlerFactory": [("random", 4, 30)],
    }
    result_df, rows = findings(
        spark, model, [*enumerate(expected_by_text), *make_edge_case_rows()]
    )
    assert rows == sort_rows(
        [
            *enumerate(expected_by_text.values()),
            *[(doc_id, []) for doc_id, _ in make_edge_case_rows()],
        ]
    )
    assert_extra_columns_unchanged(result_df)


def test_pattern_findings_match_reference_regexes(spark, model):
    rng = random.Random(2)
    fragments = [
        "token",
        "SeCrEt",
        "apikey",
        "=",
        ":",
        " ",
        "'",
        "é",
        "AKIA",
        "Q7Q7Q7Q7",
        "0f3a0f3a0f3a",
        "ab",
        "\n",
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=80))) for doc_id in range(400)]
    _, all_findings = findings(spark, model, rows)
    pattern_findings = [
        (doc_id, [span for span in spans if span[0] != "random"])
        for doc_id, spans in all_findings
    ]
    assert pattern_findings == sort_rows(
        (doc_id, find_spans_with_regex(text)) for doc_id, text in rows
    )


def test_model_distinguishes_held_out_keys_from_real_identifiers(model):
    rng = random.Random(9)
    keys = [base64.b64encode(rng.randbytes(18)).decode() for _ in range(300)]
    keys += [
        "".join(rng.choices(string.ascii_lowercase + string.digits, k=32))
        for _ in range(300)
    ]
    identifiers = [
        name
        for name in [*dir(F), *dir(pytest), *dir(Column), *dir(random.Random)]
        if len(name) >= 16
    ]
    assert (model.score(keys) >= secret_scan.MIN_LOG_RATIO).mean() > 0.98
    assert (
        len(identifiers) > 50
        and (model.score(identifiers) < secret_scan.MIN_LOG_RATIO).mean() > 0.98
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark, model):
    long_text = generate_text("long", 20_000)
    rows = [
        (1, f"é token={HEX}; {ACCESS}"),
        (2, f"{long_text} {KEY}"),
        *make_edge_case_rows(10),
    ]
    redacted_df = create_docs_df(spark, rows).select(
        "doc_id", secret_scan.redacted("text", model)
    )
    expected = [
        (1, "é token=<SECRET>; <SECRET>"),
        (2, f"{long_text} <SECRET>"),
        *make_edge_case_rows(10),
    ]
    assert sort_rows(redacted_df.collect()) == sort_rows(expected)


def test_model_learns_from_custom_labelled_samples(spark):
    rows = [
        ("abab" * 50, True),
        ("aabb" * 50, False),
        (None, True),
        ("abab", None),
        ("", False),
    ]
    scores = secret_scan.train_secret_model(
        create_df(spark, SAMPLES_SCHEMA, rows)
    ).score(["ababab", "aabbaa", ""])
    assert scores[0] > scores[2] == 0 > scores[1]


def test_empty_tables(spark):
    model = secret_scan.train_secret_model(create_df(spark, SAMPLES_SCHEMA, []))
    assert model.score([KEY]).tolist() == [0]
    assert secret_scan.find_secrets(create_docs_df(spark, []), model).collect() == []
