"""End-to-end tests of the built-in jobs and the pipeline against pure-Python references and held-out labels."""

import base64
import hashlib
import zlib
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from lakehaul.llm import queries
from lakehaul.llm.frames import materialize
from lakehaul.llm.packing import TOKENIZER_FILE
from lakehaul.llm.tokenizing import get_tokenizer_path
from tests.llm import (
    test_decontamination,
    test_quality,
    test_secret_scan,
    test_simhash,
    test_substring_dedup,
)
from tests.llm.support import (
    assert_extra_columns_unchanged,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_toxicity import LABELS_SCHEMA, rude
from tests.support import create_arrow_table, index_by_key, to_sorted_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def read_column_by_key(data_dir, table_name, key_column, value_column):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(data_dir):
    return read_column_by_key(data_dir, "documents", "doc_id", "text")


def test_toxicity_predictions_on_held_out_documents(spark, large_data_dir):
    labels = read_column_by_key(large_data_dir, "labels", "doc_id", "toxic")
    rows = index_by_key(queries.toxicity_scores(spark, large_data_dir), "doc_id")
    assert all(row.held_out == (fold(doc_id, 5) == 0) for doc_id, row in rows.items())
    confusion_matrix = Counter(
        (toxic, rows[doc_id].predicted)
        for doc_id, toxic in labels.items()
        if fold(doc_id, 5) == 0
    )
    assert (
        confusion_matrix[1, 1] > 8 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 200 * confusion_matrix[0, 1]
    )


def test_repeated_passages(spark, data_dir, texts):
    expected = []
    for doc_id, spans, deduplicated in test_substring_dedup.brute_force_dedup(
        list(texts.items()), 200
    ):
        size = len(texts[doc_id].encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(deduplicated),
                len(spans),
                hashlib.sha256(deduplicated).hexdigest(),
            )
        )
    assert to_sorted_tuples(queries.repeated_passages(spark, data_dir)) == sorted(
        expected
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, data_dir, texts
):
    tokens_by_doc = {
        doc_id: [*text.encode().lower().split(), b""] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if fold(doc_id, 7) != 2
        for token in tokens
    )
    rows = index_by_key(queries.language_model_scores(spark, data_dir), "doc_id")
    total = counts.total()
    for doc_id, tokens in tokens_by_doc.items():
        train_counts = np.array([counts[token] for token in tokens])
        base_score = np.log10((train_counts + 1) / (total + len(counts) + 1)).sum()
        assert rows[doc_id][1:6] == (
            fold(doc_id, 7) == 2,
            len(tokens),
            (train_counts > 0).sum(),
            total,
            pytest.approx(base_score),
        )
    assert sum(row.score - row.base_score for row in rows.values() if row.held_out) > 0


def test_language_predictions_on_held_out_documents(spark, data_dir):
    languages = read_column_by_key(data_dir, "documents", "doc_id", "lang")
    rows = index_by_key(queries.language_predictions(spark, data_dir), "doc_id")
    held_out_ids = {doc_id for doc_id in languages if fold(doc_id, 4) == 2}
    assert set(rows) == set(languages)
    assert all(row.held_out == (doc_id in held_out_ids) for doc_id, row in rows.items())
    assert (
        np.mean(
            [rows[doc_id].lang_pred == languages[doc_id] for doc_id in held_out_ids]
        )
        > 0.98
    )


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER_FILE))
    pieces = queries.packed_pieces(spark, data_dir).orderBy("doc_id", "start").collect()
    assert {piece.doc_id for piece in pieces} == set(texts)
    for doc_id, doc_pieces in groupby(pieces, lambda piece: piece.doc_id):
        ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 1], "<u4"
        )
        start = 0
        for piece in doc_pieces:
            assert piece[1:5] == (
                start,
                piece.length,
                zlib.crc32(ids[start : start + piece.length]),
                len(ids),
            )
            start += piece.length
        assert start == len(ids)
    assert max(piece.offset + piece.length for piece in pieces) <= 2048
    assert sum(piece.length for piece in pieces) > 0.97 * 2048 * len(
        {piece.sequence_id for piece in pieces}
    )


def test_secret_findings(spark, data_dir, texts):
    rows = index_by_key(queries.secret_findings(spark, data_dir), "doc_id")
    for doc_id, text in texts.items():
        matches = test_secret_scan.find_spans_with_regex(text, group=0)
        kind_counts = Counter(kind for kind, _, _ in matches)
        spans = [":".join(map(str, span)) for span in matches]
        assert rows[doc_id][1:5] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            sha256(",".join(spans)),
        )
        assert set(spans) <= set(rows[doc_id].spans.split(","))


def test_secret_findings_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are fake test values.
    cases = {
        f'📁é Token = "{test_secret_scan.HEX}"': (1, 0, 1, "assign:3:36,hex:12:36"),
        f"my_apikey:{test_secret_scan.ACCESS}": (1, 1, 0, "assign:3:30,access:10:30"),
        "API_KEY:abcde passwd='abcdef'": (1, 0, 0, "assign:14:28"),
        None: (0, 0, 0, ""),
    }
    pq.write_table(
        create_arrow_table(DOCUMENTS_SCHEMA, list(enumerate(cases))),
        tmp_path / "documents.parquet",
    )
    assert to_sorted_tuples(queries.secret_findings(spark, str(tmp_path))) == [
        (doc_id, *counts, sha256(spans), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]


def test_quality_verdicts(spark, data_dir, texts):
    rows = index_by_key(queries.quality_verdicts(spark, data_dir), "doc_id")
    for doc_id, text in texts.items():
        counts = test_quality.brute_force_counts(text)
        assert rows[doc_id][1:7] == (
            *counts,
            counts[0] < 20 or 100 * counts[4] > 30 * counts[0],
        )
        assert not (rows[doc_id].base_failed and rows[doc_id].kept)
    labels = read_column_by_key(data_dir, "labels", "doc_id", "quality")
    assert (
        np.mean([rows[doc_id].kept == label for doc_id, label in labels.items()]) > 0.95
    )


def test_benchmark_contamination(spark, data_dir, texts):
    items = read_column_by_key(data_dir, "benchmark", "item_id", "text").items()
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            sha256(",".join(item_ids)),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in test_decontamination.brute_force_contamination(
            texts.items(), items
        )
    ]
    assert to_sorted_tuples(queries.benchmark_contamination(spark, data_dir)) == sorted(
        expected
    )


def test_archived_pages(spark, data_dir):
    expected, first_id_by_html = [], {}
    for page_id, html in sorted(
        read_column_by_key(data_dir, "pages", "page_id", "html").items()
    ):
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        record = (
            ("revisit", first_id_by_html[html])
            if html in first_id_by_html
            else ("response", None)
        )
        expected.append((page_id, len(html.encode()), digest, *record))
        first_id_by_html.setdefault(html, page_id)
    assert to_sorted_tuples(queries.archived_pages(spark, data_dir)) == expected


def test_near_duplicates(spark, data_dir, texts):
    clusters = test_simhash.brute_force_clusters(texts.items())
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in clusters
    ]
    assert to_sorted_tuples(queries.near_duplicates(spark, data_dir)) == sorted(
        expected
    )


def write_corpus(corpus_dir, labels, items):
    tables = {"documents": (DOCUMENTS_SCHEMA, []), "labels": (LABELS_SCHEMA, labels)}
    for name, (schema, rows) in (
        tables | {"benchmark": (test_decontamination.BENCHMARK_SCHEMA, items)}
    ).items():
        pq.write_table(create_arrow_table(schema, rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_pipeline_stage_removes_only_its_target_rows(spark, tmp_path):
    question = generate_text("question", 20)
    original = generate_text("original", 3_000)
    secret_context = generate_text("leak", 30)
    rows = [
        (doc_id, rude(doc_id) if doc_id < 40 else generate_text(doc_id, 30))
        for doc_id in range(160)
    ]
    rows += [
        (200, original),
        (201, original.upper()),
        (202, f"{original} more"),
        (203, f"So: {question}"),
    ]
    rows += [
        (204, f"{secret_context} {test_secret_scan.KEY}"),
        (205, rude(205)),
        *make_edge_case_rows(),
    ]
    corpus_dir = write_corpus(
        tmp_path, [(doc_id, int(doc_id < 40)) for doc_id in range(160)], [(1, question)]
    )
    docs_df = create_docs_df(
        spark,
        [(doc_id, text, None, None, -1) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )

    removed_ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus_dir), name)
        assert docs_df.dtypes == input_df.dtypes
        removed_counts = Counter(to_sorted_tuples(input_df, "doc_id")) - Counter(
            to_sorted_tuples(docs_df, "doc_id")
        )
        removed_ids_per_stage.append({doc_id for (doc_id,) in removed_counts})
    assert removed_ids_per_stage == [
        {*range(40), 205},
        {201, 202, 9002, 9003, 9007, None},
        {203},
        set(),
    ]
    changed_df = docs_df.filter("n_chars <> -1")
    assert to_sorted_tuples(changed_df, "doc_id", "text", "n_chars") == [
        (204, f"{secret_context} <SECRET>", len(secret_context) + 9)
    ]
    assert_extra_columns_unchanged(docs_df)
    pieces_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir)
    assert to_sorted_tuples(
        pieces_df.filter("start = 0"), "doc_id"
    ) == to_sorted_tuples(docs_df, "doc_id")


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
