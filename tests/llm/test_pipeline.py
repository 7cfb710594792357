"""Tests for each corpus pipeline stage. The low-quality texts and the credential are synthetic."""

import numpy as np
import pytest
from pyspark.errors import PySparkException

import corpus_pipeline
from orderlens.llm.queries import load_packing_encoder
from orderlens.llm.secret_scan import REDACTION
from orderlens.sources.filesystem import exists
from orderlens.sources.scratch import materialize
from tests.llm import corpus


def test_each_stage_applies_and_preserves_clean_documents(spark):
    langs = ["aa", "bb"] * 25
    clean_texts = [corpus.prose(seed, 700, lang) for seed, lang in enumerate(langs)]
    clean_texts[0], token = (
        corpus.make_long_text(),
        "9c1185a5c5e9fc54612808977ee8f548b2258d31",
    )
    edge_cases = {
        50: (f'{corpus.prose(50, 400)} token = "{token}"', "aa"),
        51: (corpus.prose(51, 300, "bb"), None),
        60: (None, "aa"),
        61: ("", None),
        62: ("1234 5678", "aa"),
        70: ("Kalo mika.", "aa"),
        71: (corpus.prose(71).replace(" ", "$$$ "), "aa"),
        80: (clean_texts[2], "aa"),
        81: (clean_texts[4] + " Ka.", "aa"),
        6: (clean_texts[6], "aa"),
        None: (clean_texts[8], "aa"),
    }
    edge_case_texts, edge_case_langs = zip(*edge_cases.values())
    ids = [*range(50), *edge_cases]
    docs = corpus.with_conflicting_columns(
        corpus.make_documents(
            spark, [*clean_texts, *edge_case_texts], [*langs, *edge_case_langs], ids
        )
    )
    expected_dtypes = docs.dtypes
    dropped_ids_by_stage = [[60, 61, 62], [70, 71], [80, 81, 6, None], []]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        docs = materialize(stage(spark, docs, ""))
        for doc_id in dropped_ids:
            ids.remove(doc_id)
        assert docs.dtypes == expected_dtypes
        assert sorted((row.doc_id for row in docs.collect()), key=str) == sorted(
            ids, key=str
        )

    rows = sorted(docs.collect())
    expected_texts = [
        *clean_texts,
        edge_cases[50][0].replace(token, REDACTION),
        edge_cases[51][0],
    ]
    assert [(row.text, row.n_chars) for row in rows] == [
        (text, len(text)) for text in expected_texts
    ]
    assert [row.lang for row in rows] == [*langs, "aa", "bb"]
    assert {value for row in rows for value in row[5:]} == {"mine"}

    pieces = sorted(corpus_pipeline.STAGES[-1][1](spark, docs, "").collect())
    encoded = load_packing_encoder(spark).encode([*map(str.encode, expected_texts)])
    eos_bytes = np.array(1, "<u4").tobytes()
    assert b"".join(piece.ids for piece in pieces) == eos_bytes.join([*encoded, b""])


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    corpus.make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages, intermediate_files = [], []

    def make_filter_stage(condition: str):
        def stage(spark, docs, sf_dir):
            started_stages.append(condition)
            materialized_df = materialize(docs)
            intermediate_files.extend(materialized_df.inputFiles())
            return materialized_df.filter(condition)

        return stage

    def run_pipeline(*conditions: str) -> list[int]:
        stages = [
            (f"stage_{i}", make_filter_stage(condition))
            for i, condition in enumerate(conditions)
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
        return sorted(row.doc_id for row in result_df.collect())

    corpus.make_documents(spark, "abcd").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    failing_condition = "assert_true(doc_id < 3) IS NULL"
    with pytest.raises(PySparkException):
        run_pipeline("doc_id > 0", failing_condition)
    assert run_pipeline("doc_id > 0", "doc_id != 2") == [1, 3]
    assert started_stages == ["doc_id > 0", failing_condition, "doc_id != 2"]
    assert intermediate_files and not any(
        exists(spark, path) for path in intermediate_files
    )
