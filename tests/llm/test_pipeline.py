from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    mutate_text,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.queries import read_table
from tillstream.session import create_literal_df
from tillstream.workspace import get_checkpoint_root, write_and_reload

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
CLEAN = {number: random_text(number, 100) for number in range(120)}
# "zorbish" is a synthetic toxic word. The last of these documents has no label.
TOXIC = {number: f"{random_text(number, 60)} zorbish" for number in range(200, 231)}
NO_LANGUAGE = {300: None, 301: "", 302: "12 34 !!", 303: "日本語のテキスト"}
DUPLICATES = {400: CLEAN[1], 401: mutate_text(CLEAN[2], 1, 0), 402: CLEAN[2].upper()}
CONTAMINATED = {500: f"{random_text(500, 80)} {random_text(999, 12)}"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN | TOXIC | NO_LANGUAGE | DUPLICATES | CONTAMINATED
    rows = [
        (
            doc_id,
            text,
            None if doc_id in NO_LANGUAGE else "aa",
            [None, "web"][doc_id % 2],
        )
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, 0) for doc_id in list(CLEAN)[:90]] + [
        (doc_id, 1) for doc_id in list(TOXIC)[:-1]
    ]
    tables = {
        "documents": with_conflicting_columns(
            create_literal_df(spark, rows + rows[:1], DOCUMENT_SCHEMA),
            "toxic",
            "fit",
            "document",
        ),
        "labels": create_literal_df(spark, labels, "doc_id long, toxic int"),
        "benchmark": create_literal_df(
            spark, [(1, random_text(999, 30))], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_filter_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = input_df = read_table(spark, folder, "documents")
    for (name, stage), dropped in zip(
        corpus_pipeline.STAGES, (NO_LANGUAGE, TOXIC, DUPLICATES, CONTAMINATED)
    ):
        ids_before, docs_df = {
            row.doc_id for row in docs_df.collect()
        }, write_and_reload(stage(spark, docs_df, folder), f"{folder}/{name}")
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == ids_before - set(
            dropped
        ), name


def test_drops_text_with_ambiguous_language(spark, folder):
    rows = [
        (1, "aaa aaa cc", "aa", None),
        (2, "bbb bbb cc", "bb", None),
        (3, "cc", None, None),
    ]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, create_literal_df(spark, rows, DOCUMENT_SCHEMA), folder
    )
    assert rows_of(filtered_df.select("doc_id")) == {(1,): 1, (2,): 1}


def test_pipeline_packs_each_clean_document_once(spark, folder, ids_of):
    token_counts_df = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
    assert rows_of(token_counts_df) == {
        (doc_id, len(ids_of(text))): 1 for doc_id, text in CLEAN.items()
    }


def test_cli_writes_sequences_that_reconstruct_clean_documents(
    spark, folder, tmp_path, ids_of
):
    corpus_pipeline.main([folder, str(tmp_path / "sequences")])
    tokens_by_doc = {}
    for sequence in (
        spark.read.parquet(str(tmp_path / "sequences")).orderBy("sequence_id").collect()
    ):
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) == 2048
        for piece in sequence.pieces:
            tokens_by_doc.setdefault(piece.doc_id, []).extend(
                token_ids[piece.offset : piece.offset + piece.length]
            )
    assert tokens_by_doc == {doc_id: ids_of(text) for doc_id, text in CLEAN.items()}


def test_only_current_stage_input_checkpoint_is_retained(spark, folder, monkeypatch):
    checkpoints_per_stage = []

    def list_checkpointed_stages() -> list[str]:
        return [
            path.name.split("-")[1]
            for path in Path(get_checkpoint_root(spark)).glob("stage-*")
        ]

    def passthrough_stage(spark, docs, folder):
        checkpoints_per_stage.append(list_checkpointed_stages())
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough_stage) for name in "abcd"]
    )
    assert (
        corpus_pipeline.run(spark, folder).count()
        == read_table(spark, folder, "documents").count()
    )
    assert (
        checkpoints_per_stage == [[], ["a"], ["b"], ["c"]]
        and list_checkpointed_stages() == []
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_and_edge_case_input(spark, folder, name, stage):
    assert (
        stage(spark, create_literal_df(spark, [], DOCUMENT_SCHEMA), folder).collect()
        == []
    )
    unlabelled_rows = [
        (None, text, None, None)
        for text in [*EDGE_CASE_TEXTS, random_text(0, 50_000)] * 2
    ]
    result_df = stage(
        spark, create_literal_df(spark, unlabelled_rows, DOCUMENT_SCHEMA), folder
    )
    docs_df = result_df.filter("start = 0") if name == "packing" else result_df
    assert docs_df.count() == len(unlabelled_rows) - 8 * (name == "language_id")
