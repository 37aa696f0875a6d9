"""Validate queries on a typical corpus against reference SQL, the tokenizers library or held-out labels."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import collect_by_id
from tillstream.llm import queries, statements
from tillstream.llm.toxicity import fit_severity_model, grade_severity


@pytest.fixture(scope="module")
def stored(corpus) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{corpus}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.benchmark_overlap, statements.BENCHMARK_OVERLAP_SQL),
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
    ],
    ids=["urls", "benchmark", "near_duplicates"],
)
def test_query_matches_reference_sql(spark, corpus, query, statement):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{corpus}/{name}.parquet')"
        )
    assert_same_rows(
        query(spark, corpus).toArrow(), pa.table(connection.sql(statement))
    )


def test_token_files_contain_every_document(spark, corpus, stored, ids_of):
    token_ids = [ids_of(row["text"]) for row in stored.values()]
    expected = zip(
        stored,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        map(checksum, token_ids),
    )
    assert sorted(queries.token_file_contents(spark, corpus).collect()) == list(
        expected
    )


def test_packed_pieces_cover_every_document_without_gaps(spark, corpus, stored, ids_of):
    tokens_by_doc = {doc_id: ids_of(row["text"]) for doc_id, row in stored.items()}
    packed_counts = Counter()
    position = 0
    for piece in (
        queries.packed_pieces(spark, corpus).orderBy("sequence_id", "offset").collect()
    ):
        doc_tokens = tokens_by_doc[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(doc_tokens),
        )
        assert piece.ids_crc32 == checksum(
            doc_tokens[piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
        position += piece.length
    assert packed_counts == {
        doc_id: len(doc_tokens) for doc_id, doc_tokens in tokens_by_doc.items()
    }


def test_shard_assignment_is_balanced_and_reports_sizes_and_checksums(
    spark, corpus, stored
):
    assignments = collect_by_id(queries.shard_assignment(spark, corpus))
    for doc_id, row in stored.items():
        content = (row["text"] or "").encode()
        assert (assignments[doc_id]["size"], assignments[doc_id]["text_crc32"]) == (
            len(content) + 1,
            zlib.crc32(content),
        )
    assert Counter(row["shard"] for row in assignments.values()) == dict.fromkeys(
        range(8), len(stored) // 8
    )


def test_held_out_language_accuracy(spark, corpus, stored):
    predictions = collect_by_id(queries.document_languages(spark, corpus))
    held_out_ids = {
        doc_id for doc_id in stored if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    assert {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    } == held_out_ids
    assert (
        np.mean(
            [
                predictions[doc_id]["lang_pred"] == stored[doc_id]["lang"]
                for doc_id in held_out_ids
            ]
        )
        >= 0.99
    )


def test_held_out_toxicity_recall_and_false_positive_rate(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    docs_df = queries.read_table(spark, corpus_dir, "documents")
    labels_df = queries.read_severity_labels(spark, corpus_dir)
    model = fit_severity_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    held_out_df = docs_df.join(
        labels_df.filter("doc_id % 4 = 0").toDF("doc_id", "truth"), "doc_id"
    )
    confusion = Counter(
        map(
            tuple, grade_severity(held_out_df, model).select("truth", "toxic").collect()
        )
    )
    recall, false_positive_rate = (
        confusion[label, True] / (confusion[label, True] + confusion[label, False])
        for label in (1, 0)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.005
