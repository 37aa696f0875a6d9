from __future__ import annotations

import os
from itertools import accumulate, pairwise

import pyarrow as pa
import pyarrow.orc
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.comparing import count_scanned_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm import tokens
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.tokens import TokenEncoder
from tillstream.session import default_settings, create_literal_df


@pytest.mark.parametrize(
    ("file", "end_id"), [("word_bpe_49k.json", 1), ("byte_bpe_50k.json", 70_000)]
)
@pytest.mark.parametrize("remembered_words", [10, 1_000_000])
def test_token_ids_match_tokenizers_library(
    spark, monkeypatch, file, end_id, remembered_words
):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", remembered_words)
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    encoder = TokenEncoder(spark, path, end_id)
    tokenizer = Tokenizer.from_file(path)
    for texts in (
        EDGE_CASE_TEXTS,
        [random_text(1, 3000), *EDGE_CASE_TEXTS],
        [],
        [None],
        [random_text(1, 30)],
        ["a \x01 b\x01"],
    ):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected


def test_token_files_round_trip_documents_in_order(spark, tmp_path, encoder, ids_of):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_text(seed, seed * 7) for seed in range(40)),
        random_text(0, 50_000),
    ]
    rows = [
        (None, "no id"),
        (-5, "twice"),
        (-5, "twice"),
        *((index << 33, text) for index, text in enumerate(texts)),
    ]
    input_df = with_conflicting_columns(
        create_literal_df(spark, rows[::-1], "doc_id long, text string"), "ids", "part"
    )
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(input_df, str(tmp_path / "tokens"), encoder)
    token_ids = [ids_of(text) for _, text in rows]
    starts = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, start, len(doc_tokens), doc_tokens)
        for (doc_id, _), start, doc_tokens in zip(rows, starts, token_ids)
    ]
    assert len(list(tmp_path.glob("tokens/tokens/*.orc"))) > 1
    assert (
        list(
            map(
                tuple,
                read_token_files(spark, str(tmp_path / "tokens"))
                .orderBy("start")
                .collect(),
            )
        )
        == expected
    )


def test_empty_input_round_trips_and_existing_output_is_not_overwritten(
    spark, tmp_path, encoder
):
    write_token_files(make_documents(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(make_documents(spark, ["text"]), str(tmp_path), encoder)


@pytest.fixture(scope="module")
def striped(spark, tmp_path_factory, encoder):
    """Write one multi-stripe ORC file with the even doc IDs below 20,000 and return the output directory."""
    output_dir = tmp_path_factory.mktemp("striped")
    docs_df = spark.range(10_000).selectExpr(
        "id * 2 AS doc_id", "sha1(string(id)) AS text"
    )
    write_token_files(docs_df, str(output_dir), encoder, stripe_bytes=1 << 16)
    return output_dir


def test_stripes_are_read_in_parallel(spark, striped):
    (path,) = striped.glob("tokens/*.orc")
    orc_file = pyarrow.orc.ORCFile(path)
    assert (
        orc_file.nstripes >= 3
        and orc_file.row_index_stride == 1000
        and orc_file.file_version == "0.12"
    )
    with default_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(path.stat().st_size // 4)}
    ):
        partition_counts = (
            read_token_files(spark, str(striped))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        len(partition_counts) >= 3
        and sum(row["count"] for row in partition_counts) == 10_000
    )


def test_indexes_and_bloom_filters_prune_point_lookups(spark, striped):
    tokens_df = read_token_files(spark, str(striped))
    assert (
        tokens_df.filter("doc_id = 5000").count() == 1
        and count_scanned_rows(tokens_df.filter("doc_id = 5000")) <= 1001
    )
    # An odd ID is within a row group's min/max range, so only the Bloom filter can prune it. The one scanned row is part metadata.
    assert count_scanned_rows(tokens_df.filter("doc_id = 5001")) == 1
