"""Queries that apply the operators to a corpus folder of Parquet tables: documents, labels, benchmark and pages."""

from __future__ import annotations

import os
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.batches import limit_arrow_batch_size
from tillstream.llm.decontamination import find_contamination
from tillstream.llm.jaccard.join import find_near_duplicate_groups
from tillstream.llm.jaccard.shingles import SimilaritySettings
from tillstream.llm.language import identify_language, fit_language_profiles
from tillstream.llm.packing import pack_documents
from tillstream.llm.sharding import assign_shards
from tillstream.llm.token_files import read_token_files, write_token_files
from tillstream.llm.tokens import TokenEncoder
from tillstream.llm.toxicity import fit_severity_model, grade_severity
from tillstream.llm.urls import ALLOW, BLOCK, RULES_SCHEMA, classify_urls
from tillstream.session import create_literal_df
from tillstream.workspace import materialize, generate_unique_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
NUM_SHARDS = 8
# The crawl's URL policy: host, path and verdict.
URL_RULES = [
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_severity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the document labels, using the ``toxic`` value as the grade."""
    return read_table(spark, folder, "labels").select(
        "doc_id", F.col("toxic").alias("grade")
    )


def load_corpus_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TokenEncoder:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return TokenEncoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        EOS_TOKEN_ID,
    )


def document_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's expected severity and grade with a model fitted on the labelled documents."""
    documents = read_table(spark, folder, "documents")
    model = fit_severity_model(documents, read_severity_labels(spark, folder))
    return grade_severity(documents, model).select(
        "doc_id", "expected_severity", "grade", "toxic"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences that follow the corpus's source mixture and return each piece's position."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"),
        load_corpus_encoder(spark, tokenizer_dir),
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's verdict under ``URL_RULES``. Pages that match no rule are allowed."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return classify_urls(pages, create_literal_df(spark, URL_RULES, RULES_SCHEMA)).drop(
        "url"
    )


def token_file_contents(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all tokens to ORC, then read them back and return each document's offset, length and checksum."""
    output_path = generate_unique_path(spark, "token-files")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        load_corpus_encoder(spark, tokenizer_dir),
    )
    checksum = F.arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    contents = read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )
    with limit_arrow_batch_size(spark):
        return materialize(contents, "token-file-contents")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count, with no resharding."""
    doc_metadata = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "source",
        "octet_length(coalesce(text, '')) + 1L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    return assign_shards(doc_metadata, NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items match."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"),
        SimilaritySettings(words=3, threshold=0.9),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out of training for evaluation."""
    held_out = F.expr("crc32(binary(string(doc_id))) % 3 <=> 1")
    documents = read_table(spark, folder, "documents").withColumn("held_out", held_out)
    profiles = fit_language_profiles(documents.filter("NOT held_out"))
    return identify_language(documents, profiles).select(
        "doc_id", "held_out", "lang_pred", "score", "fit"
    )


def _compute_checksums(ids: pa.Array) -> pa.Array:
    return pa.array(
        [zlib.crc32(token_ids.values.to_numpy().astype("<u4")) for token_ids in ids],
        pa.int64(),
    )
