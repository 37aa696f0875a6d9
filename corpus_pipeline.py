"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory containing the
labels and benchmark tables. All stages except the last preserve the input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.jaccard.join import drop_near_duplicates
from tillstream.llm.language import identify_language, fit_language_profiles
from tillstream.llm.packing import assemble_sequences, pack_documents
from tillstream.llm.queries import load_corpus_encoder, read_table, read_severity_labels
from tillstream.llm.toxicity import fit_severity_model, grade_severity
from tillstream.session import build_session
from tillstream.workspace import generate_unique_path, scratch_folder, write_and_reload

# Profile fit is above 0.5 for text in a known language and near zero for text in a different script.
MIN_LANGUAGE_FIT = 0.1
# Below this margin over the second-best language, a text is too short or too mixed to classify.
MIN_LANGUAGE_MARGIN = 0.05


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters, match no language profile, or match two about equally well.

    Profiles are fitted from the documents' language labels. Without labels, only the first rule applies.
    """
    profiles = fit_language_profiles(docs)
    if not profiles.grams:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    scored_df = identify_language(_nest_document(docs), profiles)
    is_known = (F.col("fit") >= MIN_LANGUAGE_FIT) & (
        F.col("score") >= MIN_LANGUAGE_MARGIN
    )
    return scored_df.filter(is_known).select("document.*")


def keep_inoffensive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted severity grade is above clean."""
    scored_df = grade_severity(
        _nest_document(docs),
        fit_severity_model(docs, read_severity_labels(spark, sf_dir)),
    )
    return scored_df.filter("NOT toxic").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest id per group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequence pieces. Each sequence has the filtered corpus's source mixture."""
    return pack_documents(docs, load_corpus_encoder(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", keep_inoffensive),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output to shared storage.

    A stage's output is deleted as soon as the next one is written, so at most two are stored at a time.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filters, (last_name, last_stage) = STAGES
    with ExitStack() as cleanup_stack:
        for name, stage in filters:
            with cleanup_stack.pop_all():
                stage_dir = cleanup_stack.enter_context(
                    scratch_folder(spark, f"stage-{name}")
                )
                docs = write_and_reload(stage(spark, docs, sf_dir), stage_dir)
        return write_and_reload(
            last_stage(spark, docs, sf_dir), generate_unique_path(spark, last_name)
        )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn a corpus folder into padded training sequences."
    )
    parser.add_argument(
        "corpus", help="folder of the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    assemble_sequences(
        run(build_session("corpus-pipeline"), args.corpus)
    ).write.parquet(args.output)


def _nest_document(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in ``document``, so operators cannot overwrite the input columns."""
    return docs.select("text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
