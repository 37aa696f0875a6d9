"""Near-duplicate clustering, similarity join and deduplication for documents (``doc_id``, ``text``).

Full texts are compared, and results are exact barring 64-bit shingle hash collisions. Documents with
identical shingle sets form an equivalence class that is joined once. Documents with no words or a null id
never match. Rows with the same id count as one document, with the matches of all its texts. Other columns
are ignored, and empty input produces empty results.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import chunk_udf, struct
from tillstream.llm.jaccard.islands import (
    shingle_prefix,
    assign_candidate_regions,
    find_candidate_ids,
)
from tillstream.llm.jaccard.regions import BLOCK_SHINGLES, RegionJoin
from tillstream.llm.jaccard.shingles import SimilaritySettings, compute_shingle_sets
from tillstream.llm.joins import anti_join_ids, materialize_join_side, semi_join_ids
from tillstream.operators.graph import connected_components
from tillstream.operators.lookup import aggregate_per_key
from tillstream.workspace import (
    materialize,
    generate_unique_path,
    scratch_folder,
    write_and_reload,
)

DEFAULT_SIMILARITY = SimilaritySettings(words=5, threshold=0.8)


class JaccardJoinResult(NamedTuple):
    """Equivalence classes and similar pairs returned by ``jaccard_join``.

    ``members`` has ``doc_id``, ``n_shingles`` and ``class_id``, the smallest id with the same shingle set.
    ``links`` has one row per pair of similar classes, with ``source`` < ``target``.
    """

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the document's connected component, or its own id if unmatched.
    Each task holds about twice ``block_shingles`` shingles, regardless of group size.
    """
    with scratch_folder(documents.sparkSession, "jaccard") as folder:
        sizes, classes, edges = _join(
            documents, RegionJoin(similarity, False, block_shingles), folder
        )
        duplicate_edges = classes.filter("doc_id <> class_id").selectExpr(
            "doc_id AS source", "class_id AS target"
        )
        labels = connected_components(edges.union(duplicate_edges))
        components = labels.join(
            aggregate_per_key(labels, ["component"], "min(node) AS least"), "component"
        )
        groups = sizes.join(components, F.expr("doc_id = node"), "left")
        return materialize(
            groups.selectExpr(
                "doc_id", "n_shingles", "nvl(least, doc_id) AS component_id"
            ),
            "groups",
        )


def jaccard_join(
    documents: DataFrame,
    similarity: SimilaritySettings = DEFAULT_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
) -> JaccardJoinResult:
    """Find all similar pairs of distinct shingle sets. The pair count is quadratic in near-duplicate group size."""
    with scratch_folder(documents.sparkSession, "jaccard") as folder:
        sizes, classes, edges = _join(
            documents, RegionJoin(similarity, True, block_shingles), folder
        )
        members = sizes.join(
            aggregate_per_key(classes, ["doc_id"], "min(class_id) AS class_id"),
            "doc_id",
            "left",
        )
        pairs = edges.selectExpr(
            "least(source, target) AS source", "greatest(source, target) AS target"
        )
        return JaccardJoinResult(
            materialize(
                members.withColumn("class_id", F.coalesce("class_id", "doc_id")),
                "classes",
            ),
            materialize(pairs.filter("source < target").distinct(), "links"),
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the document with the smallest id in each group and deduplicate its rows. All columns are preserved."""
    spark = documents.sparkSession
    groups = find_near_duplicate_groups(documents, similarity)
    id_counts = groups.dropna().groupBy("doc_id", "component_id").count()
    excluded_ids = id_counts.filter("doc_id <> component_id OR count > 1").select(
        "doc_id"
    )
    repeated_ids = id_counts.filter("doc_id = component_id AND count > 1").select(
        "doc_id"
    )
    unique_docs = anti_join_ids(
        documents,
        materialize_join_side(
            excluded_ids, generate_unique_path(spark, "near-duplicates")
        ),
    )
    repeated_ids = materialize_join_side(
        repeated_ids, generate_unique_path(spark, "repeated-ids")
    )
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        semi_join_ids(documents, repeated_ids).dropDuplicates(["doc_id", "text"])
    )


def _join(
    documents: DataFrame, region_join: RegionJoin, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle count, the equivalence classes of candidate documents, and edges between classes."""
    spark = documents.sparkSession
    similarity = region_join.similarity
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    with scratch_folder(spark, "shingle-fronts") as prefixes_folder:
        prefixes = texts.select(
            "doc_id", shingle_prefix(spark, F.col("text"), similarity).alias("set")
        )
        prefixes = write_and_reload(prefixes.select("doc_id", "set.*"), prefixes_folder)
        sizes = write_and_reload(
            prefixes.select("doc_id", "n_shingles"), f"{folder}/sizes"
        )
        texts = semi_join_ids(
            texts,
            materialize_join_side(find_candidate_ids(prefixes), f"{folder}/not-alone"),
        )

    shingle_set_udf = chunk_udf(
        spark,
        partial(_compute_sets_with_digests, similarity),
        "digest binary, shingles array<long>",
    )
    sets = texts.select("doc_id", shingle_set_udf("text").alias("set"))
    sets = write_and_reload(
        sets.select("doc_id", "set.*", F.monotonically_increasing_id().alias("set_id")),
        f"{folder}/sets",
    )
    representatives = sets.groupBy("digest").agg(
        F.expr("min(doc_id) AS class_id"), F.expr("min_by(set_id, doc_id) AS first")
    )
    representatives = write_and_reload(representatives, f"{folder}/digests")
    # Materialize this join separately so that Spark can split the skewed partition of a very large class.
    classes = write_and_reload(
        sets.join(representatives, "digest").select("doc_id", "class_id"),
        f"{folder}/classes",
    )
    distinct_sets = semi_join_ids(
        sets.drop("digest"),
        materialize_join_side(
            representatives.selectExpr("first AS set_id"), f"{folder}/firsts"
        ),
    )
    members = assign_candidate_regions(
        distinct_sets, similarity, region_join.huge_region, folder
    )
    return sizes, classes, region_join.links(members, sets.drop("digest"), folder)


def _compute_sets_with_digests(
    similarity: SimilaritySettings, texts: pa.Array
) -> pa.StructArray:
    sets = compute_shingle_sets(texts, similarity.words)
    digests = [
        xxhash.xxh3_128_digest(shingle_set.values.to_numpy()) for shingle_set in sets
    ]
    return struct(digest=pa.array(digests, pa.binary()), shingles=sets)
