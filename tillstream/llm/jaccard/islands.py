"""Initial partitioning for the join: split the corpus into regions that keep every similar pair together.

Unrelated texts are all at a distance of about 1 from each other, and therefore from any pivot, so nearly
the whole corpus would fall into every replication window. The first split uses prefix filtering instead:
under any global shingle ordering, similar sets must share a shingle in their prefixes (Chaudhuri, Ganti
and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006). This stage only counts
shingles; it does not generate or verify pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.batches import chunk_udf, lengths_to_offsets, concat_ranges, struct
from tillstream.llm.jaccard.shingles import SimilaritySettings, compute_shingle_sets
from tillstream.operators.graph import connected_components
from tillstream.operators.lookup import join_lookup, aggregate_per_key
from tillstream.workspace import write_and_reload

# A neighbourhood (the sets containing a given shingle) is small if it covers at most this fraction of its
# component. Small neighbourhoods are bucketed together to limit the number of regions.
_SMALL_NEIGHBOURHOOD_RATIO = 0.1
_MEMBERS_PER_REGION = 50


def shingle_prefix(
    spark: SparkSession, text: Column, similarity: SimilaritySettings
) -> Column:
    """Return a struct of ``n_shingles``, ``front`` and ``allowance`` for ``find_candidate_ids``.

    ``front`` is the prefix, made of the text's longest shingles. ``allowance`` is the maximum number of
    shingles that can be unique to this prefix if the text is to have a match.
    """
    return chunk_udf(
        spark,
        partial(_compute_prefixes, similarity),
        "n_shingles long, front array<long>, allowance long",
    )(text)


def find_candidate_ids(prefixes: DataFrame) -> DataFrame:
    """Return each ``doc_id`` that may have a match, pruning documents with too many unique prefix shingles."""
    postings = prefixes.select("doc_id", F.explode("front").alias("shingle"))
    doc_id_ranges = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")
    )
    unique_postings = doc_id_ranges.filter("doc_id = last").select(
        "doc_id", F.lit(1).alias("private")
    )
    allowances = prefixes.filter("n_shingles > 0").select("doc_id", "allowance")
    by_document = allowances.unionByName(
        unique_postings, allowMissingColumns=True
    ).groupBy("doc_id")
    # Rows with a duplicate id are indistinguishable here, so they all remain candidates.
    is_candidate = F.expr("count(private) <= max(allowance) OR count(allowance) > 1")
    return (
        by_document.agg(is_candidate.alias("goes_on"))
        .filter("goes_on AND doc_id IS NOT NULL")
        .select("doc_id")
    )


def assign_candidate_regions(
    sets: DataFrame, similarity: SimilaritySettings, max_members: int, folder: str
) -> DataFrame:
    """Return ``region``, ``size`` and ``oddness`` for each set (``set_id``, ``shingles``) that may have a match.

    Shingles are ordered rarest first here, so common boilerplate only connects documents that contain
    little else. ``oddness`` is the fraction of a set's shingles that are rarer than those connecting it to
    the region. Each set gets one region, unless its connected component has more than ``max_members`` sets.
    """
    postings = sets.select(
        "set_id",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    shingle_stats = aggregate_per_key(
        postings,
        ["shingle"],
        "count(*) AS holders",
        "bit_xor(xxhash64(set_id)) AS circle",
    )
    # Shingles with the same neighbourhood (``circle``) are adjacent in the ordering and can be collapsed.
    neighbourhoods = (
        postings.join(shingle_stats.filter("holders > 1"), "shingle")
        .groupBy("set_id", "size", "holders", "circle")
        .count()
    )
    suffix_window = Window.partitionBy("set_id").orderBy(
        F.desc("holders"), F.desc("circle")
    )
    suffix_sizes = neighbourhoods.select(
        "set_id",
        "size",
        "holders",
        "circle",
        F.sum("count").over(suffix_window).alias("onward"),
    )
    ratio = similarity.ratio
    prefixes = write_and_reload(
        suffix_sizes.filter(
            f"onward * {ratio.denominator} >= size * {ratio.numerator}L"
        ),
        f"{folder}/rarest",
    )

    labels = connected_components(
        prefixes.selectExpr("set_id AS source", "circle AS target")
    ).toDF("set_id", "region")
    edges = _split_oversized_components(
        write_and_reload(prefixes.join(labels, "set_id"), f"{folder}/ties"),
        similarity,
        max_members,
        folder,
    )
    return edges.groupBy("region", "set_id", "size").agg(
        F.expr("1 - max(onward) / size AS oddness")
    )


def _split_oversized_components(
    edges: DataFrame, similarity: SimilaritySettings, max_members: int, folder: str
) -> DataFrame:
    """Split oversized components formed by incidental overlap, such as identical edits among many near duplicates.

    Two similar sets only need to be co-located in the region of their rarest shared neighbourhood. Small
    neighbourhoods move to separate regions, and a set-to-neighbourhood edge is pruned if the set's remaining
    suffix is too short to match even the component's smallest member.
    """
    component_stats = edges.groupBy("region").agg(
        F.count_distinct("set_id").alias("members"), F.min("size").alias("least")
    )
    edges = join_lookup(
        edges,
        write_and_reload(
            component_stats.filter(F.col("members") > max_members),
            f"{folder}/huge-islands",
        ),
        "region",
        "left",
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    required_edges = edges.filter(
        f"members IS NULL OR onward * {numerator + denominator} >= (size + least) * {numerator}L"
    )
    subregion_expr = (
        f"xxhash64(region, pmod(circle, ceil(members / {_MEMBERS_PER_REGION})))"
    )
    return required_edges.withColumn(
        "region",
        F.expr(
            f"IF(holders <= members * {_SMALL_NEIGHBOURHOOD_RATIO}, {subregion_expr}, region)"
        ),
    )


def _compute_prefixes(
    similarity: SimilaritySettings, texts: pa.Array
) -> pa.StructArray:
    sets = compute_shingle_sets(texts, similarity.words)
    offsets = sets.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(offsets)
    lengths = (
        sizes - similarity.least_overlap(sizes) + _min_prefix_overlap(similarity, sizes)
    )
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths),
        sets.values.take(concat_ranges(offsets[:-1], lengths)),
    )
    min_overlaps = _min_prefix_overlap(similarity, similarity.least_overlap(sizes))
    return struct(n_shingles=sizes, front=prefixes, allowance=lengths - min_overlaps)


def _min_prefix_overlap(
    similarity: SimilaritySettings, sizes: np.ndarray
) -> np.ndarray:
    """Return how far a prefix extends beyond the number of shingles that a similar set may be missing.

    The prefixes of two similar sets share at least this many shingles, computed for the smaller set.
    """
    overlaps = similarity.least_overlap(sizes)
    return np.minimum(1 + (sizes - overlaps) // 2, overlaps)
