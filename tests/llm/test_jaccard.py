from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    mutate_text,
    random_text,
    with_conflicting_columns,
)
from tillstream.llm.jaccard import regions, voronoi
from tillstream.llm.jaccard.join import (
    drop_near_duplicates,
    jaccard_join,
    find_near_duplicate_groups,
)
from tillstream.llm.jaccard.shingles import SimilaritySettings, compute_shingle_sets
from tillstream.session import create_literal_df


def reference_shingle_sets(texts: list[str | None], width: int) -> list[frozenset]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    start_ranges = [
        range(max(len(words) - width + 1, bool(words))) for words in tokenized
    ]
    return [
        frozenset(tuple(words[pos : pos + width]) for pos in starts)
        for words, starts in zip(tokenized, start_ranges)
    ]


def reference_edges(
    shingle_sets: list[frozenset], threshold: float
) -> set[tuple[int, int]]:
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    return {
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= round(100 * threshold) * len(a | b)
    }


def reference_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels


def make_near_duplicate_corpus(seed: int) -> list[str]:
    """Generate clusters near the similarity threshold, a chain of edits, and texts that overlap on one shared passage."""
    passage = random_text(seed, 100)
    chain = [random_text(seed + 1, 120)]
    for step in range(50):
        chain.append(mutate_text(chain[-1], 1 + step % 2, step))
    clustered_texts = [
        mutate_text(random_text(seed + 2 + i % 4, 40 + 50 * (i % 4)), i % 7, i)
        for i in range(120)
    ]
    overlapping_texts = [
        f"{passage} {random_text(seed + 100 + i, i)}" for i in range(40)
    ]
    texts = [
        *chain,
        *clustered_texts,
        *overlapping_texts,
        *(random_text(seed + 500 + i, i) for i in range(1, 20)),
    ]
    random.Random(seed).shuffle(texts)
    return texts


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.8, 0.9, 1.0])
@pytest.mark.parametrize("seed", range(3))
def test_task_local_recursion_misses_no_edges(seed, threshold):
    texts = make_near_duplicate_corpus(seed)
    space = voronoi.ShingleSpace(
        compute_shingle_sets(pa.array(texts), 2), SimilaritySettings(2, threshold)
    )
    expected = reference_edges(reference_shingle_sets(texts, 2), threshold)
    assert {
        (min(pair), max(pair)) for pair in zip(*voronoi.find_all_edges(space))
    } == expected
    assert reference_components(
        len(texts), zip(*voronoi.find_spanning_edges(space))
    ) == reference_components(len(texts), expected)


@pytest.mark.parametrize("radius", [0.01, 0.05, 0.2])
def test_points_within_radius_share_a_cell_in_any_metric_space(radius):
    points = np.random.default_rng(0).random((1200, 2)) * 1.5
    distances = np.minimum(np.abs(points[:, None] - points).sum(axis=2), 1)
    cells = voronoi.assign_cells(distances[:, :8], distances[:8, :8], radius)
    assert (cells @ cells.T)[distances <= radius].all()
    assert cells.sum(axis=0).max() < 0.7 * len(points) and cells.sum() < 1.6 * len(
        points
    )


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [(SimilaritySettings(3, 0.9), 1 << 19), (SimilaritySettings(5, 0.8), 2000)],
)
def test_groups_match_brute_force(spark, similarity, block_shingles):
    long_text = random_text(9, 30_000)
    texts = [
        *make_near_duplicate_corpus(0),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two  words",
        long_text,
        mutate_text(long_text, 100, 0),
    ]
    shingle_sets = reference_shingle_sets(texts, similarity.words)
    components = reference_components(
        len(texts), reference_edges(shingle_sets, similarity.threshold)
    )
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), similarity, block_shingles
    )
    assert sorted(groups_df.collect()) == list(
        zip(itertools.count(), map(len, shingle_sets), components)
    )


def test_edges_and_equivalence_classes_match_brute_force(spark):
    texts = [*make_near_duplicate_corpus(1), None, None]
    shingle_sets = reference_shingle_sets(texts, 3)
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    members_df, edges_df = jaccard_join(
        make_documents(spark, texts), SimilaritySettings(3, 0.9), block_shingles=2000
    )
    assert sorted(members_df.collect()) == list(
        zip(itertools.count(), map(len, shingle_sets), class_ids)
    )
    assert sorted(edges_df.collect()) == sorted(
        pair
        for pair in reference_edges(shingle_sets, 0.9)
        if set(pair) <= set(class_ids)
    )


def test_large_group_preserves_edges_that_depend_on_shared_edits(spark):
    rng = random.Random(0)
    words = random_text(0, 120).split()
    texts = []
    edits = [(rng.randrange(120), f"edit{i}") for i in range(50)]
    for _ in range(500):
        doc_edits = dict(rng.sample(edits, rng.randint(2, 5)))
        texts.append(
            " ".join(doc_edits.get(pos, word) for pos, word in enumerate(words))
        )
    components = reference_components(
        len(texts), reference_edges(reference_shingle_sets(texts, 3), 0.9)
    )
    groups_df = find_near_duplicate_groups(
        make_documents(spark, texts), SimilaritySettings(3, 0.9), block_shingles=20_000
    )
    assert [
        row.component_id for row in sorted(groups_df.collect())
    ] == components and 100 < len(set(components)) < 400


def test_similarity_threshold_is_inclusive(spark):
    words = random_text(0, 200).split()
    texts = [
        " ".join(part)
        for part in (words[:100], words[:90], words[100:], words[100:189])
    ]
    results = collect_by_id(
        find_near_duplicate_groups(
            make_documents(spark, texts), SimilaritySettings(1, 0.9)
        )
    )
    assert [results[doc_id]["component_id"] for doc_id in range(4)] == [0, 0, 2, 3]


def run_single_region_join(spark, work_dir, texts) -> tuple[list[int], list[int]]:
    """Run the join and return the component labels and the sizes of the leaf regions, each joined by one task."""
    shingle_sets = [
        (i, i, shingles)
        for i, shingles in enumerate(
            compute_shingle_sets(pa.array(texts), 3).to_pylist()
        )
    ]
    shingle_sets = create_literal_df(
        spark, shingle_sets, "doc_id long, set_id long, shingles array<long>"
    )
    members_df = shingle_sets.selectExpr(
        "0L AS region", "set_id", "size(shingles) AS size", "0D AS oddness"
    )
    edges_df = regions.RegionJoin(
        SimilaritySettings(3, 0.9), False, block_shingles=10_000
    ).links(members_df, shingle_sets, str(work_dir))
    leaves = (
        spark.read.parquet(f"{work_dir}/leaves").groupBy("region").count().collect()
    )
    return reference_components(len(texts), edges_df.collect()), [
        leaf["count"] for leaf in leaves
    ]


def test_pivots_partition_and_resolve_large_groups_without_pairwise_comparison(
    spark, tmp_path
):
    texts = [mutate_text(random_text(i % 3, 200), 1, i) for i in range(900)]
    components, leaf_sizes = run_single_region_join(spark, tmp_path, texts)
    assert components == [i % 3 for i in range(900)]
    assert (tmp_path / "level-1").exists() and sum(leaf_sizes) < len(texts)


def test_falls_back_to_tiling_when_pivots_cannot_partition_region(spark, tmp_path):
    texts = [mutate_text(random_text(i // 2, 200), 1, i) for i in range(160)]
    components, leaf_sizes = run_single_region_join(spark, tmp_path, texts)
    assert components == [i - i % 2 for i in range(160)] and max(leaf_sizes) < 70


def test_deduplication_keeps_one_document_per_group(spark):
    text = random_text(0, 200)
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 0)),
        (3, mutate_text(text, 1, 0)),
        (9, text.upper()),
        (None, text),
        (None, text),
    ]
    rows += [
        (1, None),
        (2, None),
        (7, random_text(1, 50)),
        (7, random_text(2, 50)),
        (8, random_text(2, 50)),
    ]
    input_df = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string"),
        "component_id",
        "set",
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert rows_of(deduplicated_df.select("doc_id")) == {
        (3,): 1,
        (None,): 2,
        (1,): 1,
        (2,): 1,
        (7,): 2,
    }


@pytest.mark.parametrize("texts", [[], [None, random_text(1, 30), random_text(2, 30)]])
def test_handles_inputs_without_near_duplicates(spark, texts):
    assert sorted(
        find_near_duplicate_groups(make_documents(spark, texts))
        .select("component_id")
        .collect()
    ) == [(doc_id,) for doc_id in range(len(texts))]
