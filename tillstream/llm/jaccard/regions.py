"""Recursive partitioning of regions that are too large for one task.

Members of an oversized region are compared with its pivots in blocks, and its Voronoi cells become the
next level's regions (Silva and Reed, "Exploiting MapReduce-based similarity joins", 2012). A region that
pivots cannot split falls back to an exact join over tiles (pairs of blocks). Only ids pass between levels.

When only connected components are needed, members that match the largest component of pivots are marked
``settled`` and are not compared with each other. A very large near-duplicate group then costs about one pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.batches import lengths_to_offsets
from tillstream.llm.jaccard import voronoi
from tillstream.llm.jaccard.shingles import SimilaritySettings
from tillstream.llm.joins import materialize_join_side
from tillstream.operators.lookup import join_lookup
from tillstream.workspace import write_and_reload, write_and_collect_metrics

BLOCK_SHINGLES = 1 << 19
# Fixed overhead per set, in shingles, so that the row count of a block is bounded too.
_ROW_WEIGHT = 256
_MAX_DEPTH = 8
_MEMBER_COLUMNS = ("region", "set_id", "size", "oddness")
_PIVOT_RESULT_SCHEMA = (
    "region long, set_id long, size int, oddness double, doc_id long, "
    "partners array<long>, cells array<long>, settled boolean"
)


@dataclass(frozen=True)
class RegionJoin:
    """Finds all similar pairs within regions if ``every_link``, otherwise enough to preserve connected components."""

    similarity: SimilaritySettings
    every_link: bool
    block_shingles: int = BLOCK_SHINGLES

    @property
    def huge_region(self) -> int:
        """The member count above which a region would need tiling even with the smallest sets."""
        return 2 * self.block_shingles // _ROW_WEIGHT

    def links(self, members: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
        """Return (``source``, ``target``) edges by the ``doc_id`` of ``sets``, staging intermediates in ``folder``."""
        edges, leaves = [], []
        for level in range(_MAX_DEPTH + 1):
            level_folder = f"{folder}/level-{level}"
            members = write_and_reload(
                members.select(*_MEMBER_COLUMNS), f"{level_folder}/members"
            )
            oversized = members.groupBy("region").agg(
                F.expr(f"{self._blocks()} AS blocks"), F.max("size").alias("most")
            )
            oversized, (num_oversized,) = write_and_collect_metrics(
                oversized.filter("blocks > 2"), f"{level_folder}/large", "count(*)"
            )
            with_block_counts = join_lookup(members, oversized, "region", "left")
            leaves.append(
                with_block_counts.filter("blocks IS NULL").select(
                    "region", "set_id", "oddness"
                )
            )
            if not num_oversized:
                break
            pivot_results = write_and_reload(
                self._measured(
                    with_block_counts.filter("blocks IS NOT NULL"), sets, level_folder
                ),
                f"{level_folder}/measured",
            )
            edges.append(
                pivot_results.selectExpr(
                    "doc_id AS source", "explode(partners) AS target"
                )
            )
            members, tiles = self._divided(
                pivot_results.filter("size(cells) > 0"),
                level < _MAX_DEPTH,
                level_folder,
            )
            leaves.append(tiles)

        regions = sets.join(
            materialize_join_side(reduce(DataFrame.union, leaves), f"{folder}/leaves"),
            "set_id",
        ).groupBy("region")
        edges.append(
            regions.applyInArrow(
                lambda rows: self._join(rows), "source long, target long"
            )
        )
        return reduce(DataFrame.union, edges)

    def _blocks(self, condition: str = "true") -> str:
        """Build a SQL aggregate counting the blocks needed by members matching ``condition``, at most one each."""
        weight = f"least(size + {_ROW_WEIGHT}, {self.block_shingles})"
        return f"ceil(sum(IF({condition}, {weight}, 0)) / {self.block_shingles})"

    def _measured(self, members: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
        """Return each member with its matching pivots (``partners``) and its ``cells``. Pivots have no cells."""
        # The member with the lowest ``oddness`` in each hash bucket is a pivot. Pivots fill about half a block.
        num_pivots = f"greatest({voronoi.NUM_PIVOTS}, {self.block_shingles // 2} DIV (most + {_ROW_WEIGHT}))"
        buckets = members.groupBy(
            "region", "blocks", F.expr(f"pmod(xxhash64(region, set_id), {num_pivots})")
        )
        pivots = buckets.agg(F.expr("min(struct(oddness, set_id, size)) AS pivot"))
        pivots = pivots.selectExpr(
            "region",
            "pivot.*",
            "explode(sequence(0, blocks - 1)) AS block",
            "true AS is_pivot",
        )
        block_members = members.selectExpr(
            *_MEMBER_COLUMNS,
            "pmod(xxhash64(set_id), blocks) AS block",
            "false AS is_pivot",
        )
        blocks = sets.join(
            materialize_join_side(
                block_members.unionByName(pivots), f"{folder}/blocks"
            ),
            "set_id",
        )
        return blocks.groupBy("region", "block").applyInArrow(
            lambda rows: self._measure(rows), _PIVOT_RESULT_SCHEMA
        )

    def _divided(
        self, pivot_results: DataFrame, allow_split: bool, folder: str
    ) -> tuple[DataFrame, DataFrame]:
        """Return the members of the next level's regions, and the tile assignments for regions that are not split."""
        # Cell -1 is a sentinel for the whole region. ``work`` counts the pairs with a member that is not settled.
        cell_members = pivot_results.withColumn(
            "cell", F.explode(F.array_append("cells", F.lit(-1).cast("long")))
        )
        cell_costs = cell_members.groupBy("region", "cell").agg(
            F.expr("double(count_if(NOT settled)) * count(*) AS work"),
            F.expr(f"{self._blocks('NOT settled')} AS open_blocks"),
            F.expr(f"{self._blocks('settled')} AS settled_blocks"),
        )
        split_reduces_cost = (
            f"sum(IF(cell < 0, 0, work)) <= {voronoi.MAX_SPLIT_RATIO} * max(work)"
        )
        plans = cell_costs.groupBy("region").agg(
            F.expr(
                f"{allow_split} AND max(open_blocks) > 1 AND {split_reduces_cost} AS split"
            ),
            F.expr("collect_list(IF(work > 0, cell, NULL)) AS open_cells"),
            F.expr("max(open_blocks) AS open_blocks"),
            F.expr("max(settled_blocks) AS settled_blocks"),
        )
        with_plans = join_lookup(
            pivot_results,
            write_and_reload(plans.filter("open_blocks > 0"), f"{folder}/plans"),
            "region",
        )

        children = with_plans.filter("split").withColumn(
            "cell", F.explode(F.array_intersect("cells", "open_cells"))
        )
        block_expr = "IF(settled, open_blocks + pmod(hash(set_id), settled_blocks), pmod(hash(set_id), open_blocks))"
        other_blocks_expr = (
            "sequence(0, open_blocks + IF(settled, 0, settled_blocks) - 1)"
        )
        block_pairs = with_plans.filter("NOT split").selectExpr(
            "*", f"{block_expr} AS block", f"explode({other_blocks_expr}) AS other"
        )
        tiles = block_pairs.filter(
            "block <> other OR open_blocks + settled_blocks = 1"
        ).selectExpr(
            "xxhash64(region, least(block, other), greatest(block, other)) AS region",
            "set_id",
            "oddness",
        )
        return children.withColumn("region", F.xxhash64("region", "cell")), tiles

    def _measure(self, block: pa.Table) -> pa.Table:
        block = block.sort_by(
            [
                ("is_pivot", "descending"),
                ("oddness", "ascending"),
                ("set_id", "ascending"),
            ]
        )
        num_pivots = int(block["is_pivot"].to_numpy().sum())
        set_ids = block["set_id"].to_numpy()
        space = voronoi.ShingleSpace(
            block["shingles"].combine_chunks(), self.similarity
        )
        distances, is_match = space.measure(
            np.arange(len(block)), np.arange(num_pivots)
        )
        cells = voronoi.assign_cells(
            distances[num_pivots:], distances[:num_pivots], self.similarity.radius
        )
        cells[np.isin(set_ids[num_pivots:], set_ids[:num_pivots])] = False
        pivot_edges, is_settled = (
            (is_match, np.zeros(len(block), bool))
            if self.every_link
            else _collapse_pivot_edges(is_match)
        )
        columns = {
            name: block[name][num_pivots:] for name in (*_MEMBER_COLUMNS, "doc_id")
        }
        columns["partners"] = _select_by_mask(
            block["doc_id"].to_numpy(), pivot_edges[num_pivots:]
        )
        columns["cells"] = _select_by_mask(np.arange(cells.shape[1]), cells)
        columns["settled"] = is_settled[num_pivots:]
        return pa.table(columns)

    def _join(self, region: pa.Table) -> pa.Table:
        region = region.sort_by("oddness")
        space = voronoi.ShingleSpace(
            region["shingles"].combine_chunks(), self.similarity
        )
        sources, targets = (
            voronoi.find_all_edges(space)
            if self.every_link
            else voronoi.find_spanning_edges(space)
        )
        return pa.table(
            {
                "source": region["doc_id"].take(sources),
                "target": region["doc_id"].take(targets),
            }
        )


def _collapse_pivot_edges(is_match: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each member's pivot edges to one per pivot component, pointing at that component's first pivot.

    Also return a mask of the members with an edge to the largest component.
    """
    roots = np.arange(is_match.shape[1])
    voronoi.union_components(roots, *np.nonzero(is_match[: len(roots)]))
    root_edges, (members, pivots) = np.zeros_like(is_match), np.nonzero(is_match)
    root_edges[members, roots[pivots]] = True
    return root_edges, root_edges[:, np.bincount(roots).argmax()]


def _select_by_mask(values: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Return one list per row of ``mask``, containing the ``values`` at its true columns."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(mask.sum(axis=1)), values[np.nonzero(mask)[1]]
    )
