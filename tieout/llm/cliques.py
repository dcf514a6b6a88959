"""Find cliques of mutually similar sets by their overlap with a common centre, without pairwise comparisons.

If two sets contain ``a`` and ``b`` of a centre's ``c`` elements, they share at least ``a + b - c``. A set joins the
centre's clique if this lower bound meets the similarity threshold against another set of the same size and overlap.
Summing the inequalities of any two members shows that they also meet the threshold with each other, so a clique's
links can be computed from its member count.

The proof holds for any centre. A poor choice leaves more pairs to compare but does not affect the result.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, col, collect_list, size, struct

from tieout.llm.batches import RaggedArray
from tieout.llm.scaling import broadcast_if_small, with_group_totals
from tieout.runtime import checkpoint


def find_cliques(
    sets: DataFrame, cell_assignments: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return one row per clique member: ``set_id``, ``copies``, ``clique`` and the ``home_cells`` with that centre.

    ``cell_assignments`` lists the candidate sets: ``set_id``, its ``cell``, its ``block`` and the cell's number of
    ``blocks``, each of bounded size. A cell's centre consists of the elements in a majority of its first block's sets.
    The clique id is the hash of the centre, so cells with the same centre get the same id. A set that qualifies for
    several centres is assigned to that of the largest cell.
    """
    candidates = sets.select("set_id", "size", "copies", "shingles").join(
        broadcast_if_small(cell_assignments), "set_id"
    )
    first_blocks = (
        candidates.filter("block = 0")
        .select("cell", "blocks", "shingles")
        .groupBy("cell")
    )
    centres = checkpoint(
        first_blocks.applyInArrow(
            _compute_majority_centre, "cell long, blocks int, centre array<long>"
        )
    )
    centres_by_block = centres.selectExpr(
        "cell",
        "centre",
        "xxhash64(centre) AS clique",
        "explode(sequence(0, blocks - 1)) AS block",
    )

    numerator, denominator = threshold.as_integer_ratio()
    min_overlap = 2 * size(array_intersect("shingles", "centre")).cast("long") - size(
        "centre"
    )
    matches = candidates.join(centres_by_block, ["cell", "block"]).filter(
        min_overlap * (numerator + denominator) >= 2 * numerator * col("size")
    )
    memberships = matches.groupBy("set_id", "copies", "clique").agg(
        F.max("blocks").alias("blocks"), collect_list("cell").alias("home_cells")
    )
    best = memberships.groupBy("set_id", "copies").agg(
        F.max(struct("blocks", "clique", "home_cells")).alias("offer")
    )
    return checkpoint(
        best.select("set_id", "copies", "offer.clique", "offer.home_cells")
    )


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return one row per member of a non-singleton clique.

    ``other`` is the smallest ``set_id`` in the clique, and ``links`` is the total ``copies`` of the remaining members.
    """
    members = cliques.select("set_id", "copies", "clique")
    totals = with_group_totals(
        members,
        ["clique"],
        "set_id",
        other=(F.min, "set_id"),
        everyone=(F.sum, "copies"),
    )
    return totals.selectExpr("set_id", "other", "everyone - copies AS links").filter(
        "links > 0"
    )


def _compute_majority_centre(block: pa.Table) -> pa.Table:
    elements, counts = np.unique(
        RaggedArray.of_lists(block["shingles"]).values, return_counts=True
    )
    centre = pa.array([elements[2 * counts > len(block)]], pa.list_(pa.int64()))
    return block.select(["cell", "blocks"])[:1].append_column("centre", centre)
