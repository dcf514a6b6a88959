"""Near-duplicate detection: link documents by word-shingle similarity and group them into connected components."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tieout.llm.scaling import broadcast_if_small, with_group_totals
from tieout.llm.set_join import SETS_PER_BLOCK, find_similar_sets
from tieout.llm.shingles import build_shingle_sets
from tieout.operators.components import connected_components
from tieout.operators.lookup import Lookup
from tieout.runtime import checkpoint


def near_duplicate_groups(
    docs: DataFrame,
    *,
    width: int = 5,
    similarity: float = 0.8,
    boundary: int | None = None,
    block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingle set holds its distinct ``width``-word n-grams, with A-Z lower-cased; a shorter text is a single
    shingle. Two documents are linked when the Jaccard similarity of their sets is at least ``similarity``.
    ``component_id`` is the smallest id in the connected component. Candidates are never sampled or capped; shingles
    are compared by 64-bit hash. ``boundary`` and ``block`` tune the join (see ``set_join``) and do not affect results.

    A text that is null or has no words has an empty set and no links. Rows with a null ``doc_id`` are dropped. Rows
    with the same id count as one document; if their texts differ, the one with the lowest hash is used. Other columns
    are not read.
    """
    threshold = Fraction(similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1:
        raise ValueError("similarity must be above 0 and at most 1")
    members, candidates = build_shingle_sets(docs, width, threshold)
    equivalent_sets = _group_equivalent_sets(members, candidates, threshold)
    representative_ids = equivalent_sets.filter("set_id = twin_id").selectExpr(
        "set_id", "twin_copies AS copies"
    )
    representatives = checkpoint(
        candidates.drop("digest").join(broadcast_if_small(representative_ids), "set_id")
    )
    components = _resolve_components(
        checkpoint(find_similar_sets(representatives, threshold, boundary, block))
    )

    # Equivalent sets that do not match each other are still connected through any set their representative matches.
    linked = components.attach(
        equivalent_sets, {"set_id": "twin_id"}, "component_id", "links"
    ).filter("mutual OR links > 0")
    set_components = linked.selectExpr(
        "set_id",
        "coalesce(component_id, twin_id) AS component_id",
        "coalesce(links, 0) + if(mutual, twin_copies - copies, 0) AS links",
    )
    doc_components = Lookup.of(set_components).attach(
        members, ["set_id"], "component_id", "links"
    )
    return doc_components.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, set_id) AS component_id",
        "copies - 1 + coalesce(links, 0) AS n_links",
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, preserving all columns.

    Rows with a null ``doc_id`` are kept. Rows with the same id are kept or dropped together.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, **options)
        .filter("doc_id != component_id")
        .select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti").select(
        docs["*"]
    )


def _group_equivalent_sets(
    members: DataFrame, candidates: DataFrame, threshold: Fraction
) -> DataFrame:
    """Group equal-sized sets that differ only in shingles unique to each set, such as pages from one template.

    Equivalent sets have the same overlap with every other set, so one representative, ``twin_id``, is joined on behalf
    of all ``twin_copies`` documents. ``mutual`` indicates whether the sets match each other. The join cost of a
    template is therefore independent of its page count.
    """
    n_shared = size("shingles").cast("long")
    is_mutual = (
        n_shared * threshold.denominator
        >= (2 * col("size") - n_shared) * threshold.numerator
    )
    sets = candidates.select("set_id", "size", "digest", is_mutual.alias("mutual"))
    with_copies = sets.join(
        members.filter("doc_id = set_id").select("set_id", "copies"), "set_id"
    )
    totals = {"twin_id": (F.min, "set_id"), "twin_copies": (F.sum, "copies")}
    return checkpoint(
        with_group_totals(
            checkpoint(with_copies), ["size", "digest"], "set_id", **totals
        )
    )


def _resolve_components(matches: DataFrame) -> Lookup:
    """Map each linked ``set_id`` to the smallest id in its connected component and its number of ``links``."""
    edges = matches.filter("set_id != other").selectExpr(
        "other AS node", "set_id AS other"
    )
    components = checkpoint(connected_components(edges, within=[]))
    labelled = with_group_totals(
        components, ["component"], "node", component_id=(F.min, "node")
    )
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    return Lookup.of(
        labelled.selectExpr("node AS set_id", "component_id").join(
            link_counts, "set_id"
        )
    )
