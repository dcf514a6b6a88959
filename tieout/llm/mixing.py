"""Mix sources to target weights, favouring higher-quality documents. Uses only Spark SQL functions.

Each source gets a word budget, which is filled with as many complete epochs of the source as fit. The remainder is
filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each document draws an exponential key,
divided by its quality, and documents are selected in ascending key order until the budget is reached.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tieout.llm.corpus import WORD_PATTERN, sanitize_text
from tieout.llm.scaling import broadcast_if_small
from tieout.operators.frames import with_columns_once
from tieout.operators.lookup import Lookup
from tieout.operators.ranking import rank_within_group, exclusive_running_total
from tieout.runtime import checkpoint, checkpoint_with_aggregate

Weights = Mapping[str | None, float] | Sequence[float]

_MIN_QUALITY = 1e-6


def plan_mix(
    docs: DataFrame,
    weights: Weights = (1, 2, 3),
    *,
    total_share: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Returns ``doc_id``, ``source``, ``size`` (words), ``quality``, ``source_size``, ``target``, ``copies`` and
    ``version``, a hash of source and text. The budget, ``total_share`` of the total word count, is allocated to sources
    by weight. Each source is capped at ``max_epochs`` times its size, and any excess is redistributed to the others. A
    source deviates from its target by at most half a document.

    ``weights`` maps sources to weights (0 if omitted), or is a sequence assigned round-robin to the sources in
    code-point order. ``quality`` is an expression over ``docs``; it defaults to lexical diversity, which is low for
    repetitive spam. Random draws are hashes of the seed and the document, so results are deterministic regardless of
    partitioning.

    A null source is treated as its own source and sorts last. A null or wordless text has size 0 and is never selected.
    Documents with null, NaN or non-positive quality are selected last. A null ``doc_id`` is treated as a valid id. Rows
    with the same id, source and text all count towards the sizes and share one plan row, whose ``copies`` applies to
    each of them.
    """
    doc_sizes, total_words = checkpoint_with_aggregate(
        _compute_doc_sizes(docs, quality), expr("coalesce(sum(words), 0)")
    )
    source_sizes = checkpoint(
        doc_sizes.groupBy("source").agg(F.sum("words").alias("source_size"))
    )
    targets = _with_targets(
        checkpoint(_with_weights(source_sizes, weights)),
        total_share * total_words,
        max_epochs,
    )

    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", "version"), 12) + 0.5
    ) / 2.0**52
    with_keys = doc_sizes.withColumn("key", -log(uniform) / col("quality"))
    with_running_total = exclusive_running_total(
        with_keys, ["source"], ["key", "doc_id", "version"], "words", "words_before"
    )
    # Wrap the join key in an array to make the join null-safe.
    target_lookup = Lookup.of(targets.withColumn("source", array("source")))
    plan = target_lookup.attach(
        with_running_total, {"source": array("source")}, "source_size", "target"
    )

    epochs = floor(try_divide("target", "source_size"))
    is_sampled = col("words_before") + col("words") / 2 <= col("target") - epochs * col(
        "source_size"
    )
    copies = (
        when(col("size") > 0, epochs + is_sampled.cast("int")).otherwise(0).cast("int")
    )
    return plan.select(
        "doc_id",
        "source",
        "size",
        "quality",
        "source_size",
        "target",
        copies.alias("copies"),
        "version",
    )


def mix_sources(
    docs: DataFrame, weights: Weights = (1, 2, 3), *, seed: int = 0, **options
) -> DataFrame:
    """Return the rows of ``docs`` with all their columns, replicated according to ``plan_mix``, in shuffled order."""
    plan = plan_mix(docs, weights, seed=seed, **options).filter("copies > 0")
    sort_keys = transform(
        sequence(lit(1), "copies"),
        lambda i: xxhash64(i, lit(seed), "doc_id", "version"),
    )
    selected = broadcast_if_small(
        plan.select("doc_id", "version", explode(sort_keys).alias("place"))
    )
    join_condition = docs["doc_id"].eqNullSafe(selected["doc_id"]) & (
        _version() == selected["version"]
    )
    mixed = (
        docs.join(selected, join_condition)
        .repartition(selected["place"])
        .sortWithinPartitions(selected["place"])
    )
    return mixed.select(docs["*"])


def _version() -> Column:
    return xxhash64(isnull("source"), "source", "text")


def _compute_doc_sizes(docs: DataFrame, quality: Column | None) -> DataFrame:
    """Return one row per distinct document with its ``size``, ``quality`` and total ``words`` across duplicate rows."""
    input_quality = lit(None) if quality is None else quality
    texts = docs.select(
        "doc_id", "source", "text", input_quality.cast("double").alias("given")
    )
    tokenized = with_columns_once(
        texts, tokens=regexp_extract_all(sanitize_text(), lit(WORD_PATTERN), 0)
    )
    # Herdan's C (log type-token ratio) is nearly independent of text length, unlike the plain type-token ratio.
    lexical_diversity = try_divide(
        log1p(size(array_distinct("tokens"))), log1p(size("tokens"))
    )
    weight = greatest(
        nanvl(lexical_diversity if quality is None else col("given"), lit(0.0)),
        lit(_MIN_QUALITY),
    )
    row_stats = tokenized.select(
        "doc_id",
        "source",
        _version().alias("version"),
        size("tokens").cast("long").alias("size"),
        weight.alias("q"),
    )
    return row_stats.groupBy("doc_id", "source", "version", "size").agg(
        F.max("q").alias("quality"), F.sum("size").alias("words")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    ranked = rank_within_group(sources, [], [asc_nulls_last("source")], "place")
    weight_array = array(*(lit(float(weight)) for weight in weights))
    return ranked.withColumn(
        "weight", get(weight_array, ((col("place") - 1) % len(weights)).cast("int"))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    allocation, prev_num_capped = lit(0.0), -1
    while True:
        is_capped = allocation >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(allocation, cap).alias("target")
            )
        allocation = weight * (budget - (capped_words or 0.0)) / uncapped_weight
        prev_num_capped = num_capped
