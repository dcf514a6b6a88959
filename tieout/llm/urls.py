"""Classify URLs with allow and block rules, falling back to a model of the words in the host and path.

Host names concatenate words, as in ``cheappillsnow``. A unigram model built from the page text segments them with the
Viterbi algorithm, and a multinomial naive Bayes model, trained on the URLs labelled by the rules, scores the words.
Both models are stored as tables and joined to the URLs, so neither has to fit on one machine.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    lower,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    tanh,
    translate,
    when,
)

from tieout.llm.corpus import sanitize_text
from tieout.operators.lookup import Lookup
from tieout.runtime import checkpoint, checkpoint_with_aggregate

# Seed words that indicate gambling, adult, pharmacy, spam and tracking sites, independently of any rule.
SUSPECT_WORDS = (
    *("casino", "bet", "bets", "betting", "poker", "slots", "jackpot", "lottery"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "cialis"),
    *("spam", "warez", "keygen", "payday"),
    *("ads", "adserver", "clickbait"),
)

_MAX_WORD_LENGTH = 24
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<[^<>]*+>"
# Word counts use add-one smoothing, except that suspect words get this much smaller pseudo-count in the allow class.
_SUSPECT_PSEUDO_COUNT = 1e-4


class UrlRule(NamedTuple):
    """An ``allow`` or ``block`` rule for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    *,
    word_counts: DataFrame | None = None,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    block_from: float = 0.95,
) -> DataFrame:
    """Return one row per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``block_score`` and ``words``.

    The longest matching rule applies; ties go to the longer host, then to block. If no rule matches, a page is blocked
    when the model's probability ``block_score`` is at least ``block_from``. Training counts each host once per verdict,
    so that large sites do not dominate. ``word_counts`` (``word``, ``count``) defaults to the output of ``count_words``.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path
    continues up to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A URL without words is allowed
    unless a rule blocks it. Rows with a null or duplicate ``page_id`` are classified and returned like any other. Only
    the ``page_id``, ``url`` and ``html`` columns are read.
    """
    spark = pages.sparkSession
    urls = checkpoint(_match_rules(pages, rules))
    url_tokens = urls.select(
        "*", posexplode_outer(_extract_url_tokens()).alias("place", "name")
    )
    counts = count_words(pages) if word_counts is None else word_counts
    names = url_tokens.filter("name IS NOT NULL").select("name").distinct()
    segmented = checkpoint(segment_names(names, counts, known_words=suspect_words))

    training_tokens = url_tokens.filter(
        isnotnull("rule") & ~col("name").isin(_get_rule_scope_names(rules))
    )
    word_weights, prior = _train_naive_bayes(
        training_tokens, segmented, _words_to_df(spark, suspect_words)
    )
    name_words = segmented.select("name", "words", explode("words").alias("word"))
    name_weights = (
        word_weights.attach(name_words, ["word"], "weight")
        .groupBy("name", "words")
        .agg(F.sum("weight").alias("weight"))
    )
    weighted_tokens = Lookup.of(name_weights).attach(
        url_tokens, ["name"], "words", "weight"
    )

    sorted_tokens = sort_array(
        collect_list(when(isnotnull("name"), struct("place", "words")))
    )
    scored = weighted_tokens.groupBy(*urls.columns).agg(
        flatten(sorted_tokens["words"]).alias("words"),
        (0.5 + 0.5 * tanh((prior + coalesce(F.sum("weight"), lit(0))) / 2)).alias(
            "block_score"
        ),
    )
    model_verdict = when(
        (col("block_score") >= block_from) & (size("words") > 0), "block"
    ).otherwise("allow")
    with_duplicates = scored.withColumn("copy", explode(sequence(lit(1), "count")))
    verdict = coalesce("verdict", model_verdict).alias("verdict")
    return with_duplicates.select(
        "page_id", "host", "path", "rule", verdict, "block_score", "words"
    )


def count_words(pages: DataFrame) -> DataFrame:
    """Count each ``word`` in the visible text of all pages, keeping only words that could be part of a host name."""
    visible_text = regexp_replace(sanitize_text("html"), _MARKUP_PATTERN, " ")
    raw_words = pages.select(
        explode(regexp_extract_all(visible_text, lit(r"\p{L}+"), 0)).alias("spelling")
    )
    raw_counts = (
        raw_words.groupBy("spelling")
        .count()
        .filter(col("spelling").rlike(f"^[A-Za-z]{{1,{_MAX_WORD_LENGTH}}}$"))
    )
    return raw_counts.groupBy(lower("spelling").alias("word")).agg(
        F.sum("count").alias("count")
    )


def segment_names(
    names: DataFrame, word_counts: DataFrame, known_words: Sequence[str] = ()
) -> DataFrame:
    """Segment each distinct lowercase ``name`` into its most probable ``words``.

    Each of ``known_words`` has its count incremented by one. An out-of-vocabulary substring is scored as a word seen
    once, with a tenfold penalty per letter, so it is not split further.
    """
    extra_counts = _words_to_df(names.sparkSession, known_words).withColumn(
        "count", lit(1)
    )
    merged_counts = (
        word_counts.select("word", "count")
        .union(extra_counts)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    counts, total = checkpoint_with_aggregate(
        merged_counts.filter("count > 0"), coalesce(F.sum("count"), lit(1))
    )

    starts = names.selectExpr("name", "explode(sequence(0, length(name) - 1)) AS start")
    ends = starts.selectExpr(
        "*",
        f"explode(sequence(start + 1, least(start + {_MAX_WORD_LENGTH}, length(name)))) AS end",
    )
    substrings = ends.selectExpr("*", "substring(name, start + 1, end - start) AS word")
    # The join key is unique on both sides of this first join, so single letters do not become hot keys.
    count_lookup = Lookup.of(counts.join(substrings.select("word").distinct(), "word"))
    arc = struct("start", "end", log(total / col("count")).alias("cost"))
    arcs = collect_list(when(isnotnull("count"), arc)).alias("arcs")
    lattices = (
        count_lookup.attach(substrings, ["word"], "count").groupBy("name").agg(arcs)
    )

    @arrow_udf("array<string>")
    def segment_udf(texts: pa.Array, lattice: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), lattice)
        return pa.array(
            [
                _viterbi_segment(name, arcs.as_py(), math.log(total))
                for name, arcs in rows
            ],
            pa.list_(pa.string()),
        )

    return lattices.select("name", segment_udf("name", "arcs").alias("words"))


def _viterbi_segment(name: str, arcs: list[dict], unknown_cost: float) -> list[str]:
    """Return the lowest-cost segmentation of ``name`` into known words (``arcs``) and unknown substrings of any length."""
    arcs_by_end: list[list[dict]] = [[] for _ in range(len(name) + 1)]
    for arc in arcs:
        arcs_by_end[arc["end"]].append(arc)
    best, best_unknown = [(0.0, 0)], (math.inf, 0)
    for end in range(1, len(name) + 1):
        cost, start = min(best_unknown, (best[-1][0] + unknown_cost, end - 1))
        best_unknown = (cost + math.log(10), start)
        best.append(
            min(
                [
                    best_unknown,
                    *(
                        (best[arc["start"]][0] + arc["cost"], arc["start"])
                        for arc in arcs_by_end[end]
                    ),
                ]
            )
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _words_to_df(spark: SparkSession, words: Sequence[str]) -> DataFrame:
    return spark.range(1).select(
        explode(lit(sorted(set(words))).cast("array<string>")).alias("word")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _get_rule_scope_names(rules: Sequence[UrlRule]) -> list[str]:
    """Return the tokens of rules that target a top-level domain or a section of a site, such as ``net`` and ``en``.

    These only define a rule's scope, and training on them would generalize the rule beyond that scope.
    """
    scopes = " ".join(
        rule.host + rule.path
        for rule in rules
        if "." not in rule.host or rule.path.strip("/")
    )
    return sorted(set(re.findall("[a-z]+", scopes.lower())))


def _extract_url_tokens() -> Column:
    return regexp_extract_all(_ascii_lower(concat("host", "path")), lit("[a-z]+"), 0)


def _match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Return the distinct pages with their row ``count``, host, path and highest-priority matching rule."""
    url_pattern = r"://([^/?#]*)([^?#]*)"
    host, path = (
        regexp_extract(sanitize_text("url"), url_pattern, group) for group in (1, 2)
    )
    urls = pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))

    def match_rule(rule: UrlRule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    best_match = coalesce(
        *map(match_rule, ranked_rules), lit(None).cast("array<string>")
    )
    return (
        urls.groupBy(*urls.columns)
        .count()
        .withColumns({"rule": best_match[0], "verdict": best_match[1]})
    )


def _train_naive_bayes(
    url_tokens: DataFrame, segmented: DataFrame, suspect_words: DataFrame
) -> tuple[Lookup, float]:
    """Return each word's ``weight`` (its log-likelihood ratio of blocked to allowed) and the prior log-odds."""
    verdicts = ("block", "allow")
    host_tokens = checkpoint(url_tokens.select("host", "verdict", "name").distinct())
    count_aggs = [
        count_if(col("verdict") == verdict).alias(verdict) for verdict in verdicts
    ]
    blocked_hosts, allowed_hosts = (
        host_tokens.select("host", "verdict").distinct().agg(*count_aggs).first()
    )

    name_words = (
        host_tokens.groupBy("name")
        .agg(*count_aggs)
        .join(segmented, "name")
        .withColumn("word", explode("words"))
    )
    all_words = name_words.unionByName(
        suspect_words.withColumn("suspect", lit(True)), allowMissingColumns=True
    )
    pseudo_count = {
        "block": lit(1.0),
        "allow": when(bool_or("suspect"), _SUSPECT_PSEUDO_COUNT).otherwise(1.0),
    }
    smoothed = all_words.groupBy("word").agg(
        *(
            (coalesce(F.sum(verdict), lit(0)) + pseudo_count[verdict]).alias(verdict)
            for verdict in verdicts
        )
    )
    exact_sums = (
        coalesce(F.sum(col(verdict).cast("decimal(28,6)")), lit(1))
        for verdict in verdicts
    )
    counts, (block_total, allow_total) = checkpoint_with_aggregate(
        smoothed, array(*exact_sums)
    )
    # Use decimal weights so that scores do not depend on summation order.
    weight = (
        log(col("block") / block_total / (col("allow") / allow_total))
        .cast("decimal(18,9)")
        .alias("weight")
    )
    return Lookup.of(counts.select("word", weight)), math.log(
        (blocked_hosts + 1) / (allowed_hosts + 1)
    )
