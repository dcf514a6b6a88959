"""Detect the licence of each file in a source tree. Uses only Spark SQL functions.

Headers and licence files are matched to templates by the cosine similarity of sparse TF-IDF vectors. A file that
declares no licence inherits it from the nearest ancestor directory that has a licence file.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    flatten,
    from_json,
    inline,
    isnotnull,
    length,
    lit,
    log,
    lower,
    max_by,
    md5,
    min_by,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from tieout.llm.corpus import sanitize_text
from tieout.llm.license_templates import LICENSE_KEYWORDS, TEMPLATES
from tieout.llm.scaling import get_shuffle_partitions
from tieout.operators.frames import with_columns_once
from tieout.operators.lookup import Lookup
from tieout.runtime import checkpoint

UNRECOGNISED_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:-[a-z0-9.-]+|\.(?:txt|md|rst|lesser))?$"
# Notices have no end delimiter, so a candidate is extracted for each of these line counts.
_NOTICE_LINE_COUNTS = (1, 2, 3, 4, 6, 8, 12, 16)
_MAX_WRAPPED_LINE_LENGTH = 200
# Copyright holders, dates and URLs vary between notices and would only lower the similarity score.
_VARIABLE_TEXT_PATTERNS = (
    r"(?:copyright|©|\(c\)).{0,200}?(?=all rights reserved)",
    r"(?:\b[0-9]{2} )?\b(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]* [0-9]{4}\b",
    r"https?://\S+",
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    *,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Return ``doc_id``, ``path`` and the detected licence for each input row of (``doc_id``, ``path``, ``text``).

    ``license`` is a name from ``templates``, ``similarity`` the cosine similarity of the match, ``license_path`` the
    file that declares it, and ``origin`` one of ``header``, ``license_file``, ``inherited`` and ``none``. The whole
    text is searched for notices, starting at every line that contains one of ``keywords``. If several notices match,
    the one that matches the most template text is used. An unmatched licence file is ``NOASSERTION``, which is
    inherited in place of any licence higher in the tree. If a directory has several licence files, the best match is
    used, with ties broken by name.

    Paths are slash-separated and should start with the repository. A null text declares no licence, and a null path
    inherits none. Rows with a null or duplicate id or path are still returned. Other columns are not read.
    """
    texts = files.select("doc_id", "path", sanitize_text().alias("text"))
    with_notices = texts.select(
        "doc_id",
        "path",
        coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False)).alias(
            "is_license_file"
        ),
        when(
            _contains_keyword(col("text"), keywords),
            _extract_notices(split("text", "\n"), keywords),
        ).alias("notices"),
    )
    # Most files in a project share a header, so deduplicate headers by hash and score each only once.
    hashed = checkpoint(
        with_notices.withColumn("header", unhex(md5(to_json("notices"))))
    )
    headers = (
        hashed.filter("header IS NOT NULL")
        .select("header", "notices")
        .dropDuplicates(["header"])
    )
    matches = Lookup.of(
        _find_best_matches(
            headers, _template_vectors(files.sparkSession, templates), min_similarity
        )
    )
    matched = matches.attach(
        hashed.drop("notices"), ["header"], "license", "similarity"
    )
    declared = matched.withColumn(
        "license",
        coalesce("license", when(col("is_license_file"), UNRECOGNISED_LICENSE)),
    )
    return _inherit_ancestor_licenses(declared)


def _contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword.

    Lower-casing once and running substring searches is several times faster than a regex alternation.
    """
    return exists(
        array(lower(text)), lambda lowered: reduce(or_, map(lowered.contains, keywords))
    )


def _extract_notices(lines: Column, keywords: Sequence[str]) -> Column:
    """Return candidate notices: each line containing a keyword, alone and joined with the wrapped lines after it."""

    def extract_at_line(all_lines: Column, line_index: Column) -> Column:
        def join_lines(count: int) -> Column:
            span = F.slice(all_lines, line_index + 1, count)
            return array_join(
                F.filter(
                    span,
                    lambda x, i: (i == 0) | (length(x) <= _MAX_WRAPPED_LINE_LENGTH),
                ),
                " ",
            )

        return array(*map(join_lines, _NOTICE_LINE_COUNTS))

    def extract_all(all_lines: Column) -> Column:
        line_indices = array_compact(
            transform(
                all_lines, lambda line, i: when(_contains_keyword(line, keywords), i)
            )
        )
        return array_distinct(
            flatten(
                transform(
                    line_indices,
                    lambda line_index: extract_at_line(all_lines, line_index),
                )
            )
        )

    # Bind the lines to a lambda argument so the split is evaluated once instead of once per reference.
    return transform(array(lines), extract_all)[0]


def _term_frequencies(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per passage and ``term`` (unigram or bigram) with its sublinear term frequency ``tf``."""
    cleaned = regexp_replace(lower("passage"), "|".join(_VARIABLE_TEXT_PATTERNS), "")
    normalised = replace(cleaned, lit("licenc"), lit("licens"))
    tokenized = with_columns_once(
        passages,
        words=regexp_extract_all(normalised, lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0),
    )
    terms = expr(
        "concat(words, transform(words, (word, i) -> word || ' ' || get(words, i + 1)))"
    )
    exploded = tokenized.select(*keys, explode(terms).alias("term")).filter(
        "term IS NOT NULL"
    )
    return exploded.groupBy(*keys, "term").agg((1 + log(F.count("*"))).alias("tf"))


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index with one row per ``term``, its ``idf`` and the ``templates`` that contain it.

    The size of the index depends only on the templates.
    """
    template_array = from_json(lit(json.dumps(list(templates))), "array<array<string>>")
    template_rows = spark.range(1).select(
        posexplode(template_array).alias("template", "pair")
    )
    passages = template_rows.selectExpr(
        "template", "pair[0] AS license", "pair[1] AS passage"
    )
    # Scale IDF so that a term unique to one template has weight 1, the same as an out-of-vocabulary term.
    doc_frequency = F.count("*").over(Window.partitionBy("term"))
    idf = (1 + log(len(templates) / doc_frequency)) / (1 + log(lit(len(templates))))
    with_idf = _term_frequencies(passages, ["template", "license"]).withColumn(
        "idf", idf
    )
    with_norm = with_idf.withColumn(
        "template_norm", _l2_norm(Window.partitionBy("template"))
    )
    posting = expr(
        "struct(template, license, template_norm, tf * idf / template_norm AS template_weight)"
    )
    return with_norm.groupBy("term", "idf").agg(
        collect_list(posting).alias("templates")
    )


def _to_decimal(value: Column) -> Column:
    """Cast to decimal so that sums are order-independent and ties between templates resolve deterministically."""
    return value.cast("decimal(18,10)")


def _l2_norm(window: Window) -> Column:
    return sqrt(F.sum(_to_decimal(F.pow(col("tf") * col("idf"), 2))).over(window))


def _find_best_matches(
    headers: DataFrame, template_vectors: DataFrame, min_similarity: float
) -> DataFrame:
    """Return the best ``license`` and its ``similarity`` for each header that matches a template."""
    notice_keys = ["header", "notice"]
    passages = headers.select(
        "header", posexplode("notices").alias("notice", "passage")
    )
    # Notices are small but expensive to score, so set the partition count to stop Spark from coalescing them.
    repartitioned = passages.repartition(
        get_shuffle_partitions(headers.sparkSession), *notice_keys
    )
    terms = (
        _term_frequencies(repartitioned, notice_keys)
        .join(broadcast(template_vectors), "term", "left")
        .fillna({"idf": 1.0})
    )
    weighted = terms.withColumn(
        "weight", col("tf") * col("idf") / _l2_norm(Window.partitionBy(*notice_keys))
    )
    weight_pairs = weighted.select(*notice_keys, "weight", inline("templates"))
    cosine = (
        F.round(F.sum(_to_decimal(col("weight") * col("template_weight"))), 6)
        .cast("double")
        .alias("similarity")
    )
    similarities = weight_pairs.groupBy(
        *notice_keys, "template", "license", "template_norm"
    ).agg(cosine)

    candidates = similarities.filter(col("similarity") >= min_similarity)
    best_per_notice = candidates.groupBy(*notice_keys).agg(
        F.max(struct("similarity", "template_norm", "license")).alias("match")
    )
    match_score = col("match.similarity") ** 2 * col("match.template_norm")
    best_per_header = best_per_notice.groupBy("header").agg(
        max_by("match", struct(match_score, "match")).alias("match")
    )
    return best_per_header.select("header", "match.license", "match.similarity")


def _inherit_ancestor_licenses(declared: DataFrame) -> DataFrame:
    """Fill in missing licences from the nearest ancestor directory's licence file, by joining on ancestor paths."""
    with_directory = declared.withColumn(
        "directory", regexp_extract("path", "(?s)^.*/", 0)
    )
    license_info = struct("license", "similarity", col("path").alias("license_path"))
    sort_key = struct(-coalesce("similarity", lit(0.0)), "path", "license")
    directory_licenses = (
        with_directory.filter("is_license_file")
        .groupBy("directory")
        .agg(min_by(license_info, sort_key).alias("grant"))
    )

    # Resolve ancestors per directory, since there are far fewer directories than files.
    directories = (
        with_directory.filter("license IS NULL AND path IS NOT NULL")
        .select("directory")
        .distinct()
    )
    depths = directories.selectExpr(
        "directory", "explode(sequence(0, regexp_count(directory, '/'))) AS depth"
    )
    ancestor = expr("if(depth = 0, '', substring_index(directory, '/', depth) || '/')")
    ancestor_licenses = (
        Lookup.of(directory_licenses)
        .attach(depths, {"directory": ancestor}, "grant")
        .filter("grant IS NOT NULL")
    )
    nearest_licenses = Lookup.of(
        ancestor_licenses.groupBy("directory").agg(
            max_by("grant", "depth").alias("grant")
        )
    )

    has_own_license = isnotnull("license")
    origin = when(col("is_license_file"), "license_file").when(
        has_own_license, "header"
    )
    origin = origin.when(isnotnull("grant"), "inherited").otherwise("none")
    resolved = nearest_licenses.attach(with_directory, ["directory"], "grant").select(
        "doc_id",
        "path",
        when(has_own_license, license_info).otherwise(col("grant")).alias("grant"),
        origin.alias("origin"),
    )
    return resolved.select("doc_id", "path", "grant.*", "origin")
