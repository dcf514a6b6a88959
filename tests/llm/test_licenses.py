"""Tests for license matching and inheritance. All files and copyright holders are fictional."""

import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.texts import EDGE_CASE_TEXTS
from tieout.llm.license_templates import TEMPLATES
from tieout.llm.licenses import scan_licenses

FILES_SCHEMA = "doc_id long, path string, text string"


def run_license_scan(spark, files, **options):
    files_df = spark.createDataFrame(
        [(doc_id, *file) for doc_id, file in enumerate(files)], FILES_SCHEMA
    )
    return scan_licenses(files_df, **options).orderBy("doc_id").collect()


def test_detects_every_template_in_wrapped_header_comment(spark):
    def make_source_file(license_text):
        comment = textwrap.fill(
            license_text,
            78,
            initial_indent="# ",
            subsequent_indent="# ",
            break_on_hyphens=False,
        )
        return f"# Copyright 2020 Example Works\n{comment}\n\nimport os\n\n\ndef main():\n    print(os.getcwd())\n"

    results = run_license_scan(
        spark,
        [
            ("repo/main.py", make_source_file(license_text))
            for _, license_text in TEMPLATES
        ],
    )
    assert [row.license for row in results] == [name for name, _ in TEMPLATES]


def test_detects_reworded_notices_at_any_position_and_ignores_prose(spark):
    bsd_text = next(
        license_text for name, license_text in TEMPLATES if name == "BSD-3-Clause"
    )
    cases = {
        "filler line\n" * 50_000 + "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Distributed under the MIT Licence": "MIT",
        "     GNU GENERAL PUBLIC LICENSE\n     Version 2, June 1991\n": "GPL-2.0",
        "Copyright (c) 2019 Example Works and others. All rights reserved.": "LicenseRef-Proprietary",
        f"Copyright (c) 2019 Example Works\nAll rights reserved.\n\n{textwrap.fill(bsd_text)}": "BSD-3-Clause",
        "The pilot lost a license under the bridge, in version 2 of the story.": None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    assert [
        row.license
        for row in run_license_scan(spark, [("a.txt", text) for text in cases])
    ] == list(cases.values())


def test_inherits_license_from_nearest_ancestor_directory(spark, without_broadcasts):
    cases = {
        "r/LICENSE": ("MIT License", "MIT", "r/LICENSE", "license_file"),
        "r/a/b/c.py": ("", "MIT", "r/LICENSE", "inherited"),
        "r/a/own.py": ("SPDX-License-Identifier: ISC", "ISC", "r/a/own.py", "header"),
        "r/a/license.py": (None, "MIT", "r/LICENSE", "inherited"),
        "r/lib/COPYING.txt": (
            "Apache License, Version 2.0",
            "Apache-2.0",
            "r/lib/COPYING.txt",
            "license_file",
        ),
        "r/lib/LICENSE": (
            "See COPYING.",
            "NOASSERTION",
            "r/lib/LICENSE",
            "license_file",
        ),
        "r/lib/x/y.c": ("", "Apache-2.0", "r/lib/COPYING.txt", "inherited"),
        "r/library/y.c": ("", "MIT", "r/LICENSE", "inherited"),
        "r/odd/licence.md": (
            "Ask us first.",
            "NOASSERTION",
            "r/odd/licence.md",
            "license_file",
        ),
        "r/odd/z.c": ("", "NOASSERTION", "r/odd/licence.md", "inherited"),
        "other/r/z.c": ("", None, None, "none"),
        None: ("", None, None, "none"),
    }
    results = run_license_scan(
        spark, [(path, text) for path, (text, *_) in cases.items()]
    )
    assert [(row.license, row.license_path, row.origin) for row in results] == [
        case[1:] for case in cases.values()
    ]


def test_similarity_matches_tf_idf_cosine(spark):
    templates = [
        ("A", "use license freely freely"),
        ("B", "never use license"),
        ("C", "other terms"),
    ]
    text = "do use license freely"

    def count_terms(passage):
        words = re.findall(r"\w+", passage)
        return Counter([*words, *pairwise(words)])

    def vectorize(passage):
        doc_freq = Counter(
            term for _, license_text in templates for term in count_terms(license_text)
        )
        tf_idf = {
            t: (1 + math.log(n)) * (1 + math.log(3 / max(doc_freq[t], 1)))
            for t, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*tf_idf.values())
            for term, weight in tf_idf.items()
        }

    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(text).items()
    )
    (row,) = run_license_scan(
        spark, [("f", text)], templates=templates, min_similarity=0.1
    )
    assert (row.license, row.similarity) == ("A", pytest.approx(cosine, abs=1e-6))


def test_handles_duplicate_rows_null_ids_column_collisions_and_empty_input(spark):
    rows = [(1, "LICENSE", "MIT License")] * 2 + [(None, "a/b", None)] * 2
    files_df = spark.createDataFrame(rows, FILES_SCHEMA).selectExpr(
        "*", "1 AS license", "2 AS directory"
    )
    assert Counter(
        (row.doc_id, row.license) for row in scan_licenses(files_df).collect()
    ) == {
        (1, "MIT"): 2,
        (None, "MIT"): 2,
    }
    assert scan_licenses(files_df.limit(0)).count() == 0
