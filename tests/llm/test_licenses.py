import math
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tenantry.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tenantry.llm.licenses import scan_licenses
from tests.comparing import assert_rows
from tests.llm.corpora import generate_text, with_conflicting_columns


def make_files_df(spark, *rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return spark.createDataFrame(rows_with_ids, "doc_id long, path string, text string")


def make_license_notice(name, line_prefix=""):
    """Return the license's longest template, line-wrapped below a dummy copyright line."""
    wrapped = textwrap.wrap(max(TEMPLATES[name], key=len))
    lines = ["Copyright (c) 2019 Example Works. All rights reserved.", "", *wrapped]
    return "".join(f"{line_prefix}{line}\n" for line in lines)


def test_detects_every_license_in_license_files_and_headers(spark):
    names = [name for name in TEMPLATES if name != ALL_RIGHTS_RESERVED]
    rows = [(f"{name}/LICENSE", make_license_notice(name)) for name in names]
    rows += [
        (
            f"src/{name}.py",
            make_license_notice(name, "# ") + "\n" + generate_text(1, 300),
        )
        for name in names
    ]
    actual_df = scan_licenses(make_files_df(spark, *rows)).select(
        "path", "license", "basis"
    )
    expected = [(f"{name}/LICENSE", name, "license_file") for name in names]
    assert_rows(
        actual_df, expected + [(f"src/{name}.py", name, "header") for name in names]
    )


def test_files_inherit_from_nearest_recognised_license_file(spark):
    files_df = make_files_df(
        spark,
        ("COPYING", make_license_notice("GPL-3.0")),
        ("lib/LICENSE.md", "Licensed under the MIT License."),
        ("lib/LICENSE-APACHE", "Licensed under the Apache License, Version 2.0."),
        ("lib/deep/LICENSE", "Ask our lawyer."),
        ("./lib//deep/er/a.py", None),
        ("library/b.py", ""),
        (
            "lib/license.py",
            generate_text(1, 100_000) + "\nLicensed under CC BY-NC 4.0.",
        ),
        (
            "lib/story.txt",
            "She had lost her driving licence, and with it all rights to the van.",
        ),
        (None, "Released under the MIT License."),
        (None, None),
    )
    files_df = with_conflicting_columns(
        files_df.union(files_df.filter("doc_id = 5")), "license", "directory", "notice"
    )
    assert_rows(
        scan_licenses(files_df).select("doc_id", "license", "basis", "stated_in"),
        [
            (0, "GPL-3.0", "license_file", "COPYING"),
            (1, "MIT", "license_file", "lib/LICENSE.md"),
            (2, "Apache-2.0", "license_file", "lib/LICENSE-APACHE"),
            (3, "Apache-2.0", "inherited", "lib/LICENSE-APACHE"),
            (4, "Apache-2.0", "inherited", "lib/LICENSE-APACHE"),
            *[(5, "GPL-3.0", "inherited", "COPYING")] * 2,
            (6, "CC-BY-NC-4.0", "header", "lib/license.py"),
            (7, "Apache-2.0", "inherited", "lib/LICENSE-APACHE"),
            (8, "MIT", "header", None),
            (9, None, "none", None),
        ],
    )


def test_cosine_similarity_matches_tf_idf_reference(spark):
    templates = {"A": ["open license for all"], "B": ["closed license"]}
    text = "open open license for cats"

    def count_terms(passage):
        words = re.findall(r"\w+", passage)
        return Counter([*words, *pairwise(words)])

    def compute_tf_idf(passage):
        doc_frequencies = Counter(
            term for (template,) in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(2 / count) for term, count in doc_frequencies.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    row = scan_licenses(make_files_df(spark, ("a.txt", text)), templates).first()
    expected = sum(
        weight * compute_tf_idf(templates["A"][0]).get(term, 0)
        for term, weight in compute_tf_idf(text).items()
    )
    assert (row.license, row.cosine) == ("A", pytest.approx(expected))


def test_handles_empty_input(spark):
    assert scan_licenses(make_files_df(spark)).collect() == []
