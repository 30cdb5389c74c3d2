"""Tests for license detection on handwritten texts. Copyright holder names are fictional."""

from __future__ import annotations

import textwrap

from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_document_rows, sort_rows
from tests.support import create_df, get_physical_plan
from tickermood.llm import queries
from tickermood.llm.license_rules import RULES, SENTENCES
from tickermood.llm.licenses import scan_licenses, identify_sentences


def build_license_text(steps: str) -> str:
    return " ".join(
        SENTENCES[step][0].replace("SOMEONE", "Example Works") + "."
        for step in steps.split()
    )


def collect_license_findings(spark, texts) -> list:
    return sorted(scan_licenses(documents(spark, enumerate(texts))).collect())


def test_every_rule_matches_its_sentences_regardless_of_formatting(spark):
    texts = [
        build_license_text(
            " ".join(step for step in rule.steps.split() if "?" not in step)
        )
        for rule in RULES
    ]
    texts += [
        textwrap.indent(
            textwrap.fill(build_license_text(rule.steps.replace("?", "")).upper(), 50),
            " * ",
        )
        for rule in RULES
    ]
    actual = [
        [(match.rule, match.license) for match in row.matches]
        for row in collect_license_findings(spark, texts)
    ]
    assert actual == [[(rule.name, rule.license)] for rule in RULES * 2]


def test_detects_common_license_notices(spark):
    cases = {
        "Some text. Released under the MIT licence. More text.": ["MIT"],
        "a | b |\nThis work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0"
        ],
        "Distributed under the terms of the GPLv2": ["GPL-2.0"],
        "# SPDX-License-Identifier: LGPL-2.1-or-later\nimport os": ["LGPL-2.1"],
        "It is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": [
            "CC-BY-SA-4.0"
        ],
        "Licensed under CC BY-NC 4.0.\r\nLicensed under CC BY 4.0.": [
            "CC-BY-4.0",
            "CC-BY-NC-4.0",
        ],
        "© 2020 Example Works, all rights reserved": ["LicenseRef-Proprietary"],
        "We discussed the MIT License and the Apache License, Version 2.0.": [],
        "This is not licensed under the MIT License.": [],
        "Licensed under the Apache License, Version 2.5.": [],
        "Not all rights reserved by the states are listed.": [],
    }
    assert [row.licenses for row in collect_license_findings(spark, cases)] == list(
        cases.values()
    )


def test_detects_every_license_in_spdx_expression(spark):
    cases = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
        "SPDX-License-Identifier: (GPL-2.0-or-later OR ISC) AND Zlib\nthis or MIT": [
            "GPL-2.0",
            "ISC",
            "Zlib",
        ],
        "/* SPDX-License-Identifier: GPL-2.0+ WITH Linux-syscall-note */": ["GPL-2.0"],
        "Pick a license: ISC or MIT": [],
    }
    assert [row.licenses for row in collect_license_findings(spark, cases)] == list(
        cases.values()
    )


def test_detects_full_license_texts_by_opening_sentences(spark):
    verbatim_clause = build_license_text("gnu-verbatim")
    copyright_notices = "Copyright 2020 Example Works.\nAll rights reserved.\n" * 3
    cases = {
        f"Apache License\nVersion 2.0, January 2004\nhttp://example.org/\n{build_license_text('apache-terms')}": [
            "Apache-2.0"
        ],
        f"GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\nCopyright (C) 2007.\n{verbatim_clause}": [
            "LGPL-3.0"
        ],
        "See also:\nGNU General Public License, Version 3, 29 June 2007": [],
        copyright_notices
        + build_license_text("bsd-grant bsd-source bsd-binary"): ["BSD-2-Clause"],
        "All rights reserved.\n" * 5000: ["LicenseRef-Proprietary"],
    }
    assert [row.licenses for row in collect_license_findings(spark, cases)] == list(
        cases.values()
    )


def test_every_variant_maps_to_its_sentence_id(spark):
    cases = [
        (name, variant.replace("SOMEONE", "Example"))
        for name in SENTENCES
        for variant in SENTENCES[name]
    ]
    actual = (
        create_df(spark, cases, "name string, text string")
        .select("name", identify_sentences(col("text")))
        .collect()
    )
    assert [(name, ids) for name, ids in actual if ids != [name]] == []


def test_matching_respects_order_gap_limit_and_precedence(spark):
    grant = build_license_text("bsd-grant")
    clauses = build_license_text("bsd-source bsd-binary")
    endorsement = SENTENCES["bsd-endorsement"][0].replace(
        "SOMEONE", "Example Works, Inc."
    )
    texts = [
        f"All rights reserved.\n{grant}\n1. {clauses}\n3. {endorsement}.",
        f"{clauses} {grant}",
        f"{grant} {'Unrelated. ' * 5}{clauses}",
        "Released under the MIT License. All rights reserved. Licensed under CC0.",
    ]
    assert [
        (row.licenses, row.category) for row in collect_license_findings(spark, texts)
    ] == [
        (["BSD-3-Clause"], "permissive"),
        ([], None),
        ([], None),
        (["CC0-1.0", "LicenseRef-Proprietary", "MIT"], "proprietary"),
    ]


def test_handles_edge_case_rows_and_long_texts(spark):
    rows = [
        (doc_id, text and f"{text}\nLicensed under MIT.")
        for doc_id, text in [*EDGE_CASE_ROWS, (9, ". " * 50_000)]
    ]
    actual = (
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses").collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, ["MIT"] if text else []) for doc_id, text in rows
    )
    assert scan_licenses(documents(spark, [])).collect() == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


def test_query_detects_every_notice_in_sample_data(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-Proprietary",
        "Released under the MIT License.": "MIT",
    }
    rows = read_document_rows(sample_dir)
    expected = {
        i: ",".join(name for line, name in notices.items() if line in text)
        for i, text in rows
    }
    assert (
        dict(
            queries.license_findings(spark, sample_dir)
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
