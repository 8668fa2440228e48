"""Tests that licence detection ignores formatting and requires a full match. All copyright holders are fictitious."""

import textwrap

from hubtally.llm.known_licences import PROPRIETARY, LICENCE_TEXTS
from hubtally.llm.licences import document_licences, licence_catalogue, scan_licences
from tests.llm.corpus import (
    generate_text,
    read_parquet_rows,
    make_texts_df,
    add_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

LICENCE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "All rights reserved.": PROPRIETARY,
}


def test_matches_format_and_spelling_variants_but_not_reworded_text(spark):
    mit = LICENCE_TEXTS["MIT"]
    bsd = LICENCE_TEXTS["BSD-3-Clause"]
    commented_mit = textwrap.indent(textwrap.fill(mit.upper(), 31), " * ").replace(
        "\n", "\r\n"
    )
    bulleted_bsd = (
        bsd.replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER", "OWNER")
        .replace(" and ", " & ")
    )
    cases = [
        (f"MIT Licence\n\nCopyright (c) 2020 Ann Example\n{mit}", "MIT", ["MIT"]),
        (f"/* © 1999-2004 Example & Co.\n{commented_mit} */", "MIT", ["MIT"]),
        (
            f"(c) 2001 Example\nAll rights reserved.\n{bulleted_bsd}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (LICENCE_TEXTS["BSD-2-Clause"], "BSD-2-Clause", ["BSD-2-Clause"]),
        (
            LICENCE_TEXTS["Apache-2.0"].replace("http", "https").replace('"', "“"),
            "Apache-2.0",
            ["Apache-2.0"],
        ),
        (f"{generate_text(1, 100_000)}\n\n{commented_mit}\n\ncode()", None, ["MIT"]),
        (
            "x\n# SPDX-License-Identifier: GPL-2.0-only\nReleased under the MIT licence",
            None,
            ["GPL-2.0", "MIT"],
        ),
        (mit.replace("free of charge", "for a fee"), None, []),
        ("It was never released under the MIT License.", None, []),
        ("Copyright 2020 Ann Example", None, []),
        ("Share it, but kindly.", "Kind-1.0", ["Kind-1.0"]),
        ("", None, []),
        (None, None, []),
    ]
    custom_licences_df = make_df(
        spark,
        "licence string, text string",
        [("Kind-1.0", "share it but\nkindly"), ("Blank", ""), ("Null", None)],
    )
    documents_df = add_conflicting_columns(
        make_texts_df(spark, [case[0] for case in cases]),
        "licence",
        "digest",
        "lines",
        "part",
    )
    result_df = scan_licences(
        documents_df.union(documents_df), licence_catalogue(spark, custom_licences_df)
    )
    assert collect_sorted_rows(result_df) == [
        (doc_id, *case[1:]) for doc_id, case in enumerate(cases)
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(make_texts_df(spark, [])).count() == 0


def test_detects_all_licence_notices_without_python_udfs(spark, medium_tables):
    expected = [
        (
            row["doc_id"],
            sorted(
                {
                    LICENCE_NOTICES[line]
                    for line in row["text"].split("\n")
                    if line in LICENCE_NOTICES
                }
            ),
        )
        for row in read_parquet_rows(medium_tables, "documents")
    ]
    assert {licence for _, licences in expected for licence in licences} == set(
        LICENCE_NOTICES.values()
    )
    result_df = document_licences(spark, medium_tables)
    assert collect_sorted_rows(result_df, "doc_id", "licences") == sorted(expected)
    assert not any(
        node in get_physical_plan(result_df)
        for node in ("Python", "Arrow", "Pandas", "RDD")
    )
