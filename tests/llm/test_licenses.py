"""Tests for license scanning. The notices use public wording; the surrounding text is synthetic."""

from flightloom.llm.licenses import scan_licenses
from flightloom.llm.queries import document_licenses
from flightloom.llm.tables import DOCUMENTS
from tests.builders import read_stored_rows
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

ONE_LINERS = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}
BSD_GRANT = "Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:"
BSD_SOURCE_CLAUSE = (
    "1. Redistributions of source code must retain the above copyright notice."
)
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright\n *    notice."
BSD_ENDORSEMENT_CLAUSE = (
    "3. No name may be used to endorse or promote products derived from this software."
)
BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'


def make_block_comment(*lines: str) -> str:
    return "/*\n" + "".join(f" * {line}\n" for line in lines) + " */"


def run_license_scan(spark, texts, *columns, **options) -> list:
    scanned_df = scan_licenses(documents(spark, list(enumerate(texts))), **options)
    return collect_rows(scanned_df.orderBy("doc_id").select(*columns))


def test_detects_license_notice_variants(spark):
    notices = {
        **ONE_LINERS,
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "LGPL-2.1-or-later",
        "A heading\nRELEASED   UNDER THE\n// MIT LICENCE": "MIT",
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence": "CC-BY-NC-SA-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": "MPL-2.0",
        "Distributed under GPLv2.": "GPL-2.0-only",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation, either version 3 of the "
        "License, or (at your option) any later version. See the GNU Affero General Public License for more "
        "details.": "AGPL-3.0-or-later",
    }
    assert run_license_scan(spark, notices, "status", "licenses") == [
        ("recognised", [spdx_id]) for spdx_id in notices.values()
    ]


def test_sentence_order_determines_license(spark):
    texts = [
        make_block_comment(
            "Copyright 2001 A. Person. All rights reserved.",
            "",
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            BSD_ENDORSEMENT_CLAUSE,
            BSD_DISCLAIMER,
        ),
        make_block_comment(
            BSD_GRANT,
            BSD_SOURCE_CLAUSE,
            BSD_BINARY_CLAUSE,
            "Thank you.",
            BSD_DISCLAIMER,
        ),
        make_block_comment(
            BSD_GRANT, BSD_BINARY_CLAUSE, BSD_SOURCE_CLAUSE, BSD_DISCLAIMER
        ),
    ]
    assert run_license_scan(spark, texts, "status", "licenses", "unmatched_ids") == [
        ("recognised", ["BSD-3-Clause"], []),
        ("recognised", ["BSD-2-Clause"], []),
        ("review", [], ["bsd-grant", "bsd-binary", "bsd-source", "bsd-warranty"]),
    ]


def test_flags_negated_and_unknown_notices_for_review_but_ignores_incidental_mentions(
    spark,
):
    texts = [
        "This is not licensed under the MIT License.",
        "Licensed under the Teapot License.",
        "Licensed under the Apache License, Version 2.5.",
        "She studied at MIT and lost her driving licence under the sofa.",
    ]
    assert run_license_scan(spark, texts, "status", "sentence_ids") == [
        *[("review", ["unknown"])] * 3,
        ("none", []),
    ]


def test_licenses_in_long_text_are_deduplicated_in_order_of_appearance(spark):
    mit, apache, *_ = ONE_LINERS
    text = "\n".join(
        [generate_prose(1, 20_000), mit, generate_prose(2, 20_000), apache, mit]
    )
    assert run_license_scan(spark, [text], "licenses") == [(["MIT", "Apache-2.0"],)]


def test_first_matching_rule_takes_precedence(spark):
    sentences = {"keep": "keep it", "share": "share it"}
    rules = [
        ("Both", "keep share"),
        ("Also-Both", "keep share"),
        ("Share", "keep? share"),
    ]
    actual = run_license_scan(
        spark,
        ["Keep it. Share it.", "Share it."],
        "licenses",
        sentences=sentences,
        rules=rules,
        cues="it",
    )
    assert actual == [(["Both"],), (["Share"],)]


def test_finds_no_licenses_in_edge_case_rows_or_empty_input(spark):
    assert_same_rows(
        scan_licenses(documents(spark, EDGE_CASE_ROWS)),
        [(doc_id, "none", [], [], []) for doc_id, _ in EDGE_CASE_ROWS],
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_scan_plan_has_no_python_udf_or_shuffle(spark, sample_data, capsys):
    scan_licenses(DOCUMENTS.read(spark, sample_data)).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))
    assert plan.count("split(text") == 1


def test_sample_licenses_match_substring_search(spark, sample_data):
    expected = [
        (row["doc_id"], spdx_id)
        for row in read_stored_rows(DOCUMENTS, sample_data)
        for notice, spdx_id in ONE_LINERS.items()
        if notice.rstrip(".") in row["text"]
    ]
    assert expected
    assert_same_rows(
        document_licenses(spark, sample_data).selectExpr("doc_id", "explode(licenses)"),
        expected,
    )
