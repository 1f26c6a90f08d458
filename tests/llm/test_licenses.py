"""License detection tests. The notices are synthetic, based on standard license wording."""

from larder.llm import licenses
from larder.llm.licenses import scan_licenses
from tests.llm.corpora import documents, generate_text

BSD_GRANT = """ * Copyright (c) 2020 Some One. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above\n *    copyright notice.\n"
BSD_ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies."""
GNU = """You can redistribute it and/or modify it under the terms of the GNU Lesser General
Public License as published by the Free Software Foundation; either version 2.1 of the License,
or (at your option) any later version."""
GNU_TEXT = f"""GNU LESSER GENERAL PUBLIC LICENSE
Version 2.1, February 1999

Copyright (C) 1991, 1999 Free Software Foundation, Inc.
Everyone is permitted to copy and distribute verbatim copies of this license document. Some terms.

How to Apply These Terms to Your New Libraries

Attach this notice. {GNU}"""
APACHE_TITLE = "Apache License\nVersion 2.0, January 2004\n\n"
APACHE_TERMS = "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION\n\n"

CASES = [
    (GNU_TEXT, ["LGPL-2.1-only"], "copyleft"),
    (APACHE_TITLE + APACHE_TERMS, ["Apache-2.0"], "permissive"),
    (APACHE_TERMS + APACHE_TITLE, [], "none"),
    (
        BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE + BSD_ENDORSEMENT_CLAUSE,
        ["BSD-3-Clause"],
        "permissive",
    ),
    (BSD_GRANT + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, ["BSD-2-Clause"], "permissive"),
    (
        BSD_GRANT + BSD_BINARY_CLAUSE + BSD_SOURCE_CLAUSE,
        ["LicenseRef-All-Rights-Reserved"],
        "proprietary",
    ),
    (BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE, [], "none"),
    (MIT, ["MIT"], "permissive"),
    (GNU, ["LGPL-2.1-or-later"], "copyleft"),
    (
        "Licensed under the GNU General Public License, version 3.",
        ["GPL-3.0-only"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: MIT OR Apache-2.0",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    ("SPDX-License-Identifier: GPL-2.0+", ["GPL-2.0-or-later"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public License, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    ("words###\nLicensed under CC BY-NC 4.0.\nMore.", ["CC-BY-NC-4.0"], "restricted"),
    ("RELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    (
        "All rights reserved. Licensed under the Apache License v2.",
        ["Apache-2.0"],
        "permissive",
    ),
    (
        "Released under CC0. Available under CC BY-SA 3.0.",
        ["CC-BY-SA-3.0", "CC0-1.0"],
        "copyleft",
    ),
    (
        f"{generate_text(1, 9)}. " * 5000 + "Released under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    ("This is not licensed under the MIT License.", [], "none"),
    (
        "Notices may name the General Public License, version 2, for this License.",
        [],
        "none",
    ),
    ("Er kam mit. She studied the GPL 3 at MIT.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


def test_detects_licenses_by_sentence_content_and_order(spark):
    results = scan_licenses(
        documents(spark, enumerate(case[0] for case in CASES))
    ).collect()
    expected = {doc_id: case[1:] for doc_id, case in enumerate(CASES)}
    assert {row.doc_id: (row.licenses, row.category) for row in results} == expected


def test_keyword_prefilter_misses_no_license_grants(spark, monkeypatch):
    verbs = "licensed released distributed available published provided subject".split()
    grants = [
        f"{verb} {connector} the {name}."
        for verb in [*verbs, "redistribute it"]
        for connector in ("under", "according to the terms of", "to the TERMS\n * OF")
        for name in ("MPL 2.0", "GNU GPL version 2")
    ]
    docs = documents(spark, enumerate([*grants, *(case[0] for case in CASES)]))
    prefiltered = sorted(scan_licenses(docs).drop("sentence_ids").collect())
    monkeypatch.setattr(licenses, "_CUES", (*licenses._CUES, ""))
    assert prefiltered == sorted(scan_licenses(docs).drop("sentence_ids").collect())
    assert {row.category for row in prefiltered[: len(grants)]} == {"copyleft"}


def test_counts_unknown_license_sentences_per_row(spark):
    rows = [(None, "Hello. Bye. Licensed under the Cheese License. © 2021 Nobody")] * 2
    results = scan_licenses(documents(spark, rows)).select(
        "license", "sentence_ids", "n_unknown"
    )
    assert results.collect() == [(None, ". UNKNOWN COPYRIGHT", 1)] * 2
    assert scan_licenses(documents(spark, [])).count() == 0


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, small_tables):
    results = scan_licenses(spark.read.parquet(f"{small_tables}/documents.parquet"))
    plan = results._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
