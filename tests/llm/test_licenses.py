"""Test license detection on standard notices, near misses and edge cases."""

from __future__ import annotations

import re

from rankfold.llm import queries
from rankfold.llm.license_rules import RULES, SENTENCES, Rule
from rankfold.llm.licenses import scan_licenses
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

PREAMBLE = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:\n"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BINARY_CLAUSE = " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.\n"
ENDORSEMENT_CLAUSE = """ * 3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse or
 *    promote products derived from this software without specific prior written permission.\n"""
MIT = """# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software, to deal in the Software without restriction, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
#
# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""
GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{} Public License as published by the Free Software Foundation, either version {} of the License,
or (at your option) any later version."""

CASES = {
    "Copyright 2020 Example Inc. All rights reserved.\n"
    + PREAMBLE
    + SOURCE_CLAUSE
    + BINARY_CLAUSE
    + ENDORSEMENT_CLAUSE: ["BSD-3-Clause"],
    PREAMBLE + SOURCE_CLAUSE + BINARY_CLAUSE: ["BSD-2-Clause"],
    PREAMBLE + BINARY_CLAUSE + SOURCE_CLAUSE: [],
    PREAMBLE
    + SOURCE_CLAUSE
    + "A separate license is needed for resale.\n"
    + BINARY_CLAUSE: [],
    MIT: ["MIT"],
    GNU.format("General", 2): ["GPL-2.0-or-later"],
    GNU.format("Lesser General", 2.1): ["LGPL-2.1-or-later"],
    "SPDX-License-Identifier: GPL-3.0+": ["GPL-3.0-or-later"],
    "Released under the GPLv2.": ["GPL-2.0-only"],
    "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
        "MPL-2.0"
    ],
    "a | b |\nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0\n3 | 4": ["Apache-2.0"],
    "It is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 License.": [
        "CC-BY-NC-SA-4.0"
    ],
    "© 2021 Somebody. All Rights Reserved": ["All-Rights-Reserved"],
    "This is not licensed under the MIT License.": [],
    "She studied at MIT and has a driving license.": [],
    "Released under the mitigation plan.": [],
    f"{LONG_TEXT} Released under the MIT License.": ["MIT"],
}


def run_license_scan(spark, texts, **scan_kwargs) -> list:
    return sorted(
        scan_licenses(
            with_conflicting_columns(make_documents_df(spark, texts)), **scan_kwargs
        ).collect()
    )


def test_detects_standard_notices_and_ignores_near_misses(spark):
    assert [row.licenses for row in run_license_scan(spark, CASES)] == list(
        CASES.values()
    )


def test_selects_most_restrictive_license_and_breaks_ties_by_rule_order(spark):
    mit = "Released under the MIT License"
    apache = "Licensed under Apache 2.0"
    mixed, tied = run_license_scan(
        spark,
        [
            f"{mit}. See the license. Licensed under CC BY-NC 4.0.",
            f"{mit}\n{apache}. {mit}.",
        ],
    )
    assert mixed.sentence_ids == ["grant-MIT", "unknown", "grant-CC-BY-NC-4.0"]
    assert (mixed.license, mixed.category) == ("CC-BY-NC-4.0", "restricted")
    assert tied.sentence_ids == ["grant-MIT", "grant-Apache-2.0", "grant-MIT"]
    assert (tied.license, tied.licenses) == ("Apache-2.0", ["Apache-2.0", "MIT"])


def test_edge_case_texts_have_no_license(spark):
    assert [row[1:] for row in run_license_scan(spark, EDGE_CASE_TEXTS)] == [
        (None, None, [], [])
    ] * len(EDGE_CASE_TEXTS)
    assert run_license_scan(spark, []) == []


def test_supports_custom_rules(spark):
    rule_tables = {
        "sentences": {"beer": "buy me a beer"},
        "rules": [Rule("Beerware", "permissive", "beer")],
    }
    assert (
        run_license_scan(
            spark,
            ["You can buy me a BEER in return."],
            keywords=["beer"],
            **rule_tables,
        )[0].license
        == "Beerware"
    )


def test_rules_reference_exactly_the_defined_sentences():
    assert {
        name for rule in RULES for name in rule.sentences.split()
    } == SENTENCES.keys()


def test_query_detects_licenses_without_python_udfs_or_shuffles(
    spark, medium_data, sample_documents
):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "Released under the MIT License": "MIT",
        "licensed under the GNU General Public License, version 3": "GPL-3.0-only",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "All-Rights-Reserved",
    }
    result_df = queries.document_licenses(spark, medium_data)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    expected = [
        [name for notice, name in license_by_notice.items() if notice in doc["text"]]
        for doc in sample_documents
    ]
    assert [row.licenses for row in sorted(result_df.collect())] == expected and any(
        expected
    )
