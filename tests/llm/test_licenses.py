"""Test sentence-based license detection. All authors and programs are fictional."""

import re

from funnelhouse.llm.license_rules import SENTENCE_PATTERNS, RULES, LicenseRule
from funnelhouse.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, generate_text, with_edge_case_rows

BSD_2 = """/*
 * Copyright (c) 2020 Ada Example. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must
 *    reproduce the above copyright notice.
"""
ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features or use of it must say so.\n"
)
NON_ENDORSEMENT_CLAUSE = (
    " * 4. Neither name may be used to endorse or promote products made from it.\n"
)
MIT_GRANT = "# Permission is hereby granted, free of charge, to any\n# person obtaining a copy.\n"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies.\n"
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose is granted"
GNU_NOTICE_TEMPLATE = (
    "You can redistribute it under the terms of the GNU {} as published by\nthe Free Software "
    "Foundation; either version {} of the License, or (at your option) any later version."
)

CASES = {
    BSD_2: ("BSD-2-Clause", "permissive"),
    BSD_2 + NON_ENDORSEMENT_CLAUSE: ("BSD-3-Clause", "permissive"),
    BSD_2 + ADVERTISING_CLAUSE + NON_ENDORSEMENT_CLAUSE: ("BSD-4-Clause", "permissive"),
    BSD_2 + NON_ENDORSEMENT_CLAUSE + BSD_2: ("BSD-2-Clause,BSD-3-Clause", "permissive"),
    MIT_GRANT + MIT_NOTICE + WARRANTY_DISCLAIMER: ("MIT", "permissive"),
    MIT_GRANT + WARRANTY_DISCLAIMER: ("MIT-0", "permissive"),
    MIT_NOTICE + MIT_GRANT: ("", "none"),
    ISC + ".": ("0BSD", "permissive"),
    ISC
    + " if the above copyright notice and this permission notice appear in all copies.": (
        "ISC",
        "permissive",
    ),
    GNU_NOTICE_TEMPLATE.format("General Public License", "2"): (
        "GPL-2.0-or-later",
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Lesser General Public License", "2.1"): (
        "LGPL-2.1-or-later",
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Affero General Public License", "3"): (
        "AGPL-3.0-or-later",
        "copyleft",
    ),
    "It is licensed under the GNU General Public License, version 3.": (
        "GPL-3.0-only",
        "copyleft",
    ),
    "Released under GPLv2.": ("GPL-2.0-only", "copyleft"),
    "Distributed under the GPL.": ("GPL", "copyleft"),
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ("Apache-2.0,MIT", "permissive"),
    "Copyright 2021 Example Inc. All rights reserved.\nLicensed under the Apache License,\n"
    'Version 2.0 (the "License").': ("Apache-2.0", "permissive"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        "MPL-2.0",
        "copyleft",
    ),
    "Licensed under CC BY-NC 4.0.": ("CC-BY-NC-4.0", "restricted"),
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": (
        "CC-BY-NC-SA-3.0",
        "restricted",
    ),
    "See https://creativecommons.org/licenses/by/2.5/ for more.": (
        "CC-BY-2.5",
        "permissive",
    ),
    "This text is dedicated to the public domain under CC0.": (
        "CC0-1.0",
        "public_domain",
    ),
    "This is free and unencumbered software released into the public domain.": (
        "Unlicense",
        "public_domain",
    ),
    "Code under the MIT Licence. Photos: all rights reserved.": (
        "All-Rights-Reserved,MIT",
        "proprietary",
    ),
    "This part is not licensed under the MIT License.": ("", "unrecognised"),
    "Sie kam mit dem Zug, right on time. MIT has version 3 of the apache helicopter.": (
        "",
        "none",
    ),
}


def collect_license_findings(scanned_df):
    return collect_tuples(
        scanned_df.selectExpr("doc_id", "array_join(licenses, ',')", "usage")
    )


def test_identifies_license_from_ordered_sentences(spark):
    findings = sorted(collect_license_findings(scan_licenses(documents(spark, CASES))))
    assert dict(zip(CASES, (row[1:] for row in findings))) == CASES


def test_cue_prefilter_does_not_drop_license_matches(spark):
    expected = {
        "Provided under Apache 2.0.": "Apache-2.0",
        "Published under MIT.": "MIT",
        "Published under\n(Expat)": "MIT",
        "Provided under ISC.": "ISC",
        "Provided under BSD-3-Clause.": "BSD-3-Clause",
        "Provided under the simplified BSD.": "BSD-2-Clause",
        "This file is subject to the MPL 2.0.": "MPL-2.0",
        "Governed by the EPL-1.0.": "EPL-1.0",
        "Photo: CC\nBY 4.0": "CC-BY-4.0",
    }
    docs_df = documents(spark, [*expected, *CASES])
    findings = sorted(collect_license_findings(scan_licenses(docs_df)))
    assert dict(zip(expected, (row[1] for row in findings))) == expected
    assert findings == sorted(
        collect_license_findings(scan_licenses(docs_df, cues=[""]))
    )


def test_ignores_version_in_unrelated_sentence(spark):
    docs_df = documents(
        spark, ["Distributed under the GPL. Submit a simple reply on version 3."]
    )
    assert collect_license_findings(scan_licenses(docs_df)) == [(0, "GPL", "copyleft")]


def test_handles_edge_case_rows_and_notice_at_end_of_long_text(spark):
    rows = with_edge_case_rows(
        [generate_text(1, 300_000) + ". " * 50_000 + "Released under the MIT License."]
    )
    expected = [
        (doc_id, "MIT", "permissive") if text == rows[0][1] else (doc_id, "", "none")
        for doc_id, text in rows
    ]
    assert_same_rows(
        collect_license_findings(scan_licenses(documents(spark, rows))), expected
    )
    assert collect_license_findings(scan_licenses(documents(spark, []))) == []


def test_supports_custom_rules_and_sentence_patterns(spark):
    docs_df = documents(
        spark, ["House rules apply. Do not copy!", "Do not copy! House rules apply."]
    )
    patterns = {"house": "house rules apply", "no_copies": "do not copy"}
    rules = [LicenseRule("House", "restricted", "house no_copies")]
    findings = collect_license_findings(
        scan_licenses(docs_df, patterns, rules, cues=["rules", "copy"])
    )
    assert sorted(findings) == [(0, "House", "restricted"), (1, "", "none")]


def test_rules_reference_only_defined_sentence_patterns():
    referenced = {
        name.removesuffix("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced <= set(SENTENCE_PATTERNS)


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    scanned_df = scan_licenses(
        spark.range(9).selectExpr("id AS doc_id", "string(id) AS text")
    )
    plan = scanned_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Exchange", plan)
