"""Tests for license detection. The notices are abridged and the copyright holders are fictional."""

from assayloom.llm.license_rules import LicenseRule
from assayloom.llm.licenses import scan_licenses
from assayloom.llm.queries import license_report
from tests.llm.corpus import collect_by_id, documents, random_text

BSD_GRANT = """/* Copyright (c) 2020 Example Org. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BINARY_CLAUSE = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
ENDORSEMENT_CLAUSE = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT = """# Permission is hereby granted, free of charge, to any person obtaining
# a copy of this software, subject to the following conditions:
# The above copyright notice and this permission notice shall be included in all copies.
# THE SOFTWARE IS PROVIDED "AS IS"."""
ONE_LINE_NOTICES = {
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "All-Rights-Reserved",
}


def test_detects_license_notices(spark):
    cases = {
        BSD_GRANT
        + SOURCE_CLAUSE
        + BINARY_CLAUSE
        + ENDORSEMENT_CLAUSE: ["BSD-3-Clause", "All-Rights-Reserved"],
        BSD_GRANT
        + SOURCE_CLAUSE
        + BINARY_CLAUSE: ["BSD-2-Clause", "All-Rights-Reserved"],
        BSD_GRANT + BINARY_CLAUSE + SOURCE_CLAUSE: ["All-Rights-Reserved"],
        BSD_GRANT
        + SOURCE_CLAUSE
        + "Redistribution for profit is forbidden.\n"
        + BINARY_CLAUSE: ["All-Rights-Reserved"],
        MIT: ["MIT"],
        f"{MIT}\n\nSPDX-License-Identifier: LGPL-2.1-only\n\nLicence: MIT": [
            "LGPL-2.1",
            "MIT",
        ],
        f"{random_text(1, 50_000)}\nAvailable under a Creative Commons Attribution-ShareAlike licence": [
            "CC-BY-SA"
        ],
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published "
        "by the Free Software Foundation; either version 2 of the License.": [
            "GPL-2.0"
        ],
        "This is not licensed under the MIT License. She studied at MIT and lost her driving licence.": [],
        "Released under mitigating circumstances.": [],
    }
    scanned = scan_licenses(documents(spark, list(cases)))
    assert collect_by_id(scanned, "licenses", "license") == [
        (licenses, next(iter(licenses), None)) for licenses in cases.values()
    ]


def test_detects_standard_headers_and_multiple_tags(spark):
    cases = {
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.": [
            "MPL-2.0"
        ],
        "The Foundation licenses this file to You under the Apache License, Version 2.0": [
            "Apache-2.0"
        ],
        "Use of this source code is governed by the MIT license.": ["MIT"],
        "Distributed under the GNU GPL ver. 3.": ["GPL-3.0"],
        "// SPDX-License-Identifier: MIT\n// SPDX-License-Identifier: GPL-3.0-only\nint x;": [
            "GPL-3.0",
            "MIT",
        ],
        "Code licence: Apache 2\nData licence: CC BY-NC": ["CC-BY-NC", "Apache-2.0"],
        "SPDX-License-Identifier: (MIT OR Apache-2.0) AND AGPL-3.0-or-later": [
            "AGPL-3.0",
            "Apache-2.0",
            "MIT",
        ],
        "SPDX-License-Identifier: MIT\nPorted from code that was BSD or GPL": ["MIT"],
        "This part is not governed by the MIT license.": [],
    }
    assert collect_by_id(
        scan_licenses(documents(spark, list(cases))), "licenses"
    ) == list(cases.values())


def test_custom_rules_match_sentences_in_order(spark):
    sentences = {"look": "you may look", "touch": "you may touch"}
    rules = [
        LicenseRule("Both", "permissive", "look touch"),
        LicenseRule("Look", "reserved", "look"),
    ]
    docs = documents(
        spark,
        ["You may look. Nice day. You may touch!", "You may touch. You may look."],
    )
    assert collect_by_id(
        scan_licenses(docs, sentences, rules, ["may"]), "licenses", "license_sentences"
    ) == [
        (["Both"], ["look", "touch"]),
        (["Look"], ["touch", "look"]),
    ]


def test_report_detects_notices_in_sample(spark, sample, sample_texts):
    expected = [
        sorted(name for notice, name in ONE_LINE_NOTICES.items() if notice in text)
        for text in sample_texts
    ]
    assert any(expected)
    assert [
        sorted(licenses)
        for licenses in collect_by_id(license_report(spark, sample), "licenses")
    ] == expected
