"""Tests for license detection by ordered sentence matching. All copyright holders are fictional."""

from flightmart.llm.license_rules import NO_LICENSE, LICENSE_RULES, SENTENCE_PATTERNS
from flightmart.llm.licenses import scan_licenses
from tests.llm.corpus import collect_by_doc_id, create_df

BSD_PERMISSION = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = """ * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
"""
BSD_BINARY = """ *
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ENDORSEMENT = """ * 3. Neither the name of the holder nor the names of its contributors may be
 *    used to endorse or promote products derived from this software.
"""
MIT_PERMISSION = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy. "
)
MIT_NOTICE = "The above copyright notice and this permission notice shall be included. "
WARRANTY_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Gardens. All rights reserved.\n\n"

LICENSE_CASES = {
    "Some words.\nReleased under the MIT License.\nMore words.": ["MIT"],
    "buy\nLICENCED  UNDER the Apache Licence, Version 2.0 (the “Licence”);": [
        "Apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "# You can redistribute it and/or modify\n# it under the terms of the GNU General Public\n"
    "# License as published by the Free Software Foundation; either version 2 of the\n"
    "# License, or (at your option) any later version.": ["GPL-2.0-or-later"],
    "Distributed under the GNU Lesser General Public License v2.1.": ["LGPL-2.1-only"],
    "License: AGPLv3+": ["AGPL-3.0-or-later"],
    "This file is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "// SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache-2.0", "MIT"],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under CC BY 4.0.": ["CC-BY-4.0"],
    "License: https://creativecommons.org/licenses/by-sa/3.0/": ["CC-BY-SA-3.0"],
    "Shared under Creative Commons Attribution-NonCommercial-ShareAlike licence.": [
        "CC-BY-NC-SA"
    ],
    COPYRIGHT_NOTICE: [NO_LICENSE],
    COPYRIGHT_NOTICE + BSD_PERMISSION + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    COPYRIGHT_NOTICE
    + BSD_PERMISSION
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_ENDORSEMENT: ["BSD-3-Clause"],
    BSD_PERMISSION + BSD_BINARY + BSD_SOURCE: [],
    MIT_PERMISSION + MIT_NOTICE + WARRANTY_DISCLAIMER: ["MIT"],
    MIT_PERMISSION + WARRANTY_DISCLAIMER: ["MIT-0"],
    MIT_PERMISSION + "It shall be used for good only. " + MIT_NOTICE: [],
    "This photo is not licensed under the MIT License.": [],
    "Many people like the MIT License. The dog slept under the table.": [],
    "": [],
    None: [],
}


def test_detects_expected_licenses(spark):
    result = collect_by_doc_id(
        scan_licenses(create_df(spark, enumerate(LICENSE_CASES)))
    )
    assert {row.text: row.licenses for row in result.values()} == LICENSE_CASES


def test_lists_matched_sentences_in_order_and_counts_unknown_sentences(spark):
    text = (
        COPYRIGHT_NOTICE
        + MIT_PERMISSION
        + MIT_NOTICE
        + WARRANTY_DISCLAIMER
        + " Ask us for a garden licence."
    )
    row = scan_licenses(create_df(spark, [(1, text)])).first()
    expected = ["Copyright", "RightsReserved", "MitPermission", "MitNotice", "AsIs"]
    assert (row.license_sentences, row.n_unknown_sentences) == (expected, 1)


def test_rules_use_known_sentences_and_do_not_shadow_later_rules():
    sequences = [f" {rule} " for _, rule in LICENSE_RULES]
    assert {
        name for rule in sequences for name in rule.split()
    } <= SENTENCE_PATTERNS.keys()
    for index, rule in enumerate(sequences):
        assert not any(rule in later_rule for later_rule in sequences[index + 1 :])
