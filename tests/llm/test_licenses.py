"""Test sentence-based license detection, regardless of line wrapping. All copyright holders are fictional."""

import pytest

from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCS,
    assert_native_plan,
    assert_columns_preserved,
    documents,
)
from tests.support import get_physical_plan, rows
from tillwork.llm.license_rules import LicenseRule
from tillwork.llm.licenses import filter_by_license, scan_licenses

BSD = """/* Copyright (c) 2020 Nobody, Inc. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright
 *    notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software
 *    must display the following: This includes software by Nobody, Inc. and friends.
"""
BSD_ENDORSEMENT_CLAUSE = """ * 4. Neither the name of Nobody, Inc. nor the names of its contributors may be used to
 *    endorse or promote products derived from this software without permission.
"""
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of this software.\n"
MIT_TERMS = "# The above copyright notice and this permission notice shall be\n# included in all copies.\n"
GPL = """This program is free software; you can redistribute it and/or modify it under the terms of the
GNU General Public License as published by the Free Software Foundation; either version 2 of the
License, or (at your option) any later version."""
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of the
GNU Free Documentation License, Version 1.3 or any later version."""

CASES = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    MIT_GRANT + MIT_TERMS: (["MIT"], "permissive"),
    MIT_TERMS + MIT_GRANT: (["Unknown"], "unknown"),
    MIT_GRANT
    + "It shall be used for good only. "
    + MIT_TERMS: (["Unknown"], "unknown"),
    GPL: (["GPL-2.0-or-later"], "copyleft"),
    "This work is licensed under the GNU General Public License, version 3.": (
        ["GPL-3.0-only"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: LGPL-2.1+": (["LGPL-2.1-or-later"], "copyleft"),
    "Released under the GNU General Public License.": (["GPL"], "copyleft"),
    "Released under the GPL\n2020 Nobody": (["GPL"], "copyleft"),
    "Available under the GPL licence, version 2.": (["GPL-2.0-only"], "copyleft"),
    "Distributed under the GNU Library General Public License, version 2.": (
        ["LGPL"],
        "copyleft",
    ),
    "SPDX-License-Identifier: AGPL-3.0-or-later": (["AGPL-3.0-or-later"], "copyleft"),
    GFDL: (["GFDL-1.3-or-later"], "copyleft"),
    "Published under the Mozilla Public License 1.1.": (["MPL"], "copyleft"),
    "The map is made available under the Open Database License.": (
        ["ODbL-1.0"],
        "copyleft",
    ),
    "Use of this source code is governed by a BSD-style license.": (
        ["BSD"],
        "permissive",
    ),
    "Released under the Apache License.": (["Apache"], "permissive"),
    "Distributed under GPLv3": (["GPL-3.0-only"], "copyleft"),
    "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If not, ask.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "a | menu | line |\nLicensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "non_commercial"),
    "Text is available under a Creative Commons Attribution-ShareAlike licence.": (
        ["CC-BY-SA"],
        "copyleft",
    ),
    "Licence: CC0": (["CC0-1.0"], "public_domain"),
    "Some prose. ALL RIGHTS RESERVED. More prose.": (
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    "Licensed under the Nobody Community Terms.": (["Unknown"], "unknown"),
    "Shared under CC BY-ND 3.0. Released under the MIT License. "
    * 2: (["CC-BY-ND-3.0", "MIT"], "no_derivatives"),
    LONG_TEXT.replace("\n", ". Rights.\n")
    + "Released under the MIT License.": (["MIT"], "permissive"),
    "rights without a stop " * 10_000
    + "governed by the Apache License 2.0": (["Apache-2.0"], "permissive"),
    "This is not licensed under the MIT License.": ([], "none"),
    "They compared the MIT License with a driving licence under the bridge.": (
        [],
        "none",
    ),
}


def test_detects_expected_licenses(spark):
    scanned_df = scan_licenses(documents(spark, list(enumerate(CASES))))
    assert [row[1:3] for row in rows(scanned_df)] == list(CASES.values())


def test_ambiguous_grant_matches_when_its_sentence_mentions_a_license(spark):
    cc_variants = {
        "Attribution": (["CC-BY-4.0"], "permissive"),
        "Attribution-ShareAlike": (["CC-BY-SA-4.0"], "copyleft"),
        "Attribution-NonCommercial": (["CC-BY-NC-4.0"], "non_commercial"),
        "Attribution-NoDerivatives": (["CC-BY-ND-4.0"], "no_derivatives"),
        "Attribution-NonCommercial-ShareAlike": (["CC-BY-NC-SA-4.0"], "non_commercial"),
        "Attribution-NonCommercial-NoDerivatives": (
            ["CC-BY-NC-ND-4.0"],
            "non_commercial",
        ),
    }
    format_notice = (
        "This dataset is {} the Creative Commons {} 4.0 International License.".format
    )
    cases = {
        format_notice(grant, name): cc_variants[name]
        for grant in ("governed by", "subject to the terms of")
        for name in cc_variants
    }
    mixed_notice = f"Released under the MIT License. {format_notice('governed by', 'Attribution-NonCommercial')}"
    cases |= {
        mixed_notice: (["MIT", "CC-BY-NC-4.0"], "non_commercial"),
        "As for its licence, the map is governed by CC BY-NC 4.0.": (
            ["CC-BY-NC-4.0"],
            "non_commercial",
        ),
        "governed by the GPL "
        + "and governed by custom " * 10_000
        + "as its licence": (["GPL"], "copyleft"),
        "The code is governed by the Unlicense.": (["Unlicense"], "public_domain"),
        "Your rights are governed by MIT policy. Bring a driving licence.": (
            [],
            "none",
        ),
    }
    scanned_df = scan_licenses(documents(spark, list(enumerate(cases))))
    assert [row[1:3] for row in rows(scanned_df)] == list(cases.values())


def test_detects_multiple_grants_in_one_sentence(spark):
    format_notice = "Text licensed under {}, images licensed under {}.".format
    spdx_tags = (
        "// SPDX-License-Identifier: GPL-2.0+\n// SPDX-License-Identifier: LGPL-2.1+"
    )
    cases = {
        format_notice("CC BY 4.0", "CC BY-NC 4.0"): (
            ["CC-BY-4.0", "CC-BY-NC-4.0"],
            "non_commercial",
        ),
        format_notice("CC BY-NC 3.0", "CC BY-NC-SA 3.0"): (
            ["CC-BY-NC-3.0", "CC-BY-NC-SA-3.0"],
            "non_commercial",
        ),
        format_notice("CC BY", "CC BY-ND 4.0"): (
            ["CC-BY", "CC-BY-ND-4.0"],
            "no_derivatives",
        ),
        format_notice("the MIT License", "the Nobody Community Terms"): (
            ["MIT", "Unknown"],
            "unknown",
        ),
        spdx_tags: (["GPL-2.0-or-later", "LGPL-2.1-or-later"], "copyleft"),
        "shared under CC BY 4.0\n" * 5_000
        + "shared under CC BY-SA 4.0": (["CC-BY-4.0", "CC-BY-SA-4.0"], "copyleft"),
    }
    docs = documents(spark, list(enumerate(cases)))
    scanned_rows = rows(scan_licenses(docs))
    assert [row[1:3] for row in scanned_rows] == list(cases.values())
    assert scanned_rows[0][3] == ["cc_by", "cc_4", "cc_by", "cc_nc", "cc_4"]
    assert rows(filter_by_license(docs)) == []


def test_rules_apply_in_order_and_consume_matched_sentences(spark):
    rules = [
        LicenseRule("first", "copyleft", "bsd_source "),
        LicenseRule("second", "unknown", "bsd_grant bsd_source "),
    ]
    assert rows(scan_licenses(documents(spark, [(1, BSD)]), rules)) == [
        (
            1,
            ["first"],
            "copyleft",
            ["reserved", "bsd_grant", "bsd_source", "bsd_binary"],
        )
    ]


def test_edge_case_rows_have_no_license_and_scan_avoids_shuffle(spark, samples):
    assert [
        row[1:] for row in rows(scan_licenses(documents(spark, EDGE_CASE_DOCS)))
    ] == [([], "none", [])] * len(EDGE_CASE_DOCS)
    scanned_df = scan_licenses(
        spark.read.parquet(str(samples / "sf0.001/documents.parquet"))
    )
    assert_native_plan(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)


def test_filter_uses_strictest_license_and_scans_each_text_once(spark):
    docs = documents(
        spark,
        [
            (1, BSD),
            (2, f"{BSD}\n{GPL}"),
            (None, "Licence: CC0"),
            (1, BSD),
            (3, None),
            (4, ""),
        ],
    )
    filtered_df = filter_by_license(docs)
    assert rows(filtered_df.select("doc_id")) == [(1,), (1,), (None,)]
    assert rows(filter_by_license(docs, ["copyleft", "none"]).select("doc_id")) == [
        (2,),
        (3,),
        (4,),
    ]
    assert (
        rows(filter_by_license(docs, []))
        == rows(filter_by_license(docs.limit(0)))
        == []
    )
    assert_columns_preserved(filtered_df, docs)
    assert get_physical_plan(filtered_df).count("split(") == 1
    with pytest.raises(ValueError, match="liberal"):
        filter_by_license(docs, ["liberal"])
