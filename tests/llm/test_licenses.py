"""Tests for license detection. The copyright holders are fictional."""

from beatbook.llm.licenses import scan_licenses
from tests.llm.corpus import (
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import values

BSD_GRANT = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:"""
BSD_SOURCE_CLAUSE = "1. Redistributions of source code must retain the above copyright\n *    notice, this list of conditions."
BSD_BINARY_CLAUSE = "2. Redistributions in binary form must reproduce the above copyright notice in the documentation."
BSD_ADVERTISING_CLAUSE = "3. All advertising materials mentioning features or use of this software must display: By Ex Ample."
BSD_ENDORSEMENT_CLAUSE = "3. The name of Example Inc. may not be used to endorse or promote products derived from this software."
WARRANTY_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy, subject to these conditions:"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies."
GNU_HEADER_TEMPLATE = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU {}General Public License as published by
# the Free Software Foundation, either version {} of the License, or
# (at your option) any later version."""


def make_license_header(*sentences: str) -> str:
    return (
        "/* Copyright (c) 2020 Example Inc.\n * All rights reserved.\n *\n * "
        + "\n * ".join(sentences)
        + "\n */"
    )


CASES = {
    "Released under the MIT License.": ["MIT"],
    "no full stop before\nRELEASED   under the mit licence\nand none after": ["MIT"],
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use it otherwise.': [
        "Apache-2.0"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Distributed under GPLv2.": ["GPL-2.0-only"],
    "Distributed under the GNU GPL.": ["GPL"],
    GNU_HEADER_TEMPLATE.format("", "3"): ["GPL-3.0-or-later"],
    GNU_HEADER_TEMPLATE.format("Lesser ", "2.1"): ["LGPL-2.1-or-later"],
    GNU_HEADER_TEMPLATE.format("Affero ", "3"): ["AGPL-3.0-or-later"],
    "// SPDX-License-Identifier: GPL-2.0-or-later\nint main() {}": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: MIT OR Apache-2.0\nint main() {}": [
        "Apache-2.0",
        "MIT",
    ],
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 License.": [
        "CC-BY-NC-SA-3.0"
    ],
    "Text is available under CC BY. Version 4.0 of the game is out.": ["CC-BY"],
    "This is free and unencumbered software released into the public domain.": [
        "Unlicense"
    ],
    "All rights reserved.": ["All-Rights-Reserved"],
    "All rights reserved. Something else. Released under the MIT License.": [
        "MIT",
        "All-Rights-Reserved",
    ],
    make_license_header(
        BSD_GRANT, BSD_SOURCE_CLAUSE, BSD_BINARY_CLAUSE, WARRANTY_DISCLAIMER
    ): ["BSD-2-Clause"],
    make_license_header(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        WARRANTY_DISCLAIMER,
    ): ["BSD-3-Clause"],
    make_license_header(
        BSD_GRANT,
        BSD_SOURCE_CLAUSE,
        BSD_BINARY_CLAUSE,
        BSD_ADVERTISING_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        WARRANTY_DISCLAIMER,
    ): ["BSD-4-Clause"],
    make_license_header(MIT_GRANT, "", MIT_NOTICE, "", WARRANTY_DISCLAIMER): ["MIT"],
    f"{MIT_GRANT} {WARRANTY_DISCLAIMER}": ["MIT-0"],
    f"{BSD_GRANT} {BSD_BINARY_CLAUSE} {BSD_SOURCE_CLAUSE} {WARRANTY_DISCLAIMER}": [],
    f"{BSD_GRANT} {BSD_SOURCE_CLAUSE} {BSD_BINARY_CLAUSE} You must also pay a fee. {WARRANTY_DISCLAIMER}": [],
    "This is not licensed under the MIT License. The GPL version 3 is a licence.": [],
    "She was covered by MIT insurance and lost her driving license.": [],
    f"{generate_text(1, 30_000)}\nLicensed under the Apache License, Version 2.0.": [
        "Apache-2.0"
    ],
}


def test_detects_notices_and_full_texts_only_with_clauses_in_order(spark):
    licenses_by_id = dict(
        scan_licenses(make_documents_df(spark, list(enumerate(CASES))))
        .select("doc_id", "licenses")
        .collect()
    )
    assert {text: licenses_by_id[doc_id] for doc_id, text in enumerate(CASES)} == CASES


def test_reports_primary_license_and_evidence_without_python_udfs_or_shuffle(spark):
    text = "Released under the MIT License. Other words. Photos licensed under CC BY-NC 4.0."
    result_df = scan_licenses(
        spark.range(1).selectExpr("id AS doc_id", f"'{text}' AS text")
    )
    assert values(result_df) == [
        (
            0,
            "CC-BY-NC-4.0",
            "non-commercial",
            ["CC-BY-NC-4.0", "MIT"],
            ["MIT", "CC-BY-NC", "CommonsV4"],
        )
    ]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))


def test_detects_no_license_in_edge_case_rows_or_empty_input(spark):
    results = scan_licenses(make_documents_df(spark, make_edge_case_rows())).collect()
    assert sort_rows(results) == sort_rows(
        (doc_id, None, None, [], []) for doc_id, _ in make_edge_case_rows()
    )
    assert scan_licenses(make_documents_df(spark, [])).collect() == []
