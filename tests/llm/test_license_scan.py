"""The notices in this file are synthetic test data based on the wording of common licences."""

import re

import pytest

from chainlake.llm.license_rules import CATEGORIES, PREAMBLE, RULES, SENTENCE_PATTERNS
from chainlake.llm.license_scan import scan_licenses
from tests.llm.corpus import (
    documents,
    get_physical_plan,
    table,
    add_conflicting_columns,
)
from tests.support import rows

BSD = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are "
    "permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above\n * copyright notice.",
    "3. Neither the name of Example Inc. nor its people may be used to endorse or promote\n"
    " * products derived from this software without specific prior written permission.",
]
MIT = (
    "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy of it, "
    "subject to the following conditions: The above copyright notice and this\n# permission notice "
    'shall be included in all copies.\n#\n# THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF '
    "ANY KIND."
)
GPL = (
    "This program is free software; you can redistribute it and/or modify\nit under the terms of "
    "the GNU General Public License as published by\nthe Free Software Foundation; either version "
    "2 of the License, or\n(at your option) any later version."
)
CASES = [
    (
        "Copyright (c) 2020 A. All rights reserved.\n" + "\n".join(BSD),
        ["BSD-3-Clause"],
        "permissive",
    ),
    (" ".join(BSD[:3]), ["BSD-2-Clause"], "permissive"),
    (" ".join(BSD[::-1]), [], "unknown"),
    (MIT, ["MIT"], "permissive"),
    (GPL, ["GPL-2.0-or-later"], "copyleft"),
    (
        "It is licensed under the GNU General Public License, version 3.",
        ["GPL-3.0"],
        "copyleft",
    ),
    (
        "no full stop\nLicensed under the Apache License, Version 2.0.",
        ["Apache-2.0"],
        "permissive",
    ),
    ("RELEASED UNDER THE MIT LICENCE", ["MIT"], "permissive"),
    ("// SPDX-License-Identifier: LGPL-2.1", ["LGPL-2.1"], "copyleft"),
    (
        "It is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY-NC 4.0.\nCode released under MIT.",
        ["CC-BY-NC", "MIT"],
        "restricted",
    ),
    (
        "Available under Creative Commons Attribution-ShareAlike.",
        ["CC-BY-SA"],
        "copyleft",
    ),
    (
        "Copyright 2021 Someone. All rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not released under the MIT License.", [], "unknown"),
    ("We talked about the MIT License.", [], "unknown"),
    ("Plain words. " * 50_000 + "Licensed under CC0.", ["CC0-1.0"], "public_domain"),
    (
        "Copyright 2020 A. All rights reserved. " * 2_000,
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("Nothing of note.", [], "none"),
    ("", [], "none"),
    (None, [], "none"),
]


@pytest.fixture(scope="module")
def scanned(spark):
    documents_df = documents(spark, [text for text, _, _ in CASES])
    return rows(
        scan_licenses(add_conflicting_columns(documents_df, "licenses", "sentence_ids"))
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_licenses_and_category(scanned, case):
    assert scanned[case][1:3] == CASES[case][1:]


def test_sentence_ids_list_matched_patterns(scanned):
    assert scanned[3][3] == ["mit_grant", "mit_notice", "mit_warranty"]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark):
    df = table(spark, "doc_id long, text string", [(None, MIT), (1, MIT), (1, MIT)])
    actual = rows(scan_licenses(df), "doc_id", "licenses")
    assert actual == [(None, ["MIT"]), (1, ["MIT"]), (1, ["MIT"])]
    assert rows(scan_licenses(documents(spark, []))) == []


def test_scan_plan_has_no_python_udf_or_shuffle(spark):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(scan_licenses(documents(spark, ["x"]))),
    )


def test_rules_reference_known_sentences_and_categories():
    referenced_ids = {
        name.removesuffix("?") for rule in RULES for name in rule.sentences.split()
    }
    assert referenced_ids | set(PREAMBLE) <= dict(SENTENCE_PATTERNS).keys()
    assert {rule.category for rule in RULES} == set(CATEGORIES)
