"""License notices inside made-up prose."""

from __future__ import annotations

import random

import pytest
from rows import ODD_TEXTS, documents, sentence

from railyard.llm.licenses import NOTICES, find_licenses


def test_every_notice_is_found_wherever_it_stands(spark):
    rng = random.Random(5)
    texts, want = {}, set()
    for i in range(len(NOTICES) * 12):
        name, notice = NOTICES[i % len(NOTICES)]
        texts[i] = f"{sentence(rng, i % 13 + i)}. {notice.upper() if i % 2 else notice}.\n{sentence(rng, rng.randint(0, 60))}"
        want.add((i, name))
    texts |= {10_000 + i: sentence(rng, 200) for i in range(20)} | dict(enumerate(ODD_TEXTS, 20_000))
    got = find_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.license) for r in got} == want
    assert all(r.containment >= 0.95 for r in got)


def test_parts_of_a_notice_are_no_match(spark):
    docs = documents(spark, {1: "Licensed under terms", 2: "Released under the MIT", 3: "license"})
    assert find_licenses(docs).count() == 0
    assert find_licenses(docs.limit(0)).count() == 0


def test_list_of_notices_is_bounded(spark):
    with pytest.raises(ValueError, match="notices"):
        find_licenses(documents(spark, {1: "x"}), tuple(("A", f"notice {i}") for i in range(2_001)))


def test_usual_headers_and_parts_of_full_texts(spark):
    gpl = """# This file is part of Plumbus.  Plumbus is free software: you can redistribute it and/or modify
    # it under the terms of the GNU {0}General Public License as published by
    # the Free Software Foundation, either version 3 of the License, or
    # (at your option) any later version."""
    texts = {
        1: (gpl.format(""), {"GPL-3.0"}),
        2: (gpl.format("Affero "), {"AGPL-3.0"}),
        3: (gpl.format("Lesser "), {"LGPL-3.0"}),
        4: ("/* Permission to use, copy, modify, and/or distribute this software for any\n * purpose with or without fee is hereby granted, provided that the above\n * copyright notice appear in all copies. */", {"ISC"}),
        5: ("This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy it.", {"Unlicense"}),
        6: ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.", {"CC0-1.0"}),
        7: ("Version 2, June 1991. The GNU General Public License is discussed here.", set()),
    }
    found = {(r.doc_id, r.license) for r in find_licenses(documents(spark, {i: t for i, (t, _) in texts.items()})).collect()}
    assert found == {(i, name) for i, (_, names) in texts.items() for name in names}


def test_license_tags(spark):
    texts = {
        1: "// SPDX-License-Identifier: MIT\nint x;",
        2: "one two\n/* spdx-license-identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSD-3-Clause */",
        3: "<!-- SPDX-License-Identifier: EUPL-1.2 --> SPDX-License-Identifier: LGPL-2.1-or-later.",
        4: "The tag SPDX-License-Identifier: \nnames a license.",
    }
    found = {(r.doc_id, r.license, r.first_word) for r in find_licenses(documents(spark, texts)).collect()}
    assert found == {(1, "MIT", 0), (2, "GPL-2.0", 2), (2, "BSD-3-Clause", 2), (3, "EUPL-1.2", 0), (3, "LGPL-2.1", 6)}
