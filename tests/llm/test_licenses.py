"""Tests for license detection. Notices quote public licenses; authors and works are fictional."""

import re

from starmill.llm import queries
from starmill.llm.license_rules import RULES, SENTENCE_PATTERNS, TERMS
from starmill.llm.licenses import scan_licenses
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored
from tests.support import collect_multiset, get_physical_plan, collect_tuples

BSD_CLAUSES = [
    "Redistribution and use in source and binary forms, with or without\n * modification, are"
    " permitted provided that the following conditions are met:",
    "1. Redistributions of source code must retain the above copyright notice.",
    "2. Redistributions in binary form must reproduce the above copyright\n *    notice.",
    "3. Neither the name of Example Inc. nor the names of its contributors may be used to endorse"
    " or promote products derived from this software without specific prior written permission.",
]
MIT_GRANT = "# Permission is hereby granted, free of charge, to any person\n# obtaining a copy. "
MIT_NOTICE = (
    "The above copyright notice and this permission notice shall be included in it. "
)
GNU_NOTICE_TEMPLATE = (
    "You can redistribute it under the terms of the GNU {} Public License as published by the Free"
    " Software Foundation; either version {} of the License, or (at your option) any later version."
)

LICENSE_CASES = {
    "\n * ".join(BSD_CLAUSES): (["BSD-3-Clause"], "permissive"),
    "\n * ".join(BSD_CLAUSES[:3]): (["BSD-2-Clause"], "permissive"),
    "\n * ".join(reversed(BSD_CLAUSES)): ([], "unknown"),
    MIT_GRANT + MIT_NOTICE: (["MIT"], "permissive"),
    MIT_GRANT
    + 'It is provided "AS IS", WITHOUT WARRANTY of any kind.': (
        ["MIT-0"],
        "permissive",
    ),
    MIT_GRANT + "This license forbids fun. " + MIT_NOTICE: ([], "unknown"),
    GNU_NOTICE_TEMPLATE.format("General", "2"): (["GPL-2.0-or-later"], "copyleft"),
    GNU_NOTICE_TEMPLATE.format("Lesser General", "2.1"): (
        ["LGPL-2.1-or-later"],
        "copyleft",
    ),
    GNU_NOTICE_TEMPLATE.format("Affero General", "3"): (
        ["AGPL-3.0-or-later"],
        "copyleft",
    ),
    "// SPDX-License-Identifier: GPL-2.0+": (["GPL-2.0-or-later"], "copyleft"),
    "Released under the GPLv3.": (["GPL-3.0-only"], "copyleft"),
    "Distributed under the GNU General Public License.": (
        ["GPL-1.0-or-later"],
        "copyleft",
    ),
    "Subject to the terms of the Mozilla Public\nLicense, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "RELEASED UNDER THE MIT LICENCE": (["MIT"], "permissive"),
    "Creative Commons Attribution-ShareAlike 3.0 Unported.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Text: CC BY-NC-ND. Code: MIT License. Data: MIT License.": (
        ["CC-BY-NC-ND", "MIT"],
        "non_commercial",
    ),
    "This work is in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "Copyright (c) 2020 Someone\nAll rights reserved": ([], "reserved"),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "We submit license forms. Seats are reserved, mit Erlaubnis.": ([], "unknown"),
    "A permit is reserved for the commons.": ([], "none"),
    "filler words. " * 100_000
    + "Licensed under CC BY 4.0.": (["CC-BY-4.0"], "permissive"),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], "none")),
}


def test_identifies_licenses_by_sentence_sequence(spark):
    actual = collect_tuples(
        scan_licenses(documents(spark, LICENSE_CASES)).orderBy("doc_id"),
        "licenses",
        "terms",
    )
    assert [(list(names), terms) for names, terms in actual] == list(
        LICENSE_CASES.values()
    )


def test_lists_sentence_ids_and_preserves_duplicate_and_null_doc_ids(spark):
    text = "Copyright 2020 X. All rights reserved. Ask us for a license."
    result_df = scan_licenses(documents(spark, [text], (0, text), (None, text)))
    expected = ("Copyright", "AllRightsReserved", "Unknown")
    assert collect_multiset(result_df, "doc_id", "sentence_ids") == collect_multiset(
        [(0, expected), (0, expected), (None, expected)]
    )


def test_rules_reference_only_known_sentences_and_terms():
    for _, terms, sentences in RULES:
        assert terms in TERMS and set(sentences.split()) <= set(SENTENCE_PATTERNS)


def test_detects_sample_licenses_without_python_udfs_or_shuffle(spark, sample_dir):
    result_df = queries.document_licenses(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result_df))
    phrases = {
        "GPL-3.0-only": "General Public License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "MIT": "MIT License",
        "Apache-2.0": "Apache License",
    }
    licenses = dict(collect_tuples(result_df, "doc_id", "licenses"))
    assert set().union(*licenses.values()) == set(phrases)
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        assert set(licenses[doc_id]) == {
            name for name in phrases if phrases[name] in text
        }
