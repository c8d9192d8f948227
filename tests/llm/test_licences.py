"""Test the licence classifier on notices that are not in its training data."""

from __future__ import annotations

import textwrap
from itertools import pairwise, product

import numpy as np
import pytest
import xxhash

from oddsmith.llm import licences, queries
from oddsmith.llm.licence_notices import NOTICES
from oddsmith.llm.licence_templates import WORD
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text

UNSEEN_CASES = {
    "Copyright 2031 Exämple Ltd. All Rights Reserved": "proprietary",
    "This project is distributed under the MIT licence": "MIT",
    "THE CODE IS RELEASED UNDER THE APACHE LICENSE, VERSION 2.0": "Apache",
    "Photo by a visitor, licensed under CC BY-SA 3.0": "CC-BY-SA",
    "Photo by a visitor, licensed under CC BY 2.0": "CC-BY",
    "Slides available under CC BY-NC 3.0": "CC-BY-NC",
    "Our tool is published under the GNU Lesser General Public License, version 3": "LGPL",
    "Our tool is published under the GNU General Public License, version 2": "GPL",
    "Redistribution and use in source and binary forms, with or without": "BSD",
    "She lost her license, and the general public was glad": "unknown",
    "Released under the Frobnicator Community License": "unknown",
    "An Apache helicopter flew over MIT": "unknown",
}

LGPL_HEADER = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU \
Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or \
(at your option) any later version.

This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY. See the GNU Lesser General \
Public License for more details.

You should have received a copy of the GNU Lesser General Public License along with this library; if not, ask us."""
CC_BY_NC_NOTICE = "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."
# Maps each text to its expected licence families, primary licence first.
EDGE_CASES = {
    CC_BY_NC_NOTICE.replace("Attribution-", "Attribution-\n"): ["CC-BY-NC"],
    CC_BY_NC_NOTICE.replace(" Attribution", "\r\nAttribution"): ["CC-BY-NC"],
    CC_BY_NC_NOTICE.replace("NonCommercial", "NonCommercial-\nShareAlike"): [
        "CC-BY-NC"
    ],
    f"Copyright (c) 2031 The Authors.\nAll rights reserved.\n\n{NOTICES['BSD'][3]}": [
        "BSD",
        "proprietary",
    ],
    "// Copyright 2031 The Authors. All rights reserved. Use of this source code\n// is governed by a BSD-style\n"
    "// license that can be found in the LICENSE file.": ["BSD", "proprietary"],
    LGPL_HEADER: ["LGPL"],
    "This code is not licensed under the MIT License.": [],
    "It isn't available under the terms of the GNU General Public License, version 3.": [],
    "It is no longer released under the MIT License, but licensed under the Apache License, Version 2.0.": [
        "Apache"
    ],
    "Do not remove this line. Licensed under the MIT License.": ["MIT"],
    "This program is free software: you can redistribute it and/or modify it under the terms of the": [],
}


def detect_licences(spark, model, texts) -> list[list[str]]:
    """Return the confirmed licence families for each text, with the primary licence (if any) first."""
    rows = sorted(
        licences.find_licences(
            make_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    confirmed = [
        {notice.family for notice in row.notices if notice.confirmed} for row in rows
    ]
    return [
        sorted(families, key=lambda family: family != row.licence)
        for row, families in zip(rows, confirmed)
    ]


@pytest.fixture(scope="module")
def model(spark) -> licences.LicenceModel:
    texts = [
        random_text(seed) + "\nAll rights reserved." * (seed % 3 == 0)
        for seed in range(100)
    ]
    return licences.train_licence_model(make_documents_df(spark, enumerate(texts)))


def test_detects_family_and_span_of_unseen_notices(spark, model):
    texts = [
        f"😀 {random_text(1)}\n# {notice_text}.\n{random_text(2)}"
        for notice_text in UNSEEN_CASES
    ]
    rows = sorted(
        licences.find_licences(
            make_documents_df(spark, enumerate(texts)), model
        ).collect()
    )
    assert dict(zip(UNSEEN_CASES, (row.licence for row in rows))) == UNSEEN_CASES
    for notice_text, text, row in zip(UNSEEN_CASES, texts, rows):
        confirmed = [
            text[notice.start : notice.end]
            for notice in row.notices
            if notice.confirmed
        ]
        assert confirmed == ([] if row.licence == licences.UNKNOWN else [notice_text])


def test_detects_all_notices_in_one_document(spark, model):
    labelled_notices = [
        (family, notice_text)
        for family, variants in NOTICES.items()
        for notice_text in variants
    ]
    text = (
        random_text(3, 20_000)
        + "\n"
        + "\n\n".join(notice_text for _, notice_text in labelled_notices)
    )
    (row,) = licences.find_licences(
        make_documents_df(spark, [(1, text)]), model
    ).collect()
    assert [notice.family for notice in row.notices if notice.confirmed] == [
        family for family, _ in labelled_notices
    ]


def test_edge_case_documents_have_unknown_licence(spark, model):
    rows = licences.find_licences(
        make_documents_df(spark, EDGE_CASE_ROWS), model, keep=()
    ).collect()
    assert rows == [(licences.UNKNOWN, None, [])] * len(EDGE_CASE_ROWS)


def test_sample_corpus_licences_match_keyword_search(spark, corpus_dir, given_texts):
    keywords = {
        "MIT Lic": "MIT",
        "GNU": "GPL",
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "All rights": "proprietary",
    }
    for row in queries.scan_licences(spark, corpus_dir).collect():
        expected = {
            family
            for keyword, family in keywords.items()
            if keyword in given_texts[row.doc_id]
        }
        assert {notice.family for notice in row.notices if notice.confirmed} == expected


def test_handles_line_wrapping_negation_and_shared_boilerplate(spark, model):
    assert (
        dict(zip(EDGE_CASES, detect_licences(spark, model, EDGE_CASES))) == EDGE_CASES
    )


def test_family_is_independent_of_line_width_and_comment_prefix(spark, model):
    labelled_notices = [
        ("LGPL", LGPL_HEADER),
        *(
            (family, notice_text)
            for family, variants in NOTICES.items()
            for notice_text in variants
        ),
    ]
    expected = {}
    for (family, notice_text), width, prefix in product(
        labelled_notices, range(40, 101), ("", "# ", " * ")
    ):
        wrapper = textwrap.TextWrapper(width, prefix, prefix, break_long_words=False)
        expected["\n".join(map(wrapper.fill, notice_text.split("\n")))] = [family]
    assert dict(zip(expected, detect_licences(spark, model, expected))) == expected


def test_probabilities_match_reference_softmax(spark, model):
    words = model.features.words.tolist()
    pairs = model.features.pairs.tolist()
    for row in licences.find_licences(
        make_documents_df(spark, enumerate(UNSEEN_CASES)), model, keep=["text"]
    ).collect():
        hashes = map(xxhash.xxh3_64_intdigest, WORD.findall(row.text.lower()))
        word_ids = [words.index(word) if word in words else None for word in hashes]
        bigram_keys = {
            first * len(words) + second
            for first, second in pairwise(word_ids)
            if None not in (first, second)
        }
        feature_ids = {
            *word_ids,
            *(len(words) + pairs.index(pair) for pair in bigram_keys if pair in pairs),
        } - {None}
        odds = np.exp(
            model.biases + sum(model.weights[feature_id] for feature_id in feature_ids)
        )
        expected = [
            (
                [*model.templates][odds.argmax() - 1],
                pytest.approx(odds.max() / odds.sum()),
            )
        ]
        assert [(notice.family, notice.probability) for notice in row.notices] == (
            expected if odds.argmax() else []
        )
