"""Test license detection on synthetic notices that were held out from training."""

import re
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from citeloom.llm.documents import read_documents
from citeloom.llm.license_notices import NOTICE_TEMPLATES
from citeloom.llm.licenses import (
    FAMILIES,
    summarize_document_licenses,
    find_notices,
    train_classifier,
)
from tests.llm.support import (
    make_documents_df,
    make_text,
    load_sample_texts,
    table,
    with_conflicting_columns,
)
from tests.support import bag, collect_as_dict, plan

HELD_OUT_NOTICES = {
    "Copyright 2031 Ada Example. The code is released under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a\ncopy of this software"
    ' and associated documentation files (the "Software"),\nto deal in the Software without '
    "restriction, including the rights to use": "MIT",
    " * LICENSED UNDER THE APACHE LICENSE, VERSION 1.1": "Apache",
    "// SPDX-License-Identifier: BSD-2-Clause": "BSD",
    "Our tools are available under the GNU General Public License, version 3 or later.": "GPL",
    "The library is licensed under the GNU Lesser General Public License v3.": "LGPL",
    "The server is released under the GNU Affero General Public License.": "AGPL",
    "Photo by B. Example, licensed under CC BY 4.0": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; more": "CC-BY-SA",
    "These maps are licensed under CC BY-NC 4.0 by their makers.": "CC-BY-NC",
    "The data are released under CC0.": "public-domain",
    "© 2031 Example Press. All Rights Reserved": "proprietary",
    "The bar lost its liquor license last spring.": "unknown",
    "MIT researchers released a report on Apache history.": "unknown",
    "The prisoners were released under an amnesty.": "unknown",
    "Licensed under the Example Community License.": "unknown",
    "This code is not licensed under the MIT License.": "unknown",
    "It is no longer available under GPL-2.0, but is released under the ISC License.": "ISC",
    "For a comparison, see the GNU General Public License.": "unknown",
    "Copyright 2031 Example. All rights reserved.\n\nRedistribution and use in source and binary"
    " forms, with or without modification, are permitted provided that the following"
    " conditions are met:": "BSD",
    "Wir fahren mit dem Rad.": "unknown",
}

SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")

# Notices present in the sample tables, mapped to their license family.
INJECTED_NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache",
    "This work is licensed under the GNU General Public License, version 3.": "GPL",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    "All rights reserved.": "proprietary",
}


@pytest.fixture(scope="module")
def classifier(spark, sample_dir):
    return train_classifier(read_documents(spark, sample_dir))


def detect_licenses(docs, classifier):
    return summarize_document_licenses(docs, find_notices(docs, classifier))


def test_classifies_held_out_notices(spark, classifier):
    assert classifier.held_out_accuracy > 0.93
    texts = [
        f"{make_text(n, 40)}.\n{notice}\n\n{make_text(n, 9)}"
        for n, notice in enumerate(HELD_OUT_NOTICES)
    ]
    actual = collect_as_dict(
        detect_licenses(make_documents_df(spark, texts), classifier),
        "doc_id",
        "license",
    )
    assert {
        notice: actual[n] for n, notice in enumerate(HELD_OUT_NOTICES)
    } == HELD_OUT_NOTICES


def test_detects_all_sample_notices_without_false_positives(
    spark, sample_dir, classifier
):
    actual = collect_as_dict(
        detect_licenses(read_documents(spark, sample_dir), classifier),
        "doc_id",
        "licenses",
    )
    for doc_id, text in load_sample_texts(sample_dir).items():
        assert {
            family for notice, family in INJECTED_NOTICES.items() if notice in text
        } <= set(actual[doc_id])
        assert not actual[doc_id] or "under" in text or "reserved" in text


def test_prediction_without_known_wording_is_unconfirmed(spark, classifier):
    notices = find_notices(
        make_documents_df(spark, ["intro.\nGNU GPL GPLv3 applies"]), classifier
    )
    assert notices.select("paragraph_no", "family", "confirmed").collect() == [
        (1, "GPL", False)
    ]
    assert "Python" not in plan(notices)


def test_confirms_every_license_family_in_a_paragraph(spark, classifier):
    texts = [
        "SPDX-License-Identifier: MIT OR GPL-3.0",
        "SPDX-License-Identifier: GPL-3.0-or-later OR MIT",
        "Dual licensed under either the Apache License, Version 2.0 or the MIT license.",
    ]
    actual = collect_as_dict(
        detect_licenses(make_documents_df(spark, texts), classifier),
        "doc_id",
        "licenses",
    )
    assert actual == {0: ["GPL", "MIT"], 1: ["GPL", "MIT"], 2: ["Apache", "MIT"]}


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="the system keeps no licence texts"
)
def test_classifies_full_texts_of_common_licenses(spark, classifier):
    files = sorted(SYSTEM_LICENSES_DIR.iterdir())
    docs = make_documents_df(spark, [file.read_text() for file in files])
    actual = collect_as_dict(detect_licenses(docs, classifier), "doc_id", "license")
    families = {family: family for family in FAMILIES} | {"CC0": "public-domain"}
    expected = {
        file.name: families.get(file.name.split("-")[0], "unknown") for file in files
    }
    assert {file.name: actual[n] for n, file in enumerate(files)} == expected


def test_probabilities_and_similarities_match_reference(spark, classifier):
    def extract_bigrams(text):
        return set(map(" ".join, pairwise(re.findall(r"\w+", text.lower()))))

    vectorizer, regression = classifier.model.stages
    texts = [
        notice.replace(" the ", " a ", 2)
        for templates in NOTICE_TEMPLATES.values()
        for notice in templates
    ]
    actual = find_notices(make_documents_df(spark, texts), classifier).collect()
    assert len(actual) >= len(texts)
    for row in actual:
        terms = extract_bigrams(row.paragraph) | set(
            re.findall(r"\w+", row.paragraph.lower())
        )
        margins = regression.coefficientMatrix.toArray() @ np.isin(
            vectorizer.vocabulary, [*terms]
        )
        logits = (
            margins + regression.interceptVector.toArray()
        ) / classifier.temperature
        logits[0] += classifier.unknown_bias
        probability = np.exp(logits[FAMILIES.index(row.family)]) / np.exp(logits).sum()
        assert row.probability == pytest.approx(probability, abs=1e-4)
        if row.template in NOTICE_TEMPLATES[row.family]:
            assert row.similarity == len(extract_bigrams(row.template) & terms) / len(
                extract_bigrams(row.template)
            )


def test_handles_edge_case_rows(spark, classifier):
    two_license_row = (1, "Licensed under the ISC License.\nAll rights reserved.")
    rows = [
        two_license_row,
        two_license_row,
        (2, None),
        (3, ""),
        (None, f"{make_text(1, 100_000)} License: MPL-2.0"),
    ]
    actual = detect_licenses(
        with_conflicting_columns(table(spark, rows), "words", "features", "family"),
        classifier,
    )
    assert bag(actual.select("doc_id", "licenses")) == bag(
        [*[(1, ["ISC", "proprietary"])] * 2, (2, []), (3, []), (None, ["MPL"])]
    )
