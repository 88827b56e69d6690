"""Tests for licence detection on notices not seen in training. The surrounding text is synthetic."""

import re
import textwrap

import pytest

from pricewalk.llm.licence_notices import UNKNOWN, standard_notices
from pricewalk.llm.licences import fit_licence_model
from pricewalk.sources.scratch import materialise_to_parquet
from tests.building import values
from tests.llm.corpus import documents, make_edge_case_documents, generate_text

UNSEEN_NOTICES = {
    "This library is published under the MIT licence.": "MIT",
    "// LICENSED UNDER THE APACHE LICENSE, VERSION 2.0; SEE THE FILE NOTICE.": "Apache",
    "Our code may be shared under the GNU General Public License, version 2 or later.": "GPL",
    "You may use it under the terms of the GNU Lesser General Public License 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License v3.": "AGPL",
    "Text is available under the Creative Commons Attribution-ShareAlike License 4.0.": "CC-BY-SA",
    "Photo by the author, licensed under CC BY-NC 4.0!": "CC-BY-NC",
    "These data are released under CC BY 4.0.": "CC-BY",
    "The project is distributed under the BSD 3-Clause License.": "BSD",
    "© 2031 Example Ltd. All Rights Reserved.": "proprietary",
    "Licensed under the Zlib License.": UNKNOWN,
    "Distributed under the terms of the Foo Public License, version 2.": UNKNOWN,
    "Er kam mit dem Zug.": UNKNOWN,
    "He lost his driving license and all his rights.": UNKNOWN,
    "We upgraded the Apache server yesterday.": UNKNOWN,
}


def make_document_with_paragraph(doc_id, paragraph):
    return (
        doc_id,
        f"{generate_text(72, doc_id)}{paragraph}\n\n{generate_text(40, -doc_id)}",
    )


@pytest.fixture(scope="module")
def model(spark):
    corpus = [
        make_document_with_paragraph(n, "Released under the MIT License." * (n % 2))
        for n in range(200)
    ]
    return fit_licence_model(documents(spark, corpus + make_edge_case_documents()))


def test_classifies_unseen_notices_and_ignores_incidental_mentions(spark, model):
    docs = documents(
        spark,
        [make_document_with_paragraph(*pair) for pair in enumerate(UNSEEN_NOTICES)],
    )
    family_by_id = dict(values(model.scan(docs), "doc_id", "family"))
    assert {
        text: family_by_id[doc_id] for doc_id, text in enumerate(UNSEEN_NOTICES)
    } == UNSEEN_NOTICES


def test_detects_all_standard_notices_when_line_wrapped(spark, model):
    families, texts = zip(*standard_notices())
    # Avoid wrapping after a full stop, since a line ending in one terminates the paragraph.
    wrapped = [textwrap.fill(text.replace(". ", ".\u00a0"), 40) for text in texts]
    scanned = model.scan(
        documents(
            spark, [make_document_with_paragraph(*pair) for pair in enumerate(wrapped)]
        )
    )
    assert values(scanned, "doc_id", "family") == list(enumerate(families))


def test_scans_all_paragraphs_of_long_document(spark, model):
    text = f"Released under the MIT License.\r\n{generate_text(36 * 3000, 1)}All rights reserved."
    docs = documents(spark, [(1, text)])
    assert model.scan(docs).first().families == ["MIT", "proprietary"]
    notices = values(
        model.find_notices(docs), "paragraph", "family", "similarity", "is_confirmed"
    )
    assert notices == [(0, "MIT", 1, True), (3001, "proprietary", 1, True)]


def test_prediction_with_low_template_similarity_is_unconfirmed(spark, model):
    fragment = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy."
    )
    row = model.scan(documents(spark, [(1, f"{fragment} MIT")])).first()
    assert (row.family, row.families, row.n_unconfirmed) == (UNKNOWN, [], 1)


def test_edge_cases_are_unknown_and_plan_has_no_python_udf_or_shuffle(
    spark, model, capsys
):
    scanned = model.scan(
        materialise_to_parquet(documents(spark, make_edge_case_documents()))
    )
    unknown_result = (UNKNOWN, None, None, None, [], 0)
    assert [row[1:] for row in scanned.collect()] == [unknown_result] * len(
        make_edge_case_documents()
    )
    scanned.explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_model_is_sparse(model):
    weights = [weight for column in model.weights.values() for weight in column]
    assert sum(weight != 0 for weight in weights) < 0.25 * len(weights)


def test_fits_custom_notices_with_empty_corpus(spark):
    notices = [
        ("house", "Shared under the house rules."),
        (UNKNOWN, "The house was shared."),
    ]
    custom_model = fit_licence_model(documents(spark, []), notices)
    docs = documents(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(notices)]
    )
    assert values(custom_model.scan(docs), "doc_id", "family") == [
        (0, "house"),
        (1, UNKNOWN),
    ]
    assert custom_model.scan(documents(spark, [])).isEmpty()
