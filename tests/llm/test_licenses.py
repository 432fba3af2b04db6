"""License classifier tests, using synthetic notices with wording that is not in the training data."""

import random
import re
import textwrap
from itertools import pairwise

import numpy as np
import pytest

from feedops.llm.license_texts import LICENSE_TEMPLATES
from feedops.llm.licenses import (
    classify_paragraphs,
    document_licenses,
    train_license_model,
)
from tests.comparison import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_random_text,
    read_fixture_texts,
)

LICENSE_NOTICES = {
    "This project is covered by the MIT license; see the file COPYING.": "MIT",
    "// Permission is hereby granted, free of charge, to any person obtaining a copy of this code and associated "
    "documentation files, to deal in the Software without restriction": "MIT",
    "# Our tools ship under the APACHE LICENSE, VERSION 2.0": "Apache",
    "You may share it as the GNU General Public License, version 2 or later, allows.": "GPL",
    "The parser falls under the GNU Lesser General Public License.": "LGPL",
    "Server code: GNU Affero General Public License v3.": "AGPL",
    "Governed by a BSD-3-Clause grant.": "BSD",
    "Photo by a reader (CC BY-SA 4.0).": "CC-BY-SA",
    "Text: CC BY-NC 4.0, so no selling.": "CC-BY-NC",
    "Reuse is welcome: Creative Commons Attribution 4.0 International License.": "CC-BY",
    "Terms are those of the Mozilla Public License 2.0.": "MPL",
    "(c) 1999 Example Ltd. All Rights Reserved": "proprietary",
}

NON_LICENSE_TEXTS = [
    "The public library has a general reading room.",
    "His fishing license ran out, and all rooms were reserved.",
    "Wir fahren mit dem Zug, Version 2.0.",
    "Licensed under terms that the two firms keep secret.",
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_random_text(rng, 9)} {' '.join(rng.sample(['the', 'of', 'and', 'by', 'a', 'is'], 3))}"
        for _ in range(300)
    ]
    return train_license_model(
        create_documents_df(
            spark, [*texts, *EDGE_CASE_TEXTS, "Released under the MIT License."]
        )
    )


def test_unseen_notices_are_classified_and_confirmed(spark, model):
    texts = [*LICENSE_NOTICES, *NON_LICENSE_TEXTS, *EDGE_CASE_TEXTS]
    confirmed_rows = [
        row
        for row in classify_paragraphs(
            create_documents_df(spark, texts), model
        ).collect()
        if row.is_confirmed
    ]
    assert {texts[row.doc_id]: row.family for row in confirmed_rows} == LICENSE_NOTICES
    assert all(0.3 < row.probability <= 1 for row in confirmed_rows)


def detect_license_families(spark, model, texts: list[str]) -> list[set[str]]:
    confirmed_rows = (
        classify_paragraphs(create_documents_df(spark, texts), model)
        .where("is_confirmed")
        .collect()
    )
    return [
        {row.family for row in confirmed_rows if row.doc_id == doc_id}
        for doc_id in range(len(texts))
    ]


def test_detects_every_template_in_wrapped_comments_with_extra_clauses(spark, model):
    extra_clauses = (
        "Use, merging, publishing and selling of copies are subject to the conditions below. In no event shall the "
        "authors or holders of the rights be liable for any claim, whether or not they were told of the program."
    )
    cases = [
        (
            textwrap.fill(
                f"{notice} {extra_clauses}",
                width,
                initial_indent=prefix,
                subsequent_indent=prefix,
            ),
            family,
        )
        for family, notices in LICENSE_TEMPLATES.items()
        for notice in notices
        for width, prefix in [(72, ""), (30, " * "), (20, "# ")]
    ]
    assert detect_license_families(spark, model, [text for text, _ in cases]) == [
        {family} for _, family in cases
    ]


def test_variants_negations_and_multiple_families_per_paragraph(spark, model):
    cases = {
        "Licensed under CC BY-ND 4.0": {"CC-BY-ND"},
        "Licensed under CC BY-XY 4.0": set(),
        "Creative Commons Attribution-Restricted 4.0 International License": set(),
        "Released under the Sun Industry Public License.": set(),
        "This code is not under the MIT License": set(),
        "It is no longer under the Apache License, but under the MIT License.": {"MIT"},
        "Do not panic. MIT License": {"MIT"},
        "Use it under the MIT License or the Apache License.": {"MIT", "Apache"},
        "The GNU General Public License, and for the library the GNU Lesser General Public License.": {
            "GPL",
            "LGPL",
        },
    }
    assert dict(zip(cases, detect_license_families(spark, model, list(cases)))) == cases
    assert (
        classify_paragraphs(
            create_documents_df(spark, ["The MIT", "License"], [1, 1]), model
        )
        .where("is_confirmed")
        .isEmpty()
    )


def test_probabilities_match_reference_scorer(spark, model):
    expected = []
    for doc_id, (text, family) in enumerate(LICENSE_NOTICES.items()):
        tokens = re.findall(r"[^\W_]+|[.!?](?=\s)", text.lower())
        features = {*tokens, *map(" ".join, pairwise(tokens))} & set(model.weights)
        exp_logits = np.exp(
            np.sum(
                [model.intercepts, *(model.weights[feature] for feature in features)],
                axis=0,
            )
        )
        expected.append(
            (
                doc_id,
                family,
                float(exp_logits[model.classes.index(family)] / exp_logits.sum()),
            )
        )
    confirmed_df = classify_paragraphs(
        create_documents_df(spark, list(LICENSE_NOTICES)), model
    ).where("is_confirmed")
    assert_rows(confirmed_df.select("doc_id", "family", "probability"), expected)


def test_open_license_takes_precedence_over_all_rights_reserved(spark, tmp_path):
    bsd_notice = textwrap.fill(
        LICENSE_TEMPLATES["BSD"][-1], 72, initial_indent=" * ", subsequent_indent=" * "
    )
    header = f"/*\n * Copyright 1999 Example Ltd.\n * All rights reserved.\n *\n{bsd_notice}\n */"
    create_documents_df(spark, [header]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert document_licenses(spark, str(tmp_path)).first().license == "BSD"


def test_partial_notice_is_classified_but_not_confirmed(spark, model):
    fragment = "Redistribution and use in source and binary forms are permitted"
    result = classify_paragraphs(create_documents_df(spark, [fragment]), model)
    assert_rows(result.select("family", "is_confirmed"), [("BSD", False)])


def test_long_texts_duplicate_rows_and_null_ids(spark, model):
    rng = random.Random(1)
    long_text = "\n\n".join(
        [
            *(generate_random_text(rng, 10) for _ in range(20_000)),
            f"{generate_random_text(rng, 5000)} ISC License",
            "MIT License",
        ]
    )
    result = classify_paragraphs(
        create_documents_df(
            spark, [long_text, "GPLv3", "GPLv3", "MPL-2.0"], [1, 2, 2, None]
        ),
        model,
    )
    expected = [(1, 20_000, "ISC"), (1, 20_001, "MIT"), (2, 0, "GPL"), (None, 0, "MPL")]
    assert_rows(result.select("doc_id", "paragraph_no", "family"), expected)


def test_scoring_plan_has_no_python_udfs(spark, model, capsys):
    classify_paragraphs(create_documents_df(spark, ["text"]), model).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_fixture_documents_match_keyword_search(spark, recorded):
    keyword_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        (
            doc_id,
            [
                family
                for family, keyword in keyword_by_family.items()
                if keyword.lower() in text.lower()
            ],
        )
        for doc_id, text in read_fixture_texts(recorded).items()
    ]
    assert_rows(
        document_licenses(spark, recorded).select("doc_id", "licenses"), expected
    )


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert classify_paragraphs(empty_df, train_license_model(empty_df)).collect() == []
