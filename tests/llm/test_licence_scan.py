from __future__ import annotations

import math
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from orderwatch.llm import queries
from orderwatch.llm.licence_scan import LicenceModel, train_licence_model, with_licences
from orderwatch.llm.licence_texts import NEGATION_PATTERN, FAMILIES, GRANT_PATTERN
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    read_column_by_id,
)

# Synthetic notices whose wording does not appear in the model's training data.
HELD_OUT_NOTICES = {
    "The library is offered under the MIT licence.": "MIT",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this font and associated "
    "documentation files, to deal in the Software without restriction": "MIT",
    "(c) 2019 Example Ltd. You can use it under the Apache License 2.0": "Apache",
    "Our code comes with a 3-clause BSD license.": "BSD",
    "You may modify it under the GNU General Public License v2 or later.": "GPL",
    "Covered by the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is under the GNU Affero General Public License.": "AGPL",
    "Photos are licensed under CC BY 3.0": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License; other terms may apply.": "CC-BY-SA",
    "Shared under a CC BY-NC-SA 2.5 license": "CC-BY-NC",
    "This essay is published under CC BY-ND 3.0.": "CC-BY-ND",
    "Files are subject to the Mozilla Public License 1.1": "MPL",
    "© 2021 Example Inc. ALL RIGHTS RESERVED": "proprietary",
    "These data are dedicated to the public domain under CC0.": "public-domain",
}
NEGATIVE_EXAMPLES = [
    "Her fishing license expired in March.",
    "Der Zug fährt mit der Lok, und mit ihm der Wagen.",
    "MIT researchers released a new version of the robot.",
    "The Apache people live in the south-west.",
    "We reserved a table for all of us.",
    "Released under the Frobnitz Community License.",
    "This work is licensed under the Eclipse Public License, version 2.",
]
LICENCE_HEADERS = {
    "Copyright 2019 Example. All rights reserved. Use of this source code is governed by a BSD-style license that "
    "can be found in the LICENSE file.": ["BSD"],
    "// Copyright 2009 The Authors. All rights reserved.\n// Use of this source code is governed by a BSD-style\n"
    "// license that can be found in the LICENSE file.": ["BSD"],
    "Copyright (c) Example Corporation. All rights reserved. Licensed under the MIT License.": [
        "MIT"
    ],
    "Licensed under the MIT License or the Apache License, Version 2.0, at your option.": [
        "Apache",
        "MIT",
    ],
    "SPDX-License-Identifier: MIT OR GPL-3.0-or-later": ["GPL", "MIT"],
    "SPDX-License-Identifier: (BSD-3-Clause AND MPL-2.0)": ["BSD", "MPL"],
    "The tool is offered under the AGPL, or else under a commercial license agreement.": [
        "AGPL",
        "proprietary",
    ],
    "It is not released under the GPL but is licensed under the MIT License.": ["MIT"],
    "Er kam mit dem Zug. Licensed under the Apache License.": ["Apache"],
    "Photo: A. Example, CC BY-SA 4.0": ["CC-BY-SA"],
    "Il prezzo del GPL sale ancora in Italia.": [],
    "Set register CC0 to zero before the call.": [],
    "This project is not licensed under the GPL.": [],
    "The fonts are no longer distributed under the Apache License.": [],
    "The ISC meets in June, and LGPL is on its agenda.": [],
}


@pytest.fixture(scope="module")
def model(spark):
    return train_licence_model(
        documents(spark, [*EDGE_CASE_TEXTS, *map(prose, range(200)), (None, "x")])
    )


def test_classifies_held_out_notices_without_false_positives(spark, model):
    scanned_df = with_licences(
        documents(spark, [*HELD_OUT_NOTICES, *NEGATIVE_EXAMPLES]), model
    )
    result = dict(scanned_df.select("text", "licences").collect())
    assert all(
        result[text] in ([family], []) for text, family in HELD_OUT_NOTICES.items()
    )
    assert sum(
        result[text] == [family] for text, family in HELD_OUT_NOTICES.items()
    ) >= 0.9 * len(HELD_OUT_NOTICES)
    assert not any(result[text] for text in NEGATIVE_EXAMPLES)


def test_handles_dual_licences_reserved_rights_negations_and_incidental_mentions(
    spark, model
):
    assert (
        dict(
            with_licences(documents(spark, LICENCE_HEADERS), model)
            .select("text", "licences")
            .collect()
        )
        == LICENCE_HEADERS
    )


def compute_expected_notices(paragraph, model):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens"))
        return {*words, *map(" ".join, zip(words, words[1:]))}

    def compute_template_coverage(grams, kind):
        return len(
            (grant_ngrams if kind == "name" else paragraph_ngrams).intersection(grams)
        ) / len(grams)

    paragraph = re.sub(NEGATION_PATTERN, "", paragraph)
    grant_sentences = [
        sentence
        for sentence in re.split(r"[.!?]\s+(?!\d)", paragraph)
        if re.search(GRANT_PATTERN, sentence)
    ]
    paragraph_ngrams = extract_ngrams(paragraph)
    grant_ngrams = set().union(*map(extract_ngrams, grant_sentences))
    for index, family in enumerate(model.families):
        logit = model.bias[index] + sum(
            model.weights[gram][index]
            for gram in paragraph_ngrams & model.weights.keys()
        )
        if logit >= 0:
            match_score = max(
                compute_template_coverage(**template)
                for template in model.templates[index]
            )
            yield 0, family, pytest.approx(1 / (1 + math.exp(-logit))), match_score


def test_probabilities_and_match_scores_equal_python_reference(spark, model):
    texts = [
        text
        for text in [*HELD_OUT_NOTICES, *NEGATIVE_EXAMPLES, *LICENCE_HEADERS]
        if "\n" not in text
    ]
    for row in with_licences(documents(spark, texts), model).collect():
        assert [notice[:4] for notice in row.notices] == list(
            compute_expected_notices(row.text, model)
        )


def test_reports_all_tied_families(spark):
    tied_model = LicenceModel(
        ["b", "a"],
        [-1.0, -1.0],
        {"word": [3.0, 3.0]},
        [[{"grams": ["word"], "kind": "passage"}]] * 2,
    )
    row = with_licences(documents(spark, ["word"]), tied_model).first()
    assert [notice.family for notice in row.notices] == ["b", "a"] and row.licences == [
        "a",
        "b",
    ]


def test_finds_notices_in_long_text_without_python_udf_or_shuffle(spark, model):
    lines = [*map(prose, range(500)), "Released under the MIT License.", ""]
    lines.append(f"{prose(1)}. All rights reserved. {prose(2)}")
    result = with_licences(
        spark.range(1).withColumn("text", F.concat("id", F.lit("\n".join(lines)))),
        model,
    )
    row = result.first()
    assert [
        (notice.paragraph, notice.family, notice.match) for notice in row.notices
    ] == [
        (500, "MIT", 1.0),
        (502, "proprietary", 1.0),
    ]
    assert row.licences == ["MIT", "proprietary"] and all(
        notice.probability > 0.8 for notice in row.notices
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan and "from_json" not in plan


def test_prediction_without_template_match_is_not_confirmed(spark, model):
    docs = documents(
        spark,
        [
            "Reserved, strictly prohibited, confidential: rights of the publisher, proprietary"
        ],
    )
    row = with_licences(docs, model).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("proprietary", False)
    ]
    assert row.licences == []


def test_detects_wrapped_notice_with_custom_paragraph_break(spark, model):
    docs = documents(
        spark, ["Title\n\n# Licensed under the GNU Lesser\n# General Public License\n"]
    )
    assert with_licences(docs, model, paragraph_break=r"\n\s*\n").first().licences == [
        "LGPL"
    ]


def test_hard_wrapping_does_not_change_notices(spark, model):
    passages = [passage for family in FAMILIES.values() for passage in family.passages]
    wrapped_to_original = {
        line_ending.join(
            textwrap.wrap(
                passage, width, initial_indent=prefix, subsequent_indent=prefix
            )
        ): passage
        for passage in passages
        for width, prefix, line_ending in [
            (66, "", "\n"),
            (72, "# ", "\n"),
            (80, " * ", "\r\n"),
            (120, "// ", "\n"),
        ]
    }
    scanned_df = with_licences(
        documents(spark, [*passages, *wrapped_to_original]), model
    )
    notices = dict(scanned_df.select("text", "notices").collect())
    assert all(notices[passage] for passage in passages)
    assert [
        wrapped
        for wrapped, passage in wrapped_to_original.items()
        if notices[wrapped] != notices[passage]
    ] == []


def test_splits_paragraphs_on_short_lines_sentence_ends_and_blank_lines(spark, model):
    first_lines = [
        "MIT License\n",
        "The library and all its examples are released under the MIT License.\r\n",
        "The library and all its examples are released under the MIT License\n\n",
        f"{prose(1, 60)} is released under the MIT License\n",
    ]
    docs = documents(
        spark,
        [f"{first_line}Licensed under CC BY-NC 4.0" for first_line in first_lines],
    )
    assert [row.licences for row in with_licences(docs, model).collect()] == [
        ["CC-BY-NC", "MIT"]
    ] * 4


def test_trains_on_empty_corpus_and_finds_no_notices_in_edge_case_rows(spark):
    model = train_licence_model(documents(spark, []))
    docs = documents(spark, [*EDGE_CASE_TEXTS, (None, "x"), (4, "x")])
    docs = docs.withColumns({"notices": F.lit("clash"), "licences": F.lit("clash")})
    assert [row[2:] for row in with_licences(docs, model).collect()] == [([], [])] * 14
    assert with_licences(documents(spark, []), model).collect() == []


def test_query_finds_expected_licences_in_sample(spark, medium_dir):
    keyword_by_family = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "General Public License",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    result = collect_by_id(queries.licence_notices(spark, medium_dir))
    for doc_id, text in read_column_by_id(medium_dir).items():
        assert result[doc_id].licences == (
            ",".join(
                family
                for family, keyword in keyword_by_family.items()
                if keyword in text
            )
            or "unknown"
        )
