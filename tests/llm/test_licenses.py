"""Test the licence scanner on synthetic statements that are not in its training data."""

import random
import re

import pytest

from tallymart.llm import licenses
from tallymart.sources.tables import literal_table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

FILLER_TEXT = (
    "The committee met on Tuesday to go over the report, and nobody could agree about chapter 3. "
    "Our team talked about the weather, the road and the plan for the general meeting over lunch. "
)
WRAPPED_HEADER = """/*
 * This library is free software; you can redistribute it and/or
 * modify it under the terms of the GNU Lesser General Public
 * License as published by the Free Software Foundation; either
 * version 2.1 of the License, or (at your option) any later version.
 */"""
LICENSE_STATEMENTS = {
    "All code in this folder falls under the MIT licence.": "MIT",
    "We publish the toolkit subject to the Apache License, Version 2.0.": "Apache-2.0",
    "The plug-in is GPLv3, like its host.": "GPL-3.0",
    "Covered by the GNU General Public License, version 2.": "GPL-2.0",
    "The server comes with the GNU Affero General Public License attached.": "AGPL",
    "# spdx-license-identifier: bsd-3-clause": "BSD-3-Clause",
    "Shared on the basis of the Mozilla Public License 2.0": "MPL-2.0",
    "Photo: A. Example, CC BY-SA 3.0": "CC-BY-SA-3.0",
    "Map tiles (CC BY 4.0) by Example.": "CC-BY-4.0",
    "Reuse is allowed according to CC BY-NC-ND 4.0.": "CC-BY-NC-ND-4.0",
    "These icons are CC0.": "CC0-1.0",
    "\xa9 2031 Someone Else Inc., all rights reserved": "Proprietary",
    "Copyright Someone. All rights reserved. Provided under the BSD License.": "BSD",
    WRAPPED_HEADER: "LGPL-2.1",
    f"{FILLER_TEXT}Released under the MIT License. {FILLER_TEXT}": "MIT",
    f"{FILLER_TEXT}All rights reserved.": "Proprietary",
}
NON_LICENSE_TEXTS = [
    "She earned her licence to practise after leaving MIT.",
    "Der Zug kommt mit 2 Minuten Versp\xe4tung.",
    "Apache elders were given a license to graze cattle.",
    "The general public has no license to enter.",
    "All seats are reserved, and rights of way are unaffected.",
    "Please cc me by Friday.",
    "Licensed under a secret agreement.",
    FILLER_TEXT,
]


@pytest.fixture(scope="module")
def model(spark):
    return licenses.train(licenses.built_in_examples(spark))


def test_detects_unseen_statements_without_false_positives(spark, model):
    texts = [*LICENSE_STATEMENTS, *NON_LICENSE_TEXTS]
    license_ids = dict(
        collect_rows(
            licenses.scan(documents(spark, texts), model)["doc_id", "license_id"]
        )
    )
    assert {
        text: license_ids[i] for i, text in enumerate(texts)
    } == LICENSE_STATEMENTS | dict.fromkeys(NON_LICENSE_TEXTS)


def test_held_out_probabilities_match_held_out_accuracy(spark, model):
    held_out = licenses.built_in_examples(spark).where("held_out").collect()
    docs_df = documents(spark, [row["paragraph"] for row in held_out])
    results = licenses.scan(docs_df, model).collect()
    assert sum(
        r["family"] == held_out[r["doc_id"]]["family"] for r in results
    ) > 0.95 * len(results)

    predictions = licenses.scan_paragraphs(docs_df, model).collect()
    num_correct = sum(
        row["family"] == held_out[row["doc_id"]]["family"] for row in predictions
    )
    assert sum(row["probability"] for row in predictions) == pytest.approx(
        num_correct, rel=0.05
    )


def test_detects_multiple_licenses_in_one_paragraph(spark, model):
    families_by_text = {
        "Choose between the MIT License and the Apache License 2.0.": ["apache", "mit"],
        "Code: GPL-3.0; artwork: CC BY-NC-SA 4.0.": ["cc-by-nc", "gpl"],
        WRAPPED_HEADER: ["lgpl"],
        "Creative Commons Attribution-ShareAlike 4.0 (CC BY-SA 4.0)": ["cc-by-sa"],
    }
    result_df = licenses.scan(documents(spark, families_by_text), model)
    assert_same_rows(
        result_df["doc_id", "families"], enumerate(families_by_text.values())
    )


def test_classifies_document_by_first_license_grant(spark, model):
    text = "All rights reserved.\nProvided under the BSD License.\nParts use the MIT License."
    result_df = licenses.scan(documents(spark, [text]), model)[
        "family", "paragraph_no", "families"
    ]
    assert collect_rows(result_df) == [("bsd", 1, ["bsd", "mit", "proprietary"])]


def test_prediction_without_matching_template_is_unconfirmed(spark, model):
    ambiguous_df = documents(
        spark, ["Licensed under the Apache one, the usual version."]
    )
    predictions_df = licenses.scan_paragraphs(ambiguous_df, model)
    assert collect_rows(predictions_df["family", "confirmed"]) == [("apache", False)]
    assert collect_rows(
        licenses.scan(ambiguous_df, model)["family", "unconfirmed"]
    ) == [("unknown", 1)]


def test_scans_every_paragraph_of_long_text(spark, model):
    filler = generate_text(random.Random(1), 100_000)
    text = f"Licensed under CC BY-NC 4.0.\n{filler}.\n{filler} Released under the MIT License."
    predictions_df = licenses.scan_paragraphs(documents(spark, [text]), model)
    assert_same_rows(
        predictions_df["paragraph_no", "family"], [(0, "cc-by-nc"), (2, "mit")]
    )
    assert licenses.scan(documents(spark, [text]), model).first()["families"] == [
        "cc-by-nc",
        "mit",
    ]


def test_marks_edge_case_texts_unknown_and_groups_rows_by_doc_id(spark, model, capsys):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "MIT License"),
        (None, "MIT License"),
        (None, None),
    ]
    input_df = with_conflicting_columns(
        literal_table(spark, rows, "doc_id long, text string")
    )
    result_df = licenses.scan(input_df, model)
    unknown_rows = [(i, "unknown") for i in range(len(EDGE_CASE_TEXTS))]
    assert_same_rows(result_df["doc_id", "family"], [*unknown_rows, (None, "mit")])
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", capsys.readouterr().out)


def test_training_requires_unknown_family_examples(spark):
    with pytest.raises(ValueError, match="need the family unknown"):
        licenses.train(
            licenses.built_in_examples(spark).where("family != 'unknown'"), 50
        )
