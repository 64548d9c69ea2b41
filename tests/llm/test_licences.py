"""The notices in these tests are synthetic and use wordings that are not in the templates."""

import textwrap

import numpy as np
import pyarrow as pa
import pytest

from staycast.llm import jobs
from staycast.llm.arrays import softmax
from staycast.llm.licence_texts import FAMILIES
from staycast.llm.licences import fit_calibration, fit_licence_model, scan_licences
from staycast.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def model(spark):
    return fit_licence_model(documents(spark, EDGE_CASE_ROWS, clashing=True))


def confirmed(model, text: str) -> set[str]:
    return {
        finding["family"]
        for finding in model.scan(pa.array([text]))[0]
        if finding["confirmed"]
    }


@pytest.mark.parametrize(
    ("text", "families"),
    [
        ("# This code is provided under an MIT licence, see LICENCE.txt", {"MIT"}),
        ("USE IS GOVERNED BY THE APACHE LICENSE (VERSION 2.0)", {"Apache"}),
        ("Covered by the GNU Lesser General Public License v2.1 or later.", {"LGPL"}),
        ("See the GNU Affero General Public License for more details.", {"AGPL"}),
        ("You should have received a copy of the GNU General Public License.", {"GPL"}),
        ("Photo by the author (CC BY-SA 4.0)", {"CC-BY-SA"}),
        ("Photo by the author (CC BY-NC-SA 4.0)", {"CC-BY-NC-SA"}),
        ("Photo by the author (CC BY 4.0)", {"CC-BY"}),
        ("// SPDX-License-Identifier: BSD-3-Clause", {"BSD"}),
        ("Copyright 2020 Example Ltd. All Rights Reserved.", {"proprietary"}),
        (
            "Take it under the MIT license or the Apache License 2.0, as you like.",
            {"MIT", "Apache"},
        ),
        ("Licensed under the Teapot Public License, Version 2.0.", set()),
        (
            "She studied at MIT and lost her license. All of the rights were read to her.",
            set(),
        ),
        (
            "The general public may use this free software under the terms of the agreement.",
            set(),
        ),
    ],
)
def test_classifies_unseen_wordings(model, text, families):
    assert confirmed(model, text) == families


def test_detects_every_template_in_long_paragraph(model):
    for name, family in FAMILIES.items():
        for template in family.templates:
            assert confirmed(
                model, f"{generate_text(1, 300)}. {template}. {generate_text(2, 300)}"
            ) == {name}, template


@pytest.mark.parametrize(("width", "margin"), [(80, ""), (72, " * "), (40, "# ")])
def test_detects_line_wrapped_notices(model, width, margin):
    for name, family in FAMILIES.items():
        for notice in family.notices:
            wrapped = textwrap.fill(
                notice, width, initial_indent=margin, subsequent_indent=margin
            )
            assert confirmed(
                model, f"{generate_text(1, 12)}\n{wrapped}\n\n{generate_text(2, 12)}"
            ) == {name}, wrapped


def test_paragraph_ends_at_blank_line_or_document_boundary(model):
    halves = FAMILIES["BSD"].notices[0].replace("without ", "without\n").splitlines()
    texts = ["Title\n\n" + "\r\n".join(halves), "\n \n".join(halves), *halves]
    actual = [
        [finding["paragraph"] for finding in findings if finding["confirmed"]]
        for findings in model.scan(pa.array(texts))
    ]
    assert actual == [[2], [], [], []]


def test_calibration_corrects_overconfidence_and_rare_unknown_class():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, (20_000, 3))
    labels = (
        softmax(0.5 * logits + [0, 0, 0.7]).cumsum(axis=1)
        < rng.random((len(logits), 1))
    ).sum(axis=1)
    scale, shift = fit_calibration(logits, labels)
    assert [scale, *shift] == pytest.approx([0.5, 0, 0, 0.7], abs=0.06)


def test_scan_handles_edge_case_rows_and_orders_families(spark, model):
    notice = (
        "All rights reserved.\n\n"
        + EDGE_CASE_ROWS[-1][1]
        + "\nReleased under the BSD License."
    )
    scanned_df = scan_licences(
        documents(spark, [*EDGE_CASE_ROWS, (20, notice)], clashing=True), model
    )
    actual = collect_sorted_rows(
        scanned_df, "doc_id", "licence", "families", "findings.paragraph"
    )
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert [row for row in actual if row[1:3] != ("unknown", [])] == [
        (20, "BSD", ["BSD", "proprietary"], [0, 1402])
    ]


def test_model_trains_on_empty_corpus(spark):
    model = fit_licence_model(documents(spark, []))
    assert (
        confirmed(model, "MIT License") == {"MIT"}
        and scan_licences(documents(spark, []), model).isEmpty()
    )


def test_job_detects_notices_in_sample_data(spark, sample_dir):
    keywords = {
        "MIT": "MIT License",
        "Apache": "Apache License",
        "GPL": "GNU General",
        "CC-BY-NC": "CC BY-NC",
    }
    keywords["proprietary"] = "All rights reserved"
    scanned_df = jobs.document_licences(spark, sample_dir)
    actual = collect_sorted_rows(
        scanned_df.join(read_table(spark, sample_dir, "documents"), "doc_id"),
        "text",
        "families",
    )
    assert any(families for _, families in actual)
    assert all(
        families == [name for name, keyword in keywords.items() if keyword in text]
        for text, families in actual
    )
