"""Tests for license detection on hand-written notices, held-out paragraphs and the sample corpus."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from millrace.llm import licenses, queries
from millrace.operators.frames import create_local_df
from tests.llm.support import (
    make_documents_df,
    collect_ordered,
    generate_prose,
    make_documents_from_texts,
)
from tests.support import get_executed_plan, values

MIT = "Released under the MIT License."
NOTICES = {
    "The code comes with an MIT licence": "MIT",
    "# Permission is hereby granted, free of charge, to any person obtaining\n# a copy of this software and associated "
    'documentation files (the\n# "Software"), to deal in the Software without restriction': "MIT",
    "// SPDX-License-Identifier: Apache-2.0": "Apache",
    "You may copy it under the GNU General Public License as published by the Free Software Foundation": "GPL",
    "Covered by the GNU Lesser General Public License, version 2.1": "LGPL",
    "GNU AFFERO GENERAL PUBLIC LICENSE": "AGPL",
    "Under the GPL.\nSee the GPL.\nFor a library, use the GNU Lesser General Public License instead.": "GPL",
    "Photo: CC BY 2.0": "CC-BY",
    "Text is available under the Creative Commons Attribution-ShareAlike License": "CC-BY-SA",
    "Shared as CC BY-NC-SA 3.0": "CC-BY-NC",
    "© 2021 Example Ltd. All Rights Reserved": "proprietary",
    "The Apache helicopter landed near MIT.": "unknown",
    "Rights are reserved for all who have a driving licence.": "unknown",
    "Licensed under the Frobnicate Community License.": "unknown",
}


@pytest.fixture(scope="module")
def model(spark) -> licenses.LicenseModel:
    return licenses.train_model(licenses.build_synthetic_paragraphs(spark))


def test_classifies_notices_with_unseen_wording(spark, model):
    actual = collect_ordered(
        licenses.scan_licenses(make_documents_from_texts(spark, *NOTICES), model),
        "license",
    )
    assert dict(zip(NOTICES, actual)) == NOTICES


def test_held_out_accuracy_and_calibration(spark, model):
    scanned_df = licenses.scan_licenses(
        licenses.build_synthetic_paragraphs(spark, 1500, seed=1), model
    )
    is_correct = (F.col("license") == F.col("family")).cast("double")
    is_correct_if_known = F.when(F.col("license") != "unknown", is_correct)
    accuracy, precision, confidence = scanned_df.agg(
        F.avg(is_correct), F.avg(is_correct_if_known), F.avg("license_probability")
    ).first()
    assert accuracy > 0.97 and abs(precision - confidence) < 0.03


def test_prediction_is_confirmed_only_by_template_match(spark):
    examples = [
        row
        for i in range(30)
        for row in (("own", f"ours alone {i}"), (None, f"news {i}"))
    ]
    custom_model = licenses.train_model(
        create_local_df(spark, examples, "family string, text string"),
        [("own", "ours alone")],
    )
    scanned_df = licenses.scan_licenses(
        make_documents_from_texts(spark, "Ours alone!", "alone, not ours"), custom_model
    )
    assert collect_ordered(scanned_df, "license") == ["own", "unknown"]
    notices = [
        (row[0].family, row[0].confirmed)
        for row in collect_ordered(scanned_df, "notices")
    ]
    assert notices == [("own", True), ("own", False)]


def test_job_detects_sample_licenses_without_python_udfs(spark, corpus, sample_texts):
    family_by_keyword = {
        "Apache": "Apache",
        "BY-NC": "CC-BY-NC",
        "GNU": "GPL",
        "MIT License": "MIT",
        "All rights": "proprietary",
    }
    expected = [
        ",".join(
            family for keyword, family in family_by_keyword.items() if keyword in text
        )
        for _, text in sorted(sample_texts.items())
    ]
    result_df = queries.declared_licenses(spark, corpus)
    assert collect_ordered(result_df, "licenses") == expected and any(expected)
    assert result_df.where("n_predicted > n_confirmed").count() < 0.05 * len(expected)
    assert not any(
        keyword in get_executed_plan(result_df)
        for keyword in ("Python", "Pandas", "Arrow", "RDD")
    )


def test_handles_edge_case_rows(spark, model):
    dual_license_text = (
        f"{MIT}\n{generate_prose(random.Random(0), 100_000)}\n\nLicensed under the GPL."
    )
    rows = [
        (None, MIT),
        (1, None),
        (2, ""),
        (3, dual_license_text),
        (4, MIT),
        (4, MIT),
        (4, "other"),
    ]
    documents_df = make_documents_df(spark, rows).withColumns(
        {name: F.lit(7) for name in ("license", "digest", "family")}
    )
    actual = values(
        licenses.scan_licenses(documents_df, model),
        "doc_id",
        "licenses",
        "family",
        "license_probability",
    )
    assert [row[:3] for row in actual] == [
        (doc_id, families, 7)
        for doc_id, families in [
            (None, ["MIT"]),
            (1, []),
            (2, []),
            (3, ["GPL", "MIT"]),
            (4, []),
            *[(4, ["MIT"])] * 2,
        ]
    ]
    assert [actual[0][3]] == values(
        licenses.scan_licenses(make_documents_from_texts(spark, MIT), model),
        "license_probability",
    )
    assert (
        licenses.scan_licenses(make_documents_from_texts(spark), model).collect() == []
    )
