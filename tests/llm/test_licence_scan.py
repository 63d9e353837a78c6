"""Tests for the licence classifier on held-out notices."""

import textwrap

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TextGenerator,
    collect_by_id,
    documents,
    edge_case_rows,
    read_sample_texts,
    fraction_true,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows
from tillroll.llm.licence_notices import NOTICES
from tillroll.llm.licence_scan import find_licences
from tillroll.llm.queries import licence_scan

# Synthetic notices, worded differently from the training data.
HELD_OUT = {
    "This tool is licensed under the Apache License Version 2.0, see the file LICENSE": "apache",
    "# spdx-license-identifier: apache-2.0": "apache",
    "Code by Ann, released under the MIT license in 2020": "mit",
    "RELEASED!! UNDER!! THE!! MIT!! LICENSE.!!": "mit",
    "It is distributed under the BSD 3-Clause license, like its parts.": "bsd",
    "This work is licensed under the GNU General Public License, version 3.": "gpl",
    "Our parser is licensed under the GNU Lesser General Public License.": "lgpl",
    "The server is licensed under the GNU Affero General Public License.": "agpl",
    "These files are licensed under the Mozilla Public License.": "mpl",
    "Photo licensed under CC BY 4.0 by Bob": "cc-by",
    "The maps are licensed under CC BY-SA 3.0": "cc-by-sa",
    "Slides licensed under CC BY-NC 4.0 unless noted": "cc-by-nc",
    "Hereby dedicated to the public domain under CC0.": "public-domain",
    "Copyright 2021 Example Ltd. All rights reserved": "proprietary",
}
NO_KNOWN_LICENCE = [
    "Licensed under the Lighthouse Shared Source License.",
    "She renewed her fishing license under the new rules.",
    "The MIT team released a version of the public map.",
    "All tables are reserved; we claim no rights.",
    "The Apache helicopter was released in version 2.",
    "Er kommt mit dem Zug und mit der Bahn.",
]


@pytest.fixture(scope="module")
def findings(spark):
    generator = TextGenerator(1)
    notices = [*HELD_OUT, *NO_KNOWN_LICENCE]
    standalone = [
        f"{generator.sentences(3)}\n{notice}\n{generator.sentences(3)}"
        for notice in notices
    ]
    inline = [
        f"\n{generator.sentences(9)} {notice} {generator.sentences(9)}"
        for notice in notices
    ]
    negatives = [generator.sentences(20) for _ in range(300)]
    return find_licences(documents(spark, standalone + inline + negatives)).collect()


def test_classifies_held_out_notices_without_false_positives(findings):
    families = [*HELD_OUT.values(), *[None] * len(NO_KNOWN_LICENCE)] * 2
    expected = {(doc_id, 1): family for doc_id, family in enumerate(families) if family}
    assert {
        (f.doc_id, f.paragraph_no): f.family for f in findings if f.confirmed
    } == expected


def test_probabilities_are_calibrated(findings):
    mean_probability = sum(finding.probability for finding in findings) / len(findings)
    assert mean_probability == pytest.approx(
        fraction_true(f.confirmed for f in findings), abs=0.1
    )


def test_prediction_without_template_match_is_not_confirmed(spark):
    original = textwrap.fill(NOTICES["mit"][2], 40)
    reworded = original.replace("free of charge", "for a fee").replace(
        "any person", "members"
    )
    docs = documents(spark, [f"Title\n\n{original}", reworded])
    findings_df = find_licences(docs, separator=r"\n\s*\n", min_overlap=0.9)
    assert collect_by_id(findings_df, "paragraph_no", "family", "confirmed") == {
        0: (1, "mit", True),
        1: (0, "mit", False),
    }


def test_query_classifies_line_wrapped_notices(spark, tmp_path):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of "
        'this software and associated documentation files (the "Software"), to deal in the '
        "Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software.",
        "bsd": NOTICES["bsd"][2],
        **{family: NOTICES[family][1] for family in ("gpl", "lgpl", "agpl")},
    }
    generator = TextGenerator(1)
    wrapped = [
        (family, textwrap.indent(textwrap.fill(notice, width), prefix))
        for family, notice in notices.items()
        for width, prefix in [(79, ""), (70, " * "), (30, "# ")]
    ]
    cases = [
        (f, f"{generator.sentences(3)}\n{text}\n{generator.sentences(3)}")
        for f, text in wrapped
    ]
    cases += wrapped + [("", generator.sentences(20)) for _ in range(300)]
    cases.append(
        ("", f"\n{generator.text(40)}\n".join(textwrap.wrap(notices["mit"], 70)))
    )
    documents(spark, [text for _, text in cases]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_by_id(licence_scan(spark, str(tmp_path)), "licence", "families")
    assert actual == {
        n: (family or "unknown", family) for n, (family, _) in enumerate(cases)
    }


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (n, text and f"{text}\nAll rights reserved.", *rest)
        for n, text, *rest in edge_case_rows()
    ]
    confirmed_df = find_licences(
        with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    ).filter("confirmed")
    expected = {
        (n, text.count("\n"), "proprietary") for n, text, *_ in rows if n and text
    }
    assert sorted(
        collect_rows(confirmed_df, "doc_id", "paragraph_no", "family")
    ) == sorted(expected)
    assert find_licences(documents(spark, [])).count() == 0


def test_query_detects_notices_in_sample_data(spark, sample_dir):
    keywords = {
        "Apache L": "apache",
        "MIT L": "mit",
        "GNU G": "gpl",
        "CC BY-NC 4": "cc-by-nc",
    }
    keywords["rights reserved"] = "proprietary"
    actual = collect_by_id(licence_scan(spark, sample_dir), "families")
    texts = read_sample_texts(sample_dir)
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        expected = {family for keyword, family in keywords.items() if keyword in text}
        assert expected <= set(actual[doc_id].split(","))
        assert (
            not actual[doc_id] or "licens" in text.lower() or "reserved" in text.lower()
        )
