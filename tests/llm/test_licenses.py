import random
import re

import numpy as np
import pyarrow as pa
import pytest

from ridelake.llm.alignment import banded_local_alignment
from ridelake.llm.license_templates import TEMPLATES, Template
from ridelake.llm.licenses import LicenseIndex, winnow, with_licenses
from tests.llm.made_up import (
    sorted_rows,
    documents,
    generate_text,
    with_clashing_columns,
)

INDEX = LicenseIndex()


def wording(license_id, form):
    template = next(
        template for template in TEMPLATES if template[:2] == (license_id, form)
    )
    return re.sub("[{}]", "", template.wording).strip()


def scan(text, index=INDEX):
    return index.scan(pa.array([text])).to_pylist()[0]


def test_detects_every_template_with_correct_span():
    rng = random.Random(16)
    for template in TEMPLATES:
        prefix = f"É😀 {generate_text(rng, 20)}.\n"
        license_text = re.sub("[{}]", "", template.wording).strip(" \n./")
        span = {"start": len(prefix), "end": len(prefix + license_text)}
        expected = {
            "license": template.license,
            "form": template.form,
            "coverage": 1.0,
            **span,
        }
        assert scan(f"{prefix}{license_text}\n{generate_text(rng, 20)}") == [expected]


def test_reports_coverage_for_edited_license_in_code_comment():
    edited = wording("BSD-3-Clause", "text").replace(
        "the copyright holder", "Acme Widget Works of Nowhere Ltd"
    )
    (match,) = scan("".join(f" * {line}\n" for line in edited.lower().splitlines()))
    word_count = len(re.findall(r"\w+", wording("BSD-3-Clause", "text")))
    assert (match["license"], match["coverage"]) == (
        "BSD-3-Clause",
        (word_count - 3) / word_count,
    )
    assert scan(wording("MIT", "text")[:400]) == []


@pytest.mark.parametrize(
    ("text", "licenses"),
    [
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "SHARED!! UNDER!! THE!! MIT!! LICENSE!! All | rights | reserved",
            ["MIT", "LicenseRef-All-Rights-Reserved"],
        ),
        (
            "Licensed under CC BY-NC 4.0. Licensed under CC BY 4.0.",
            ["CC-BY-NC-4.0", "CC-BY-4.0"],
        ),
        ("Released under the MIT License. " * 40, ["MIT"] * 40),
        ("Released under the Acme License.", []),
        ("Licensed under the GNU General Public License, version 9.", []),
        (
            "She studied at MIT under the terms of a license that reserved all rights.",
            [],
        ),
    ],
)
def test_distinguishes_similar_license_notices(text, licenses):
    assert [match["license"] for match in scan(text)] == licenses


def test_supports_custom_templates():
    index = LicenseIndex(
        [
            Template(
                "LicenseRef-Own", "notice", "For {internal} circulation and review only"
            )
        ]
    )
    assert [
        match["coverage"]
        for match in scan("for internal circulation or review only", index)
    ] == [5 / 6]
    with pytest.raises(ValueError, match="too short"):
        LicenseIndex([Template("X", "notice", "mine")])


def test_winnowing_selects_minimum_hash_per_window():
    hashes = np.random.default_rng(17).permutation(200)
    assert set(winnow(hashes, 6)) == {
        start + hashes[start : start + 6].argmin() for start in range(195)
    }


def test_alignment_handles_insertions_deletions_and_substitutions():
    window = np.array([-1, -1, 0, 1, 2, -1, -1, 3, 4, 6, 7, -1, 9, 10, -1, -1, -1])
    expected = [
        (0, 2),
        (1, 3),
        (2, 4),
        (3, 7),
        (4, 8),
        (6, 9),
        (7, 10),
        (9, 12),
        (10, 13),
    ]
    assert banded_local_alignment(np.arange(11), window) == expected


def test_handles_null_empty_duplicate_and_long_texts(spark):
    rows = [(1, None), (2, ""), (3, "Released under the"), (4, "MIT License")]
    rows += [(None, wording("ISC", "text"))] * 2 + [
        (5, f"{generate_text(random.Random(18), 400_000)} {wording('MIT', 'tag')}")
    ]
    actual = with_licenses(with_clashing_columns(documents(spark, rows, 1))).select(
        "doc_id", "matches.license"
    )
    assert sorted_rows(actual) == sorted_rows(
        [
            (1, []),
            (2, []),
            (3, []),
            (4, []),
            (5, ["MIT"]),
            (None, ["ISC"]),
            (None, ["ISC"]),
        ]
    )
