import random

import pytest

from tallymill.llm.license_templates import TEMPLATES, LicenseTemplate
from tallymill.llm.licenses import scan_licenses
from tallymill.llm.queries import license_findings
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    apply_random_edits,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import Tables, assert_same_rows

FULL_TEXTS = {
    name: text
    for name, text, _ in sorted(TEMPLATES, key=lambda template: len(template.text))
}


def test_identifies_licenses_in_full_texts_headers_and_notices(scattered):
    def build_source_file(name: str) -> str:
        header = "".join(
            f" * {line}\r\n"
            for line in f"Copyright Somebody\n{FULL_TEXTS[name]}".splitlines()
        )
        return f"/*\n{header} */\n\n{generate_prose(name, 300)}"

    names = [
        "MIT",
        "BSD-2-Clause",
        "BSD-3-Clause",
        "GPL-2.0",
        "GPL-3.0",
        "LGPL-3.0",
        "Apache-2.0",
    ]
    cases = [(build_source_file(name), [name]) for name in names] + [
        (
            f"{generate_prose(1, 30_000)} RELEASED under the MIT Licence. {generate_prose(2, 50)}",
            ["MIT"],
        ),
        (
            "Licensed under CC BY-NC 4.0.\nSPDX-License-Identifier: ISC",
            ["CC-BY-NC-4.0", "ISC"],
        ),
        (
            f"Intro\n\n{FULL_TEXTS['MIT']}\n{generate_prose(3, 99)}".replace(
                "\n\n", "\n" * 9
            ),
            ["MIT"],
        ),
        (
            "She studied at MIT and is licensed under state law to reserve all rights.",
            [],
        ),
        (None, []),
        ("", []),
    ]
    rows = [
        (i % 4 or None, text, licenses) for i, (text, licenses) in enumerate(cases * 2)
    ]
    result = scan_licenses(
        with_conflicting_columns(documents(scattered, [row[:2] for row in rows]))
    )
    expected = [
        (doc_id, min(licenses, default=None), licenses) for doc_id, _, licenses in rows
    ]
    assert_same_rows(result.drop("similarity"), expected)


def test_reports_only_explicitly_stated_names_and_versions(spark):
    cases = {
        "This work is licensed under the\nterms of a commercial agreement and may not be copied.": [],
        "This project is licensed under the\nEclipse Public License 2.0.": [],
        "This project is licensed under the Eclipse Public License, version 2.0.": [],
        "This project is licensed under the GNU General Public License.": [],
        "This project is licensed under the GNU General Public License, version 2.5.": [],
        "This project is licensed under the GNU\nGeneral Public License, Version 3.0.": [
            "GPL-3.0"
        ],
        "This work is licensed under a Creative Commons Attribution 3.0 International License.": [],
        "This work is licensed under a Creative Commons Attribution 4.0 License.": [
            "CC-BY-4.0"
        ],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: MIT-CMU": [],
        "/* SPDX-License-Identifier: GPL-2.0-only */": ["GPL-2.0"],
        "Released under the MIT-0 License.": ["MIT-0"],
        FULL_TEXTS["GPL-2.0"].replace("version 2", "version 1"): [],
        FULL_TEXTS["LGPL-2.1"].replace("Lesser", "Library"): [],
        FULL_TEXTS["Apache-2.0"].replace("2.0", "1.1"): [],
    }
    result = scan_licenses(documents(spark, enumerate(cases)))
    assert_same_rows(result.select("doc_id", "licenses"), enumerate(cases.values()))


def test_breaks_similarity_ties_by_larger_template_then_name(spark):
    templates = [
        LicenseTemplate("A", "one two three"),
        *(LicenseTemplate(name, "one two three four") for name in "CB"),
    ]
    result = scan_licenses(documents(spark, [(1, "so one two three four")]), templates)
    assert_same_rows(result, [(1, "B", 1.0, ["B"])])


def test_detects_every_template_in_long_text_without_blank_lines(spark):
    def build_variants(text: str) -> list[str]:
        parts = [
            generate_prose(1, 400),
            *(" ".join(paragraph.split()) for paragraph in text.split("\n\n")),
            generate_prose(2, 400),
        ]
        return ["\n".join(parts), " ".join(parts), " ".join(parts).replace(". ", " ")]

    cases = list(
        enumerate(
            (name, variant)
            for name, text, _ in TEMPLATES
            for variant in build_variants(text)
        )
    )
    result = scan_licenses(
        documents(spark, [(doc_id, text) for doc_id, (_, text) in cases])
    )
    assert_same_rows(
        result, [(doc_id, name, 1.0, [name]) for doc_id, (name, _) in cases]
    )


def test_detects_embedded_licenses_with_insertions_truncation_or_repetition(spark):
    mit, bsd = (" ".join(FULL_TEXTS[name].split()) for name in ("MIT", "BSD-3-Clause"))
    cases = [
        (mit.replace("The above", f"{generate_prose(3, 45)} The above"), ["MIT"]),
        (mit.replace("The above", "0 " * 2000 + "The above"), ["MIT"]),
        (
            mit.replace("The above", "All rights reserved. The above"),
            ["LicenseRef-All-Rights-Reserved", "MIT"],
        ),
        (mit.partition(", WHETHER")[0] + ".", ["MIT"]),
        (f"{mit} {bsd}", ["BSD-3-Clause", "MIT"]),
        ("Released under the MIT License. " * 3000, ["MIT"]),
        ("This work is licensed under the terms that its owner sets.", []),
    ]
    docs = [
        (doc_id, f"{generate_prose(1, 400)} {text} {generate_prose(2, 400)}")
        for doc_id, (text, _) in enumerate(cases)
    ]
    result = scan_licenses(documents(spark, docs)).select("doc_id", "licenses")
    assert_same_rows(
        result, [(doc_id, names) for doc_id, (_, names) in enumerate(cases)]
    )


@pytest.mark.parametrize("threshold", [0.5, 0.85])
def test_pruning_preserves_all_matches(spark, threshold):
    rng = random.Random(threshold)
    texts = [
        *FULL_TEXTS.values(),
        *(template.text for template in rng.sample(TEMPLATES, 40)),
    ]
    docs = list(
        enumerate(
            apply_random_edits(text, rng.randint(0, len(text) // 30), rng)
            for text in texts * 2
        )
    )
    result = scan_licenses(documents(spark, docs), threshold=threshold)
    assert_same_rows(result, brute_force.licenses(docs, TEMPLATES, threshold))


def test_empty_documents_or_templates(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
    assert_same_rows(
        scan_licenses(documents(spark, [(1, "All rights reserved")]), []),
        [(1, None, None, [])],
    )


def test_query_matches_brute_force(spark, given_dir):
    expected = brute_force.licenses(
        [(doc.doc_id, doc.text) for doc in Tables(given_dir).documents], TEMPLATES, 0.85
    )
    assert len({row[1] for row in expected}) > 3
    assert_same_rows(
        license_findings(spark, given_dir),
        [(*row, ",".join(names)) for *row, names in expected],
    )
