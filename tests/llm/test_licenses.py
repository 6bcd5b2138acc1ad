"""Tests for license detection. All copyright holders are fictional."""

import hashlib
import textwrap
from importlib.resources import files

import pytest

from riskframe.llm.license_catalog import load_builtin_licenses, read_licenses
from riskframe.llm.licenses import scan_licenses
from riskframe.llm.queries import document_licenses
from riskframe.sources.tables import read_table
from tests.llm.corpus import EDGE_CASE_ROWS, LONG_TEXT, make_document
from tests.support import assert_same_rows, get_physical_plan

MIT, BSD = (
    (files("riskframe.llm") / f"license_texts/{name}.txt").read_text()
    for name in ("MIT", "BSD-3-Clause")
)


@pytest.fixture(scope="module")
def scan(spark, documents):
    def scan_texts(texts, catalog=load_builtin_licenses(spark)):
        return (
            scan_licenses(
                documents([make_document(*row) for row in enumerate(texts)]), catalog
            )
            .orderBy("doc_id")
            .collect()
        )

    return scan_texts


def test_digest_ignores_cosmetic_differences(scan):
    variants = [
        MIT,
        MIT.upper(),
        "Copyright (c) 2020 Jo Example\r\n© Example Ltd\r\n\r\n"
        + MIT.replace("\n", "\r\n"),
        "Copyright 2020 Jo Example. All rights reserved.\n" + MIT,
        "/*\n"
        + textwrap.indent(textwrap.fill(MIT, 17, break_long_words=False), " * ")
        + "\n */",
        MIT.replace('"', "“").replace("sublicense", "sub-licence"),
        MIT.replace("HOLDERS", "OWNERS").replace(" and ", " & "),
    ]
    results = scan(variants)
    assert len({row.digest for row in results}) == 1
    assert all(
        (row.license_id, row.licenses, row.category) == ("MIT", ["MIT"], "permissive")
        for row in results
    )


def test_requires_full_text_match(scan):
    texts = [
        f"BSD 3-Clause License\n\nCopyright (c) 2020, Jo Example\nAll rights reserved.\n\n{BSD}",
        MIT.replace("free of charge", "for a fee"),
        f"{MIT} The Software shall be used for Good, not Evil.",
        "This work is not licensed under the MIT License.",
    ]
    assert [row.licenses for row in scan(texts)] == [["BSD-3-Clause"], [], [], []]


@pytest.mark.parametrize(
    ("license_id", "category", "last_words"),
    [
        ("Apache-2.0", "permissive", "limitations under the License."),
        ("CC-BY-SA-4.0", "copyleft", "may be contacted at creativecommons.org."),
        ("CC0-1.0", "public_domain", "this CC0 or use of the Work."),
        ("GPL-2.0", "copyleft", "instead of this License."),
        ("GPL-3.0", "copyleft", "why-not-lgpl.html>."),
        ("LGPL-2.1", "copyleft", "That's all there is to it!"),
        ("LGPL-3.0", "copyleft", "choose that version for the Library."),
        ("MPL-2.0", "copyleft", "defined by the Mozilla Public License, v. 2.0."),
        ("Unlicense", "public_domain", "<http://unlicense.org/>"),
    ],
)
def test_query_identifies_complete_license_files(
    spark, documents, tmp_path, license_id, category, last_words
):
    text = (files("riskframe.llm") / f"license_texts/{license_id}.txt").read_text(
        encoding="utf-8"
    )
    assert " ".join(text.split()).endswith(last_words)
    texts = [
        text,
        "Copyright 2020 Jo Example\r\n" + text.upper().replace("\n", "\r\n"),
        text[: len(text) // 2],
    ]
    documents([make_document(*row) for row in enumerate(texts)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    *complete_rows, truncated_row = (
        document_licenses(spark, str(tmp_path)).orderBy("doc_id").collect()
    )
    assert [(row.license_id, row.category) for row in complete_rows] == [
        (license_id, category)
    ] * 2
    assert truncated_row.license_id is None


def test_detects_notices_in_lines_and_wrapped_paragraphs(scan):
    texts = [
        f"{LONG_TEXT}\nReleased under the MIT Licence",
        "code\n\n# Licensed under the GNU\n# General Public License v3.\n#\n// SPDX-License-Identifier: MIT",
        "Licensed under CC BY-NC 4.0.\nprose\nCopyright 2021 Example Ltd. All rights reserved.",
    ]
    assert [(row.license_id, row.licenses, row.category) for row in scan(texts)] == [
        (None, ["MIT"], "permissive"),
        (None, ["GPL-3.0", "MIT"], "copyleft"),
        (None, ["CC-BY-NC-4.0", "LicenseRef-Proprietary"], "proprietary"),
    ]


def test_reads_custom_licenses_from_directory(spark, scan, configure, tmp_path):
    configure("spark.riskframe.lookup.maxBroadcastBytes", "0")
    texts = {
        "Own": "Do as you\nplease.",
        "Twin": "do as you please",
        "GPL-2.0-only": "Share.",
        "Blank": ".",
    }
    for name, text in texts.items():
        (tmp_path / f"{name}.txt").write_text(text)
    results = scan(
        ["DO AS YOU PLEASE", "share", ""], read_licenses(spark, str(tmp_path))
    )
    assert [(row.license_id, row.category) for row in results] == [
        ("Own", "unclassified"),
        ("GPL-2.0", "copyleft"),
        (None, None),
    ]


def test_handles_edge_cases_and_empty_input(spark, awkward, no_documents):
    scanned_df = scan_licenses(awkward, load_builtin_licenses(spark))
    assert_same_rows(
        scanned_df.drop("digest").collect(),
        [(row[0], None, [], None) for row in EDGE_CASE_ROWS],
    )
    assert {
        row.digest for row in scanned_df.where("doc_id IN (1, 2, 3)").collect()
    } == {hashlib.sha256().hexdigest()}
    assert scan_licenses(no_documents, load_builtin_licenses(spark)).count() == 0


def test_query_detects_all_notices_without_python_udfs(spark, medium_dir):
    scanned_df = document_licenses(spark, medium_dir)
    assert not any(
        keyword in get_physical_plan(scanned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    joined = scanned_df.join(
        read_table(spark, medium_dir, "documents"), "doc_id"
    ).toPandas()
    assert (
        joined.category.notna()
        == joined.text.str.contains("icense|All rights reserved")
    ).all()
    assert joined.licenses.nunique() > 3
