"""License catalog: the full texts in ``license_texts``, plus common notices for these and other licenses."""

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    regexp_replace,
    try_element_at,
)

from riskframe.operators.reshaping import create_literal_table

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unclassified",
    "noncommercial",
    "proprietary",
)

# Maps each SPDX identifier to its category, followed by the license's names.
LICENSES = {
    "AGPL-3.0": ("copyleft", "GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "noncommercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal", "CC0"),
    "GPL-2.0": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "ISC": ("permissive", "ISC License"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3", "LGPLv3"),
    "MIT": ("permissive", "MIT License"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ),
    "Unlicense": ("public_domain", "Unlicense"),
    "Zlib": ("permissive", "zlib License"),
}

# One-line notices follow the template "<subject> <verb> under <article> <name>".
NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This software is",
    "This project is",
    "This file is",
)
NOTICE_VERBS = ("licensed", "released", "distributed")
NOTICE_ARTICLES = ("", "a", "the", "the terms of the")

# Standard notices that do not fit the template. For file headers, only the paragraph naming the license is included.
NOTICES = (
    ("LicenseRef-Proprietary", "proprietary", "All rights reserved."),
    (
        "Apache-2.0",
        "permissive",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    (
        "GPL-3.0",
        "copyleft",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    (
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Unlicense",
        "public_domain",
        "This is free and unencumbered software released into the public domain.",
    ),
)


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in license texts and notices with columns ``license_id``, ``category`` and ``text``."""
    rows = list(NOTICES)
    for license_id, (category, *names) in LICENSES.items():
        variants = [
            f"SPDX-License-Identifier: {license_id}{suffix}"
            for suffix in ("", "-only", "-or-later")
        ]
        for name in (license_id, f"{license_id} License", *names):
            variants.append(f"License: {name}")
            variants += [
                f"{subject} {verb} under {article} {name}"
                for subject in NOTICE_SUBJECTS
                for verb in NOTICE_VERBS
                for article in NOTICE_ARTICLES
            ]
        license_file = files(__package__) / "license_texts" / f"{license_id}.txt"
        if license_file.is_file():
            titles = ("", names[0], f"The {names[0]}", f"The {names[0]} ({license_id})")
            variants += [
                f"{title}\n{license_file.read_text(encoding='utf-8')}"
                for title in titles
            ]
        rows += [(license_id, category, variant) for variant in variants]
    return create_literal_table(
        spark, rows, "license_id string, category string, text string"
    )


def read_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Read additional licenses from a directory of SPDX-style ``<license id>.txt`` files, using the catalog schema."""
    license_id = regexp_replace(
        col("_metadata.file_name"), r"(-only|-or-later)?\.txt$", ""
    )
    category_map = create_map(
        *(
            lit(item)
            for spdx_id, entry in LICENSES.items()
            for item in (spdx_id, entry[0])
        )
    )
    category = coalesce(try_element_at(category_map, license_id), lit("unclassified"))
    texts = spark.read.text(path, wholetext=True)
    return texts.select(
        license_id.alias("license_id"),
        category.alias("category"),
        col("value").alias("text"),
    )
