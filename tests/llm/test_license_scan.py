"""Licences of made-up source files."""

import collections
import math
import random
import re
import textwrap

import pytest

from parkledger.llm import license_scan
from parkledger.llm.license_templates import TEMPLATES


def _commented(text, mark):
    return "\n".join(mark + line for line in textwrap.wrap(text, 60))


def test_headers_tags_and_licence_files(spark):
    mit, bsd2, bsd3 = (TEMPLATES[name][-2] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause"))
    code = "\nimport os\n" + "print(os.name)\n" * 50
    files = {
        "tag.py": ("# SPDX-License-Identifier: MIT" + code, "MIT"),
        "gpl.py": (_commented(TEMPLATES["GPL-2.0"][-2], "# ") + code, "GPL-2.0"),
        "apache.c": ("/*\n" + _commented(TEMPLATES["Apache-2.0"][-2], " * ") + "\n */" + code, "Apache-2.0"),
        "one_line.py": ("# Copyright 2020 Foo Bar. Licensed under the Apache License, Version 2.0" + code, "Apache-2.0"),
        "wrapped.txt": ("This work is licensed under the GNU\nGeneral Public License, version 3\n" + code, "GPL-3.0"),
        "a/LICENSE": (f"Copyright (c) 2020 Foo Bar\n\n{mit}", "MIT"),
        "a/src/x.py": (code, "MIT"),
        "b/LICENSE.txt": (f"Copyright (c) 2020 Foo Bar\nAll rights reserved.\n\n{bsd3}", "BSD-3-Clause"),
        "c/COPYING": (f"Copyright (c) 2020 Foo Bar\nAll rights reserved.\n\n{bsd2}", "BSD-2-Clause"),
        "d/COPYING": ("      GNU GENERAL PUBLIC LICENSE\n        Version 3, 29 June 2007\n\n Copyright (C) 2007", "GPL-3.0"),
        "plain.py": (code, None),
    }
    rows = [(i, path, text) for i, (path, (text, _)) in enumerate(files.items())]
    found = license_scan.scan_licenses(spark, spark.createDataFrame(rows, "doc_id long, path string, text string"))
    assert {r["path"]: r["license"] for r in found.collect()} == {path: name for path, (_, name) in files.items()}


def test_short_title_reaches_the_least_cosine(spark):
    names = "Apache-2.0 MIT GPL-3.0 GPL-2.0 LGPL-3.0 BSD-3-Clause MPL-2.0 CC-BY-4.0 CC-BY-NC-4.0 CC0-1.0".split()
    files = spark.createDataFrame([(1, "LICENSE", "MIT License")], "doc_id long, path string, text string")
    found = license_scan.scan_licenses(spark, files, {name: TEMPLATES[name][:1] for name in names})
    assert [r["license"] for r in found.collect()] == ["MIT"]


def _vector(text, idf, unknown):
    words = [w for w in re.split(r"[^\w.]+|_+|\.(?!\d)", text.lower()) if w]
    return {w: n * idf.get(w, unknown) for w, n in collections.Counter(words).items()}


def _cosine(a, b):
    length = math.sqrt(sum(x * x for x in a.values()) * sum(x * x for x in b.values()))
    return sum(x * b.get(w, 0) for w, x in a.items()) / length


def test_single_lines_against_plain_cosines(spark):
    notices = {"A": ("Released under the Alpha License",), "B": ("The beta beta licence 2.0 of 2004", "Beta terms"), "C": ("Mit Lizenz",)}
    texts = [t for own in notices.values() for t in own]
    vectors = [_vector(t, {}, 1) for t in texts]
    df = collections.Counter(w for v in vectors for w in v)
    idf = {w: math.log((1 + len(texts)) / (1 + n)) + 1 for w, n in df.items()}
    unknown = math.log(1 + len(texts)) + 1
    pick = random.Random(8)
    words = [*df, "other", "words", "beta", "beta", "the", "the"]
    lines = [" ".join(pick.choices(words, k=pick.randint(1, 9))) for _ in range(300)] + ["mit", "the " * 500, "", None]
    expected = {}
    for i, line in enumerate(lines):
        own = _vector(line or "", idf, unknown)
        best = max((_cosine(own, _vector(t, idf, unknown)), name) for name, ts in notices.items() for t in ts) if own else (0, "")
        expected[i] = pytest.approx(best[0], abs=1e-5) if best[0] >= license_scan.MIN_COSINE else None
    files = spark.createDataFrame([(i, f"{i}.txt", t) for i, t in enumerate(lines)], "doc_id long, path string, text string")
    found = license_scan.scan_licenses(spark, files, notices).collect()
    assert {r["doc_id"]: r["cosine"] for r in found} == expected


def test_null_paths_repeated_rows_and_no_files(spark):
    schema = "doc_id long, path string, text string, license string"
    rows = [(1, None, "MIT License", "x"), (1, None, "MIT License", "x"), (2, None, "nothing", "x"), (3, "a/LICENSE", None, "x")]
    found = license_scan.scan_licenses(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["doc_id"], r["license"] or "") for r in found) == [(1, "MIT"), (1, "MIT"), (2, ""), (3, "")]
    assert license_scan.scan_licenses(spark, spark.createDataFrame([], schema)).count() == 0
