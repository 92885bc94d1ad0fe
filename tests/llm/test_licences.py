from __future__ import annotations

import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from tests.comparing import assert_same_rows
from tests.llm.plainly import generate_text
from tillworks.llm.licence_texts import APACHE_HEADER, MIT, LICENCE_TEXTS
from tillworks.llm.licences import read_licences, scan_licences

DOCS_SCHEMA = "doc_id long, text string"
SYSTEM_LICENCES_DIR = Path("/usr/share/common-licenses")


def test_matches_equivalent_licence_texts_but_not_modified_ones(frame):
    # The copyright holders are fictitious.
    commented_mit = textwrap.indent(textwrap.fill(MIT, 41), " * ").replace("\n", "\r\n")
    bulleted_bsd = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("HOLDER OR", "OWNER OR")
    )
    cases = [
        (MIT, "MIT", []),
        (
            f"The MIT Licence (MIT)\n\nCopyright (c) 2020 Ann Example\n© Bo Sample\n\n{MIT}",
            "MIT",
            [],
        ),
        (f"/*\r\n * Copyright 2001 Example Ltd.\r\n{commented_mit}\r\n */", "MIT", []),
        (
            MIT.upper()
            .replace("SUBLICENSE", "sub-licence")
            .replace(" AND ", " & ")
            .replace('"', "”"),
            "MIT",
            [],
        ),
        (
            f"Copyright <year> <owner>\nAll rights reserved.\n\n{bulleted_bsd}",
            "BSD-3-Clause",
            [],
        ),
        (LICENCE_TEXTS["BSD-2-Clause"], "BSD-2-Clause", []),
        (
            LICENCE_TEXTS["BSD-3-Clause"].replace(
                "the copyright holder", "Example\nLtd."
            ),
            "BSD-3-Clause",
            [],
        ),
        (
            LICENCE_TEXTS["BSD-2-Clause"].replace(
                "THE COPYRIGHT HOLDER", "ANN EXAMPLE"
            ),
            "BSD-2-Clause",
            [],
        ),
        (
            textwrap.indent(f"Copyright 2024 Example Ltd.\n{APACHE_HEADER}", "# "),
            "Apache-2.0",
            [],
        ),
        (f"a\n{' '.join(MIT.split())}\nb", None, ["MIT"]),
        (MIT.replace("without restriction", "with restriction"), None, []),
        (MIT + "The Software shall be used for good.", None, []),
        (
            f"{generate_text(1, 50_000)}\nLicensed under the Apache Licence, Version 2.0.",
            None,
            ["Apache-2.0"],
        ),
        (
            "a\nLicensed under CC BY-NC 4.0" + "\n// SPDX-License-Identifier: MIT" * 2,
            None,
            ["CC-BY-NC-4.0", "MIT"],
        ),
        ("a\nNot released under the MIT License.", None, []),
        (
            "All rights reserved.",
            "LicenseRef-All-Rights-Reserved",
            ["LicenseRef-All-Rights-Reserved"],
        ),
    ]
    result_df = scan_licences(
        frame(DOCS_SCHEMA, [(doc_id, text) for doc_id, (text, *_) in enumerate(cases)])
    )
    assert_same_rows(
        result_df.drop("digest"),
        [(doc_id, *expected) for doc_id, (_, *expected) in enumerate(cases)],
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and not any(
        keyword in plan for keyword in ("Python", "Arrow", "Pandas", "RDD")
    )


@pytest.mark.skipif(
    not SYSTEM_LICENCES_DIR.is_dir(),
    reason="the system has no copies of the long licences",
)
def test_long_licence_digests_match_published_texts(frame):
    file_names = {
        name: name
        for name in (
            "Apache-2.0",
            "CC0-1.0",
            "GFDL-1.2",
            "GFDL-1.3",
            "LGPL-2.1",
            "MPL-1.1",
            "MPL-2.0",
        )
    }
    file_names |= {
        f"{name}.0": name for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    }
    texts = {
        licence: (SYSTEM_LICENCES_DIR / name).read_text()
        for licence, name in file_names.items()
    }
    cases = [
        *texts.items(),
        ("Artistic-1.0-Perl", (SYSTEM_LICENCES_DIR / "Artistic").read_text()),
        *(
            ("Apache-2.0", texts["Apache-2.0"].partition(marker)[0])
            for marker in ("APPENDIX:", "END OF TERMS")
        ),
        ("Apache-2.0", texts["Apache-2.0"].replace("[yyyy]", "2024").upper()),
        ("GPL-3.0", texts["GPL-3.0"].replace("licenses/why-not", "philosophy/why-not")),
        (None, texts["Apache-2.0"].replace("irrevocable", "revocable")),
    ]
    result_df = scan_licences(frame(DOCS_SCHEMA, enumerate(text for _, text in cases)))
    assert_same_rows(
        result_df.select("doc_id", "licence"),
        enumerate(licence for licence, _ in cases),
    )


def test_scan_with_file_based_catalogue_handles_edge_cases(spark, frame, tmp_path):
    for name, text in {
        "B-1.0": "Do as you like.",
        "A-1.0": "DO AS\nYOU LIKE",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    catalogue = read_licences(spark, str(tmp_path))
    rows = [
        (1, "do as, you like"),
        (1, "do as, you like"),
        (None, None),
        (2, ""),
        (3, "Copyright 1999 Nobody\n?!"),
    ]
    result_df = scan_licences(
        frame(
            f"{DOCS_SCHEMA}, digest int, licence int", [(*row, 0, 0) for row in rows]
        ),
        catalogue,
    )
    empty_digest = sha256(b"").hexdigest()
    licence_digest = sha256(b"doasyoulike").hexdigest()
    assert_same_rows(
        result_df,
        [
            (1, licence_digest, "A-1.0", ["A-1.0"]),
            *((doc_id, empty_digest, None, []) for doc_id in (None, 2, 3)),
        ],
    )
    assert scan_licences(frame(DOCS_SCHEMA, []), catalogue).count() == 0
