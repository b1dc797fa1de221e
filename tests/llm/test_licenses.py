"""Tests for license detection and inheritance, using synthetic files."""

from barloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from barloom.llm.licenses import UNRECOGNISED, match_templates, scan_licenses
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.support import make_dataframe, rows

FILES_SCHEMA = "path STRING, text STRING"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def get_longest_template(license_id: str) -> str:
    return max((text for name, text in TEMPLATES if name == license_id), key=len)


def make_source_with_license_header(license_id: str) -> str:
    lines = [
        "Copyright 2020 A. Nobody. All rights reserved.",
        "",
        *get_longest_template(license_id).split("\n"),
    ]
    return "".join(f"// {line}\n" for line in lines) + "int main() { return 0; }\n"


def test_identifies_license_notices_at_any_position():
    expected = {
        f"{generate_text(0, 100_000)}\n{MIT}": "MIT",
        f"{generate_text(1, 40)}. {APACHE} {generate_text(2, 40)}": "Apache-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "# SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "LICENSED UNDER CC BY 4.0": "CC-BY-4.0",
        "All rights reserved.": ALL_RIGHTS_RESERVED,
        **{
            make_source_with_license_header(name): name
            for name in (
                "BSD-2-Clause",
                "BSD-3-Clause",
                "LGPL-2.1",
                "AGPL-3.0",
                "MIT",
                "ISC",
            )
        },
        "They studied at MIT and lost their driving license under the sofa.": None,
        "Licensed under the": None,
        "Licensed under the GNU General Public License.": None,
        "This work is licensed under the Mozilla Public License, Version 1.1": None,
        get_longest_template("GPL-2.0").replace("version 2", "version 1"): None,
        "# a licence comment\n" * 20_000: None,
        **dict.fromkeys(EDGE_CASE_TEXTS),
    }
    result_df = scan_licenses(
        make_dataframe(
            FILES_SCHEMA, [(f"{i:02}.txt", text) for i, text in enumerate(expected)]
        )
    )
    assert [license_id for _, license_id in rows(result_df, "path", "license")] == list(
        expected.values()
    )


def test_license_file_uses_first_grant_and_lists_bundled_licenses():
    copyright_line = "Copyright (c) 2020 A. Nobody.\nAll rights reserved.\n\n"
    bsd = copyright_line + get_longest_template("BSD-3-Clause").replace(
        " 2. ", "\n\n2. "
    ).replace(" This ", "\n\nThis ")
    mit = copyright_line + get_longest_template("MIT")
    lgpl_header = "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 2.1, February 1999\n\n"
    expected = {
        ("a/LICENSE.BSD", bsd): ("BSD-3-Clause", ["BSD-3-Clause"]),
        ("b/LICENSE_MIT", f"{mit}\n\n----\nWe bundle:\n{bsd}"): (
            "MIT",
            ["BSD-3-Clause", "MIT"],
        ),
        ("c/COPYING.LESSER.txt", f"{lgpl_header}{bsd}"): (
            "LGPL-2.1",
            ["BSD-3-Clause", "LGPL-2.1"],
        ),
        ("d/LICENSE", copyright_line): (ALL_RIGHTS_RESERVED, None),
        (
            "e/LICENSE",
            f"{copyright_line}You may copy this on weekdays, if you ask first.",
        ): (UNRECOGNISED, None),
    }
    source_files = [(f"{path[0]}/src/main.c", "code") for path, _ in expected]
    actual = rows(
        scan_licenses(make_dataframe(FILES_SCHEMA, [*expected, *source_files])),
        "path",
        "license",
        "stated_licenses",
    )
    assert [row[1:] for row in actual] == [
        license_info for license_info in expected.values() for _ in range(2)
    ]


def test_template_matching_uses_tf_idf_cosine_similarity():
    passages = make_dataframe("text STRING", [("alpha shared other",), ("shared",)])
    matches = match_templates(
        passages, [("A", "alpha shared"), ("B", "beta shared")], threshold=0.1
    )
    # The IDF weights are ln 2, ln 4/3 and ln 4. The second passage is equally similar to A and B.
    assert rows(matches, "text", "license", "similarity", "terms") == [
        ("alpha shared other", "A", 0.47607, 2)
    ]


def test_inherits_from_nearest_license_file(both_paths):
    expected = {
        ("LICENSE", MIT): ("MIT", "own", "LICENSE"),
        ("main.c", None): ("MIT", "inherited", "LICENSE"),
        ("a/COPYING.txt", APACHE): ("Apache-2.0", "own", "a/COPYING.txt"),
        ("a/LICENSE", "see the other file"): (
            "Apache-2.0",
            "inherited",
            "a/COPYING.txt",
        ),
        ("a/b/c/deep.c", ""): ("Apache-2.0", "inherited", "a/COPYING.txt"),
        ("a/b/license.py", MIT): ("MIT", "own", "a/b/license.py"),
        ("ab/sibling.c", "code"): ("MIT", "inherited", "LICENSE"),
        ("z/LICENCE", "Ask first."): (UNRECOGNISED, "inherited", "z/LICENCE"),
        ("z/y/closed.c", "code"): (UNRECOGNISED, "inherited", "z/LICENCE"),
        ("main.c", APACHE): ("Apache-2.0", "own", "main.c"),
        (None, MIT): ("MIT", "own", None),
        (None, "code"): (None, None, None),
    }
    input_df = with_conflicting_columns(
        make_dataframe(FILES_SCHEMA, [*expected, ("LICENSE", MIT)]),
        "license",
        "folder",
        "own",
    )
    actual = rows(
        scan_licenses(input_df),
        "path",
        "text",
        "license",
        "license_origin",
        "license_path",
        "folder",
    )
    assert len(actual) == len(expected) + 1
    assert set(actual) == {
        (*file, *license_info, "mine") for file, license_info in expected.items()
    }


def test_empty_input_returns_no_rows():
    assert rows(scan_licenses(make_dataframe(FILES_SCHEMA, [])), "license") == []
