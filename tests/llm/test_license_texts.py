"""Standard licence headers and texts, wrapped and commented as files have them."""

import textwrap

import pytest

from docketry.llm import licenses

KNOWN = dict(licenses.TEXTS)
GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."""
MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GPL_TEXT = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.

                            Preamble

  The GNU General Public License is a free, copyleft license for
software and other kinds of works."""
APACHE_TEXT = """                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions.

      "License" shall mean the terms and conditions for use, reproduction,
      and distribution as defined by Sections 1 through 9 of this document."""


def wrapped(name):
    return "Copyright (c) 2020, Some Author\n\n" + textwrap.fill(" ".join(KNOWN[name].split()), 72)


def commented(text, mark):
    return "\n".join(f"{mark} {line}".rstrip() for line in text.split("\n")) + "\nx = 1\n"


def test_standard_texts_are_recognized_and_inherited(spark):
    files = {
        "LICENSE": (wrapped("MIT"), "MIT"),
        "gpl.py": (commented(GPL_HEADER, "#"), "GPL-3.0"),
        "mpl.js": ("/*\n" + commented(MPL_HEADER, " *"), "MPL-2.0"),
        "bsd.c": (commented(wrapped("BSD-3-Clause"), "//"), "BSD-3-Clause"),
        "plain.c": ("int x;", "MIT"),
        "a/LICENSE": (wrapped("BSD-3-Clause"), "BSD-3-Clause"),
        "b/LICENSE.txt": (wrapped("BSD-2-Clause"), "BSD-2-Clause"),
        "c/COPYING": (GPL_TEXT, "GPL-3.0"),
        "d/LICENSE": (APACHE_TEXT, "Apache-2.0"),
        "e/LICENCE.md": (wrapped("ISC"), "ISC"),
        "f/long.txt": ("He lost his licence. " * 20_000, "MIT"),
    }
    below = {f"{d}/src/x.c": ("x", files[own][1]) for d, own in zip("abcde", ("a/LICENSE", "b/LICENSE.txt", "c/COPYING", "d/LICENSE", "e/LICENCE.md"))}
    rows = [(p, t, 1) for p, (t, _) in {**files, **below}.items()]
    got = {r.path: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string, license int")).collect()}
    assert {p: r.license for p, r in got.items()} == {p: name for p, (_, name) in {**files, **below}.items()}
    assert got["c/src/x.c"].inherited_from == "c"


@pytest.mark.parametrize("rows", [[], [(None, None)]])
def test_without_texts_no_licence_is_known(spark, rows):
    got = licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert [r.license for r in got] == [None] * len(rows)
