"""Licences are found from their notices, headers and common wordings, and near misses are not."""

import pytest
from pyspark.sql import functions as F

from cellwise.llm.licence_sentences import NOTICES, scan_licences

APACHE = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
GNU = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {} as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
{}
THIS SOFTWARE IS PROVIDED BY EXAMPLE INC. AND CONTRIBUTORS "AS IS" AND ANY
EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
NAMES = """2. Neither the name of Example nor the names of its
contributors may be used to endorse or promote products derived from
this software without specific prior written permission."""

CASES = [
    (APACHE, ["Apache-2.0"]),
    ("\n".join("# " + line if line else "#" for line in APACHE.split("\n")[3:]), ["Apache-2.0"]),
    ("/*\n" + "\n".join(" * " + line for line in MPL.split("\n")) + "\n */\nint main() {}", ["MPL-2.0"]),
    (MPL.replace("\n", "\r\n"), ["MPL-2.0"]),
    (GNU.format("General Public License", 3), ["GPL-3.0-or-later"]),
    (GNU.format("Lesser General Public License", 2.1).replace("Foundation,", "Foundation;"), ["LGPL-2.1-or-later"]),
    (GNU.format("Affero General Public License", 3), ["AGPL-3.0-or-later"]),
    (BSD.format(""), ["BSD-2-Clause"]),
    (BSD.format(NAMES), ["BSD-3-Clause"]),
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("Text\nReleased under the MIT License\nMore text", ["MIT"]),
    ("It is available under either the MIT licence or the Apache License 2.0.", ["Apache-2.0", "MIT"]),
    ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0-only"]),
    ("Distributed under the terms of the GPLv2 or later.", ["GPL-2.0-or-later"]),
    ("Licensed under LGPL-3.0-only.", ["LGPL-3.0-only"]),
    ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
    ("Published under CC0 1.0.", ["CC0-1.0"]),
    ("Released under the ISC License.", ["ISC"]),
    ("This project is not licensed under the MIT License.", []),
    ("The work was released under the MIT Press agreement. A licence is a permission.", []),
    ("Licensed under the Apache License, Version 1.1.", []),
    (BSD.format("").split("THIS SOFTWARE")[0], []),
    ("Copyright law is under review. " * 5000, []),
    ("x" * 40_000 + "\n\nReleased under the MIT License.", ["MIT"]),
    ("", []), (None, []),
]


def test_texts_with_and_without_licences(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, (text, _) in enumerate(CASES)], "doc_id int, text string, licences string")
    found = {r.doc_id: r.licences for r in scan_licences(docs.union(docs.limit(1))).collect()}
    assert found == {i: expected for i, (_, expected) in enumerate(CASES)}
    assert scan_licences(docs.limit(0)).count() == 0


@pytest.mark.parametrize("ending", ["\n", " "])
def test_every_notice_fits_its_own_rule(spark, ending):
    docs = spark.createDataFrame([(name, text.strip().replace("\n", ending) if "\n\n" not in text else text)
                                  for name, text in NOTICES], "name string, text string")
    missed = scan_licences(docs, "name").filter(~F.array_contains("licences", F.col("name"))).collect()
    assert missed == []
