import random

from pingreport.llm.license_texts import NOTICES
from pingreport.llm.licenses import find_licenses, longest_rising, patience


def found(spark, texts, **options):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [[(n.license, texts[r.doc_id][n.start : n.end]) for n in r.notices] for r in sorted(find_licenses(df, **options).collect(), key=lambda r: r.doc_id)]


def test_every_notice_is_found_in_running_text(spark):
    filler = "Some words of the text, and more of the same words in it. " * 20
    texts = [filler + text + "\n" + filler for _, text in NOTICES]
    got = found(spark, texts)
    for (name, text), notices in zip(NOTICES, got):
        assert [n[0] for n in notices] == [name]
        assert notices[0][1].strip(".") == text.strip(".")


def test_changed_repeated_and_similar_notices(spark):
    long = dict(NOTICES[2:3])["MIT"].split()
    for at in (10, 30, 55):
        long[at] = "changed"
    del long[40:43]
    mit = "Released under the MIT License."
    texts = [" ".join(long), f"{mit}\n{mit} x {mit}", "Released under the WXYZ License.", "licensed under cc by-nc 4.0", "", None]
    assert [[n[0] for n in notices] for notices in found(spark, [t or "" for t in texts])] == [["MIT"], ["MIT"] * 3, [], ["CC-BY-NC-4.0"], [], []]
    nulls = spark.createDataFrame([(1, None, "x")], "doc_id long, text string, notices string")
    assert find_licenses(nulls).collect()[0].notices == []
    assert find_licenses(nulls.limit(0)).collect() == []


def test_related_licenses_are_told_apart(spark):
    gnu = """This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by
    the Free Software Foundation; either version {} of the License, or (at your option) any later version."""
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
    """
    advertising = """3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the University.
    """
    name = "{}. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
    author = "3. The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.\n"
    end = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS AS IS"
    texts = {
        gnu.format("program", "General Public License", "2"): ["GPL-2.0"],
        gnu.format("program", "General Public License", "3"): ["GPL-3.0"],
        gnu.format("library", "General Public License", "2"): ["GPL-2.0"],
        gnu.format("library", "Library General Public License", "2"): ["LGPL-2.0"],
        gnu.format("library", "Lesser General Public License", "2.1"): ["LGPL-2.1"],
        gnu.format("program", "Lesser General Public License", "3"): ["LGPL-3.0"],
        gnu.format("program", "Affero General Public License", "3"): ["AGPL-3.0"],
        gnu.format("program", "General Public License", "9"): [],
        bsd + end: ["BSD-2-Clause"],
        bsd + name.format(3) + end: ["BSD-3-Clause"],
        bsd + author + end: ["BSD-3-Clause"],
        bsd + advertising + name.format(4) + end: ["BSD-4-Clause"],
        "Released under the BSD 2-Clause License.": ["BSD-2-Clause"],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "Licensed under CC BY-NC 9.0.": [],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "// SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "// SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "// SPDX-License-Identifier: XGPL-2.0-or-later": [],
        "under the Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        "under the Creative Commons Attribution-ShareAlike 3.0 Unported License": ["CC-BY-SA-3.0"],
        "All pages: CC BY-SA 3.0": ["CC-BY-SA-3.0"],
        "This plugin is GPLv3.": ["GPL-3.0"],
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file)": ["BSL-1.0"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0": ["EPL-1.0"],
        "This program and the accompanying materials\nare made available under the terms of the Eclipse Public License 2.0": ["EPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    assert dict(zip(texts, ([n[0] for n in notices] for notices in found(spark, list(texts))))) == texts


def test_alignment_is_common_and_rising():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcdefghij") for _ in range(rng.randint(0, 14))] for _ in range(2))
        pairs = patience(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(p[0] < q[0] and p[1] < q[1] for p, q in zip(pairs, pairs[1:]))
        values = rng.sample(range(30), 9)
        best = longest_rising(values)
        brute = max(bin(m).count("1") for m in range(512) if (s := [v for i, v in enumerate(values) if m >> i & 1]) == sorted(s))
        assert len(best) == brute and [values[i] for i in best] == sorted(values[i] for i in best)
