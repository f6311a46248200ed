import math
import random
import re
import textwrap
from collections import Counter

from emporium.llm import licenses
from tests.llm.rows import prose

FILES = "doc_id long, path string, text string"


def licence_of(spark, rows):
    return {r["doc_id"]: (r["license"], r["origin"]) for r in licenses.scan(spark.createDataFrame(rows, FILES)).collect()}


def test_notices_anywhere_in_a_text(spark):
    rng = random.Random(1)
    names = list(licenses.TEMPLATES)
    rows, want = [], {}
    for i in range(80):
        name = names[i % len(names)]
        notice = "# " + rng.choice(licenses.TEMPLATES[name]).upper() if i % 4 else None
        lines = prose(rng, rng.randrange(5, 400)).split("\n")
        if notice:
            lines.insert(rng.randrange(len(lines) + 1), notice)
        rows.append((i, f"src/{i}.py", "\n".join(lines)))
        want[i] = (name, "notice") if notice else (None, None)
    assert licence_of(spark, rows) == want


def test_files_inherit_from_the_nearest_licence_file_above(spark):
    mit, apache = licenses.TEMPLATES["MIT"][1], licenses.TEMPLATES["Apache-2.0"][1]
    rows = [
        (1, "LICENSE", mit),
        (2, "a/main.py", "code"),
        (3, "a/b/COPYING.txt", apache),
        (4, "a/b/c/d/deep.py", None),
        (5, "a/b/own.py", "code\n" + licenses.TEMPLATES["GPL-3.0"][1]),
        (6, "a/bc/near_miss.py", ""),
        (7, None, "no path"),
        (8, "a/licensed.py", "not a licence file"),
        (9, "top.py", "code"),
        (9, "top.py", "code"),
        (10, "a/e/LICENSE", "empty of licences"),
    ]
    assert licence_of(spark, rows) == {
        1: ("MIT", "notice"),
        2: ("MIT", "folder"),
        3: ("Apache-2.0", "notice"),
        4: ("Apache-2.0", "folder"),
        5: ("GPL-3.0", "notice"),
        6: ("MIT", "folder"),
        7: (None, None),
        8: ("MIT", "folder"),
        9: ("MIT", "folder"),
        10: ("MIT", "folder"),
    }
    assert licenses.scan(spark.createDataFrame(rows, FILES)).count() == len(rows)


def test_wrapped_notices_and_whole_licence_files(spark):
    rng = random.Random(2)
    gpl = """# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""
    go = "// Use of this source code is governed by a BSD-style\n// license that can be found in the LICENSE file."
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."
    )
    shorter = "This program is free software: you can redistribute it\nunder the GNU General Public License, either version 3\nof the License, or any later version."
    around = lambda notice: f"{prose(rng, 40)}\n{notice}\n{prose(rng, 300)}"
    rows = [
        (1, "a/gpl.py", around(gpl)),
        (2, "a/gpl2.py", around(gpl.replace("version 3", "version 2"))),
        (3, "a/lgpl.py", around(gpl.replace("GNU General", "GNU Lesser General"))),
        (4, "a/go.go", around(go)),
        (5, "a/bsd.c", around(bsd)),
        (6, "a/shorter.c", around(shorter)),
        (7, "b/LICENSE", "MIT License\n\nCopyright (c) 2020 Somebody\n\n" + mit),
        (8, "b/c/main.py", "code"),
        (9, "d/LICENSE", textwrap.fill(mit, 30)),
        (10, "d/main.py", "code"),
        (11, "e/other.py", "Released under the terms of this License.\nEverything else is released\nunder the other License."),
        (12, "e/long.py", prose(rng, 500).replace("\n", " ") + " released under the MIT License. " + prose(rng, 500).replace("\n", " ")),
    ]
    names = ["GPL-3.0", "GPL-2.0", "LGPL-3.0", "BSD", "BSD", "GPL-3.0", "MIT", "MIT", "MIT", "MIT", None, "MIT"]
    origins = {8: "folder", 10: "folder", 11: None}
    assert licence_of(spark, rows) == {i: (name, origins.get(i, "notice")) for i, name in enumerate(names, 1)}


BSD_START = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice,
   this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
PROVIDED = 'THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESSED OR IMPLIED WARRANTIES ARE DISCLAIMED.'
PERMISSION = "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted"
WHOLE = {
    "BSD-2-Clause": BSD_START + PROVIDED,
    "BSD-3-Clause": BSD_START
    + "3. Neither the name of the copyright holder nor the names of its contributors\n   may be used to endorse or promote products derived from this\n   software without permission.\n"
    + PROVIDED,
    "Apache-1.1": BSD_START
    + '4. The names must not be used to endorse or promote products derived from this software.\n5. Products derived from this software may not be called "Apache".\n'
    + PROVIDED,
    "BSL-1.0": """Boost Software License - Version 1.0 - August 17th, 2003

Permission is hereby granted, free of charge, to any person or organization
obtaining a copy of the software and accompanying documentation covered by
this license (the "Software") to use, reproduce, display, distribute,
execute, and transmit the Software.""",
    "ISC": PERMISSION + ", provided that the above\ncopyright notice and this permission notice appear in all copies.\n" + PROVIDED,
    "0BSD": PERMISSION + ".\n" + PROVIDED,
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction.""",
    "BSD": BSD_START.split("1.")[0],
}


def test_licences_that_share_sentences_are_told_apart(spark):
    rng = random.Random(3)
    plain = [(i, f"p/{i}/LICENSE", text) for i, text in enumerate(WHOLE.values())]
    commented = [(100 + i, f"q/{i}.c", prose(rng, 60) + "\n" + textwrap.indent(text, " * ") + "\n" + prose(rng, 60)) for i, text in enumerate(WHOLE.values())]
    want = {i + more: (name, "notice") for i, name in enumerate(WHOLE) for more in (0, 100)}
    assert licence_of(spark, plain + commented) == want


def test_a_denied_licence_is_none(spark):
    rows = [(1, "a.py", "This file is not licensed under the MIT License."), (2, "b.py", "Not licensed under the ISC License"), (3, "c.py", "It is licensed under the MIT License.")]
    assert licence_of(spark, rows) == {1: (None, None), 2: (None, None), 3: ("MIT", "notice")}


def plain_scan(texts):
    """Cosines of each one-line text, whole or in any run as long as some template, with the licence and whether it is that template's length."""
    split = lambda text: re.findall(r"[a-z0-9]+", text.lower())
    templates = [(name, Counter(split(t))) for name, notices in licenses.TEMPLATES.items() for t in notices]
    lines = [set(split(text)) for text in texts]
    known = {word for _, template in templates for word in template}
    seen = lambda word: sum(word in line for line in lines) if word in known else 1
    weights = {word: math.log((1 + len(lines)) / (1 + seen(word))) + 1 for word in known.union(*lines)}
    sizes = {sum(template.values()) for _, template in templates}
    norm = lambda counts: math.sqrt(sum((n * weights[word]) ** 2 for word, n in counts.items()))
    for text in texts:
        words, found = split(text), []
        for name, template in templates:
            needed, size = set(split(name.removesuffix(".0"))) & set(template), sum(template.values())
            for run in [words, *(words[first : first + n] for n in sizes for first in range(len(words) - n + 1))]:
                counts = Counter(run)
                if needed <= set(counts):
                    product = sum(n * counts[word] * weights[word] ** 2 for word, n in template.items())
                    found.append((product / norm(counts) / norm(template), name, len(run) in (size, len(words))))
        yield found


def test_one_line_texts_as_in_a_plain_comparison(spark):
    rng = random.Random(4)
    texts = []
    for _ in range(150):
        words = rng.choice(rng.choice(list(licenses.TEMPLATES.values()))).split()
        for _ in range(rng.randrange(5)):
            words[rng.randrange(len(words))] = rng.choice(["some", "words", "instead", "license"])
        texts.append(" ".join([*["before"] * rng.randrange(3), *words, *["after"] * rng.randrange(3)]))
    files = spark.createDataFrame([(i, f"{i}.py", text) for i, text in enumerate(texts)], FILES)
    got = {r["doc_id"]: r for r in licenses.scan(files, clauses={}).collect()}
    for i, found in enumerate(plain_scan(texts)):
        own = max((cosine for cosine, _, is_own in found if is_own), default=0)
        if got[i]["license"] is None:
            assert own < 0.8
        else:
            assert got[i]["score"] > own - 1e-9
            assert any(name == got[i]["license"] and abs(cosine - got[i]["score"]) < 1e-9 for cosine, name, _ in found)


def test_empty_table(spark):
    assert licence_of(spark, []) == {}
