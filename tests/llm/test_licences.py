"""Licence notices among ordinary paragraphs; the paragraphs are made up."""

from __future__ import annotations

import random

from grapheval.llm.licences import classify, find_notices, fit, passages


def test_notices_are_found_and_named(spark):
    rnd = random.Random(8)
    words = "the of river stone under light paper version music open free work public general window".split()
    line = lambda: " ".join(rnd.choice(words) for _ in range(rnd.randint(3, 40)))
    notices = {
        3: ("Released under the MIT License.", "mit"),
        5: ("licensed under the apache license, version 2.0", "apache"),
        7: ("Licensed under CC BY-NC 4.0.", "creative commons"),
        9: ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
    }
    rows = [(i, "\n".join([line(), *([notices[i][0]] if i in notices else []), "", line()])) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), (3, rows[3][1])], "doc_id long, text string").repartition(4)
    got = sorted((r.doc_id, r.paragraph, r.family) for r in find_notices(docs, fit(docs)).collect())
    assert got == sorted([(i, 1, family) for i, (_, family) in notices.items()] + [(3, 1, "mit")])
    assert find_notices(docs.limit(0), fit(docs)).collect() == []


def test_notices_within_other_text_and_of_other_licences(spark):
    rnd = random.Random(9)
    words = "the of river stone under light paper version music open free work public general window".split()
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    notices = {
        3: ("Released under the MIT License.", "mit"),
        5: ("Licensed under the Apache License, Version 2.0.", "apache"),
        9: ("This work is licensed under the GNU General Public License, version 3.", "gpl"),
        11: ("SPDX-License-Identifier: MIT", "mit"),
        13: ("Licensed under the Mulan Permissive Software License, version 2.0.", "unknown"),
    }
    rows = [(i, f"{prose(45)} {notices[i][0]} {prose(i)}" if i in notices else prose(60)) for i in range(200)]
    docs = spark.createDataFrame([*rows, (20, notices[11][0])], "doc_id long, text string").repartition(4)
    got = sorted((r.doc_id, r.family) for r in find_notices(docs, fit(docs)).collect())
    assert got == sorted([(i, family) for i, (_, family) in notices.items()] + [(20, "mit")])


def test_the_regression_names_the_family_and_its_notices_confirm_it(spark):
    rnd = random.Random(10)
    words = "the of river stone under light paper version music open free work public general window".split()
    docs = spark.createDataFrame([(i, " ".join(rnd.choice(words) for _ in range(40))) for i in range(200)], "doc_id long, text string")
    model = fit(docs)
    texts = {
        1: ("Released under the MIT License.", "mit", "mit"),
        2: ("This is licensed under Mozilla code terms: Mozilla Public Mozilla", "mpl", "unknown"),  # named, but no notice reads so
        3: ("This file is subject to the terms and conditions of the Common Development and Distribution License.", None, "unknown"),
    }
    rows = spark.createDataFrame([(k, t[0]) for k, t in texts.items()], "doc_id long, text string")
    named = {r.doc_id: r.named for r in classify(model.regression, passages(rows)).where("place = 0").collect()}
    assert named == {k: t[1] for k, t in texts.items()}
    assert {r.doc_id: r.family for r in find_notices(rows, model).collect()} == {k: t[2] for k, t in texts.items()}
