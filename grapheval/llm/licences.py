"""Find licence notices in texts and name their family.

Every paragraph is cut into overlapping passages of a few words, so that a notice
counts alike on its own line and within other text.  A logistic regression over
hashed words and word pairs scores them, trained on notices of each family, on
those of other licences and on ordinary text.  It names the family of a likely
notice, or takes it for another licence's.  The family is only reported when the
passage also matches that family's own notices; a likely notice of another
licence or without such a match is ``unknown``.  How likely it must be is set on
notices of licences that the training has not seen.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grapheval.llm.words import sample_by_class

# Sentences that notices of each family are made of.
NOTICES = {
    "apache": (
        "Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    "mit": (
        "Identifier: MIT",
        "Released under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ),
    "bsd": (
        "Identifier: BSD-3-Clause",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
    ),
    "gpl": (
        "Identifier: GPL-3.0",
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "This library is free software under the GNU Lesser General Public License, version 2.1.",
    ),
    "mpl": (
        "Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "creative commons": (
        "Identifier: CC-BY-4.0",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "This work is licensed under the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "all rights reserved": ("All rights reserved.", "Copyright (c) 2020 the authors. All rights reserved.", "No part of this publication may be reproduced without permission."),
}
# Notices of licences without a family of their own.
OTHER_NOTICES = (
    "SPDX-License-Identifier: EPL-2.0",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "This is free and unencumbered software released into the public domain.",
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software",
    "Distributed under the Boost Software License, Version 1.0.",
    "Licensed under the Academic Free License version 3.0",
    "Released under the Artistic License 2.0.",
    "This file is subject to the terms and conditions of the Common Development and Distribution License.",
)
# Kept out of the training, to set how likely a notice must be.
HELD_OUT_NOTICES = (
    "SPDX-License-Identifier: Zlib",
    "Licensed under the European Union Public Licence, version 1.2",
    "This software is released under the PostgreSQL License.",
    "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "This code is distributed under the terms of the Microsoft Public License.",
)
UNKNOWN = "unknown"
OTHER_SAMPLE = 2_000  # documents whose paragraphs stand for ordinary text
FALSE_ALARM = 1_000  # missed notices' share that the same share of ordinary passages taken for notices weighs as much as
ALIKE = 0.6  # share of word pairs that a passage and a notice of its family must have in common
SPAN = 12  # words of a passage
STEP = 6  # words from one passage to the next


@dataclass(frozen=True)
class LicenceModel:
    regression: LogisticRegressionModel
    likely: float  # probability of any notice from which a passage is reported


def passages(lines: DataFrame) -> DataFrame:
    """The rows of ``lines`` with ``place, grams`` of each passage of their ``text`` instead of it.

    ``grams`` holds the words and then the word pairs, punctuation and case aside.
    """
    kept = [c for c in lines.columns if c != "text"]
    words = lines.select(*kept, F.expr(r"filter(split(lower(text), '[^\\p{L}\\p{N}]+'), x -> x != '')").alias("w")).where("size(w) > 0")
    cut = words.select(*kept, F.posexplode(F.expr(f"transform(sequence(1, greatest(size(w) - {STEP}, 1), {STEP}), i -> slice(w, i, {SPAN}))")).alias("place", "w"))
    return cut.select(*kept, "place", F.expr("concat(w, transform(slice(w, 1, size(w) - 1), (x, i) -> concat(x, ' ', w[i + 1])))").alias("grams"))


def paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, paragraph, text`` of every line; ``paragraph`` counts lines from 0."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))


def _hashed(rows: DataFrame) -> DataFrame:
    return HashingTF(inputCol="grams", outputCol="vector", numFeatures=1 << 14, binary=True).transform(rows)


def _among(notices: list[tuple[float, str]], fillers: list[list[str]]) -> list[tuple[float, str]]:
    """The notices' passages, alone and with ordinary words before or after them."""
    out = []
    for label, notice in notices:
        words = notice.split()
        for at in range(0, max(len(words) - STEP, 1), STEP):
            piece = words[at : at + SPAN]
            out.append((label, " ".join(piece)))
            # Each ordinary passage serves a few times at most, so that its own words do not count as a notice.
            for k in range(12 if fillers else 0):
                other = fillers[len(out) % len(fillers)]
                room = max(SPAN - len(piece), SPAN // 3)
                before = other[: room * (k % 3) // 2]
                after = other[len(before) : room]
                mixed = before + (piece[: SPAN - room] if k % 2 else piece[-(SPAN - room) :]) + after
                out.append((label, " ".join(mixed)))
    return out


def classify(regression: LogisticRegressionModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the ``probability`` of any notice and the likeliest family, ``named``; null for other licences."""
    scored = regression.transform(_hashed(rows)).withColumn("p", vector_to_array("probability"))
    families = F.array(*map(F.lit, NOTICES))
    best = F.expr(f"array_position(p, array_max(slice(p, 1, {len(NOTICES) + 1})))").cast("int")
    named = F.when(best <= len(NOTICES), F.get(families, best - 1))
    return scored.withColumns({"probability": 1 - F.element_at("p", len(NOTICES) + 2), "named": named}).drop("vector", "rawPrediction", "prediction", "p")


def fit(docs: DataFrame) -> LicenceModel:
    """Fit on the notices above and on the paragraphs of about ``OTHER_SAMPLE`` documents that speak of no licence.

    One in five of these documents only helps to set how likely a notice must be.
    """
    spark = docs.sparkSession
    keys = sample_by_class(docs.select("doc_id", F.lit(0).alias("all")), "all", OTHER_SAMPLE).select("doc_id").distinct()
    lines = paragraphs(docs.select("doc_id", "text").join(F.broadcast(keys), "doc_id"))
    lines = lines.where(~F.lower("text").rlike("licen[cs]|copyright|rights reserved"))
    other = passages(lines).withColumn("aside", F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(5)) == 0)
    some = other.where("not aside").select(F.expr("slice(grams, 1, (size(grams) + 1) div 2)").alias("w")).orderBy(F.xxhash64("w"), "w").limit(2_000)
    fillers = [list(r.w) for r in some.collect()]
    rows = [(float(k), s) for k, name in enumerate(NOTICES) for s in NOTICES[name]] + [(float(len(NOTICES)), s) for s in OTHER_NOTICES]
    ordinary = other.where("not aside").select(F.lit(len(NOTICES) + 1.0).alias("label"), "grams", F.lit(1.0).alias("weight"))
    samples = _among(rows, fillers)
    # Notices weigh a tenth of the ordinary text, whose words some of them hold too.
    weight = max(ordinary.count(), 1) / (10 * len(samples))
    known = passages(spark.createDataFrame(samples, "label double, text string")).select("label", "grams", F.lit(weight).alias("weight"))
    regression = LogisticRegression(featuresCol="vector", labelCol="label", weightCol="weight", family="multinomial", regParam=0.001, maxIter=30)
    regression = regression.fit(_hashed(ordinary.unionByName(known)).select("label", "weight", "vector").coalesce(4))

    unseen = passages(spark.createDataFrame(_among([(float(k), s) for k, s in enumerate(HELD_OUT_NOTICES)], fillers), "label double, text string"))
    found = [r.probability for r in classify(regression, unseen).select("probability").collect()]
    cuts = [k / 20 for k in range(2, 20)]
    alarms = classify(regression, other.where("aside")).agg(F.count(F.lit(1)), *[F.count_if(F.col("probability") >= c) for c in cuts]).first()
    cost = lambda k: sum(p < cuts[k] for p in found) / len(found) + FALSE_ALARM * alarms[k + 1] / max(alarms[0], 1)
    return LicenceModel(regression, cuts[min(range(len(cuts)), key=cost)])


def _likeness(spark: SparkSession) -> Column:
    """How well the word pairs ``own`` match the notices of the family ``named``; null without one.

    Wording that other licences use too is no match by itself.
    """
    def pairs(notices: tuple[str, ...]) -> list[list[str]]:
        rows = passages(spark.createDataFrame([(s,) for s in notices], "text string")).collect()
        return [[g for g in dict.fromkeys(r.grams) if " " in g] for r in rows]

    held = {name: pairs(notices) for name, notices in NOTICES.items()}
    common = {g for p in pairs(OTHER_NOTICES + HELD_OUT_NOTICES) for g in p}
    flat = {name: {g for p in held[name] for g in p} for name in held}
    texts = lambda x: F.array(*map(F.lit, x))
    found = F.lit(None).cast("double")
    for name in held:
        telling = flat[name] - common - {g for n in flat if n != name for g in flat[n]}
        whole = F.size(F.array_intersect("own", texts(sorted(flat[name])))) / F.greatest(F.size("own"), F.lit(1))
        parts = [F.size(F.array_intersect("own", texts(p))) / F.lit(len(p)) for p in held[name]]
        alike = F.when(F.arrays_overlap("own", texts(sorted(telling))), F.greatest(whole, *parts)).otherwise(0.0)
        found = F.when(F.col("named") == name, alike).otherwise(found)
    return found


def find_notices(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """``doc_id, paragraph, family, probability, alike, text`` of every licence notice.

    A paragraph has a row for each family found in it, and one for notices of
    unknown family that stand apart from these.  ``probability`` is that of any
    notice, ``alike`` the share of word pairs in common with the notices of the
    family that the regression names (null if it names none), each for the best
    passage.  Null and empty texts have no
    paragraphs; repeated rows are reported each.
    """
    lines = paragraphs(docs.select("doc_id", "text")).withColumn("h", F.xxhash64("text"))
    likely = classify(model.regression, passages(lines)).where(F.col("probability") >= model.likely)
    near = likely.withColumn("own", F.expr("array_distinct(filter(grams, x -> contains(x, ' ')))")).withColumn("alike", _likeness(docs.sparkSession))
    named = near.select("doc_id", "paragraph", "h", "place", "probability", "alike", F.when(F.col("alike") >= ALIKE, F.col("named")).alias("family"))
    # Passages that overlap a named one hold the rest of its notice.
    beside = Window.partitionBy("doc_id", "paragraph", "h").orderBy("place").rangeBetween(-1, 1)
    apart = named.withColumn("beside", F.count("family").over(beside)).where("family is not null or beside = 0")
    found = apart.groupBy("doc_id", "paragraph", "h", F.coalesce("family", F.lit(UNKNOWN)).alias("family")).agg(F.max("probability").alias("probability"), F.max("alike").alias("alike"))
    found = found.select(F.col("doc_id").alias("d"), F.col("paragraph").alias("n"), F.col("h").alias("g"), "family", "probability", "alike")
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("paragraph") == F.col("n")) & (F.col("h") == F.col("g"))
    return lines.join(found, same).select("doc_id", "paragraph", "family", "probability", "alike", "text")
