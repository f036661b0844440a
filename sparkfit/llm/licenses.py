"""Find licence notices in documents with a trained paragraph classifier, in DataFrame operations only.

Paragraphs are the lines of a text.  A logistic regression over word pairs and
triples tells licence families apart.  A family is reported if its probability
passes a threshold calibrated on phrases left out of training, and if enough of
one of the family's notices, or all of one of its names, really stands in the paragraph.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfit.session import new_output_dir, write_table

UNKNOWN = "unknown"

#: Notices by which each family is usually declared.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3",
             "This program is free software under the terms of the GNU Affero General Public License"],
    "all-rights-reserved": ["All rights reserved", "Copyright the author. All rights reserved",
                            "No part of this publication may be reproduced without prior written permission"],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "Released under the Apache License 2.0",
                   "You may not use this file except in compliance with the Apache License",
                   "SPDX-License-Identifier: Apache-2.0"],
    "bsd": ["Licensed under the BSD 3-Clause License", "Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted",
            "SPDX-License-Identifier: BSD-3-Clause"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "Licensed under CC BY-NC-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "Released under the GNU GPL v3",
            "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "SPDX-License-Identifier: GPL-3.0-or-later"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3",
             "You can redistribute it under the terms of the GNU Lesser General Public License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
                "Licensed under the Mozilla Public License 2.0"],
    "public-domain": ["This work is in the public domain", "Dedicated to the public domain under CC0 1.0",
                      "This is free and unencumbered software released into the public domain"],
}
#: Names and headings that declare a family by themselves; all of one must stand in a paragraph.
NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL v3", "AGPLv3 License", "AGPL 3.0", "Licensed under AGPL", "Licensed under the AGPL"],
    "apache-2.0": ["Apache License", "Apache 2.0", "Licensed under Apache", "Apache Software License"],
    "bsd": ["BSD License", "BSD 3 Clause", "BSD 2 Clause", "Licensed under BSD", "New BSD License"],
    "cc-by": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0", "Creative Commons Attribution 3.0"],
    "cc-by-nc": ["CC BY NC", "Creative Commons Attribution NonCommercial"],
    "cc-by-sa": ["CC BY SA", "Creative Commons Attribution ShareAlike"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL v3", "GPL v2", "GPL 3.0", "GPL 2.0", "GPLv3 License", "GPLv2 License",
            "Licensed under GPL", "Licensed under the GPL", "GPL License"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL", "LGPL v3", "LGPL 3.0", "LGPL 2.1", "Licensed under LGPL", "Licensed under the LGPL"],
    "mit": ["MIT License", "Licensed under MIT", "License MIT", "MIT Licensed", "MIT OR Apache", "MIT Apache", "0 OR MIT"],
    "mpl-2.0": ["Mozilla Public License", "MPL 2.0", "Licensed under MPL"],
    "public-domain": ["CC0 1.0", "The Unlicense", "Public domain dedication"],
}
#: Sentences that share words with notices and declare no licence.
OTHER = [
    "The driver lost his license after the accident", "A fishing license is required at the lake", "She studied at MIT",
    "The apache helicopter landed near the village", "The public library opens at nine", "He spoke about human rights",
    "The table was reserved for eight guests", "A free copy of the newspaper lay on the table", "The general public was not admitted",
    "The software was released in spring", "Please ask for permission before you enter", "The work was done under the bridge",
    "The city issued a license to the restaurant", "Version 2.0 of the game was released", "The source of the river is in the forest",
    "Creative people like open spaces", "All rights of the tenants were respected", "The copyright office opens at nine",
    "The terms of the contract are secret", "He was granted a person to help him", "They are licensed under state law to sell wine",
]
#: Words too common to make a pair or triple telling on their own.
COMMON = ["a", "an", "and", "any", "are", "as", "at", "by", "except", "for", "in", "into", "is", "it", "may", "no", "not", "of",
          "or", "the", "this", "to", "under", "v", "with", "without", "you", "can", "be", "part", "use", "work", "file", "form"]
SIZES = (2, 3)


def words_of(text: Column) -> Column:
    """Lower-case runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def with_grams(df: DataFrame, text_column: str) -> DataFrame:
    """Add ``grams``, all word pairs and triples of a text."""
    df = df.withColumn("words", words_of(F.col(text_column)))
    for size in SIZES:
        df = NGram(n=size, inputCol="words", outputCol=f"grams_{size}").transform(df)
    return df.withColumn("grams", F.concat(*[f"grams_{size}" for size in SIZES])).drop("words", *[f"grams_{size}" for size in SIZES])


@dataclass
class LicenseModel:
    """A fitted classifier; ``cues`` are words one of which stands in every paragraph with a known pair or triple."""

    families: list[str]
    vocabulary: CountVectorizerModel
    classifier: LogisticRegressionModel
    threshold: float
    cues: list[str]
    templates: DataFrame


def train(spark: SparkSession) -> LicenseModel:
    """Fit on the notices, the names and the other sentences.

    Every second phrase is first held back to set the threshold: half way
    between the most certain mistake on them and the certainty of the correct
    family in the middle of the rest.  The final model learns from all phrases.
    """
    families = [UNKNOWN, *NOTICES]
    phrases = [(float(families.index(f)), text, whole) for f in NOTICES
               for whole, texts in ((False, NOTICES[f]), (True, NAMES.get(f, []))) for text in texts]
    phrases += [(0.0, text, False) for text in OTHER]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(phrases)], "i int, label double, text string, whole boolean").coalesce(1)
    rows = with_grams(rows, "text")
    notices = rows.where("label > 0").select("label", "whole", F.array_distinct("grams").alias("template"))
    known = notices.select(F.explode("template").alias("gram")).distinct().where(
        F.size(F.array_except(F.split("gram", " "), F.array(*map(F.lit, COMMON)))) > 0).orderBy("gram").collect()
    vocabulary = CountVectorizerModel.from_vocabulary([r["gram"] for r in known], "grams", "features", binary=True)
    cues = sorted({w for r in known for w in r["gram"].split()} - set(COMMON))
    rows = vocabulary.transform(rows)
    regression = LogisticRegression(family="multinomial", regParam=0.002, elasticNetParam=0.2, maxIter=40, standardization=False)

    whole = regression.fit(rows)
    half = regression.fit(rows.where("i % 2 = 0 or label = 0 and i % 4 = 1"))
    judged = half.transform(rows.where("i % 2 = 1")).select(
        "label", "prediction", vector_to_array("probability").alias("p")).collect()
    right = sorted(r["p"][int(r["label"])] for r in judged if r["label"] and r["prediction"] == r["label"])
    wrong = [max(r["p"][1:]) for r in judged if r["prediction"] != r["label"] or not r["label"]]
    threshold = min(0.5 * (max(wrong, default=0.0) + right[len(right) // 2]), 0.5) if right else 0.5
    return LicenseModel(families, vocabulary, whole, threshold, cues, notices)


def paragraphs_with_licenses(docs: DataFrame, model: LicenseModel, min_template: float = 0.6,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Rows (id, paragraph, license, probability, template_share), one for each licence that a paragraph declares.

    Each family is judged by itself, on the pairs and triples that its own
    notices and names have, so one licence doesn't hide another.  At least one of
    them must be of no other family.

    A paragraph without any known pair or triple can only be of the unknown
    class.  The others are few, and are written before the classifier reads
    them, with only the pairs and triples that occur in a notice.
    """
    cue = r"(?i)\b(?:" + "|".join(model.cues) + r")\b"
    templates = model.templates.collect()
    strings = lambda values: F.array(*map(F.lit, sorted(values)))
    lines = docs.select(F.col(id_column), F.explode(F.split(text_column, "\n")).alias("paragraph")).where(F.col("paragraph").rlike(cue))
    lines = with_grams(lines, "paragraph").withColumn("grams", F.array_intersect("grams", strings({g for r in templates for g in r["template"]})))
    lines = lines.where(F.arrays_overlap("grams", strings(model.vocabulary.vocabulary)))
    lines = write_table(lines, new_output_dir(docs.sparkSession, "paragraphs"))
    owners = {}
    for t in templates:
        for gram in t["template"]:
            owners.setdefault(gram, set()).add(t["label"])
    share = lambda t: F.size(F.array_intersect("grams", strings(t["template"]))) / len(t["template"])
    families = []
    for label in sorted({t["label"] for t in templates}):
        of = [t for t in templates if t["label"] == label]
        grams = {g for t in of for g in t["template"]}
        best = F.greatest(*[F.when(share(t) >= (1.0 if t["whole"] else min_template), share(t)) for t in of], F.lit(None).cast("double"))
        own = F.arrays_overlap("grams", strings({g for g in grams if owners[g] == {label}}))
        families.append(F.when(own & best.isNotNull(), F.struct(
            F.lit(label).alias("label"), best.alias("share"), F.array_intersect("grams", strings(grams)).alias("grams"))))
    found = lines.select(id_column, "paragraph", F.explode(F.array_compact(F.array(*families))).alias("found"))
    found = found.select(F.struct(id_column, "paragraph").alias("line"), F.col("found.label").alias("family"),
                         F.col("found.share").alias("template_share"), F.col("found.grams").alias("grams"))
    scored = model.classifier.transform(model.vocabulary.transform(found))
    names = F.array(*map(F.lit, model.families))
    scored = scored.withColumn("probability", vector_to_array("probability")[F.col("prediction").cast("int")])
    scored = scored.where((F.col("prediction") == F.col("family")) & (F.col("probability") >= model.threshold))
    scored = scored.select("line.*", "prediction", "probability", "template_share")
    return scored.select(id_column, "paragraph", names[F.col("prediction").cast("int")].alias("license"), "probability", "template_share")


def scan(docs: DataFrame, model: LicenseModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The licences that each document declares: a row per input row of id, ``licenses`` (sorted) and ``n_notices``.

    Null and empty texts declare none.  Rows that repeat an id each get the
    licences found under that id; rows with a null id share theirs.
    """
    found = paragraphs_with_licenses(docs, model, id_column=id_column, text_column=text_column)
    found = found.groupBy(F.col(id_column).alias("_id")).agg(
        F.array_sort(F.collect_set("license")).alias("licenses"), F.count("*").alias("n_notices"))
    return docs.select(id_column).join(found, F.col(id_column).eqNullSafe(F.col("_id")), "left").select(
        id_column, F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"))
