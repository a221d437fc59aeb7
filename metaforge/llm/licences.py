"""Licence families of texts, found by a trained classifier of paragraphs.

A logistic regression over words and pairs of words learns from notices put together of
usual phrases and licence names, and from ordinary paragraphs of the corpus, which stand
for the class ``unknown``. A paragraph is taken for a notice only above a probability that
ordinary paragraphs kept out of the training hardly ever reach. Each family must also be
confirmed by a template, a phrase of its name or of its text that the paragraph holds, so
that a paragraph may name several families.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metaforge.llm.expressions import with_value, words_of
from metaforge.llm.storage import stored

UNKNOWN = "unknown"
#: Usual names of the families.
NAMES = {
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0"],
    "mit": ["MIT License", "Expat License", "MIT terms"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License version 2",
            "GNU GPL v3", "GPL 2.0", "GPL 3", "GPL"],
    "lgpl": ["GNU Lesser General Public License, version 3", "GNU LGPL 2.1", "LGPL v3", "LGPL"],
    "agpl": ["GNU Affero General Public License, version 3", "GNU AGPL v3", "AGPL 3.0", "AGPL"],
    "mpl": ["Mozilla Public License, version 2.0", "MPL 2.0"],
    "cc-by": ["Creative Commons Attribution 4.0 License", "CC BY 4.0", "CC BY 3.0"],
    "cc-by-sa": ["Creative Commons Attribution-ShareAlike 4.0 License", "CC BY-SA 4.0"],
    "cc-by-nc": ["Creative Commons Attribution-NonCommercial 4.0 License", "CC BY-NC 4.0"],
    "cc0": ["CC0 1.0 Universal", "Creative Commons Zero"],
    UNKNOWN: ["this agreement", "these terms", "a new name", "the public", "version 3",
              "the common roof", "our general conditions"],
}
#: How the licences' own texts and their usual file headers begin.
TEXTS = {
    "apache": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
               "except in compliance with the License."],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction",
            "Permission is hereby granted, free of charge, to any person obtaining a copy"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",
            "Redistribution and use in source and binary forms, with or without"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the "
            "License, or (at your option) any later version."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation"],
    "agpl": ["it under the terms of the GNU Affero General Public License as published by the Free Software "
             "Foundation"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "cc0": ["The person who associated a work with this deed has dedicated the work to the public domain under CC0"],
}
#: What a paragraph must hold of a family, as words without punctuation.
TEMPLATES = {
    "apache": ["apache license", "apache 2"],
    "mit": ["mit license", "mit terms", "expat license",
            "permission is hereby granted free of charge to any person obtaining a copy"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd",
            "redistribution and use in source and binary forms"],
    "gpl": ["gnu general public license", "gpl"],
    "lgpl": ["lesser general public license", "lgpl"],
    "agpl": ["affero general public license", "agpl"],
    "mpl": ["mozilla public license", "mpl 1", "mpl 2"],
    "cc-by": ["cc by license", "cc by 2", "cc by 3", "cc by 4", "creative commons attribution license",
              "creative commons attribution 2", "creative commons attribution 3", "creative commons attribution 4"],
    "cc-by-sa": ["cc by sa", "attribution sharealike", "attribution share alike"],
    "cc-by-nc": ["cc by nc", "attribution noncommercial", "attribution non commercial"],
    "cc0": ["cc0", "creative commons zero"],
}
PHRASES = ["{}", "Licensed under {}.", "Released under the {}.", "Available under the {}",
           "This work is licensed under the {}.", "Distributed under the terms of the {}.",
           "You may use this file under the {}; see the notice.", "License: {}",
           "under the terms of the {} as published by", "SPDX-License-Identifier: {}", "{} or later",
           "Published under {}.", "The code and the data are under {}, with all that belongs to them."]
#: Ordinary documents whose paragraphs the model learns from, chosen by the hash of the id.
TRAINING_DOCUMENTS = 400
#: Share of ordinary paragraphs above the threshold; to be found, they must hold a template as well.
FALSE_ALARMS = 0.01
#: What a notice counts in the training, next to far more ordinary paragraphs.
NOTICE_WEIGHT = 20.0
#: A family that a paragraph names beside another one has a smaller share of the probability.
LEAST_SHARE = 0.01


def _words(text: Column) -> Column:
    """Words in lower case, with one spelling of licence and of versions: GPLv3 is gpl 3."""
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), "licence", "license"),
                             r"\b(version |v\.? ?)(?=[0-9])", "")
    return words_of(F.regexp_replace(plain, r"(gpl|mpl|apache|by|sa|nc)v?(?=[0-9])", "$1 "))


def _paragraphs(text: Column) -> Column:
    """Lines, with a line that goes on in lower case joined to the one before it."""
    return F.split(F.regexp_replace(text, r"(?<=[\p{L},;]) *\r?\n[ *#/]*(?=\p{Ll})", " "), "\n")


def _terms(words: Column) -> Column:
    """Words and pairs of neighbouring words."""
    def terms(own: Column) -> Column:
        count = F.greatest(F.size(own) - 1, F.lit(0))
        return F.concat(own, F.zip_with(F.slice(own, 1, count), F.slice(own, 2, count),
                                        lambda a, b: F.concat(a, F.lit(" "), b)))

    return with_value(words, terms)


def _table(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    """Fixed (family, text) rows."""
    values = json.dumps([{"family": family, "text": text} for family, text in rows])
    return spark.range(1).select(F.inline(F.from_json(
        F.lit(values), "array<struct<family:string,text:string>>")))


def _named(words: Column) -> Column:
    """Families of which the words hold a template."""
    templates = F.array(*[F.struct(F.lit(family).alias("family"), F.array(
        *[F.lit(f" {phrase} ") for phrase in phrases]).alias("phrases")) for family, phrases in TEMPLATES.items()])
    plain = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
    return with_value(plain, lambda text: F.transform(F.filter(
        templates, lambda t: F.exists(t["phrases"], lambda phrase: F.contains(text, phrase))),
        lambda t: t["family"]))


def _pieces(text: str, size: int = 12) -> list[str]:
    """A text, and overlapping parts of it as short lines would cut it."""
    words = text.split()
    return [text, *(" ".join(words[at:at + size]) for at in range(0, max(1, len(words) - size // 2), size // 2))]


class LicenceModel:
    """Weights of hashed terms, and the probability from which a paragraph counts as a notice."""

    def __init__(self, spark: SparkSession, ordinary: DataFrame):
        self.families = list(NAMES)
        notices = _table(spark, [(family, phrase.format(name)) for family, names in NAMES.items()
                                 for name in names for phrase in PHRASES]
                         + [(family, piece) for family, texts in TEXTS.items() for text in texts
                            for piece in _pieces(text)])
        usual = (ordinary.select(F.lit(UNKNOWN).alias("family"), "text")
                 .filter("not text rlike '(?i)licen[sc]e|copyright'")
                 .filter(F.size(_named(_words(F.col("text")))) == 0))
        rows = stored(notices.unionByName(usual).select("family", _terms(_words(F.col("text")))
                                                        .alias("terms"), F.xxhash64("text").alias("draw")),
                      "licence-training")
        learned = rows.filter("family != 'unknown' or draw % 4 != 0").withColumn(
            "label", F.array_position(F.lit(self.families), F.col("family")) - 1.0).withColumn(
            "weight", F.when(F.col("family") == UNKNOWN, 1.0).otherwise(NOTICE_WEIGHT))
        # All terms take part, rare ones too; few of them share a place.
        self.hashed = HashingTF(inputCol="terms", outputCol="features", binary=True, numFeatures=1 << 15)
        self.weights: LogisticRegressionModel = LogisticRegression(
            regParam=0.001, elasticNetParam=0.0, maxIter=30, weightCol="weight").fit(self.hashed.transform(learned))
        self.least = 0.5
        kept_out = self.predicted(rows.filter("family = 'unknown' and draw % 4 = 0")).agg(
            F.percentile("notice", F.lit(1 - FALSE_ALARMS))).first()[0]
        self.least = max(self.least, kept_out or 0.0)

    def predicted(self, rows: DataFrame) -> DataFrame:
        """Add the probability of each family (``chances``), and of any but unknown (``notice``)."""
        chances = vector_to_array("probability")
        return (self.weights.transform(self.hashed.transform(rows))
                .withColumn("chances", chances)
                .withColumn("notice", 1 - chances[len(self.families) - 1])
                .drop("features", "rawPrediction", "probability", "prediction"))


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence families that texts name: ``id_col``, ``family``, ``paragraphs``, ``probability``.

    One row per text and family. Paragraphs are lines, joined where a sentence goes on in
    lower case; ``probability`` is the highest with which one of them is a notice. Texts of
    any length are read whole. NULL and empty texts name no licence; documents with the same
    id are taken together. Other columns play no part.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The ids are chosen before texts are read, so that no task gathers texts of many others.
    chosen = stored(texts.select("id").filter("id is not null").orderBy(F.xxhash64("id"), "id")
                    .limit(TRAINING_DOCUMENTS), "training-ids")
    sample = texts.join(chosen.distinct(), "id", "left_semi")
    model = LicenceModel(spark, sample.select(F.explode(_paragraphs(F.col("text"))).alias("text")))
    # The templates are compared first: they leave few paragraphs for the model to judge.
    named = (texts.select("id", F.explode(_paragraphs(F.col("text"))).alias("line"))
             .select("id", _words(F.col("line")).alias("words"))
             .select("id", "words", _named(F.col("words")).alias("named")).filter(F.size("named") > 0)
             .select("id", "named", _terms(F.col("words")).alias("terms")))
    chance = F.element_at("chances", F.array_position(F.lit(model.families), F.col("family")).cast("int"))
    return (model.predicted(named).filter(F.col("notice") > model.least)
            .select("id", "notice", "chances", F.explode("named").alias("family"))
            .filter(chance >= LEAST_SHARE * F.col("notice"))
            .groupBy(F.col("id").alias(id_col), "family")
            .agg(F.count("*").alias("paragraphs"), F.max("notice").alias("probability")))


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence families named in each document."""
    return find_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))
