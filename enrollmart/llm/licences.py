"""Licence notices in documents, by a classifier over paragraphs that runs as Spark expressions.

A multinomial logistic regression with an L1 penalty weighs words and word
pairs of known notices.  Most weights end at zero, so the model is a short
map from terms to weights, and it is applied to whole documents with built-in
functions only.  Only paragraphs with a term that can lift them above the
class "none" are scored.

A family is reported when its probability passes a threshold calibrated on
paragraphs kept out of the fit, and when the paragraph resembles one of the
family's templates, and no other family's more. A paragraph that speaks for a
licence and fails a test is "unknown".
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .quality_rules import let
from .sampling import about

#: Documents whose paragraphs are used for fitting, at most about this many.
FIT_DOCS = 4000
#: Share of a template's words that a paragraph must hold.
LEAST_RESEMBLANCE = 0.7
PRECISION = 0.99

#: Usual wordings of licence notices, by family; where two resemble a paragraph equally, the later one is meant.
TEMPLATES = {
    "reserved": ("All rights reserved.", "Copyright. All rights reserved."),
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
    ),
    "mit": (
        "Released under the MIT License.",
        "This software is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
    ),
    "bsd": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
}
FAMILIES = ("none", *TEMPLATES)
# A line break inside a sentence: no full stop or colon before it, a small letter or bracket after it.
_WRAP = r"(?<=[^\s.!?:])[ \t]*\r?\n[ \t*#/]*(?=[a-z(])"


def paragraphs_of(text: Column) -> Column:
    """The lines of a text, with sentences that are wrapped over several lines put together."""
    return F.split(F.regexp_replace(text, _WRAP, " "), "\n")


def words_of(paragraph: Column) -> Column:
    return F.filter(F.split(F.lower(paragraph), "[^a-z0-9]+"), lambda w: w != "")


def terms_of(words: Column) -> Column:
    """Distinct words and pairs of neighbours."""
    pairs = F.filter(F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))), lambda p: p.contains(" "))
    return F.array_distinct(F.concat(words, pairs))


def resemblance(words: Column, family: str) -> Column:
    """The largest share of a template's distinct words that the paragraph holds."""
    shares = []
    for template in TEMPLATES[family]:
        own = F.array_distinct(words_of(F.lit(template)))
        shares.append(F.size(F.array_intersect(words, own)) / F.size(own))
    return F.greatest(*shares) if len(shares) > 1 else shares[0]


@dataclass(frozen=True)
class LicenceModel:
    """Weights of each term for the classes in ``FAMILIES``, their intercepts, and the least probability."""

    weights: dict[str, tuple[float, ...]]
    intercepts: tuple[float, ...]
    threshold: float


def _labelled(words: Column) -> Column:
    """The class of the family that a paragraph resembles most, or none: what the classifier learns from."""
    best = F.greatest(*(F.struct(resemblance(words, f).alias("r"), F.lit(i).alias("i")) for i, f in enumerate(FAMILIES) if i))
    return F.when(best["r"] >= 0.9, best["i"]).otherwise(0).cast("double")


def fit_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """A model from the templates and the paragraphs of about ``FIT_DOCS`` documents at most."""
    spark = docs.sparkSession
    notices = spark.createDataFrame([(t,) for own in TEMPLATES.values() for t in own], "paragraph string")
    lines = about(docs, FIT_DOCS, id_col).select(F.explode(paragraphs_of(F.col(text_col))).alias("paragraph"))
    # Every family is learned from its templates, however rare it is among the documents.
    sources = lines.withColumn("given", F.lit(False)).unionAll(notices.withColumn("given", F.lit(True)))
    rows = sources.select(words_of(F.col("paragraph")).alias("words"), "given").where(F.size("words") > 0)
    rows = rows.select(terms_of(F.col("words")).alias("terms"), _labelled(F.col("words")).alias("label"), "given")
    held = ~F.col("given") & (F.pmod(F.xxhash64("terms", F.monotonically_increasing_id()), F.lit(4)) == 0)
    rows = rows.withColumn("held", held).repartition(4).cache()

    terms = notices.select(F.explode(terms_of(words_of(F.col("paragraph")))).alias("term")).distinct()
    # Terms that ordinary paragraphs use too say nothing about licences.
    ordinary = rows.where("label = 0").select(F.explode("terms").alias("term")).join(F.broadcast(terms), "term")
    most = rows.where("label = 0").count() / 500
    common = {r["term"] for r in ordinary.groupBy("term").count().where(F.col("count") > most).collect()}
    vocabulary = sorted({r["term"] for r in terms.collect()} - common)

    table = CountVectorizerModel.from_vocabulary(vocabulary, "terms", "features").transform(rows)
    model = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=2e-4, maxIter=40).fit(table.where("not held"))
    judged = model.transform(table.where("held")).where("prediction > 0").select(
        F.array_max(vector_to_array("probability")).alias("p"), (F.col("prediction") == F.col("label")).alias("right")
    )
    wrong = judged.where("not right").agg(F.max("p")).first()[0]
    total = judged.agg(F.count("*"), F.count_if("right")).first()
    rows.unpersist()
    classes = int(model.numClasses)
    matrix = model.coefficientMatrix.toArray()
    pad = (0.0,) * (len(FAMILIES) - classes)
    weights = {t: (*map(float, matrix[:, i]), *pad) for i, t in enumerate(vocabulary) if matrix[:, i].any()}
    threshold = 0.5 if not total[0] or total[1] >= PRECISION * total[0] else min(0.99, wrong)
    return LicenceModel(weights, (*map(float, model.interceptVector), *([-30.0] * len(pad))), max(0.5, threshold))


def _judged(paragraph: Column, model: LicenceModel) -> Column:
    """(family, probability, resemblance) of one paragraph."""
    table = F.map_from_arrays(
        F.array(*map(F.lit, model.weights)), F.array(*(F.array(*map(F.lit, w)) for w in model.weights.values()))
    )

    def of(words: Column) -> Column:
        def scored(scores: Column) -> Column:
            top = F.array_max(scores)
            place = F.array_position(scores, top).cast("int")
            parts = F.aggregate(F.transform(scores, lambda s: F.exp(s - top)), F.lit(0.0), lambda a, b: a + b)
            alike = F.when(place > 1, F.array(F.lit(0.0), *(resemblance(words, family) for family in TEMPLATES)))
            return let(
                F.struct(place.alias("place"), (1 / parts).alias("probability"), F.get(alike, place - 1).alias("resemblance"), F.array_max(alike).alias("closest")),
                lambda s: F.struct(
                    F.when(s["place"] == 1, "none")
                    .when((s["probability"] < model.threshold) | (s["resemblance"] < F.greatest(F.lit(LEAST_RESEMBLANCE), s["closest"])), "unknown")
                    .otherwise(F.get(F.array(*map(F.lit, FAMILIES)), s["place"] - 1))
                    .alias("family"),
                    s["probability"].alias("probability"),
                    s["resemblance"].alias("resemblance"),
                ),
            )

        known = F.filter(terms_of(words), lambda t: F.map_contains_key(table, t))
        scores = F.aggregate(
            known,
            F.array(*map(F.lit, model.intercepts)),
            lambda total, t: F.zip_with(total, F.element_at(table, t), lambda a, b: a + b),
        )
        return let(scores, scored)

    return let(words_of(paragraph), of)


def telling_terms(model: LicenceModel) -> list[str]:
    """Terms of which a paragraph needs at least one to speak for a licence.

    All other terms together do not outweigh the lead of the class "none".
    Single words are spared first, because they are common in ordinary text.
    """
    gains = {term: [w - own[0] for w in own[1:]] for term, own in model.weights.items()}
    lead = [model.intercepts[0] - own - 1e-6 for own in model.intercepts[1:]]
    telling = []
    for term in sorted(gains, key=lambda t: (" " in t, max(gains[t]), t)):
        left = [room - max(0.0, gain) for room, gain in zip(lead, gains[term])]
        if min(left) < 0:
            telling.append(term)
        else:
            lead = left
    return telling


def licence_notices(docs: DataFrame, model: LicenceModel, text_col: str = "text") -> DataFrame:
    """``docs`` with an array column ``notices`` of (family, probability, resemblance), in the order of the text.

    A paragraph is a line, or several over which a sentence is wrapped. Null and empty texts have no notices. An existing
    column ``notices`` is replaced.
    """
    lines = paragraphs_of(F.coalesce(F.col(text_col), F.lit("")))
    if max(model.intercepts[1:]) < model.intercepts[0]:
        # Most texts and lines hold no telling term, and one pattern rules them out unscored.
        terms = "|".join(term.replace(" ", "[^a-z0-9]+") for term in telling_terms(model)) or "(?!)"
        hint = rf"(?i)(?<![a-z0-9])(?:{terms})(?![a-z0-9])"
        lines = F.when(F.col(text_col).rlike(hint), F.filter(lines, lambda line: line.rlike(hint))).otherwise(F.array().cast("array<string>"))
    judged = F.transform(lines, lambda line: _judged(line, model))
    return docs.withColumn("notices", F.filter(judged, lambda n: n["family"] != "none"))
