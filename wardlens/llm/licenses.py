"""Licence notices in documents, found by a trained paragraph classifier.

A logistic regression over the words of notices names the licence family of each
paragraph, or "unknown". It learns from all ordinary paragraphs of the same texts,
and the probability a family must reach is calibrated on them. A prediction counts as confirmed only if
the paragraph also holds most of one of the family's templates, and no word that
names another licence or takes the statement back.

Training data are the templates below, thinned and set into other text, against
ordinary paragraphs. All steps are DataFrame operations and Spark's own models.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, NGram, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.text import let

UNKNOWN = "unknown"

#: Short notices as projects write them, by licence family.
TEMPLATES = {
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
        "Publié sous licence MIT.",
        "Veröffentlicht unter der MIT-Lizenz.",
        "Publicado bajo la licencia MIT.",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
        "Apache-2.0",
        "Distribué sous licence Apache, version 2.0.",
        "Lizenziert unter der Apache-Lizenz, Version 2.0.",
        "Distribuido bajo la licencia Apache, versión 2.0.",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Distributed under GPLv3.",
        "Distributed under GPLv2.",
        "GPL-3.0",
        "Ce programme est un logiciel libre, distribué sous la licence publique générale GNU.",
        "Dieses Programm ist freie Software, lizenziert unter der GNU General Public License.",
        "Este programa es software libre, distribuido bajo la Licencia Pública General de GNU.",
    ),
    "lgpl": (
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation.",
        "Distributed under LGPLv3.",
        "LGPL-3.0",
    ),
    "agpl": (
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation.",
        "Distributed under AGPLv3.",
        "AGPL-3.0",
    ),
    "mpl-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "MPL-2.0",
    ),
    "bsd": (
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "BSD-3-Clause",
        "Distribué sous licence BSD.",
        "Veröffentlicht unter der BSD-Lizenz.",
        "Distribuido bajo la licencia BSD.",
    ),
    "cc-by": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "CC BY 4.0",
        "Cette œuvre est mise à disposition selon les termes de la licence Creative Commons Attribution 4.0 International.",
        "Dieses Werk ist lizenziert unter einer Creative Commons Namensnennung 4.0 International Lizenz.",
        "Esta obra está bajo una licencia de Creative Commons Reconocimiento 4.0 Internacional.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "proprietary": (
        "All rights reserved.",
        "No part of this publication may be reproduced or distributed without the prior written permission of the "
        "publisher.",
        "Tous droits réservés.",
        "Alle Rechte vorbehalten.",
        "Todos los derechos reservados.",
    ),
}

#: Sentences with licence words that license nothing.
OTHER_USES = (
    "He lost his driving license and had to ask for permission to travel.",
    "The bar needs a license to sell drinks after midnight.",
    "Readers may redistribute the chairs before the general meeting starts.",
    "The public software fair is free of charge for every person.",
    "Version 2.0 of the report was released on Monday under a new title.",
    "All seats are reserved for members of the foundation.",
    "Her rights were explained in the notice that the court published.",
    "The conditions of the source material are described in the next section.",
    "Der Fahrer kam mit seiner neuen Lizenz und mit dem Bus unter der Brücke an.",
    "Le permis et la licence de pêche sont distribués sous la halle du port.",
    "La licencia de obra está bajo la mesa del alcalde.",
)

#: Words that make another licence of a notice, or none. Unless the template has them too, they rule it out.
DECISIVE = ("lesser", "library", "affero", "mozilla", "eclipse", "sharealike", "sa", "noderivatives", "noderivs", "nd",
            "noncommercial", "nc", "not", "never", "no", "nicht", "kein", "keine", "pas", "aucune", "nunca", "ninguna")

#: A paragraph with one of these is listed even if no family can be named.
LICENSE_LANGUAGE = r"(?i)licen[cs]e|rights reserved|redistribut|permission|without restriction"


class Classifier(NamedTuple):
    terms: CountVectorizerModel
    model: LogisticRegressionModel
    families: tuple[str, ...]
    threshold: float


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}.+]+|\.(?=\s|$)"), "")


def _worded(line: Column) -> Column:
    return line.rlike(r"[\p{L}\p{N}]")


def _template_words(text: str) -> set[str]:
    """What :func:`_words` finds in one of the texts above."""
    return {w for w in re.split(r"(?:[^\w.+]|_)+|\.(?=\s|$)", text.lower()) if w}


def _telling_words() -> list[str]:
    """Words of the texts above that tell notices from other text: all but stop words, some of which name a licence."""
    known = set().union(*map(_template_words, (*OTHER_USES, *(t for texts in TEMPLATES.values() for t in texts))))
    common = {w for language in ("english", "french", "german", "spanish")
              for w in StopWordsRemover.loadDefaultStopWords(language)}
    return sorted(known - common | known & {"mit", *DECISIVE})


def _terms(paragraphs: DataFrame) -> DataFrame:
    """Adds ``terms``: the telling words among ``words``, and each with the next one."""
    telling = F.filter("words", lambda w: w.isin(_telling_words()))
    pairs = NGram(n=2, inputCol="_telling", outputCol="_pairs").transform(paragraphs.withColumn("_telling", telling))
    return pairs.withColumn("terms", F.concat("_telling", "_pairs")).drop("words", "_telling", "_pairs")


def _examples(spark: SparkSession, copies: int) -> DataFrame:
    """Labelled paragraphs: each template ``copies`` times with words left out and others around it."""
    families = (UNKNOWN, *TEMPLATES)
    notices = [(families.index(f), t) for f, texts in TEMPLATES.items() for t in texts]
    notices += [(0, t) for t in OTHER_USES]
    known = spark.createDataFrame(notices, "label int, text string")
    around = F.array(*[F.lit(w) for w in "copyright 2020 2024 see file for details the authors project code text".split()])
    word = F.split("text", " ")
    thinned = F.filter(word, lambda w: F.pmod(F.xxhash64(w, "text", "copy"), F.lit(12)) > F.when(F.col("copy") > 0, 0)
                       .otherwise(-1))
    extra = F.filter(around, lambda w: F.pmod(F.xxhash64(w, "copy", "text"), F.lit(5)) < F.pmod("copy", F.lit(3)))
    return known.select("label", "text", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("copy")).select(
        F.col("label").cast("double").alias("label"), F.array_join(F.concat(thinned, extra), " ").alias("paragraph"))


def _marks(similarity: float) -> list[str]:
    """Words of which every paragraph has one that holds ``similarity`` of a template's words."""
    marks = set()
    for words in (_template_words(t) for texts in TEMPLATES.values() for t in texts):
        spare = int(len(words) * (1 - similarity) + 1e-9)
        marks |= set(sorted(words, key=lambda w: (-len(w), w))[:spare + 1])
    return sorted(marks)


def _ordinary(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Every line of ``docs`` with its words, but for notices: those that hold ``similarity`` of a template."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("paragraph")).where(_worded(F.col("paragraph")))
    # Exploded from an array of one, so that the words are split once.
    split = lines.select("paragraph", F.explode(F.array(_words(F.col("paragraph")))).alias("words"))
    marked = F.exists("words", lambda w: w.isin(_marks(similarity)))
    return split.where(F.when(marked, _template_share(F.col("paragraph")) < similarity).otherwise(True))


def _template_share(paragraph: Column, family: Column | None = None) -> Column:
    """The largest share of a template's words that the paragraph holds, over one family's templates or all.

    A template does not count if the paragraph has a decisive word that it lacks."""
    templates = F.array(*[F.struct(F.lit(f).alias("family"), F.array_distinct(_words(F.lit(t))).alias("words"))
                          for f, texts in TEMPLATES.items() for t in texts])
    if family is not None:
        templates = F.filter(templates, lambda t: t["family"] == family)
    decisive = F.array(*[F.lit(w) for w in DECISIVE])

    def share(own: Column) -> Column:
        turns = F.array_intersect(own, decisive)
        return F.array_max(F.transform(templates, lambda t: F.when(
            F.size(F.array_except(turns, t["words"])) > 0, F.lit(0.0)).otherwise(
            F.size(F.array_intersect(t["words"], own)) / F.size(t["words"]))))

    return let(_words(paragraph), share)


def _paragraphs(docs: DataFrame) -> DataFrame:
    """Every line that has a word, and from each shorter one on the run of lines that a wrapped notice could fill.

    A run ends at a line without words, before a line longer than any template, or once it is that long itself."""
    texts = [t for family in TEMPLATES.values() for t in family]
    reach, most = max(map(len, texts)) * 5 // 4, max(len(t.split()) for t in texts)

    def run(lines: Column, i: Column) -> Column:
        def longer(got: Column, line: Column) -> Column:
            fits = got["open"] & _worded(line) & (F.length(line) < reach)
            size = got["size"] + F.length(line)
            return F.when(fits, F.struct((got["n"] + 1).alias("n"), size.alias("size"), (size < reach).alias("open"))) \
                .otherwise(F.struct(got["n"].alias("n"), got["size"].alias("size"), F.lit(False).alias("open")))

        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("size"), F.lit(True).alias("open"))
        return F.aggregate(F.slice(lines, i + 1, most), start, longer, lambda got: got["n"])

    def units(lines: Column) -> Column:
        def at(line: Column, i: Column) -> Column:
            return F.when(_worded(line), F.transform(
                F.array_distinct(F.array(F.lit(1), F.greatest(F.lit(1), run(lines, i)))),
                lambda n: F.struct((i + 1).alias("line"), n.alias("n_lines"),
                                   F.array_join(F.slice(lines, i + 1, n), "\n").alias("paragraph")))
            ).otherwise(F.array())

        return F.flatten(F.transform(lines, at))

    return docs.select("*", F.inline(let(F.split("text", "\n"), units))).drop("text")


def train(docs: DataFrame, copies: int = 40, ordinary: int = 2000, false_alarms: float = 0.005) -> Classifier:
    """Fit the classifier on the templates and on all ordinary paragraphs of ``docs``.

    Paragraphs that hold most of a template are notices and are left out; those that only use licence words stay. However
    many they are, ordinary paragraphs weigh no more than ``ordinary`` examples, so that they don't outweigh the notices.
    ``false_alarms`` is the share of held-out ordinary paragraphs that may reach a family's threshold."""
    made = _terms(_examples(docs.sparkSession, copies).withColumn("words", _words(F.col("paragraph"))))
    known = sorted(r[0] for r in made.select(F.explode("terms")).distinct().collect())
    terms = CountVectorizerModel.from_vocabulary(known, "terms", "features")
    # Only terms of the examples tell families apart, so paragraphs with the same ones are counted together.
    plain = terms.transform(_terms(_ordinary(docs))).groupBy(
        "features", (F.pmod(F.xxhash64("paragraph"), F.lit(5)) == 0).alias("held_out")).agg(
        F.count(F.lit(1)).alias("rows")).persist()
    n = plain.agg(F.sum("rows")).first()[0] or 1
    examples = terms.transform(made).select("label", "features", F.lit(1.0).alias("weight")).unionByName(
        plain.where("NOT held_out").select(F.lit(0.0).alias("label"), "features",
                                           (F.col("rows") * min(1.0, ordinary / n)).alias("weight")))
    model = LogisticRegression(regParam=0.001, elasticNetParam=0.5, maxIter=60, family="multinomial",
                               weightCol="weight").fit(examples)
    top = F.array_max(F.slice(vector_to_array("probability"), 2, len(TEMPLATES)))
    reached = model.transform(plain.where("held_out")).groupBy(F.round(top, 4).alias("top")).agg(F.sum("rows").alias("rows"))
    level = reached.agg(F.percentile("top", F.lit(1 - false_alarms), F.col("rows"))).first()[0]
    plain.unpersist()
    return Classifier(terms, model, (UNKNOWN, *TEMPLATES), max(0.5, level or 0.0))


def find_licenses(docs: DataFrame, classifier: Classifier, similarity: float = 0.8) -> DataFrame:
    """One row per paragraph that reads like a licence notice: doc_id, line (from 1), family, probability, similarity
    and whether a template confirms the family.

    Every line is judged, alone and with the lines after it, so a notice may be wrapped; of readings that overlap the
    best is kept. A family below the calibrated threshold is reported as "unknown". ``similarity`` is the share of a
    template's words that a paragraph must hold. Null and empty texts give no rows."""
    units = _paragraphs(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("_row")))
    # Exploded from an array of one, so that the filter below reads the probabilities and does not compute them anew.
    scored = classifier.model.transform(classifier.terms.transform(
        _terms(units.withColumn("words", _words(F.col("paragraph")))))).select(
        "_row", "doc_id", "line", "n_lines", "paragraph", F.explode(F.array(vector_to_array("probability"))).alias("p"))
    names = F.array(*[F.lit(f) for f in classifier.families])
    best = F.array_max(F.slice("p", 2, len(classifier.families)))
    sure = F.col("probability") >= classifier.threshold
    named = scored.withColumn("probability", best).where(
        sure | ((F.col("n_lines") == 1) & ((best > F.get("p", F.lit(0))) | F.col("paragraph").rlike(LICENSE_LANGUAGE)))
    ).withColumn("family", F.get(names, (F.array_position("p", F.col("probability")) - 1).cast("int")))
    compared = named.withColumn("similarity", _template_share(F.col("paragraph"), F.col("family")))
    found = compared.groupBy("_row", "doc_id").agg(F.sort_array(F.collect_list(F.struct(
        (~sure).alias("unsure"), (-F.col("similarity")).alias("unlike"), "n_lines", "line", "family", "probability",
        "similarity", "paragraph"))).alias("found"))

    def apart(kept: Column, x: Column) -> Column:
        meets = F.exists(kept, lambda k: (k["line"] < x["line"] + x["n_lines"]) & (x["line"] < k["line"] + k["n_lines"]))
        return F.when(meets, kept).otherwise(F.concat(kept, F.array(x)))

    kept = F.aggregate("found", F.filter("found", lambda x: F.lit(False)), apart)
    return found.select("doc_id", F.inline(kept)).select(
        "doc_id", "line", F.when(F.col("unsure"), UNKNOWN).otherwise(F.col("family")).alias("family"), "probability",
        "similarity", (~F.col("unsure") & (F.col("similarity") >= similarity)).alias("confirmed"), "paragraph")
