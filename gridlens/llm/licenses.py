"""Recognise licence statements in texts with a trained classifier.

A statement is the part of a sentence around the words that licences use. A multinomial logistic
regression over word n-grams learns the licence families from their usual statements and names, and
a class of unknown statements from the corpus and from sentences that mention licences without
granting one. A prediction counts if the family is likelier than the unknown class by a limit that
held-out unknown statements stay below, and if the text holds enough of a known statement.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# How texts usually state each family of licences.
STATEMENTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
        "and associated documentation files, to deal in the Software without restriction",),
    "Apache-2.0": (
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU General Public License as published by the Free Software Foundation",),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the "
        "GNU Lesser General Public License as published by the Free Software Foundation",),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the "
        "GNU Affero General Public License as published by the Free Software Foundation",),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice appear in all copies",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "BSL-1.0": ("Distributed under the Boost Software License, Version 1.0",),
    "EPL": ("This program and the accompanying materials are made available under the terms of the Eclipse "
            "Public License",),
    "CC-BY": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "CC-BY-SA": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License",),
    "CC-BY-NC": ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License",),
    "public-domain": ("This work is released into the public domain",
                      "This is free and unencumbered software released into the public domain"),
    "proprietary": ("No part of this publication may be reproduced without the prior written permission of "
                    "the publisher",),
}
# What texts call them.
NAMES = {
    "MIT": ("MIT", "MIT License", "Expat License"),
    "Apache-2.0": ("Apache-2.0", "Apache License"),
    "GPL": ("GPL", "GPL v3", "GNU General Public License"),
    "LGPL": ("LGPL", "GNU Lesser General Public License", "GNU Library General Public License"),
    "AGPL": ("AGPL", "GNU Affero General Public License"),
    "BSD": ("BSD", "BSD 3-Clause License"),
    "ISC": ("ISC", "ISC License"),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License"),
    "BSL-1.0": ("BSL-1.0", "Boost Software License"),
    "EPL": ("EPL", "EPL-2.0", "Eclipse Public License"),
    "CC-BY": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "CC-BY-NC": ("CC BY-NC", "Creative Commons Attribution-NonCommercial"),
    "public-domain": ("CC0", "Unlicense"),
    "proprietary": ("All rights reserved",),
}
# Sentences that grant the licence named in them, and sentences that only mention it.
GRANTS = ("{} License", "License: {}", "SPDX-License-Identifier: {}", "Released under the {}",
          "Licensed under {}", "Licensed under the {}, Version 2.0", "This work is licensed under the {}, version 3",
          "Available under {}", "Distributed under the terms of the {}", "The code is under the {}", "Copyright 2020. {}",
          "Dual {}/{other}", "{} or {other}", "SPDX-License-Identifier: {other} OR {}", "Dual licensed under {other} and {}")
MENTIONS = ("Not licensed under the {}", "This is not licensed under {}", "This code isn't under the {}",
            "It was never released under the {}", "The {} does not apply here", "No {} license applies", "She studied at {} for years",
            "The history of the {} and its authors", "What is the difference between {} and others?",
            "They met people from {} in the city", "He wrote a book about the {}", "Is {} better than {other}?")
LOOKALIKES = (
    "He lost his driving licence on the way home", "She asked for permission to leave early", "The license was lost",
    "The copyright office is closed today", "Parking is permitted on Sundays", "Ask for permission first",
    "They redistributed the food among the villages", "The library lies in the public domain of the town",
    "A license plate was found near the river", "Without permission nobody may enter the building",
    "DAS HAUS MIT DEM GARTEN", "WIR FAHREN MIT DER BAHN", "The table is reserved for eight", "An eclipse of the sun gave the crowd a boost",
)
# Every known statement and name has one of these words, so text far from them needs no score.
CUES = ("licence", "licences", "licenced", "license", "licenses", "licensed", "permission", "permitted", "redistribute",
        "redistributed", "redistribution", "distributed", "copyright", "reserved", "domain", "gpl", "lgpl", "agpl", "apache",
        "bsd", "isc", "mozilla", "mpl", "boost", "bsl", "eclipse", "epl", "commons", "cc", "unlicense", "expat")
CUED = rf"(?<!\p{{L}})(?:MIT|(?i:{'|'.join(CUES)}))(?=v?\d|\P{{L}}|$)"
VARIANTS = 4
SAMPLED_DOCUMENTS = 400
SAMPLED_STATEMENTS = 4000
FALSE_ALARMS = 0.01
OVERLAP = 0.5
# Cues further apart belong to different statements, and so many words around them are read.
GAP, AROUND = 30, 14


def words(text: Column) -> Column:
    """Words and numbers in lower case, and ``.`` for the end of a sentence or block.

    MIT keeps its capitals, since it is a common word otherwise. Versions lose their ``v``.
    """
    plain = F.regexp_replace(text, r"(?i)(?:\bversion|\bv\.?|(?<=gpl)v)\s?(?=\d)", " ")
    found = F.regexp_extract_all(plain, F.lit(r"\p{L}+|\p{N}+|[.!?](?=\s|$)"), F.lit(0))
    return F.transform(found, lambda w: F.when(w.isin("MIT", "."), w).when(w.isin("!", "?"), ".").otherwise(F.lower(w)))


def word_pairs(words: Column) -> Column:
    """Each word with the next one; the last one is alone."""
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda w, after: F.concat_ws(" ", w, after))


def statements(documents: DataFrame) -> DataFrame:
    """doc_id and ``tokens`` (word, line) of each part of a sentence that may state a licence.

    Sentences run over line breaks and end at a blank line.
    """
    def line_tokens(line: Column, number: Column) -> Column:
        found = F.when(F.trim(line) == "", F.array(F.lit("."))).otherwise(words(line))
        return F.transform(found, lambda w: F.struct(w.alias("word"), number.alias("line")))

    def event(token: Column, at: Column) -> Column:
        stop = token["word"] == "."
        return F.when(stop | token["word"].isin("MIT", *CUES), F.struct(at.alias("at"), stop.alias("stop")))

    def start(before: Column, here: Column) -> Column:
        apart = before["stop"] | (here["at"] - before["at"] > GAP)
        return F.when(~here["stop"] & apart, F.greatest(before["at"] + 1, here["at"] - AROUND))

    def end(here: Column, after: Column) -> Column:
        apart = after["stop"] | (after["at"] - here["at"] > GAP)
        return F.when(~here["stop"] & apart, F.least(after["at"] - 1, here["at"] + AROUND))

    def edge(at: Column) -> Column:
        return F.array(F.struct(at.cast("int").alias("at"), F.lit(True).alias("stop")))

    tokens = F.flatten(F.transform(F.split("text", r"\R"), line_tokens))
    after = F.slice("events", 2, F.size("events"))
    # Exploding one array keeps the optimizer from making the tokens anew for each statement.
    return (documents.where(F.col("text").rlike(CUED)).select("doc_id", F.explode(F.array(tokens)).alias("tokens"))
            .select("doc_id", "tokens", F.explode(F.array(F.concat(
                edge(F.lit(-1)), F.array_compact(F.transform("tokens", event)), edge(F.size("tokens"))))).alias("events"))
            .select("doc_id", F.explode(F.zip_with(
                F.array_compact(F.zip_with("events", after, start)), F.array_compact(F.zip_with("events", after, end)),
                lambda a, b: F.slice("tokens", a + 1, b - a + 1))).alias("tokens")))


def with_terms(rows: DataFrame) -> DataFrame:
    """Add ``terms``: the different words and word pairs of ``words``."""
    return rows.withColumn("pairs", word_pairs(F.col("words"))) \
        .withColumn("terms", F.array_distinct(F.concat("words", "pairs")))


def known_statements(rows: DataFrame) -> DataFrame:
    """Add ``known``: the statements and names of which ``terms`` holds at least half of the word pairs."""
    texts = [(family, text, known is NAMES) for known in (STATEMENTS, NAMES)
             for family, texts in known.items() for text in texts]
    own = [words(F.lit(text)) for _, text, _ in texts]
    # One row for the lists above.
    pairs = rows.sparkSession.range(1).select(F.array(*[
        F.array_distinct(F.slice(word_pairs(w), 1, F.greatest(F.size(w) - 1, F.lit(1)))) for w in own])).first()[0]

    def compare(family: str, name: bool, pairs: list[str]) -> Column:
        known = F.split(F.lit("\n".join(pairs)), "\n")
        overlap = F.size(F.array_intersect(known, "terms")) / len(pairs)
        return F.when(overlap >= OVERLAP, F.struct(
            overlap.alias("overlap"), F.lit(name).alias("name"), F.lit(family).alias("family"), known.alias("pairs")))

    return rows.withColumn("known", F.array_compact(F.array(*[
        compare(family, name, own) for (family, _, name), own in zip(texts, pairs, strict=True)])))


def training_statements(documents: DataFrame) -> DataFrame:
    """family and words of labelled statements: known ones in variants, and unknown ones.

    A variant loses about one word in eight and gains words of running text around it. Unknown ones
    are mentions of licences, and up to 4,000 statements that hold no known one from the 400 documents
    that a hash of their id picks.
    """
    spark = documents.sparkSession
    filler = F.split(F.lit("see the notes in this file for more about how to use and share our work with others"), " ")

    def some(words: Column, salt: int, one_in: int) -> Column:
        return F.filter(words, lambda w: F.pmod(F.xxhash64(w, "variant", F.lit(salt)), F.lit(one_in)) == 0)

    lines = [(family, text) for family, texts in STATEMENTS.items() for text in texts] + [(UNKNOWN, t) for t in LOOKALIKES]
    names = [(family, name) for family, known in NAMES.items() for name in known]
    for i, (family, name) in enumerate(names):
        other = names[(i * 7 + 5) % len(names)][1]
        # A short name alone may be any word.
        lines.append((UNKNOWN if name.isalpha() else family, name))
        lines += [(family, frame.format(name, other=other)) for frame in GRANTS]
        lines += [(UNKNOWN, frame.format(name, other=other)) for frame in MENTIONS]
    text = "\n".join(f"{family}\t{line}" for family, line in lines)
    known = spark.range(1).select(F.explode(F.split(F.lit(text), "\n")).alias("line")).select(
        F.split_part("line", F.lit("\t"), F.lit(1)).alias("family"),
        F.filter(words(F.split_part("line", F.lit("\t"), F.lit(2))), lambda w: w != ".").alias("own"))
    varied = known.withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(VARIANTS - 1)))).select(
        "family", F.when(F.col("variant") % 2 == 0, F.concat(some(filler, 1, 6), "own", some(filler, 2, 6))).otherwise(
            F.filter("own", lambda w: (F.pmod(F.xxhash64(w, "variant"), F.lit(8)) > 0) | (F.size("own") < 12))).alias("words"))
    ids = documents.select("doc_id").where("doc_id is not null").distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLED_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id")
    # Statements without a cue teach what running text looks like.
    plain = sample.select(F.explode(F.split("text", r"\R")).alias("line")).where(~F.col("line").rlike(CUED)) \
        .select(F.slice(F.filter(words(F.col("line")), lambda w: w != "."), 1, 2 * GAP).alias("words"))
    near = known_statements(with_terms(statements(sample).select(F.col("tokens.word").alias("words")))) \
        .where("size(known) = 0").select("words")
    corpus = near.union(plain).distinct().orderBy(F.xxhash64("words"), "words").limit(SAMPLED_STATEMENTS)
    return varied.union(corpus.select(F.lit(UNKNOWN).alias("family"), "words")).where("size(words) > 0")


def train_licenses(documents: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the calibrated limit of the unknown class.

    One in five unknown statements is held out. The limit is the probability of a family that all
    but one in a hundred of these stay below, and one half at least.
    """
    classes = F.array(*map(F.lit, [*STATEMENTS, UNKNOWN]))
    rows = with_terms(training_statements(documents)).select(
        "family", "terms", (F.array_position(classes, F.col("family")) - 1).cast("double").alias("label"),
        ((F.col("family") == UNKNOWN) & (F.pmod(F.xxhash64("words"), F.lit(5)) == 0)).alias("held_out")).coalesce(4).cache()
    model = Pipeline(stages=[
        CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=2, vocabSize=1 << 14),
        LogisticRegression(maxIter=40, regParam=0.0005, family="multinomial"),
    ]).fit(rows.where("not held_out"))
    alarms = with_chances(model.transform(rows.where("held_out"))).select(F.array_max("chances").alias("chance"))
    limit = alarms.select(F.percentile("chance", F.lit(1 - FALSE_ALARMS))).first()[0]
    rows.unpersist()
    return model, max(0.5, limit or 0.0)


def with_chances(scored: DataFrame) -> DataFrame:
    """Add ``chances``: how likely each family is, if it is that or unknown."""
    return scored.withColumn("all", vector_to_array("probability")).withColumn("chances", F.transform(
        F.slice("all", 1, len(STATEMENTS)), lambda p: p / (p + F.element_at("all", -1))))


def find_licenses(documents: DataFrame) -> DataFrame:
    """One row per stated licence: doc_id, paragraph, family, probability, overlap.

    ``paragraph`` is the line, from 0, where the statement starts. ``probability`` weighs the family
    against the unknown class, and ``overlap`` is the largest share of a known statement's or name's
    word pairs that the text holds. The likeliest family needs half of them. Others count beside it
    if they are named in full, as in "MIT or Apache-2.0".

    Null, empty and blank texts state nothing. Repeated rows give repeated findings. Other columns are
    ignored, and no documents give no rows.
    """
    model, limit = train_licenses(documents)
    candidates = known_statements(with_terms(
        statements(documents.select("doc_id", "text")).withColumn("words", F.col("tokens.word"))))
    scored = with_chances(model.transform(candidates.where("size(known) > 0")))

    def finding(family: str, i: int) -> Column:
        chance, likeliest = F.get("chances", F.lit(i)), F.array_max(F.slice("all", 1, len(STATEMENTS)))
        best = F.array_max(F.filter("known", lambda k: k["family"] == family))
        counts = (chance >= limit) & ((F.get("all", F.lit(i)) == likeliest) | (best["name"] & (best["overlap"] == 1)))
        shared = F.flatten(F.filter("known", lambda k: k["family"] == family)["pairs"])
        return F.when(counts & best.isNotNull(), F.struct(
            F.lit(family).alias("family"), chance.alias("probability"), best["overlap"].alias("overlap"), shared.alias("shared")))

    found = scored.select("doc_id", "tokens", "pairs", F.explode(F.array_compact(F.array(
        *[finding(family, i) for i, family in enumerate(STATEMENTS)]))).alias("found"))
    lines = F.zip_with("tokens", "pairs", lambda token, pair: F.when(
        F.arrays_overlap("found.shared", F.array(token["word"], pair)), token["line"]))
    return found.select("doc_id", F.array_min(lines).alias("paragraph"), "found.family", "found.probability", "found.overlap")
