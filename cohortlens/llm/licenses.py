"""Licence scans: which licence a file states, and which one its directories give it.

Licence files are compared as wholes with the texts of known licences, and every
file's passages with the usual notices, by the cosine of their TF-IDF vectors.  A
notice is compared with all windows of its own length, wherever lines break; only
windows around one of its rare words are looked at, since without those none can come
near it.  A file that states nothing inherits from the licence file of its nearest
ancestor directory.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortlens.llm.tables import broadcast_if_small, stored

_GNU = "under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {}"
# Usual notices, by SPDX identifier; of equally near ones the first counts.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\")"),
    ("Apache-2.0", "Licensed under the Apache License 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    *[(f"{short}-{version}", notice)
      for short, name, versions in (("AGPL", "Affero General", ("3.0",)), ("LGPL", "Lesser General", ("3.0", "2.1")),
                                    ("LGPL", "Library General", ("2.0",)), ("GPL", "General", ("3.0", "2.0", "1.0")))
      for version in versions for number in (version.removesuffix(".0"),)
      for notice in (f"This work is licensed under the GNU {name} Public License, version {number}",
                     f"GNU {name} Public License version {number}", f"Licensed under the {short}v{number}",
                     f"Licensed under the {short} v{number}", _GNU.format(name, number))],
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written "
                     "permission"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
)
# Licences whose texts differ from a relative's in little but the title.
TITLES = (
    ("AGPL-3.0", r"gnu affero general public license\W+version 3\b"),
    *[(f"CC-BY{kind}-4.0", rf"attribution{title} 4\.0 international")
      for kind, title in (("", ""), ("-SA", "-sharealike"), ("-NC", "-noncommercial"), ("-ND", "-noderivatives"),
                          ("-NC-SA", "-noncommercial-sharealike"), ("-NC-ND", "-noncommercial-noderivatives"))],
)
TAG = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[a-z0-9][a-z0-9.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[a-z0-9][a-z0-9.+-]*\)*)*)"
WORD = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
SIMILAR = 0.8


@cache
def license_texts() -> tuple[tuple[str, str], ...]:
    """Whole texts of known licences, by SPDX identifier."""
    folder = resources("cohortlens.llm") / "license_texts"
    return tuple(sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir()))


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def document_frequencies(texts: DataFrame, words: list[str]) -> dict[str, int]:
    """How many of all ``texts`` hold each of ``words``."""
    known = F.split(F.lit(" ".join(words)), " ")
    found = texts.select(F.explode(F.array_intersect(_words(F.col("text")), known)).alias("word"))
    return {r[0]: r[1] for r in found.groupBy("word").count().collect()}


def _vector(text: str, rarity: dict[str, float]) -> dict[str, float]:
    vector = {w: n * rarity[w] for w, n in Counter(re.findall(WORD, text.lower())).items()}
    length = math.sqrt(sum(x * x for x in vector.values()))
    return {w: x / length for w, x in vector.items()}


def _needed(vector: dict[str, float], similar: float) -> list[str]:
    """Words of which a passage must hold one: without a notice's rarest, the others cannot reach ``similar``."""
    needed, rest = [], 1.0
    for word, weight in sorted(vector.items(), key=lambda x: (-x[1], x[0])):
        if math.sqrt(max(rest, 0)) < similar:
            break
        needed.append(word)
        rest -= weight ** 2
    return needed


def _is_license_file(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1).rlike(LICENSE_FILE)


def _weights(vectors: list[dict[str, float]], rarity: dict[str, float], files: DataFrame) -> DataFrame:
    """One row for each word of ``vectors``, with its weight in every one."""
    return F.broadcast(files.sparkSession.createDataFrame(
        [(w, rarity[w], [v.get(w, 0.0) for v in vectors]) for w in sorted({w for v in vectors for w in v})],
        "word string, rarity double, weights array<double>"))


def _whole_texts(files: DataFrame, rarity: dict[str, float], unknown: float, similar: float) -> DataFrame:
    """(path, license, score) of the licence files that are the text of a known licence."""
    names = [name for name, _ in license_texts()]
    weights = _weights([_vector(text, rarity) for _, text in license_texts()], rarity, files)
    # The first title names the licence, however much is written before it; later ones are mentions.
    line = F.lower(F.regexp_replace("text", r"\s+", " "))
    titles = F.array(*[F.struct(F.regexp_instr(line, F.lit(pattern)).alias("at"), F.lit(k).alias("order"), F.lit(name).alias("name"))
                       for k, (name, pattern) in enumerate(TITLES)])
    title = F.array_min(F.filter(titles, lambda found: found["at"] > 0))["name"]
    file = ["path", "text_hash", "title"]
    # Titles are found before texts are taken apart: beside an explode they would be looked for once a word.
    terms = (files.where(_is_license_file(F.col("path")))
             .select("path", F.xxhash64("text").alias("text_hash"), title.alias("title"), _words(F.col("text")).alias("words"))
             .select(*file, F.explode("words").alias("word"))
             .groupBy(*file, "word").count().join(weights, "word", "left")
             .withColumn("x", F.col("count") * F.coalesce("rarity", F.lit(unknown))))
    products = terms.groupBy(*file).agg(
        F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length"),
        *[F.sum(F.col("x") * F.coalesce(F.get("weights", F.lit(i)), F.lit(0.0))).alias(f"n{i}") for i in range(len(names))])
    best = F.array_max(F.array(*[F.struct((F.col(f"n{i}") / F.col("length")).alias("score"), F.lit(name).alias("license"))
                                 for i, name in enumerate(names)]))
    # A title counts in the text of the licence's relative; other licences mention it.
    relative = F.when(F.col("title").startswith("CC-BY"), "CC-BY-SA-4.0").otherwise("GPL-3.0")
    return (products.select("path", "title", best.alias("best")).where(F.col("best.score") >= similar)
            .select("path", F.coalesce(F.when(F.col("best.license") == relative, F.col("title")), "best.license")
                    .alias("license"), "best.score"))


def _passages(files: DataFrame, notices: tuple[tuple[str, str], ...], rarity: dict[str, float], unknown: float,
              similar: float) -> DataFrame:
    """(path, notice, score) of the passages that are near a notice and hold all its numbers."""
    vectors = [_vector(text, rarity) for _, text in notices]
    anchors = [(w, i, len(re.findall(WORD, notices[i][1].lower())), sum(bool(re.search("[0-9]", x)) for x in v))
               for i, v in enumerate(vectors) for w in _needed(v, similar)]
    rare = rf"(?i)(?<![a-z0-9])({'|'.join(re.escape(w) for w in sorted({a[0] for a in anchors}))})(?![a-z0-9])"
    anchors = files.sparkSession.createDataFrame(anchors, "word string, notice int, long int, numbers int")
    first, last = F.greatest(F.col("at") - F.col("long") + 1, F.lit(0)), F.least("at", F.size("words") - F.col("long"))
    window = ["path", "text_hash", "notice", "numbers", "start"]
    # A window found through several of its words, or in repeated rows, has all its counts multiplied alike.
    words = (files.where(F.col("text").rlike(rare))
             .select("path", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
             .select("*", F.posexplode("words").alias("at", "word")).join(F.broadcast(anchors), "word")
             .select("path", "text_hash", "notice", "numbers", "long", first.alias("first"),
                     F.greatest(last, F.lit(0)).alias("last"),
                     F.slice("words", first + 1, 2 * F.col("long")).alias("near"))
             .select("*", F.explode(F.sequence("first", "last")).alias("start"))
             .select(*window, F.explode(F.slice("near", F.col("start") - F.col("first") + 1, F.col("long"))).alias("word")))
    weight = F.coalesce(F.get("weights", F.col("notice")), F.lit(0.0))
    terms = (words.groupBy(*window, "word").count().join(_weights(vectors, rarity, files), "word", "left")
             .withColumn("x", F.col("count") * F.coalesce("rarity", F.lit(unknown))).withColumn("weight", weight))
    return (terms.groupBy(*window).agg(
        (F.sum(F.col("x") * F.col("weight")) / F.sqrt(F.sum(F.col("x") * F.col("x")))).alias("score"),
        F.count_if((F.col("weight") > 0) & F.col("word").rlike("[0-9]")).alias("held"))
        .where((F.col("score") >= similar) & (F.col("held") == F.col("numbers"))).select("path", "notice", "score"))


def stated_licenses(files: DataFrame, similar: float = SIMILAR,
                    notices: tuple[tuple[str, str], ...] = NOTICES) -> DataFrame:
    """(path, license, score) of every file that states a licence.

    An SPDX tag counts first, as it is written; then, for a licence file, the known
    text that it is; then the notice that a passage comes nearest to.  Text and
    notice must be at least ``similar``.
    """
    vocabulary = sorted({w for _, text in (*notices, *license_texts()) for w in re.findall(WORD, text.lower())})
    counts, total = document_frequencies(files, vocabulary), files.count()
    rarity = {w: math.log((1 + total) / (1 + counts.get(w, 0))) + 1 for w in vocabulary}
    unknown = math.log(1 + total) + 1  # a word of no licence counts as rare as one that no file holds
    tag = F.regexp_extract("text", TAG, 1)
    tagged = files.where(F.col("text").contains("SPDX-") & (tag != "")).select(
        "path", F.lit(0).alias("turn"), F.lit(1.0).alias("score"), F.lit(0).alias("notice"), tag.alias("license"))
    whole = _whole_texts(files, rarity, unknown, similar).select("path", F.lit(1), "score", F.lit(0), "license")
    settled = stored(tagged.union(whole), "settled-licenses")
    # A tag or a whole text counts before any notice, so those files, the longest legal texts, need no search for one.
    known = settled.select(F.col("path").alias("known")).distinct()
    rest = files.select("path", "text").join(broadcast_if_small(known), F.col("path") == F.col("known"), "left_anti")
    names = F.array(*[F.lit(name) for name, _ in notices])
    passages = _passages(rest, notices, rarity, unknown, similar).select(
        "path", F.lit(2), "score", "notice", F.get(names, F.col("notice")))
    order = F.struct("turn", (-F.round("score", 9)).alias("distance"), "notice", "license", "score")
    return (settled.union(passages).groupBy("path").agg(F.min(order).alias("best"))
            .select("path", "best.license", "best.score"))


def _directory(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def scan_licenses(files: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The licence of every row of ``files`` (path, text), with where it comes from.

    Adds ``license`` (null when nothing applies), ``score`` of a notice in the file
    itself, and ``license_path``: the file itself or the licence file of its nearest
    ancestor directory, even one whose licence is not known.  Several licence files in
    one directory: the first by name whose licence is known counts, or else the first.  Null and empty texts state nothing; a null path inherits nothing; rows
    that repeat a path share what any of their texts states.  Other columns stay.
    """
    own = stored(stated_licenses(files, similar), "stated-licenses")
    license_files = files.where(_is_license_file(F.col("path"))).select("path").distinct()
    of_directory = (license_files.join(own, "path", "left").groupBy(_directory(F.col("path")).alias("above"))
                    .agg(F.min(F.struct(F.col("license").isNull().alias("unknown"), "path", "license")).alias("given")))
    # Each directory looks up its ancestors once, however many files it has.
    directories = files.where("path is not null").select(_directory(F.col("path")).alias("directory")).distinct()
    parts = F.split("directory", "/")
    ancestors = directories.select("directory", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above")).distinct()
    nearest = (ancestors.join(broadcast_if_small(of_directory), "above").groupBy("directory")
               .agg(F.max_by("given", F.length("above")).alias("given")))
    stated = own.select(F.col("path").alias("_path"), F.col("license").alias("_license"), F.col("score").alias("_score"))
    given = stored(nearest, "directory-licenses").select(F.col("directory").alias("_directory"), "given")
    row = files.select(F.struct(*[F.col(f"`{c}`") for c in files.columns
                                  if c.lower() not in ("license", "score", "license_path")]).alias("row"))
    return (row.join(broadcast_if_small(stated), F.col("row.path") == F.col("_path"), "left")
            .join(broadcast_if_small(given), _directory(F.col("row.path")) == F.col("_directory"), "left")
            .select("row.*", F.coalesce("_license", "given.license").alias("license"), F.col("_score").alias("score"),
                    F.when(F.col("_license").isNotNull(), F.col("_path")).otherwise(F.col("given.path"))
                    .alias("license_path")))
