"""Licence phrases and notices in documents, found by votes on diagonals.

All runs of two words of a document are joined to the places where licence texts have them.
When a document quotes a licence, the hits have one offset (document position less position
in the licence): they lie on one diagonal. Words added or left out move the rest of the quote
to a neighbouring diagonal, so near diagonals are merged. A merged span counts when it holds
most of the licence's words in about its length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescast.functions.columns import pin

#: Everything but letters, digits and characters beyond ASCII, in lower-cased text.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's word pairs that a span must hold.
MIN_COVER = 0.8
#: Words that may be added or missing between two diagonals that are merged.
MAX_SHIFT = 3


@dataclass(frozen=True)
class Template:
    """A licence text. A ``phrase`` must stand word for word; other texts may be edited."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("mit", "mit license", phrase=True),
    Template("apache", "apache license", phrase=True),
    Template("gpl", "general public license", phrase=True),
)

#: Notices that authors are told to put into their works, as published with each licence.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    Template("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    Template("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    Template("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Template("cc-by", "licensed under CC BY 4.0"),
    Template("cc-by-sa", "licensed under CC BY-SA 4.0"),
    Template("cc-by-nc", "licensed under CC BY-NC 4.0"),
    Template("cc-by-nd", "licensed under CC BY-ND 4.0"),
    Template("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, _CAPITALS, _CAPITALS.lower()), SEPARATORS), "")


def _pairs(words: str, first: int) -> Column:
    """Places from ``first`` on with their word and the hashes of two and of three words."""
    return F.expr(
        f"transform(sequence({first}, size({words}) - 1), i -> named_struct('at', i, 'word', get({words}, i), "
        f"'pair', xxhash64(get({words}, i), get({words}, i + 1)), 'triple', xxhash64(get({words}, i), get({words}, i + 1), get({words}, i + 2))))"
    )


def template_places(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    """One row for each place of each template at which a pair of words begins.

    Notices also need the third word to agree, which spares the join most chance hits.
    """
    texts = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t.label).alias("label"), F.lit(t.phrase).alias("phrase"), F.lit(t.text).alias("text")) for i, t in enumerate(templates)])
    rows = pin(spark.range(1).select(F.inline(texts)), words=_words(F.col("text")))
    last = F.size("words") - F.when(F.col("phrase"), 1).otherwise(2)
    rows = rows.select("template", "label", "phrase", last.alias("places"), F.inline(_pairs("words", 0))).where("at < places")
    return rows.select("template", "label", "phrase", "places", "word", "pair", F.col("at").alias("place"), F.when(~F.col("phrase"), F.col("triple")).alias("triple"))


def license_spans(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """Spans of ``docs`` that quote a template, and one more row for each document.

    Rows have ``doc_id``, ``text_hash`` and ``n_words``. Rows of spans also have ``label``,
    ``phrase``, ``first_word`` (words from 0) and ``cover``, the share of the template found.
    The document's own row has no label; its ``rows`` says how many input rows are the same.
    The templates are a parameter, so the table of their places is small enough to broadcast,
    and only hits are shuffled.
    """
    document = ["doc_id", "text_hash", "n_words"]
    places = template_places(docs.sparkSession, templates)
    texts = pin(docs.select("doc_id", "text"), _words=_words(F.coalesce("text", F.lit(""))))
    texts = texts.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size("_words").cast("long").alias("n_words"), F.inline(_pairs("_words", -1)))
    # Place -1 stands for the document itself and meets no template.
    found = texts.withColumnRenamed("triple", "three").withColumnRenamed("word", "own_word").join(F.broadcast(places), "pair", "left")
    agrees = (F.col("word") == F.col("own_word")) & (F.col("triple").isNull() | (F.col("triple") == F.col("three")))
    found = found.where((F.col("at") < 0) | agrees)
    source = [*document, "template", "label", "phrase", "places"]
    diagonals = found.groupBy(*source, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("hits"), F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("rows"),
    )
    along = Window.partitionBy(*document, "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("phrase"), 0).otherwise(MAX_SHIFT)
    diagonals = diagonals.withColumn("apart", F.coalesce(apart, F.lit(True)).cast("long"))
    diagonals = diagonals.withColumn("span", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    spans = diagonals.groupBy(*source, "span").agg(
        F.array_distinct(F.flatten(F.collect_list("hits"))).alias("hits"), F.min("first").alias("first_word"), F.max("last").alias("last"), F.sum("rows").alias("rows"),
    )
    cover = F.size("hits") / F.col("places")
    short = F.col("last") - F.col("first_word") < F.col("places") / MIN_COVER + MAX_SHIFT
    verified = F.when(F.col("phrase"), cover == 1).otherwise((cover >= MIN_COVER) & short)
    return spans.where(F.col("label").isNull() | verified).select(*document, "label", "phrase", "first_word", cover.alias("cover"), "rows")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences that each document names or quotes; one row per input row.

    ``n_base`` counts the places of the phrases "mit license", "apache license" and "general
    public license", ``first_word`` and ``last_word`` are the first and last of them (null
    without any). ``base_labels`` come from these phrases, ``labels`` from quoted notices too;
    both are sorted and joined by commas, and empty without any. ``score`` is the largest share
    of a phrase or notice found. A missing text has no words.
    """
    phrase = F.col("phrase")
    labels = lambda kept: F.array_join(F.array_sort(F.collect_set(F.when(kept, F.col("label")))), ",")
    found = license_spans(docs).groupBy("doc_id", "text_hash", "n_words").agg(
        F.count_if(phrase).alias("n_base"),
        F.min(F.when(phrase, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(phrase, F.col("first_word"))).cast("long").alias("last_word"),
        labels(phrase).alias("base_labels"), labels(F.col("label").isNotNull()).alias("labels"),
        F.coalesce(F.max("cover"), F.lit(0.0)).alias("score"),
        F.max(F.when(F.col("label").isNull(), F.col("rows"))).alias("rows"),
    )
    found = found.select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"))
    return found.select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
