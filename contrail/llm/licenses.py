"""License scans: word pairs shared with known notices vote for the offset where a notice lies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import window as W

from contrail.llm.texts import small_side
from contrail.session import materialize

#: Phrases that name a license wherever their words stand in a row.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Public notices that may be quoted with small changes.
NOTICES = [
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
               "compliance with the License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("cc-by-nd", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
                    "License."),
    ("cc-by-nc-nd", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
                    "International License."),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]
#: Words that make another license of a notice: it must hold the same ones as the text.
TELLING = ["noncommercial", "nc", "noderivatives", "noderivs", "nd", "sharealike", "sa", "lesser", "affero"]
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals this close are one notice with words added or left out.
MERGE_WITHIN = 3
MIN_SHARE = 0.7


def _words(text: str) -> F.Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD), "")


def _pairs(rows: DataFrame, *keep: str) -> DataFrame:
    """(keep..., position, pair): the hash of every two neighbouring words of column ``words``."""
    pairs = F.arrays_zip(F.col("words").alias("a"), F.expr("slice(words, 2, size(words))").alias("b"))
    return rows.select(*keep, F.posexplode(pairs).alias("position", "two")).where("two.b IS NOT NULL").select(
        *keep, "position", F.xxhash64("two.a", "two.b").alias("pair"))


def _templates(spark: SparkSession) -> DataFrame:
    """(template, label, phrase, pairs, telling, pair, at): where each word pair stands in each template."""
    texts = [(i, label, i < len(PHRASES), text) for i, (label, text) in enumerate(PHRASES + NOTICES)]
    rows = spark.createDataFrame(texts, "template int, label string, phrase boolean, text string").select(
        "template", "label", "phrase", _words("text").alias("words")).withColumns(
        {"pairs": F.size("words") - 1, "telling": _telling("words")})
    return _pairs(rows, "template", "label", "phrase", "pairs", "telling").withColumnRenamed("position", "at")


def _telling(words: str | F.Column) -> F.Column:
    """The TELLING words among some words, in a fixed order."""
    return F.array_intersect(F.array(*map(F.lit, TELLING)), words)


def license_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """(text_key, label, phrase, first_word, last_word, share): every license text found.

    ``text_key`` is ``xxhash64`` of the text. Each word pair that a document
    shares with a template votes for the difference of their positions. A
    phrase needs all its pairs on one such diagonal, and so does a notice of
    MERGE_WITHIN pairs or fewer. For a longer notice, diagonals up to
    MERGE_WITHIN apart are merged, and the share MIN_SHARE of its pairs
    must lie within a span not much longer than the notice. Then the words of the span
    are compared: it must hold the same TELLING words as the notice.
    ``first_word`` is where a phrase or the votes of a notice begin, ``last_word``
    where the last vote stands.
    """
    rows = docs.select(F.xxhash64(text).alias("text_key"), _words(text).alias("words"))
    known = F.broadcast(_templates(docs.sparkSession))  # a constant of this module
    kind = ["text_key", "template", "label", "phrase", "pairs", "telling"]
    votes = _pairs(rows, "text_key").join(known, "pair").select(
        *kind, "position", (F.col("position") - F.col("at")).alias("diagonal"),
        F.expr("shiftleft(1L, at)").alias("found")).distinct()
    # One bit for each pair of the template, so that diagonals never count a pair twice.
    diagonals = votes.groupBy(*kind, "diagonal").agg(
        F.bit_or("found").alias("found"), F.min("position").alias("first_word"), F.max("position").alias("last_word"))
    in_text = W.Window.partitionBy("text_key", "template").orderBy("diagonal")
    whole = F.col("phrase") | (F.col("pairs") <= MERGE_WITHIN)
    apart = F.col("diagonal") - F.lag("diagonal").over(in_text) > F.when(whole, 0).otherwise(MERGE_WITHIN)
    merged = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("place", F.sum("new").over(in_text))
              .groupBy(*kind, "place")
              .agg(F.bit_count(F.bit_or("found")).alias("n"), F.min("first_word").alias("first_word"),
                   F.max("last_word").alias("last_word")))
    share = F.col("n") / F.col("pairs")
    compact = F.col("last_word") - F.col("first_word") < F.col("pairs") + 2 * MERGE_WITHIN
    spans = materialize(merged.withColumn("share", share).where(
        F.when(whole, F.col("n") == F.col("pairs")).otherwise((share >= MIN_SHARE) & compact)))
    span = F.slice("words", F.col("first_word") + 1, F.col("last_word") - F.col("first_word") + 2)
    result = ["text_key", "label", "phrase", "first_word", "last_word", "share"]
    # Equal texts have equal spans, which count once.
    notices = rows.join(small_side(spans.where(~F.col("phrase"))), "text_key").where(
        _telling(span) == F.col("telling")).select(*result, "place", "template").distinct().select(*result)
    return spans.where("phrase").select(*result).unionByName(notices)


def license_scan(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its words, the places of license phrases, and the labels found.

    Words are runs of letters, digits and characters beyond ASCII, in lower
    case. ``n_base``, ``first_word``, ``last_word`` (the smallest and the
    largest start) and ``base_labels`` come from PHRASES, ``labels`` from
    NOTICES too; ``score`` is the largest share found of any template. A null
    text has no words; repeated rows stay repeated; other columns are ignored.
    """
    base = F.col("phrase")
    found = materialize(license_spans(docs, text).groupBy("text_key").agg(
        F.sum(base.cast("long")).alias("n_base"), F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"), F.max("share").alias("score")))
    own = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                      F.size(_words(text)).cast("long").alias("n_words"))
    return own.join(small_side(found), "text_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0).cast("long")).alias("n_base"),
        F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
