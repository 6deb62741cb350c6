"""License phrases and notices in texts, found by votes on diagonals.

Every run of a few words of a text is joined to the places of the same run in the
templates. A copied passage keeps its distance to the template, so its runs vote for one
diagonal: place in the text minus place in the template. Words that were added or left out
move the rest to a diagonal nearby, which is merged; then the words that the whole span
shares with the template are counted.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose words must stand together.
PHRASES = {
    "under the MIT license": "mit",
    "Apache license version 2": "apache-2",
    "CC BY NC": "cc-by-nc",
}
#: Opening words of license notices and common references to a license.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache-2",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "under the GNU General Public License": "gpl",
    "subject to the terms of the Mozilla Public License": "mpl",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
}
#: Words of a run, words of the shortest template that may match in part, the share of it that must match, and the
#: distance of diagonals that are merged.
RUN, LONG, SHARE, DRIFT = 3, 15, 0.8, 3

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters stay as they are."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))
    return F.array_remove(F.split(lowered, BETWEEN), "")


def run_hash(own: Column, start: Column | int, run: int) -> Column:
    """Hash of the ``run`` words from place ``start`` on."""
    return F.xxhash64(*(F.get(own, start + i) for i in range(run)))


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str], run: int) -> DataFrame:
    """(hash, same, template, nth, length, label, phrase) of every run of every template, ``same`` being its words."""
    rows = []
    for template, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        own = [w for w in re.split(BETWEEN, text.lower()) if w]
        if len(own) < run:
            raise ValueError(f"template has fewer than {run} words: {text}")
        rows += [(own[i : i + run], template, i, len(own), label, template < len(phrases)) for i in range(len(own) - run + 1)]
    schema = "same array<string>, template int, nth int, length int, label string, phrase boolean"
    return spark.createDataFrame(rows, schema).withColumn("hash", run_hash(F.col("same"), F.lit(0), run))


def license_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES, run: int = RUN) -> DataFrame:
    """(doc_id, n_words, spans): the license texts in each document.

    A span has label, phrase (whether it is one of ``phrases``), start and stop (words from 0,
    stop exclusive) and share (of the template's words that it holds). Phrases and short
    notices must match in full and without a gap, longer notices in most of their words.

    One row for each row of ``docs`` (doc_id, text), repeated ones included; a null text counts as
    empty, and a document without a match has no spans. Other columns are ignored.
    """
    templates = F.broadcast(template_runs(docs.sparkSession, phrases, notices, run))  # as small as the arguments

    def hashed(own: Column) -> Column:
        """The words, and the hashes of all runs after one null that stands for the document itself."""
        starts = F.when(F.size(own) >= run, F.sequence(F.lit(0), F.size(own) - run)).otherwise(F.array().cast("array<int>"))
        hashes = F.transform(starts, lambda i: run_hash(own, i, run))
        return F.struct(own.alias("words"), F.concat(F.array(F.lit(None).cast("long")), hashes).alias("hashes"))

    # Inside the lambda, the words are a value and not an expression to be worked out again for each run.
    own = F.transform(F.array(words(F.coalesce("text", F.lit("")))), hashed)[0]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", own.alias("own"))
    hits = (
        rows.select("*", F.posexplode("own.hashes").alias("place", "hash"))
        .join(templates, "hash", "left")
        .where("place = 0 or slice(own.words, place, size(same)) = same")
        .withColumn("n_words", F.size("own.words"))
        .withColumn("start", F.when(F.col("place") > 0, F.col("place") - 1))
    )

    doc, template = ["row", "doc_id", "n_words"], ["template", "length", "label", "phrase"]
    diagonals = hits.groupBy(*doc, *template, (F.col("start") - F.col("nth")).alias("diagonal")).agg(
        F.min("start").alias("start"), F.max("start").alias("last"), F.collect_set("nth").alias("seen")
    )
    nearby = Window.partitionBy(*doc, *template).orderBy("diagonal")
    drift = F.when(F.col("length") >= LONG, DRIFT).otherwise(0)
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(nearby) > drift, F.lit(True))
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("seen")), lambda i: F.sequence(i, i + run - 1))))
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(nearby))
        .groupBy(*doc, *template, "span")
        .agg(F.min("start").alias("start"), (F.max("last") + run).alias("stop"), F.size(covered).alias("covered"))
        .withColumn("share", F.col("covered") / F.col("length"))
    )
    good = F.col("share") >= F.when(F.col("length") >= LONG, SHARE).otherwise(1.0)
    span = F.when(good, F.struct("label", "phrase", "start", "stop", "share"))
    return spans.groupBy(*doc).agg(F.sort_array(F.collect_list(span)).alias("spans")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of the documents table, with the places of the plain phrases."""
    found = license_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["start"])

    def labels(spans: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["share"])), F.lit(0.0)).alias("score"),
    )
