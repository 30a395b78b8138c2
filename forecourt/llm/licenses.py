"""Finds license notices inside documents, with DataFrame functions alone.

Texts and notices are sets of five-word shingles, as hashes.  Notices are short and
documents are not, so documents are compared window by window: a notice is sized
against windows of twice its own length that overlap by half, so that one window holds
it whole.  A window retrieves a notice when both have the same least shingle under
one of ``BANDS`` orders.  A window that holds three quarters of a notice has a
similarity of at least 0.3 to it and misses it with a probability below 4e-6.

A match under any order is on a shingle of the notice itself, so only documents that
hold such a shingle are cut into windows; no other document could match.  Matches are
verified by exact containment in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BANDS = 36
WORDS = 5
MOST_NOTICES = 10_000

#: License notices as their authors ask them to be written, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    (
        "BSD-3-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
]


def with_shingles(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Adds ``name``: the hashes of a text's runs of five words, in reading order; a
    text of fewer words gives one hash, which the caller has to leave out.

    Words and hashes are each the output of a generator, so that later filters can't
    be moved below them and make Spark compute them again.
    """
    words = F.filter(F.split(F.lower(text), r"[ \t-\r]+"), lambda w: w != "")
    hashes = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("_words") - (WORDS - 1), F.lit(1))),
        lambda i: F.xxhash64(*(F.try_element_at("_words", i + k) for k in range(WORDS))),
    )
    return texts.select("*", F.explode(F.array(words)).alias("_words")).select("*", F.explode(F.array(hashes)).alias(name)).drop("_words")


def _least(shingles: Column, band: int) -> Column:
    """The shingle that comes first under one of the orders."""
    seed = F.xxhash64(F.lit(band))
    return F.array_min(F.transform(shingles, lambda x: x.bitwiseXOR(seed))).bitwiseXOR(seed)


def license_matches(documents: DataFrame, notices: DataFrame | None = None, key: str = "doc_id", text: str = "text", threshold: float = 0.75) -> DataFrame:
    """``key``, ``license_id`` and ``containment`` for each license of which a document
    holds at least ``threshold`` of a notice's distinct shingles; the best notice counts.

    ``notices`` has ``license_id`` and ``text``, at most ``MOST_NOTICES`` rows that
    can match, or else an error is raised; the default is ``NOTICES``.  Notices of fewer than five words, and texts that are null,
    empty or shorter than that, match nothing.  Repeated keys count as one document;
    other columns are ignored.
    """
    spark = documents.sparkSession
    if notices is None:
        notices = spark.createDataFrame(NOTICES, "license_id string, text string")
    whole = F.size(F.filter(F.split("text", r"[ \t-\r]+"), lambda w: w != "")) >= WORDS
    rows = notices.select("license_id", "text").where(F.col("text").isNotNull() & whole).limit(MOST_NOTICES + 1)
    known = (
        with_shingles(rows, "text", "all").select("license_id", F.array_distinct("all").alias("notice"))
        .select("license_id", "notice", F.size("notice").alias("reach"))
        .select("*", F.array(*(_least(F.col("notice"), b) for b in range(BANDS))).alias("least"))
        .collect()
    )
    if len(known) > MOST_NOTICES:
        raise ValueError(f"more than {MOST_NOTICES} license notices")
    schema = "license_id string, notice array<long>, reach int, least array<long>"
    table = spark.createDataFrame([tuple(r) for r in known], schema)
    retrieving = F.array(*(F.lit(x) for x in sorted({x for r in known for x in r.least}))).cast("array<long>")

    texts = documents.where(F.col(text).isNotNull()).select(F.col(key), F.col(text).cast("string").alias("_text"))
    holding = with_shingles(texts, "_text", "found").drop("_text").where(F.arrays_overlap("found", retrieving))
    reaches = F.array(*(F.lit(x) for x in sorted({r.reach for r in known}))).cast("array<int>")
    starts = F.sequence(F.lit(0), F.floor((F.size("found") - 1) / F.col("reach")).cast("int"))
    windows = (
        holding.select(key, "found", F.explode(reaches).alias("reach"))
        .select(key, "found", "reach", F.explode(starts).alias("n"))
        .select(key, "found", "reach", F.slice("found", F.col("n") * F.col("reach") + 1, 2 * F.col("reach")).alias("window"))
        .where(F.arrays_overlap("window", retrieving))
        .select(key, "found", "reach", F.posexplode(F.array(*(_least(F.col("window"), b) for b in range(BANDS)))).alias("band", "shingle"))
    )
    keys = table.select("license_id", "notice", "reach", F.posexplode("least").alias("band", "shingle"))
    share = F.size(F.array_intersect("notice", "found")) / F.size("notice")
    return (
        windows.join(F.broadcast(keys), ["reach", "band", "shingle"])
        .select(key, "license_id", share.alias("containment")).where(F.col("containment") >= threshold)
        .groupBy(key, "license_id").agg(F.max("containment").alias("containment"))
    )
