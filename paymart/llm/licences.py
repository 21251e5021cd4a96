"""Licence notices in files, found by each file's rarest licence words at matching positions.

Built from DataFrame functions only. The words of the notices are weighed by how few files
hold them, counted over the whole table. For every notice whose key phrases a file can hold,
the rarest words of the notice in that file are looked up. Each of their places proposes
where the notice begins; a proposal stays if most of these words stand at their places
relative to it, give or take a few words. Then all key phrases must be there, in place.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bytes outside digits, letters and non-ASCII characters, after lower-casing.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Words of a notice that are looked up in a file.
RAREST = 4
FOUND = "array<struct<label:string,at:int,share:double>>"


def split_words(text: str) -> list[str]:
    return [word for word in re.split(SEPARATORS, text.lower()) if word]


@dataclass(frozen=True)
class Notice:
    """A licence notice; ``keys`` are phrases of the text, in order, that it can't do without."""

    label: str
    text: str
    keys: tuple[str, ...]

    @cached_property
    def words(self) -> list[str]:
        return split_words(self.text)

    @cached_property
    def phrases(self) -> list[tuple[int, list[str]]]:
        """Place and words of each key phrase."""
        found, start = [], 0
        for key in map(split_words, self.keys):
            at = next(i for i in range(start, len(self.words)) if self.words[i : i + len(key)] == key)
            found.append((at, key))
            start = at + len(key)
        return found

    @property
    def slack(self) -> int:
        """By how many words parts of the notice may shift; a lone phrase has no parts."""
        return max(3, len(self.words) // 5) if len(self.keys) > 1 else 0


# Phrases that count by themselves.
PHRASES = (
    Notice("cc-by", "cc by", ("cc by",)),
    Notice("gpl", "general public license", ("general public license",)),
    Notice("reserved", "all rights reserved", ("all rights reserved",)),
)

# Notices of common licences, and the sentences that name them.
NOTICES = (
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("licensed under", "apache license version 2 0")),
    Notice(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.",
        ("redistribution and use in source and binary forms", "are permitted provided that", "must retain the above copyright notice"),
    ),
    Notice("cc-by-nc", "licensed under CC BY-NC 4.0", ("licensed under", "cc by nc")),
    Notice("cc-by-nd", "licensed under CC BY-ND 4.0", ("licensed under", "cc by nd")),
    Notice("cc-by-sa", "licensed under CC BY-SA 4.0", ("licensed under", "cc by sa")),
    Notice("cc0", "Creative Commons Zero public domain dedication", ("creative commons", "public domain dedication")),
    Notice("gpl-2", "licensed under the GNU General Public License, version 2", ("licensed under", "gnu general public license version 2")),
    Notice("gpl-3", "licensed under the GNU General Public License, version 3", ("licensed under", "gnu general public license version 3")),
    Notice(
        "gpl-3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        ("free software", "under the terms of the gnu general public license", "version 3"),
    ),
    Notice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
        ("permission to use copy modify and or distribute", "with or without fee", "appear in all copies"),
    ),
    Notice("lgpl", "licensed under the GNU Lesser General Public License", ("licensed under", "gnu lesser general public license")),
    Notice("mit", "released under the MIT License", ("released under", "mit license")),
    Notice("mit", "licensed under the MIT License", ("licensed under", "mit license")),
    Notice(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to use, copy, "
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        ("permission is hereby granted free of charge", "to deal in the software without restriction", "sell copies of the software"),
    ),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("subject to the terms of", "mozilla public license")),
    Notice("unlicense", "This is free and unencumbered software released into the public domain", ("free and unencumbered software", "public domain")),
)


def words_of(text: Column) -> Column:
    """Words of a text; an empty string may stand first and last."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS)


def word_weights(held: DataFrame, wanted: list[str]) -> dict[str, float]:
    """ln((n + 1) / (files with the word + 1)) + 1 for every wanted word, over all rows.

    ``held`` has an array column ``held`` of the wanted words in each file. One count for
    each of them returns, so the result doesn't grow with the table.
    """
    counted = held.select(F.explode(F.array_append("held", F.lit(""))).alias("word")).groupBy("word").count().collect()
    files = {row["word"]: row["count"] for row in counted}
    total = files.get("", 0)
    return {w: math.log((total + 1) / (files.get(w, 0) + 1)) + 1 for w in wanted}


def _literals(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _run(start: Column, length: int) -> Column:
    """``length`` words from place ``start``; fewer at the end, those from the first where it is negative."""
    return F.slice("words", F.greatest(start, F.lit(0)) + 1, length)


def _holds(held: Column, notice: Notice) -> Column:
    """The file holds every word of the notice's key phrases."""
    wanted = sorted({word for _, key in notice.phrases for word in key})
    return F.size(F.array_except(_literals(wanted), held)) == 0


def _places(notice: Notice, weight: dict[str, float]) -> Column:
    """Label, place of the first key phrase and weight share for each place in ``words`` where the notice stands."""
    slack, ranked = notice.slack, sorted(set(notice.words), key=lambda w: (-weight[w], w))
    posting = F.create_map(*[x for w in ranked for x in (F.lit(w), F.array(*[F.lit(i) for i, v in enumerate(notice.words) if v == w]))])
    shifts = F.array(*[F.lit(d) for d in sorted(range(-slack, slack + 1), key=abs)])
    rarest = F.slice(F.filter(_literals(ranked), lambda w: F.array_contains("held", w)), 1, RAREST)

    def in_place(start: Column, word: Column) -> Column:
        near = lambda place: F.array_contains(F.slice("words", F.greatest(start + place - slack, F.lit(0)) + 1, 2 * slack + 1), word)
        return F.exists(F.element_at(posting, word), near)

    def shift_of(start: Column, at: int, key: list[str]) -> Column:
        """By how much a key phrase is off its place; null if it isn't near it."""
        stands = lambda d: (start + at + d >= 0) & (_run(start + at + d, len(key)) == _literals(key))
        return F.get(F.filter(shifts, stands), F.lit(0))

    def share(start: Column) -> Column:
        near = F.array_intersect(_literals(ranked), _run(start, len(notice.words) + slack))
        weights = F.create_map(*[x for w in ranked for x in (F.lit(w), F.lit(weight[w]))])
        return F.aggregate(near, F.lit(0.0), lambda sum_, w: sum_ + F.element_at(weights, w)) / sum(weight[w] for w in ranked)

    def starts(looked_up: Column) -> Column:
        hits = F.filter("hits", lambda hit: F.array_contains(looked_up, hit["word"]))
        return F.array_distinct(F.flatten(F.transform(hits, lambda hit: F.transform(F.element_at(posting, hit["word"]), lambda place: hit["at"] - place))))

    most = lambda start: F.size(F.filter(rarest, lambda word: in_place(start, word))) * 2 > F.size(rarest)
    (first, key), *others = notice.phrases
    whole = lambda start: reduce(Column.__and__, [shift_of(start, at, k).isNotNull() for at, k in others], shift_of(start, first, key).isNotNull())
    begins = F.transform(F.filter(F.filter(starts(rarest), most), whole), lambda start: start + shift_of(start, first, key))
    found = F.transform(
        F.array_distinct(begins),
        lambda start: F.struct(F.lit(notice.label).alias("label"), (start + first - F.col("offset")).alias("at"), share(start).alias("share")),
    )
    return F.when(_holds(F.col("held"), notice), found).otherwise(F.array().cast(FOUND))


def scan(files: DataFrame, keys: list[str], text: str = "text", notices: tuple[Notice, ...] = PHRASES + NOTICES) -> DataFrame:
    """Notices in each file: ``keys``, n_words and ``found``, one row per row of ``files``.

    ``found`` lists the label, the word at which the first key phrase begins (from 0) and the
    weight share of the notice's words that stand there, for every place and notice. Null and
    empty texts have no words and an empty list.
    """
    wanted = sorted({w for notice in notices for w in notice.words})
    split = files.select(*keys, words_of(F.col(text)).alias("words"))
    split = split.withColumn("held", F.array_intersect("words", _literals(wanted)))
    weight = word_weights(split, wanted)
    # Words that some notice may look up: its rarest in this file.
    looked_up = F.array_distinct(F.flatten(F.array(*[
        F.when(_holds(F.col("held"), notice), F.slice(
            F.filter(_literals(sorted(set(notice.words), key=lambda w: (-weight[w], w))), lambda w: F.array_contains("held", w)), 1, RAREST
        )).otherwise(F.array().cast("array<string>"))
        for notice in notices
    ])))
    hits = F.filter(
        F.transform("words", lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
        lambda hit: F.array_contains("looked_up", hit["word"]),
    )
    blanks = F.when(F.element_at("words", 1) == "", 1).otherwise(0)
    end_blank = F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    with_hits = split.withColumn("looked_up", looked_up).select(
        *keys, "words", "held", blanks.alias("offset"), (F.size("words") - blanks - end_blank).cast("long").alias("n_words"),
        F.when(F.size("looked_up") > 0, hits).alias("hits"),
    )
    found = F.flatten(F.array(*[_places(notice, weight) for notice in notices]))
    return with_hits.select(*keys, "n_words", F.when(F.col("hits").isNull(), F.array().cast(FOUND)).otherwise(found).alias("found"))


def licence_report(files: DataFrame) -> DataFrame:
    """One row per document: what licence phrases and notices it holds.

    Columns: doc_id; n_words; n_base, the places of the phrases in ``PHRASES``; first_word
    and last_word, their smallest and largest place, null if none; base_labels and labels
    (with those of ``NOTICES``), sorted and joined by commas; score, the largest weight
    share of a notice's words that stand where it was found, 0 if there is none. Null and empty texts
    have no words and no labels. Repeated rows each give a row.
    """
    base = [notice.label for notice in PHRASES]
    found = scan(files, ["doc_id"])
    places = F.transform(F.filter("found", lambda f: f["label"].isin(base)), lambda f: f["at"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.withColumn("places", places).select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        joined(F.transform(F.filter("found", lambda f: f["label"].isin(base)), lambda f: f["label"])).alias("base_labels"),
        joined(F.transform("found", lambda f: f["label"])).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("found", lambda f: f["share"])), F.lit(0.0))).alias("score"),
    )
