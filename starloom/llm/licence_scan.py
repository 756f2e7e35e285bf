"""Finds licence notices by a positional index of their rare words.

Each template is a phrase.  Its rarest word among all templates (highest
inverse document frequency) goes into an index with its position in the
phrase.  A text is looked up only at its own index words: each gives the place
where the template would have to start, the template's other words are probed
at their relative positions, and the mandatory words must stand there.  All of
it is plain column expressions inside one scan, without a shuffle.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licence label, phrase, and its first words that must match exactly.  The first three are short names.
TEMPLATES = [
    ("mit", "under the mit license", 4),
    ("apache-2", "apache license version 2", 4),
    ("cc-by-nc", "cc by nc", 3),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", 8),
    ("gpl-3", "gnu general public license version 3", 6),
    ("gpl-2", "gnu general public license version 2", 6),
    ("agpl-3", "gnu affero general public license version 3", 7),
    ("lgpl", "gnu lesser general public license", 5),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", 8),
    ("mpl-2", "mozilla public license version 2", 5),
    ("cc-by-sa", "cc by sa", 3),
    ("cc0", "cc0 1 0 universal", 4),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", 9),
    ("unlicense", "this is free and unencumbered software released into the public domain", 6),
    # Notices at the head of source files name the publisher before the version.  Those of the LGPL match above.
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3", 14),
    ("gpl-3", "gnu general public license as published by the free software foundation version 3", 13),
    ("gpl-3", "version 3 of the gnu general public license", 8),
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2", 14),
    ("gpl-2", "gnu general public license as published by the free software foundation version 2", 13),
    ("gpl-2", "version 2 of the gnu general public license", 8),
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3", 15),
    ("agpl-3", "gnu affero general public license as published by the free software foundation version 3", 14),
    ("agpl-3", "version 3 of the gnu affero general public license", 9),
    ("lgpl", "gnu library general public license", 5),
    # Titles and short names.
    ("mit", "mit license mit", 3),
    ("mit", "mit license copyright", 3),
    ("mit", "under mit license", 3),
    ("isc", "isc license", 2),
    ("bsd", "bsd 2 clause", 3),
    ("bsd", "bsd 3 clause", 3),
    ("apache-2", "apache 2 0 license", 4),
    ("apache-2", "apache license 2 0", 4),
    ("gpl-3", "gplv3", 1),
    ("gpl-2", "gplv2", 1),
    ("agpl-3", "agplv3", 1),
    ("lgpl", "lgplv3", 1),
    # Identifiers at the head of source files.  Those of licences above with a short name match there.
    ("mit", "spdx license identifier mit", 4),
    ("apache-2", "spdx license identifier apache 2 0", 6),
    ("bsd", "spdx license identifier 0bsd", 4),
    ("gpl-3", "spdx license identifier gpl 3", 5),
    ("gpl-2", "spdx license identifier gpl 2", 5),
    ("agpl-3", "spdx license identifier agpl 3", 5),
    ("lgpl", "spdx license identifier lgpl", 4),
    ("mpl-2", "spdx license identifier mpl 2", 5),
    ("isc", "spdx license identifier isc", 4),
    ("unlicense", "spdx license identifier unlicense", 4),
    ("cc0", "spdx license identifier cc0", 4),
]
BASE_TEMPLATES = 3
#: Words that are rare among the templates at most, but not in texts.
FILLERS = {"a", "and", "any", "as", "by", "in", "is", "of", "or", "the", "this", "to"}
LEAST_SHARE = 0.7

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def rare_word_index(templates: list[tuple[str, str, int]]) -> dict[str, list[tuple[int, int]]]:
    """For each index word, the templates it leads to and its position there."""
    seen = Counter(w for _, phrase, _ in templates for w in set(phrase.split()))
    idf = lambda w: math.log(len(templates) / seen[w])
    index = defaultdict(list)
    for k, (_, phrase, mandatory) in enumerate(templates):
        words = phrase.split()
        at = max(range(mandatory), key=lambda i: (words[i] not in FILLERS, idf(words[i]), len(words[i]), -i))
        index[words[at]].append((k, at))
    return dict(index)


def licence_notices(docs: DataFrame, text_column: str = "text", templates: list[tuple[str, str, int]] = TEMPLATES, least_share: float = LEAST_SHARE) -> DataFrame:
    """All rows and columns of ``docs`` with the licence notices of their whole texts.

    Adds ``n_words`` and ``notices``, an array of (``template``: index in
    ``templates``, ``label``, ``start``: word position from 0, ``share``: part
    of the phrase's words found in place).  A notice has all mandatory words
    of its template and at least ``least_share`` of all.  NULL and empty texts
    have no words and no notices.  Columns of ``docs`` with these names are
    replaced.
    """
    index = rare_word_index(templates)
    docs = docs.drop("n_words", "notices")
    text = F.col(f"`{text_column}`")
    anchor = "(?i)(?<![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])(?:" + "|".join(sorted(index)) + ")(?![^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F])"
    words = F.when(text.rlike(anchor), F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(WORD), F.lit(0)))
    kind = "array<struct<template:int,label:string,start:int,share:double>>"

    def notice(at: Column, template: int, offset: int) -> Column:
        """The template's notice around an index word, or NULL."""
        label, phrase, mandatory = templates[template]
        start = at - offset
        in_place = [(F.get("__words", start + k) == F.lit(w)) for k, w in enumerate(phrase.split())]
        needed = start >= 0
        for there in in_place[:mandatory]:
            needed = needed & there
        share = sum((F.coalesce(there.cast("int"), F.lit(0)) for there in in_place[mandatory:]), F.lit(mandatory)) / F.lit(float(len(in_place)))
        return F.when(
            needed & (share >= least_share),
            F.struct(F.lit(template).alias("template"), F.lit(label).alias("label"), start.cast("int").alias("start"), share.alias("share")),
        )

    def looked_up(word: str) -> Column:
        """Notices around every place of one index word."""
        places = F.filter(F.transform("__words", lambda w, i: F.when(w == F.lit(word), i)), lambda i: i.isNotNull())
        return F.flatten(F.transform(places, lambda i: F.array(*[notice(i, k, offset) for k, offset in index[word]])))

    found = F.filter(F.concat(*[looked_up(word) for word in sorted(index)]), lambda x: x.isNotNull())
    return (
        docs.withColumn("n_words", F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long"))
        .withColumn("__words", words)
        .withColumn("notices", F.coalesce(F.when(F.col("__words").isNotNull(), found), F.array()).cast(kind))
        .drop("__words")
    )
