"""Licence notices in texts, by likeness to licence templates.

Every paragraph and every line of a text is compared with templates by the Dice
coefficient of their sets of word bigrams, as a whole and in windows of each
template's size, so a notice is found inside other text too. Templates whose size rules out the
likeness asked for aren't compared. A likeness needs most of a template's bigrams, so
passages without any of its longest ones are left out early.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_DICE = 0.8

# Short notices and the opening of longer ones, by licence.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
                   "except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
            "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
            "furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation, either version 3 of the "
            "License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all rights reserved", "All rights reserved."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Distributed under the MIT License."),
    ("MIT", "under the terms of the MIT License"),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("BSD", "Licensed under the BSD License."),
    ("BSD", "Released under the BSD License."),
    ("BSD", "governed by a BSD-style license that can be found in the LICENSE file"),
    ("GPL-3.0", "Licensed under the GNU General Public License v3.0."),
    ("GPL-2.0", "Licensed under the GNU General Public License v2.0."),
    *((name, f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
             f"{kind} General Public License as published by the Free Software Foundation, either version {version} "
             "of the License, or (at your option) any later version.")
      for name, work, kind, version in (("LGPL", "library", "Lesser", "2.1"), ("LGPL", "program", "Lesser", "3"),
                                        ("AGPL-3.0", "program", "Affero", "3"))),
    ("LGPL", "Licensed under the GNU Lesser General Public License"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies."),
    ("ISC", "Licensed under the ISC License."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring "
                "rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
)


def words(text: Column) -> Column:
    """A text's words without case and punctuation."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def bigrams(word_list: Column) -> Column:
    """The neighbouring word pairs, in their order."""
    last = F.greatest(F.size(word_list) - 1, F.lit(0))
    return F.zip_with(F.slice(word_list, F.lit(1), last), F.slice(word_list, F.lit(2), last),
                      lambda a, b: F.concat_ws(" ", a, b))


def with_licences(docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES, column: str = "licence",
                  text_col: str = "text", min_dice: float = MIN_DICE) -> DataFrame:
    """``docs`` with a struct column of the licences that each text names.

    Its fields: ``names``, sorted; ``n_passages``, the passages like some template;
    ``best_dice``, 0 if there is none. A passage is a line, or several lines up to
    a blank one. It names the template most like it as a whole, and at each of its words
    the template most like the words from there on, in a tie the last by name.
    Templates of fewer than two words are left out. A null or empty text names none.
    """
    listed = docs.sparkSession.createDataFrame([*templates], "name string, template string")
    known = [r for r in listed.select("name", F.array_distinct(bigrams(words(F.col("template")))).alias("pairs")).collect()
             if r["pairs"]]
    none = F.array().cast("array<array<struct<dice: double, name: string>>>")
    found = none
    if known:
        literal = F.array(*[F.struct(F.lit(r["name"]).alias("name"), F.array(*map(F.lit, r["pairs"])).alias("pairs"))
                            for r in known])
        fit = min_dice / (2 - min_dice)
        # A passage like a template lacks at most a share of 1 - fit of its pairs, so it has one of these.
        telling = {p for r in known for p in sorted(r["pairs"], key=len)[-int(len(r["pairs"]) * (1 - fit) + 1e-9) - 1:]}
        every = {p for r in known for p in r["pairs"]}

        def possible(n: Column, t: Column) -> Column:
            # The likeness of n pairs with a template if the smaller of the two had all its pairs in the other.
            return F.least(n, F.size(t["pairs"])) * 2.0 / (n + F.size(t["pairs"])) >= min_dice

        def likeness(pairs: Column, t: Column) -> Column:
            return F.struct((F.size(F.array_intersect(pairs, t["pairs"])) * 2.0
                             / (F.size(F.array_distinct(pairs)) + F.size(t["pairs"]))).alias("dice"),
                            t["name"].alias("name"))

        def whole(pairs: Column) -> Column:
            fitting = F.filter(literal, lambda t: possible(F.size(pairs), t))
            return F.array_max(F.transform(fitting, lambda t: likeness(pairs, t)))

        def window(pairs: Column, i: Column) -> Column:
            fitting = F.filter(literal, lambda t: possible(F.least(F.size(pairs) - i + 1, F.size(t["pairs"])), t))
            return F.array_max(F.transform(fitting, lambda t: likeness(F.slice(pairs, i, F.size(t["pairs"])), t)))

        def notices(pairs: Column) -> Column:
            # A window that starts with a pair of no template is no better than the next one.
            starts = F.filter(F.sequence(F.lit(1), F.size(pairs)), lambda i: F.element_at(pairs, i).isin(*every))
            return F.filter(F.concat(F.transform(F.array(F.array_distinct(pairs)), whole),
                                     F.transform(starts, lambda i: window(pairs, i))),
                            lambda c: c["dice"] >= min_dice)

        text = F.coalesce(F.col(text_col), F.lit(""))
        paragraphs = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda p: F.contains(p, F.lit("\n")))
        passages = F.concat(F.split(text, r"\n"), paragraphs)
        pairs = F.filter(F.transform(F.transform(passages, words), bigrams),
                         lambda p: F.exists(p, lambda pair: pair.isin(*telling)))
        found = F.filter(F.transform(pairs, notices), lambda n: F.size(n) > 0)
    every_notice = F.flatten(column)
    return docs.withColumn(column, found).withColumn(column, F.struct(
        F.array_sort(F.array_distinct(F.transform(every_notice, lambda c: c["name"]))).alias("names"),
        F.size(column).cast("long").alias("n_passages"),
        F.coalesce(F.array_max(F.transform(every_notice, lambda c: c["dice"])), F.lit(0.0)).alias("best_dice")))
