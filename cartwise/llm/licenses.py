"""Find license notices in documents by MinHash over short windows of text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common notices by SPDX identifier, as projects write them into their files.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]

#: Licenses that count only where none of the others is found, as the notices of these hold all or most of theirs.
UNLESS = {
    "BSD-2-Clause": ["BSD-3-Clause"],
    "GPL": ["GPL-2.0", "GPL-3.0", "LGPL", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0"],
    "LGPL": ["LGPL-2.1", "LGPL-3.0"],
}

#: Names by which one-line notices call a license.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License", "GNU AGPL v3", "AGPL-3.0 license", "AGPLv3 license"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache 2.0 license", "Apache-2.0 license"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-clause BSD license", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-clause BSD license", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0", "a Creative Commons Attribution 4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0", "a Creative Commons Attribution-ShareAlike 4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0", "a Creative Commons Attribution-NonCommercial 4.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 license", "Creative Commons Zero"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2", "GNU GPL v2", "GPL-2.0 license", "GPLv2 license"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3", "GNU GPL v3", "GPL-3.0 license", "GPLv3 license"],
    "ISC": ["ISC License"],
    "LGPL": ["GNU Lesser General Public License", "GNU LGPL"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU LGPL v2.1", "LGPL-2.1 license", "LGPLv2.1 license"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU LGPL v3", "LGPL-3.0 license", "LGPLv3 license"],
    "MIT": ["MIT License", "terms of the MIT license"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License, Version 2.0", "MPL 2.0"],
    "Unlicense": ["Unlicense license"],
    "Zlib": ["zlib license"],
}

#: How one-line notices begin.
OPENINGS = ["licensed under the", "released under the", "distributed under the", "available under the", "published under the", "provided under the"]

#: GNU licenses: name, version and date. Their notices only differ in these, so each wording ties them together.
GNU = [
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November"),
]
GNU_WORDINGS = [
    "terms of the {name} as published by the Free Software Foundation, either version {version} of the License",
    "terms of the {name} as published by the Free Software Foundation, version {version} of the License",
    "{name} Version {version}, {date}",
]

#: Openings of license texts and notices that files carry, besides those above.
PASSAGES = [
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License"),
    ("EPL-2.0", 'The accompanying program is provided under the terms of this Eclipse Public License ("Agreement")'),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("CC0-1.0", "CC0 1.0 Universal Statement of Purpose"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages"),
]

SHINGLE = 5

#: Shingles in a window of text, and words from one window to the next.
WINDOW = 2

#: A window that holds one shingle of a notice and one other shares half of its shingles with it. Of eight
#: hash orders, at least one then has the same minimum with a probability of 1 - 0.5^8 = 99.6%.
BANDS = 8

#: Notices that one expression compares; more are looked for in further ones.
BLOCK = 200

LICENSES = "array<struct<license:string,contained:double>>"


def common_notices() -> list[tuple[str, str]]:
    """All known wordings, each with its license. Names alone are too short to count."""
    lines = [(license, f"{opening} {name}") for license, names in NAMES.items() for name in names for opening in OPENINGS]
    bare = [(license, f"{opening[:-4]} {name}") for license, names in NAMES.items() if license.startswith("CC") for name in names for opening in OPENINGS]
    gnu = [(license, wording.format(name=name, version=version, date=date)) for license, name, version, date in GNU for wording in GNU_WORDINGS]
    return [*NOTICES, *gnu, *PASSAGES, *lines, *bare]


def shingles(text: Column) -> Column:
    """Hashes of every five consecutive words; A-Z count as a-z, other ASCII characters than letters and digits separate."""
    words = F.filter(F.split(F.lower(text), r"[\x00-/:-`{-\x7F]+"), lambda word: word != "")
    hashes = F.transform(words, lambda word: F.xxhash64(word))
    return _once(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(h) - SHINGLE + 1, F.lit(1))), lambda i: F.xxhash64(F.slice(h, i, SHINGLE))
    ))


def _once(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, though ``use`` repeats it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def band_keys(hashes: Column, step: int) -> Column:
    """Smallest hash of every window in each of the band orders."""
    orders = F.lit(list(range(BANDS)))

    def keys(all_hashes: Column) -> Column:
        def window(i: Column) -> Column:
            first, second = F.get(all_hashes, i), F.coalesce(F.get(all_hashes, i + 1), F.get(all_hashes, i))
            pair = F.struct(first.alias("a"), second.alias("b"))
            return _once(pair, lambda p: F.transform(orders, lambda order: F.least(F.xxhash64(p.a, order), F.xxhash64(p.b, order))))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(all_hashes) - 1, F.lit(step)), window))

    return _once(hashes, keys)


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None, text: str = "text", least: float = 0.8) -> DataFrame:
    """Add ``licenses``: the notices each document contains, with the share of their shingles found.

    A notice counts if the document has ``least`` of its different five-word
    shingles. Notices of fewer than five words are one shingle of their own and
    are only found as a whole text. The array is empty for null, empty and all
    other texts without a notice. An existing column ``licenses`` is replaced.

    MinHash bands over overlapping windows of six words choose which notices to
    compare. Notices are cut into all their windows, so that an unchanged
    passage always has a window in common with its notice. Notices of one or
    two shingles are looked up by these.

    Without ``notices`` those of common licenses are used. A license with
    several wordings is listed once, with the one found best. Where the notice of
    a license holds that of a more general one, only the former is listed.
    """
    spark = docs.sparkSession
    given = spark.createDataFrame(sorted(set(common_notices() if notices is None else notices.items())), "license string, notice string")
    templates = given.select("license", shingles(F.col("notice")).alias("s")).select(
        "license", F.array_distinct("s").alias("s"), F.when(F.size("s") > WINDOW, F.array_distinct(band_keys(F.col("s"), 1))).otherwise(F.col("s")).alias("keys")
    ).collect()
    blocks = [templates[at : at + BLOCK] for at in range(0, len(templates), BLOCK)]

    def compared(hashes: Column) -> Column:
        return _once(_known(F.concat(hashes, band_keys(hashes, WINDOW)), templates), lambda keys: F.when(
            F.size(keys) > 0, _once(F.concat(*(_licenses(hashes, keys, block, least) for block in blocks)), _best)
        ).otherwise(F.array().cast(LICENSES)))

    return docs.withColumn("licenses", _once(shingles(F.coalesce(F.col(text), F.lit(""))), compared))


def _best(found: Column) -> Column:
    """Each license once, with its highest share; those of ``UNLESS`` only without the more specific ones."""
    names = F.array_distinct(F.transform(found, lambda x: x.license))
    for general, others in UNLESS.items():
        names = _once(names, lambda n: F.when(F.arrays_overlap(n, F.lit(others)), F.array_remove(n, general)).otherwise(n))
    return F.transform(names, lambda name: F.array_max(F.filter(found, lambda x: x.license == name)))


def _known(keys: Column, templates: list) -> Column:
    every = sorted({key for template in templates for key in template["keys"]})
    return F.filter(keys, lambda key: key.isin(every))


def _licenses(hashes: Column, keys: Column, templates: list, least: float) -> Column:
    listed = F.array(*(F.struct(F.lit(t["license"]).alias("license"), F.lit(t["s"]).alias("s"), F.lit(t["keys"]).alias("keys")) for t in templates))
    near = F.filter(listed, lambda t: F.arrays_overlap(t.keys, keys))
    shares = F.transform(near, lambda t: F.struct(t.license.alias("license"), (F.size(F.array_intersect(t.s, hashes)) / F.size(t.s)).alias("contained")))
    return F.filter(shares, lambda t: t.contained >= least)
