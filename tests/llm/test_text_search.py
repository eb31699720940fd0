"""Benchmark passages, repeated passages, near duplicates and licenses against plain Python versions."""

import random
import re

import pytest
import xxhash

from cartwise.llm import decontamination
from cartwise.llm.components import connected_components
from cartwise.llm.decontamination import find_benchmark_overlap
from cartwise.llm.licenses import find_licenses
from cartwise.llm.simhash import keep_one_of_each_group, near_duplicate_groups
from cartwise.llm.substrings import remove_repeated_passages

WORDS = ["one", "TWO", "zwölf", "a", "b7", "river", "stone", "x" * 40]


def _texts(seed, count, longest=120):
    """Random texts over few words, with odd ones: null, empty, blank, repeated and very long."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(1, longest))) for _ in range(count)]
    passage = " ".join(rng.choices(WORDS, k=30))
    texts += [f"start {passage} end", f"{passage}\n\tother {passage}", passage, passage]
    return texts + [None, "", " \n ", "one", " wide", " ".join(f"w{i}" for i in range(30_000))]


def _docs(spark, texts):
    rows = [(i, text, "kept", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, overlap string, cut int")


def _small(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


@pytest.mark.parametrize("block", [8 << 20, 400])
def test_benchmark_overlap_matches_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    texts = _texts(1, 25)
    items = [("i1", texts[0]), ("i2", "River, stone!"), (None, "zwölf a"), ("i3", None), ("i2", texts[3]), ("i4", "...")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_overlap(_docs(spark, texts), benchmark, window=6).collect()
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _small(text))
    windows = []
    for item, text in items:
        words = words_of(text)
        windows += [(item, words[i : i + 6]) for i in range(max(1, len(words) - 5) if words else 0)]
    for row in found[:-1]:
        words, hit, own = words_of(row.text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    own |= {item} - {None}
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (len(words), len(hit), sorted(own))
        assert row.cut == 1


def test_repeated_passages_match_plain_search(spark):
    texts = _texts(2, 25)
    found = {r.doc_id: r.cut for r in remove_repeated_passages(_docs(spark, texts), window=5).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words, gone = (text or "").encode().split(), set()
        for at in range(len(words) - 4):
            window = tuple(words[at : at + 5])
            gone |= set(range(at, at + 5)) if window in seen else set()
            seen.add(window)
        assert (found[i].n_words, found[i].n_removed) == (len(words), len(gone))
        assert (found[i].text or "").encode().split() == [w for at, w in enumerate(words) if at not in gone]
        assert sum(s.end - s.start for s in found[i].spans) == len(gone)


def test_documents_without_an_id_keep_what_only_they_share(spark):
    rows = [(None, "a b c d"), (None, "a b c d"), (None, "e f g h"), (4, "e f g h")]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string"), window=3).collect()
    assert sorted((r.text, r.doc_id or 0, r.cut.n_removed) for r in found) == [("a b c d", 0, 0), ("a b c d", 0, 0), ("e f g h", 0, 4), ("e f g h", 4, 0)]


def _simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _small(text))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = _texts(3, 40)[:-1]
    texts += [texts[0] + " " + word for word in WORDS] + [texts[1].replace("one", "two", 1)]
    groups = {r.id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicate_groups(_docs(spark, texts)).collect()}
    marks = [_simhash(text) for text in texts]
    first = list(range(len(texts)))
    for _ in texts:
        first = [min(first[j] for j, other in enumerate(marks) if (mark ^ other).bit_count() <= 3) for mark in marks]
    assert groups == {i: (marks[i], first[i]) for i in range(len(texts))}
    kept = keep_one_of_each_group(_docs(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(first)) and len(kept.columns) == 4


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, 100 + i) for i in range(40)] + [(7, 7), (201, 200), (200, 202), (202, 201)]
    roots = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert roots == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 140)} | {200: 200, 201: 200, 202: 200}


def test_licenses_need_most_of_a_notice(spark):
    notice = " ".join(f"word{i}" for i in range(24))
    changed = notice.replace("word3 ", "other ").replace("word20 ", "other ")
    texts = ["x y " + notice.upper() + ". z", notice.replace("word23", "end"), changed, None, "", "word1 word2"]
    found = find_licenses(_docs(spark, texts), {"N": notice, "Short": "be nice to all others"}).collect()
    assert [[x.license for x in r.licenses] for r in sorted(found)] == [["N"], ["N"], [], [], [], []]


def test_usual_notices_of_common_licenses(spark):
    texts = {
        "Licensed under the MIT License.": "MIT", "distributed under the GNU Affero General Public License": "AGPL-3.0",
        "released under the ISC license": "ISC", "available under the Eclipse Public License 2.0": "EPL-2.0", "GPL: licensed under the GNU GPL v2": "GPL-2.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "published under CC0 1.0 by us": "CC0-1.0",
    }
    found = find_licenses(_docs(spark, [f"some words {text} and more words" for text in texts])).collect()
    assert [[x.license for x in r.licenses] for r in sorted(found)] == [[license] for license in texts.values()]


#: Standard notices, as the licenses ask for them.
STANDARD = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
           '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify',
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                  'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS',
    "BSD-2-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
                    "1. Redistributions of source code must retain the above copyright notice",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one",
    "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
           "copyright notice and this permission notice appear in all copies.",
    "Unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0. (See accompanying file)",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}
STANDARD["BSD-3-Clause"] = STANDARD["BSD-2-Clause"] + (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
    "without specific prior written permission."
)
for _license, _name, _version in [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]:
    STANDARD[_license] = (
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free "
        f"Software Foundation, either version {_version} of the License, or (at your option) any later version. This program is distributed in the hope that it will "
        f"be useful, but WITHOUT ANY WARRANTY. See the GNU {_name} Public License for more details. You should have received a copy of the GNU {_name} Public License"
    )


def test_standard_notices_give_exactly_their_license(spark):
    long = " ".join(f"w{i}" for i in range(20_000))
    found = find_licenses(_docs(spark, [f"x y. {text} {long if i == 3 else 'z'}" for i, text in enumerate(STANDARD.values())])).collect()
    assert {license: [x.license for x in row.licenses] for license, row in zip(STANDARD, sorted(found))} == {license: [license] for license in STANDARD}


def test_empty_tables(spark):
    docs = _docs(spark, [])
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert find_benchmark_overlap(docs, benchmark).count() == 0
    assert remove_repeated_passages(docs).count() == 0
    assert near_duplicate_groups(docs).count() == 0
    assert find_licenses(docs).count() == 0
