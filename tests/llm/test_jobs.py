"""What the corpus jobs return, against plain Python versions on small tables made for the test."""

import hashlib
import math
import random
import re

import numpy as np
import pytest
import xxhash

from cartwise.llm import jobs

WORDS = ["one", "TWO", "zwölf", "a", "b7", "river,", "stone", "İ", "x" * 40, "Über"]
SOURCES = ["web", "books", None, "code", "Wiki", ""]


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _small(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def _split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with shared passages, copies, near copies and odd ones, by document id."""
    rng = random.Random(11)
    found = [" ".join(rng.choices(WORDS, k=rng.randint(1, 90))) for _ in range(30)]
    passage = " ".join(rng.choices(WORDS, k=60))
    found += [f"start {passage}\tend", f"{passage}\n other {passage}", passage, passage, f"{passage} more"]
    found += [None, "", " \n ", "one", " wide space ", "...", " ".join(f"w{i}" for i in range(20_000))]
    ids = rng.sample(range(-50, 1000), len(found))
    return dict(zip(ids, found))


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, SOURCES[n % len(SOURCES)], 1) for n, (i, text) in enumerate(texts.items())]
    spark.createDataFrame(rows, "doc_id long, text string, source string, overlap int").write.parquet(f"{path}/documents.parquet")
    return path


def test_repeated_passages_removed(spark, texts, folder):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        words = _split(texts[doc_id])
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone |= set(range(at, at + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), _sha(" ".join(w for i, w in enumerate(words) if i not in gone)))
    assert any(gone for _, gone, _ in expected.values())
    rows = jobs.repeated_passages_removed(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in rows} == expected and len(rows) == len(texts)


def test_benchmark_overlap(spark, texts, folder):
    whole = [t for t in texts.values() if t and len(t) > 200]
    items = [("i10", whole[0]), ("i9", "RIVER stone"), ("i2", whole[1]), ("i3", None), ("i4", "..."), ("é", whole[0][:150])]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    words_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _small(text))
    windows = {}
    for item, text in items:
        words = words_of(text)
        for at in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[at : at + 10]), set()).add(item)
    expected = {}
    for doc_id, text in texts.items():
        words, hit, own = words_of(text), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if found := windows.get(tuple(words[at : at + size])):
                    hit |= set(range(at, at + size))
                    own |= found
        expected[doc_id] = (len(words), len(hit), len(own), _sha(",".join(sorted(own))), bool(hit))
    rows = jobs.benchmark_overlap(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in rows} == expected


def test_simhash_groups(spark, texts, folder):
    prints = {}
    for doc_id, text in texts.items():
        words = _split(_small(text))
        shingles = [" ".join(words[at : at + 3]) for at in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[doc_id] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    smallest = {i: i for i in prints}
    for _ in prints:  # the smallest id spreads along links until nothing changes
        spread = {i: min(smallest[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
        if spread == smallest:
            break
        smallest = spread
    rows = jobs.simhash_groups(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in rows} == {i: (f"{prints[i]:016x}", smallest[i]) for i in prints}


def test_source_mix(spark, texts, folder):
    rows = jobs.source_mix(spark, folder).collect()
    source_of = {i: SOURCES[n % len(SOURCES)] for n, i in enumerate(texts)}
    sizes = {s: sum(len(_split(t)) for i, t in texts.items() if source_of[i] == s) for s in SOURCES}
    order = sorted((s for s in SOURCES if s is not None)) + [None]
    weight = {s: n % 3 + 1 for n, s in enumerate(order)}
    targets, free, left = {}, set(SOURCES), sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            targets |= share
            break
        targets |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    assert {r.doc_id: r.size for r in rows} == {i: len(_split(t)) for i, t in texts.items()}
    assert all(r.source_size == sizes[source_of[r.doc_id]] for r in rows)
    assert all(math.isclose(r.target, targets[source_of[r.doc_id]], rel_tol=1e-9) for r in rows)
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in SOURCES:
        own = [r for r in rows if source_of[r.doc_id] == source]
        assert abs(sum(r.taken for r in own) - targets[source]) <= max(r.size for r in own)
    assert sorted(map(tuple, jobs.source_mix(spark, folder).collect())) == sorted(map(tuple, rows))


def test_nearest_vectors(spark, tmp_path):
    rng = random.Random(2)
    vectors = {i: [rng.choice([-0.5, 0.1, 0.25, 0.999]) for _ in range(6)] for i in range(0, 400, 5)}
    vectors |= {7: None, 50: [0.1, None, 0.0, 0.0, 0.0, 0.0], 100: [float("nan")] * 6, 3: [float("inf")] * 6}
    spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    single = lambda x: float(np.float32(x))
    whole = {i: [math.floor(256 * single(x)) for x in v] for i, v in vectors.items() if v and all(x is not None and math.isfinite(x) for x in v)}
    expected = set()
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    rows = jobs.nearest_vectors(spark, str(tmp_path)).collect()
    assert {(r.query_id, r.rank, r.vec_id, r.score) for r in rows} == expected and len(rows) == len(expected)
