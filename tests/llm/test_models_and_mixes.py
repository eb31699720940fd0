"""Scores, searches, mixes and conversations on small made-up rows."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartwise.llm import hmm, jobs
from cartwise.llm.chat import escape, format_reply_trees, read_loss_text, read_turns, unescape
from cartwise.llm.hmm import HiddenMarkovModel, score_texts
from cartwise.llm.mixing import capped_shares, mix_sources, route
from cartwise.llm.quality import quality_score, train_quality_model
from cartwise.llm.topk import top_inner_products
from cartwise.llm.toxicity import toxicity_score, train_toxicity_model

MESSAGE = "tree bigint, message bigint, parent bigint, role string, text string, score double"


def test_escaping_is_reversible_and_hides_control_strings(spark):
    rng = random.Random(0)
    parts = ["<", "|", "\\", "[", "/", "s>", "INST]", "SYS>>", "é", "\n", "end|>"]
    texts = spark.createDataFrame([("".join(rng.choices(parts, k=rng.randint(0, 12))),) for _ in range(2000)], "t string")
    hidden = texts.withColumn("e", escape(F.col("t")))
    shown = "contains(e, '<|') or contains(e, '</s>') or contains(e, '[INST]') or contains(e, '[/INST]')"
    assert hidden.where(shown).count() == 0 and hidden.where(unescape(F.col("e")) != F.col("t")).count() == 0


def test_best_branch_of_a_reply_tree(spark):
    # Made up: a question with two answers, the second one discussed further; a loop; a message without a parent row.
    rows = [
        (1, 1, None, "user", "why?", 1.0), (1, 2, 1, "assistant", "no idea", 0.0), (1, 3, 1, "assistant", "because <|end|>\n", 3.0),
        (1, 4, 3, "user\n", None, 2.0), (1, 5, 4, "assistant", "ok", None), (1, 5, 4, "assistant", "worse", -1.0),
        (2, 1, 2, "user", "loop", 0.0), (2, 2, 1, "user", "loop", 0.0), (None, 9, 8, None, "alone", 0.0),
    ]
    found = format_reply_trees(spark.createDataFrame(rows, MESSAGE))
    read = found.select("tree", "leaf", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    assert {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.loss) for r in read.collect()} == {
        (1, 5): ([("user", "why?"), ("assistant", "because <|end|>\n"), ("user\n", ""), ("assistant", "ok")], "because <|end|>\nok"),
        (None, 9): ([("", "alone")], ""),
    }
    assert format_reply_trees(spark.createDataFrame(rows, MESSAGE), branches=9).count() == 3
    assert format_reply_trees(spark.createDataFrame([], MESSAGE)).count() == 0


def test_top_inner_products_match_all_pairs(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.normal(size=6).round(1).tolist() for i in range(120)} | {i: [0.5] * 6 for i in range(120, 150)}
    odd = [(200, None), (201, [1.0, None]), (202, [float("nan")] * 6), (203, [float("inf")] * 6), (None, [1.0] * 6), (204, [2.0, 1.0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id bigint, embedding array<double>")
    vectors[204] = [2.0, 1.0, 0, 0, 0, 0]
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors.items()}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    found = top_inner_products(table, table.where("vec_id % 10 = 0"))
    assert {tuple(r) for r in found.collect()} == expected
    assert top_inner_products(table, table.limit(0)).count() == 0 and top_inner_products(table.limit(0), table).count() == 0


def test_flow_uses_shared_documents_where_they_are_needed():
    patterns = {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert route(patterns, {"a": 100, "b": 110}, 3) == {("a",): 100, ("a", "b"): 100, ("b",): 10}
    assert capped_shares(210, {"a": 200, "b": 10}, {"a": 1, "b": 1}, 3) == {"a": 180, "b": 30}


def test_mix_meets_its_targets(spark):
    rng = random.Random(0)
    rows = [(i, rng.choice("aaaaab") if i % 7 else None, "w " * rng.randint(0, 50), 5) for i in range(400)] + [(None, "a", None, 5), (3, "a", "x y", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, text string, size int")
    mixed = mix_sources(docs, F.array("source"), [1, 2, 3], most=3)
    assert mixed.count() == 402 and mixed.where("mix.taken > 3 * mix.size or size != 5").count() == 0
    sums = mixed.groupBy("source").agg(F.sum("mix.taken").alias("taken"), F.max("mix.target").alias("target")).collect()
    assert all(abs(r.taken - r.target) <= 3 for r in sums)
    assert mix_sources(docs.limit(0), F.array("source"), [1]).count() == 0


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    start, move, emit = (rng.dirichlet(np.ones(n), size) for n, size in ((2, None), (2, 2), (3, 2)))
    model = HiddenMarkovModel(start, move, emit.T.copy())
    total = 0.0
    for a, b, c in np.ndindex(2, 2, 2):
        total += start[a] * emit[a, 0] * move[a, b] * emit[b, 2] * move[b, c] * emit[c, 1]
    assert model.log_likelihood(np.array([1, 0, 2, 1]), np.array([0, 1, 4]))[1] == pytest.approx(np.log10(total))


def test_expected_counts_of_whole_texts_equal_plain_sums(monkeypatch):
    monkeypatch.setattr(hmm, "BLOCK_TOKENS", 40)
    rng = np.random.default_rng(4)
    start, move, emit = (rng.dirichlet(np.ones(n), size) for n, size in ((3, None), (3, 3), (5, 3)))
    model = HiddenMarkovModel(start, move, emit.T.copy())
    texts = [rng.integers(0, 5, size).tolist() for size in [1, 1, 2, 7, 300, 9, 33, 2]]
    started, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((3, 5))
    for text in texts:
        ahead = [start * emit[:, text[0]]]
        for symbol in text[1:]:
            ahead.append(ahead[-1] @ move * emit[:, symbol])
            ahead[-1] /= ahead[-1].sum()
        after = np.ones(3)
        for at in range(len(text) - 1, -1, -1):
            both = ahead[at] * after
            emitted[:, text[at]] += both / both.sum()
            if at:
                pairs = ahead[at - 1][:, None] * move * (emit[:, text[at]] * after)
                moves += pairs / pairs.sum()
                after = move @ (emit[:, text[at]] * after)
                after /= after.sum()
            else:
                started += both / both.sum()
    found = np.zeros((3, 5))
    sums = [model.expected_counts(symbols, sizes, found) for symbols, sizes in hmm._side_by_side(pa.array(texts, pa.list_(pa.int32())))]
    assert len(sums) > 2 and np.allclose(found, emitted, rtol=1e-4)
    assert np.allclose(sum(s for s, _ in sums), started, rtol=1e-4) and np.allclose(sum(m for _, m in sums), moves, rtol=1e-4)


def test_long_texts_are_trained_in_few_steps_with_equal_sums(monkeypatch):
    rng = np.random.default_rng(5)
    start, move, emit = (rng.dirichlet(np.ones(n), size) for n, size in ((3, None), (3, 3), (6, 3)))
    model = HiddenMarkovModel(start, move, emit.T.copy())
    texts = pa.array([rng.integers(0, 6, size).tolist() for size in [5, 5000, 64, 1, 65, 128, 700]], pa.list_(pa.int32()))

    def sums(stretch):
        monkeypatch.setattr(hmm, "STRETCH_TOKENS", stretch)
        found, steps = np.zeros((3, 6)), []
        monkeypatch.setattr(np, "divide", lambda *args, f=np_divide, **named: steps.append(1) or f(*args, **named))
        counts = [model.expected_counts(symbols, sizes, found) for symbols, sizes in hmm._side_by_side(texts)]
        return [found, sum(s for s, _ in counts), sum(m for _, m in counts)], len(steps)

    np_divide = np.divide
    (whole, many), (cut, few) = sums(1 << 20), sums(64)
    assert many == 5000 and few == 128
    assert all(np.allclose(a, b, rtol=1e-4) for a, b in zip(whole, cut))


@pytest.mark.parametrize("learn", [True, False])
def test_base_scores_equal_plain_counts(spark, tmp_path, learn):
    # Documents 1 and 8 are held out; the empty table of training texts is made by keeping only these.
    texts = {i: text for i, text in enumerate(["A b\xa0c  a", None, "", " \x0b", "É é a", "b " * 5000, "x", "new word", "a b", "A A"]) }
    held = {i for i in texts if zlib.crc32(str(i).encode()) % 5 == 1}
    texts = {i: text for i, text in texts.items() if learn or i in held}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None] for i, text in texts.items()}
    counts = Counter(token for i in texts if i not in held for token in tokens[i])
    total = sum(counts.values())
    rows = jobs.language_model_scores(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and held & set(texts)
    for row in rows:
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in tokens[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id in held, len(tokens[row.doc_id]), total)
        assert row.n_known == sum(token in counts for token in tokens[row.doc_id]) and row.base_score == pytest.approx(base, abs=1e-6)
        assert math.isfinite(row.score)


def test_training_never_lowers_the_likelihood():
    rng = np.random.default_rng(2)
    sequences = np.where(rng.random((200, 1)) < 0.5, rng.integers(0, 3, (200, 20)), rng.integers(3, 6, (200, 20)))
    emit = rng.dirichlet(np.ones(6), 2).T.copy()
    model, last = HiddenMarkovModel(np.full(2, 0.5), np.full((2, 2), 0.5), emit), -np.inf
    for _ in range(8):
        score = model.log_likelihood(sequences.ravel(), np.arange(0, sequences.size + 1, 20)).sum()
        assert score > last - 1
        emitted = np.zeros((2, 6))
        started, moves = model.expected_counts(sequences.T.ravel(), np.full(200, 20), emitted)
        last, model = score, model.updated(started, moves, emitted)
    assert last > -sequences.size * np.log10(6)


def test_language_model_scores_repeated_rows_alike(spark):
    rows = [(i, f"the river runs {'north' if i % 2 else 'south'} rare{i}") for i in range(60)] + [(1, "the river runs north rare1"), (None, None), (99, "")]
    scored = score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), F.col("doc_id") < 50, rounds=1).collect()
    assert len(scored) == 63 and all(r.score < 0 and r.base_score < 0 for r in scored)
    assert len({tuple(r) for r in scored if r.id == 1}) == 1
    assert [r.n_tokens for r in scored if r.id in (None, 99)] == [1, 1]


def test_classifiers_tell_held_out_texts_apart(spark):
    # Made up: "grumble" words stand for toxic ones, shouted texts for bad quality.
    rng = random.Random(3)
    rows, labels = [], []
    for i in range(600):
        words = rng.choices(["tree", "lake", "stone", "walks", "under", "green", "light", "slowly"], k=rng.randint(5, 60))
        toxic, good = int(i % 4 == 0), int(i % 3 > 0)
        if toxic:
            words[rng.randrange(len(words))] = "grumble" + rng.choice(["s", "d", "r", "face"])
        text = " ".join(words)
        rows.append((i, text if good else text.upper().replace(" ", "!! ")))
        labels.append((i, toxic, good))
    docs = spark.createDataFrame([*rows, (700, None), (701, "")], "doc_id bigint, text string")
    table = spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)], "doc_id bigint, toxic int, quality int")
    known = table.where("doc_id is null or doc_id % 5 != 1")
    toxicity, quality = train_toxicity_model(docs, known), train_quality_model(docs, known)
    scored = docs.select("doc_id", toxicity_score(F.col("text"), toxicity).alias("t"), quality_score(F.col("text"), quality).alias("q"))
    held = scored.where("doc_id % 5 = 1").join(table, "doc_id").collect()
    assert np.mean([(r.t >= 0.5) == r.toxic for r in held]) > 0.95 and np.mean([(r.q >= 0.5) == r.quality for r in held]) > 0.95
    assert scored.where("t is null or q is null or t < 0 or t > 1 or q < 0 or q > 1").count() == 0
    nothing = docs.limit(0)
    assert nothing.select(toxicity_score(F.col("text"), train_toxicity_model(nothing, known))).count() == 0
    assert nothing.select(quality_score(F.col("text"), train_quality_model(nothing, known))).count() == 0


def test_every_training_round_reads_all_texts(spark, monkeypatch):
    read, one_round = [], hmm._baum_welch
    monkeypatch.setattr(hmm, "_baum_welch", lambda model, texts: read.append(texts.count()) or one_round(model, texts))
    docs = spark.createDataFrame([(i, f"word{i % 7} " * 5) for i in range(40)], "doc_id bigint, text string")
    score_texts(docs, F.col("doc_id") < 30)
    assert read == [30] * 23


@pytest.mark.parametrize("kind", ["joined", "unspaced", "pair"])
def test_toxic_parts_count_wherever_they_stand(spark, kind):
    # Made up: "grumble" late in joined words, two characters late in unspaced text, or two harmless words side by side stand for toxic ones.
    rng = random.Random(5)
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        if kind == "unspaced":
            signs = rng.choices("天地人山水火木金土日月星", k=40)
            text = "".join(signs[:30] + ["石", "头"] * toxic + signs[30:])
        else:
            words = rng.choices(["tree", "lake", "stone", "walks", "under", "light"], k=20)
            if kind == "joined":
                words[9] = "".join(rng.choices("abcdefghij", k=16)) + ("grumble" if toxic else "meadow")
            else:
                words[9:12] = ["green", "slowly", "tree"] if toxic else ["green", "tree", "slowly"]
            text = " ".join(words)
        rows.append((i, text, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    model = train_toxicity_model(docs, docs.where("doc_id % 5 != 1"))
    held = docs.where("doc_id % 5 = 1").select("toxic", toxicity_score(F.col("text"), model).alias("t")).collect()
    assert np.mean([(r.t >= 0.5) == r.toxic for r in held]) > 0.95


def test_long_conversation_stays_whole(spark):
    rows = [(1, i, i - 1, "user" if i % 2 else "assistant", f"t{i}", 0.0) for i in range(1, 301)] + [(2, 1, None, "user", "short", 0.0)]
    found = format_reply_trees(spark.createDataFrame(rows, MESSAGE)).select("tree", read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.tree: [t.text for t in r.turns] for r in found} == {1: [f"t{i}" for i in range(1, 301)], 2: ["short"]}
