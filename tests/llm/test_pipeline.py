"""The corpus pipeline and single operators on small odd tables, all made up for the test."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cartwise.llm.mixing import mix_sources
from cartwise.llm.quality import features
from cartwise.llm.storage import stored
from cartwise.llm.topk import top_inner_products

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _tables(spark, folder, docs, benchmark, labels):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_all_stages_do_their_work(spark, tmp_path):
    draw = random.Random(9)
    words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(3000)]

    def text(n):
        return " ".join(draw.choices(words, k=n))

    good = [(i, text(draw.randint(60, 90)), "en", draw.choice(["a", "b", None]), 1) for i in range(300)]
    bad = [(i, text(70).upper().replace(" ", "!!! $$$ "), "en", "a", 1) for i in range(300, 600)]
    item, passage = text(12), text(40)
    odd = [
        (600, good[0][1], None, "b", None), (601, f"{text(50)} {item} {text(50)}", "en", "a", 1),
        (602, f"{text(50)} {passage}", "en", "a", 1), (603, f"{passage} {text(50)}", "en", "b", 1),
        (604, None, None, None, None), (605, "", "en", "a", 0), (606, text(40_000), "en", "a", 1), (1, good[1][1], "en", "a", 1), (None, text(70), "en", "a", 1),
    ]
    folder = _tables(spark, tmp_path, good + bad + odd, [("x", item), (None, None)], [(i, int(i < 300), 0) for i in range(0, 600, 2)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder))
    kept = {row.doc_id: row for row in docs.collect()}
    assert len([i for i in kept if i is not None and i < 300]) >= 290 and not [i for i in kept if i is not None and 300 <= i < 600]
    assert 600 not in kept and 601 not in kept and {602, 606} <= set(kept)
    assert passage in kept[602].text and passage not in kept[603].text and kept[603].n_chars == len(kept[603].text)
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in mixed} <= set(kept) and all(row.taken > 0 for row in mixed) and len(mixed) > 100


def test_no_documents_give_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, _tables(spark, tmp_path, [], [], [])).count() == 0


def test_mix_keeps_columns_named_like_its_own(spark):
    names = ["target", "source_size", "p", "left", "times", "edge", "part", "tied", "words", "pattern", "place", "doc"]
    docs = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"), F.lit("s").alias("source"), *(F.lit(7).alias(name) for name in names))
    mixed = mix_sources(docs, F.array("source"), [1])
    assert mixed.columns == [*docs.columns, "mix"] and mixed.where("left = 7 and p = 7 and mix.taken = 3").count() == 30


def test_repeated_query_ids_count_once(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(8)], "vec_id long, embedding array<double>")
    found = top_inner_products(vectors, vectors.where("vec_id = 3").union(vectors.where("vec_id = 3")), k=3)
    assert [row.id for row in found.orderBy("rank").collect()] == [7, 6, 5]


@pytest.mark.parametrize("text", ["天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏", "the quick brown fox jumps over a lazy dog"])
def test_shuffled_text_has_other_features(text):
    shuffled = "".join(random.Random(1).sample(text, len(text)))
    proper, mixed = features(pa.array([text, shuffled]))
    assert np.abs(proper - mixed).sum() > 1
