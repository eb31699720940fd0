"""Prepare a text corpus for training: filter, deduplicate, decontaminate and mix its documents.

``run(spark, tables_dir)`` applies all stages to the ``documents`` table of a
folder that also holds ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.decontamination import find_benchmark_overlap
from cartwise.llm.mixing import mix_sources
from cartwise.llm.quality import quality_score, train_quality_model
from cartwise.llm.simhash import keep_one_of_each_group
from cartwise.llm.storage import stored
from cartwise.llm.substrings import remove_repeated_passages

#: Documents that are less likely good than this go.
LEAST_QUALITY = 0.5


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, learned from ``labels``, holds to be good."""
    model = train_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return docs.where(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of every group with nearly equal fingerprints."""
    return keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 20 words and more that stand in an earlier document; documents without other words go."""
    cut = remove_repeated_passages(docs).where("cut.n_removed = 0 or cut.n_removed < cut.n_words")
    changed = F.col("cut.n_removed") > 0
    return cut.withColumns({
        "text": F.col("cut.text"), "n_chars": F.when(changed, F.length("cut.text")).otherwise(F.col("n_chars")),
    }).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that share no passage of ten words with the benchmark."""
    found = find_benchmark_overlap(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.where("overlap.n_hit = 0").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents so that sources weigh 1, 2 and 3 in turn; ``taken`` says how many words to use, repeats counted."""
    mixed = mix_sources(docs, F.array("source"), weights=[1, 2, 3], most=3)
    return mixed.where("mix.taken > 0").select(*docs.columns, "mix.size", "mix.taken")


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", drop_benchmark_passages),
    ("mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, each written as a table that the next one reads.

    Null texts count as empty, and rows that share an id as documents of their
    own. The ``mix`` stage takes no words from a text without any, so these go
    at the latest there. Empty tables give an empty result.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
