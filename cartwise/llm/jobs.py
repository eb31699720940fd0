"""Corpus jobs: each takes ``(spark, tables_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.chat import format_reply_trees, read_loss_text, read_turns, reply_chains
from cartwise.llm.credentials import RANDOM, find_secrets, random_strings, train_secret_model
from cartwise.llm.decontamination import find_benchmark_overlap
from cartwise.llm.hmm import score_texts
from cartwise.llm.infilling import fill_in_middle, read_parts, restore
from cartwise.llm.labelled import fold
from cartwise.llm.licenses import find_licenses
from cartwise.llm.mixing import mix_sources
from cartwise.llm.prefixes import conversation_prefixes, id_digests
from cartwise.llm.quality import quality_score, train_quality_model
from cartwise.llm.simhash import near_duplicate_groups
from cartwise.llm.substrings import remove_repeated_passages
from cartwise.llm.topk import top_inner_products
from cartwise.llm.toxicity import toxicity_score, train_toxicity_model


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _words_joined(text: Column) -> Column:
    """The words of a text with one space between them; null has none."""
    return F.coalesce(F.trim(F.regexp_replace(text, r"[ \t-\r]+", " ")), F.lit(""))


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in passages of 20 words seen earlier, and a digest of the rest."""
    cut = remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(_words_joined(F.col("cut.text")), 256).alias("kept_sha256"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in ten-word passages of benchmark items, and which items."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_overlap(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        (F.col("overlap.n_hit") > 0).alias("contaminated"),
    )


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among its near duplicates."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return groups.select(F.col("id").alias("doc_id"), fingerprint, "component_id")


def documents_with_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the license notices it contains and how much of each was found."""
    return find_licenses(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "licenses")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products with all other vectors, for every fiftieth vector id."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5).withColumnRenamed("id", "vec_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take from each document so that sources weigh 1, 2 and 3 in turn, none used more than three times."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix_sources(docs, F.array("source"), weights=[1, 2, 3], most=3)
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """Format conversations as training text and describe what can be read back from it.

    ``messages`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.
    Returns per conversation the number of turns, a digest of their roles and
    texts, length and digest of what a model learns from, and the length of
    the formatted text.
    """
    formatted = format_reply_trees(reply_chains(messages, "conv_id", "turn", "role", "text"))
    read = formatted.select(
        F.col("tree").alias("conv_id"), F.length("formatted").cast("bigint").alias("formatted_chars"),
        read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )


def prefix_nodes(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have in common, with who shares it and what reading it once saves.

    ``messages`` has the columns ``conversation``, ``turn``, ``role`` and
    ``text``; ``conversations`` lists all ids in ``conversation``.
    """
    trie = conversation_prefixes(messages, conversations)
    return trie.nodes.join(id_digests(trie.ends), "node", "left").select(
        F.col("conversation").alias("conv_id"), "depth", F.col("parent_conversation").alias("parent_conv_id"), F.col("n_conversations").alias("n_convs"),
        "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _scored(docs: DataFrame, held_out: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from two of three folds of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 3) == 1
    model = train_toxicity_model(docs, _table(spark, tables_dir, "labels").where(~held_out))
    return _scored(docs, held_out, toxicity_score(F.col("text"), model))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from three of four folds of the labels."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 4) == 2
    model = train_quality_model(docs.where(~held_out), _table(spark, tables_dir, "labels").where(~held_out))
    return _scored(docs, held_out, quality_score(F.col("text"), model))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """log10 probability of each document by a hidden Markov model and by word counts, learned from four of five folds."""
    docs, held_out = _table(spark, tables_dir, "documents").select("doc_id", "text"), fold(F.col("doc_id"), 5) == 1
    scored = score_texts(docs, ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the places of secrets: how many each rule finds, a digest of those, and all places as text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_secret_model(docs, random_strings(docs, "doc_id"))
    found = docs.select("doc_id", find_secrets(F.col("text"), model).alias("found"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    by_rule = joined(F.filter("found", lambda s: s.kind != RANDOM))
    return found.select(
        "doc_id", number("assign"), number("access"), number("hex"), F.sha2(by_rule, 256).alias("base_sha256"), joined(F.col("found")).alias("spans")
    )


def infilling_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how it is cut for fill-in-the-middle training, and digests of the example and of the text read back from it."""
    made = fill_in_middle(_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "fim.*")
    read = made.withColumn("parts", read_parts(F.col("output"), F.col("form")))
    return read.select(
        "doc_id", "n", "form", F.length("parts.prefix").cast("bigint").alias("prefix_chars"), F.length("parts.middle").cast("bigint").alias("middle_chars"),
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restore(F.col("output"), F.col("parts")), 256).alias("restored_sha256"),
    )
