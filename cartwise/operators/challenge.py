"""Rounds of a forecasting challenge: histories to learn from, purchases to forecast, and answers that are held back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.columns import date_literal, money_sum, purchase_date
from cartwise.sources.sinks import write_table
from cartwise.sources.tables import by_transaction

#: Customers in a hundred whose answers are held back.
VALIDATION_PERCENT = 12


def is_validation(customer: str = "customer", percent: int = VALIDATION_PERCENT, seed: int = 0):
    """Whether a customer's answers are held back; the same in every round and run."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(customer)), F.lit(100)) < percent


def challenge_rounds(lines: DataFrame, seasons: list, output_dir: str) -> DataFrame:
    """Cut the lines into one round per season and write its files below ``output_dir``.

    A round is for customers who bought both up to the cutoff day and after it.
    ``public`` gets the lines of training and of validation customers up to the
    cutoff, the training customers' answers and the list of validation
    customers. Their answers go to ``held_back``, apart from all that is given
    out. Every table is split into folders by season.

    Returns ``season``, ``customer``, ``validation``, and ``date`` and
    ``billing`` of the first basket after the cutoff.
    """
    known = lines.drop("loaded_at").where(F.col("customer").isNotNull() & F.col("timestamp").isNotNull())
    known = by_transaction(known).distinct()
    cutoffs = F.explode(F.array(*[F.struct(F.lit(r["season"]).cast("int").alias("season"), date_literal(r["cutoff"]).alias("cutoff")) for r in seasons])).alias("round")
    tagged = known.select("*", cutoffs).select("*", "round.*").drop("round").withColumn("after", purchase_date("timestamp") > F.col("cutoff"))
    tagged = write_table(tagged, os.path.join(output_dir, "held_back", "lines"))

    baskets = tagged.where("after").groupBy("season", "customer", "timestamp", "transaction").agg(money_sum("billing").alias("billing"))
    first = baskets.groupBy("season", "customer").agg(F.min(F.struct("timestamp", "transaction", "billing")).alias("b"))
    active = tagged.where("not after").select("season", "customer").distinct()
    answers = first.join(active, ["season", "customer"]).select(
        "season", "customer", is_validation().alias("validation"), purchase_date("b.timestamp").alias("date"), F.col("b.billing").alias("billing")
    )
    answers = write_table(answers, os.path.join(output_dir, "held_back", "all_answers"))

    history = tagged.where("not after").drop("cutoff", "after").join(answers.select("season", "customer", "validation"), ["season", "customer"])
    for validation, name in ((False, "training"), (True, "validation")):
        own = history.where(F.col("validation") == validation).drop("validation")
        own.write.partitionBy("season").parquet(os.path.join(output_dir, "public", f"{name}_histories"))
    given, kept = answers.where("not validation").drop("validation"), answers.where("validation").drop("validation")
    given.write.partitionBy("season").parquet(os.path.join(output_dir, "public", "training_answers"))
    kept.select("season", "customer").write.partitionBy("season").parquet(os.path.join(output_dir, "public", "validation_customers"))
    kept.write.partitionBy("season").parquet(os.path.join(output_dir, "held_back", "validation_answers"))
    return answers
