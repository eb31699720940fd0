"""Rewrite texts as fill-in-the-middle examples, by one regular-expression match per text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

#: White space followed by a word, or white space at the end of a text. Being possessive, it never backtracks.
TOKEN = r"[ \t-\r]*+[^ \t-\r]++|[ \t-\r]++"

#: What is put out for each form: groups 1 to 3 of the match are prefix, middle and suffix.
TEMPLATES = {"psm": f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2", "spm": f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2"}


def draws(id: Column, seed: int) -> Column:
    """Four numbers from 0 to 2^32 - 1, fixed by the seed and the decimal form of the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)))


def fill_in_middle(
    docs: DataFrame, id: str = "doc_id", text: str = "text", seed: int = 42, share: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Cut ``share`` percent of the texts at two random tokens and move the middle to the end.

    Of the texts that are cut, ``suffix_first`` percent have the form ``spm``
    (suffix, prefix, middle), the others ``psm`` (prefix, suffix, middle). A
    marker stands before each part. All other texts are ``plain`` and stay as
    they are; so do empty texts and texts that already hold a marker. Choices
    depend on the seed and the id alone, so reruns agree.

    Returns the columns of ``docs`` with ``fim``, a struct of ``n`` (tokens),
    ``form`` and ``output``. An existing column ``fim`` is replaced. A null
    text counts as empty. Rows that share an id are cut by the same numbers,
    rows without an id by those of an empty one.

    A token is a word with the white space before it. The tokens are counted
    first. The pattern of a row then has the wanted numbers of tokens as
    possessive repetitions, so one match finds all three parts in one pass.
    """
    whole, drawn = F.coalesce(F.col(text), F.lit("")), draws(F.col(id), seed)
    marked = F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(whole, F.lit(MIDDLE))
    form = (
        F.when((whole == "") | marked | (drawn[2] % 100 >= share), "plain")
        .when(drawn[3] % 100 < suffix_first, "spm").otherwise("psm")
    )
    # One struct with a name of its own, so that no column of the documents can clash with the plan's.
    plan = F.struct(F.regexp_count(whole, F.lit(TOKEN)).cast("bigint").alias("n"), form.alias("form"), drawn.alias("drawn"))
    planned = docs.drop("fim").withColumn("fim", plan)
    n, form = F.col("fim.n"), F.col("fim.form")
    cuts = [F.col("fim.drawn")[i] % (n + 1) for i in range(2)]
    a, b = F.least(*cuts), F.greatest(*cuts)
    pattern = F.format_string(rf"\A((?:{TOKEN}){{%d}}+)((?:{TOKEN}){{%d}}+)((?s:.*+))\z", a, b - a)
    template = F.when(form == "psm", TEMPLATES["psm"]).otherwise(TEMPLATES["spm"])
    output = F.when(form == "plain", whole).otherwise(F.regexp_replace(whole, pattern, template))
    return planned.withColumn("fim", F.struct(n.alias("n"), form.alias("form"), output.alias("output")))


def read_parts(output: Column, form: Column) -> Column:
    """Prefix, middle and suffix of an example as a struct; null for plain texts.

    No part holds a marker, so the markers tell where each begins.
    """
    parts = F.split(output, "<[PSM]>")
    named = [
        F.struct(parts[at[0]].alias("prefix"), parts[3].alias("middle"), parts[at[1]].alias("suffix")) for at in [(1, 2), (2, 1)]
    ]
    return F.when(form == "psm", named[0]).when(form == "spm", named[1])


def restore(output: Column, parts: Column) -> Column:
    """The text that an example was made from, given its output and what ``read_parts`` found in it."""
    return F.coalesce(F.concat(parts.prefix, parts.middle, parts.suffix), output)
