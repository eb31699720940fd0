"""Toxicity classifier: Kneser-Ney models of toxic and ordinary word pairs that share their backoff counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.decontamination import SEPARATORS
from cartwise.llm.labelled import fold, sampled
from cartwise.llm.storage import stored
from cartwise.llm.words import Words, hash_spans, is_separator, pieces, split_words, text_bytes

#: Bytes in a run. Words are also read as overlapping runs, so that rare, inflected and joined words count by their parts.
RUN = 5

#: What every count of both classes together gives up to shorter contexts.
DISCOUNT = 0.75

#: What every count of one class gives up to the shared counts. A single text says nothing about its class.
CLASS_DISCOUNT = 1.0

#: Words in a passage. Passages are compared, not whole texts, so that a few words in a long text still show.
PASSAGE = 3

_PAIR = np.uint64(0x9E3779B97F4A7C15)

COUNTS = "context bigint, key bigint, word string, toxic bigint, ordinary bigint"


def text_words(texts: pa.Array) -> Words:
    """Words between ASCII separators, A-Z as a-z. In scripts without spaces every character is a word.

    These are Thai, Lao, Burmese, Khmer, Chinese characters and Japanese; pairs
    and passages of their characters overlap.
    """
    words = split_words(texts, is_separator(SEPARATORS), lower=True)
    data = words.data
    lead, second = data[:-8], data[1:-7]
    three = (lead == 0xE0) & (second >= 0xB8) & (second <= 0xBB) | (lead == 0xE1) & np.isin(second, [0x80, 0x81, 0x82, 0x9E, 0x9F])
    three |= (lead == 0xE3) & (second >= 0x81) | (lead >= 0xE4) & (lead <= 0xE9)
    alone = np.flatnonzero(three | (lead == 0xF0) & (second >= 0xA0) & (second <= 0xB3))
    if not len(alone):
        return words
    after = alone + np.where(data[alone] == 0xF0, 4, 3)
    starts = np.union1d(words.starts, np.concatenate([alone, np.setdiff1d(after, words.ends)]))
    ends = np.union1d(words.ends, np.concatenate([after, np.setdiff1d(alone, words.starts)]))
    edges = np.append(words.starts, len(data))[words.first]
    return Words(data, starts, ends, np.searchsorted(starts, edges))


def _pairs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The word before each word (0 at the start of a text), and a key for both."""
    before = np.zeros(len(hashes), dtype=np.uint64)
    before[1:] = hashes[:-1]
    before[words.first[:-1][words.counts() > 0]] = 0
    return before, _pair_keys(before, hashes)


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    mixed = (before ^ (before >> np.uint64(31))) * _PAIR + word
    return (mixed ^ (mixed >> np.uint64(29))) * _PAIR


def _runs(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of the chosen words, and where the runs of each word begin; shorter words are one run.

    The first run of a word comes twice, once as a beginning.
    """
    starts, ends = words.starts[chosen], words.ends[chosen]
    sizes = np.maximum(ends - starts - RUN + 1, 1) + 1
    first = np.cumsum(sizes) - sizes
    at = np.maximum(np.arange(int(sizes.sum())) - np.repeat(first - starts, sizes) - 1, np.repeat(starts, sizes))
    hashes = hash_spans(words.data, at, np.minimum(at + RUN, np.repeat(ends, sizes)))
    hashes[first] *= _PAIR
    return hashes, first


def pair_counts(docs: DataFrame, text: str, toxic: str) -> DataFrame:
    """In how many toxic and ordinary texts each word follows another; rows with ``word`` count the word itself."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels, at = batch[1].to_numpy(zero_copy_only=False).astype(np.int64), 0
            for piece in pieces(batch[0]):
                words, own = text_words(piece), labels[at : at + len(piece)]
                at += len(piece)
                hashes = hash_spans(words.data, words.starts, words.ends)
                before, pairs = _pairs(words, hashes)
                text_of = np.repeat(np.arange(len(piece)), words.counts())
                for keys in (pairs, hashes):
                    _, once = np.unique((keys ^ text_of.astype(np.uint64)) * _PAIR, return_index=True)
                    _, sample, back = np.unique(keys[once], return_index=True, return_inverse=True)
                    bad = np.bincount(back, own[text_of[once]], len(sample)).astype(np.int64)
                    good, chosen = np.bincount(back, minlength=len(sample)) - bad, once[sample]
                    context = pa.array(before[chosen].view(np.int64)) if keys is pairs else pa.nulls(len(chosen), pa.int64())
                    spelled = pa.nulls(len(chosen), pa.string()) if keys is pairs else _strings(words, chosen)
                    columns = [context, pa.array(hashes[chosen].view(np.int64)), spelled, pa.array(bad), pa.array(good)]
                    yield pa.RecordBatch.from_arrays(columns, ["context", "key", "word", "toxic", "ordinary"])

    counted = docs.select(text, toxic).mapInArrow(count, COUNTS)
    return counted.groupBy("context", "key", "word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))


def _strings(words: Words, chosen: np.ndarray) -> pa.Array:
    sizes = words.ends[chosen] - words.starts[chosen]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = words.data[np.arange(int(offsets[-1])) + np.repeat(words.starts[chosen] - offsets[:-1], sizes)]
    return pa.Array.from_buffers(pa.string(), len(chosen), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)])


def run_counts(words: DataFrame) -> DataFrame:
    """For each run, the texts of both classes that use its words, and how many different words have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch[0])
            spelled = Words(np.append(data, np.zeros(8, dtype=np.uint8)), offsets[:-1], offsets[1:], np.arange(len(offsets)))
            runs, first = _runs(spelled, np.arange(batch.num_rows))
            sizes = np.diff(np.append(first, len(runs)))
            keys, back = np.unique(runs.view(np.int64), return_inverse=True)
            sums = [np.bincount(back, np.repeat(column.to_numpy(), sizes), len(keys)).astype(np.int64) for column in batch.columns[1:]]
            columns = [pa.array(x) for x in (keys, *sums, np.bincount(back, minlength=len(keys)))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "toxic", "ordinary", "contexts"])

    counted = words.select("word", "toxic", "ordinary").mapInArrow(count, "key bigint, toxic bigint, ordinary bigint, contexts bigint")
    return counted.groupBy("key").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary", "contexts")))


def _looked_up(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where each wanted key stands in the sorted keys; their number if it is missing."""
    at = np.searchsorted(keys, wanted)
    return np.where(np.append(keys, 0)[at] == wanted, at, len(keys))


class Shares:
    """What each key gets in both classes: its own discounted count, and its part of the shared continuation counts.

    A continuation count is the number of different contexts that a key has in
    both classes together. The last row stands for unseen keys.
    """

    def __init__(self, rows: pa.Table):
        keys = rows["key"].to_numpy()
        order = np.argsort(keys)
        self.keys = keys[order]
        counts = np.column_stack([rows["toxic"].to_numpy(), rows["ordinary"].to_numpy()])[order].astype(float)
        contexts = np.append(rows["contexts"].to_numpy()[order], 1.0)
        self.continued = contexts / contexts.sum()
        totals = np.maximum(counts.sum(axis=0), 1)
        self.own = np.vstack([np.maximum(counts - CLASS_DISCOUNT, 0), np.zeros(2)]) / totals
        saved = 1 - self.own.sum(axis=0)
        self.shared = (self.continued[:, None] * saved).astype(np.float32)
        self.own = self.own.astype(np.float32)

    def ratios(self, at: np.ndarray, spelled: np.ndarray | float = 0.0) -> np.ndarray:
        """log of how much likelier a key is in toxic text; ``spelled`` is what its backoff share adds."""
        own, shared = self.own[at], self.shared[at]
        return np.log((own[:, 0] + shared[:, 0] * np.exp(spelled)) / (own[:, 1] + shared[:, 1]))


class ToxicityModel:
    """Ratios of words, of their runs and of word pairs, and how they turn into a probability."""

    def __init__(self, counts: DataFrame):
        sums = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
        following = counts.where("word is null")
        self.words = Shares(following.groupBy("key").agg(*sums, F.count("*").alias("contexts")).toArrow())
        self.runs = Shares(run_counts(counts.where("word is not null")).toArrow())
        self.slope, self.offset = 1.0, 0.0
        kinds = [F.count("*").alias("all"), *(F.count_if(F.col(c) > 0).alias(f"{c}_kinds") for c in ("toxic", "ordinary"))]
        before = following.groupBy("context").agg(*sums, *kinds).orderBy("context").toArrow()
        self.before = before["context"].to_numpy()
        followed = np.column_stack([before["toxic"].to_numpy(), before["ordinary"].to_numpy()]).astype(float)
        # Counts are discounted in full where they are 1 or more, so a class saves this share of what follows a word.
        saved = CLASS_DISCOUNT * np.column_stack([before["toxic_kinds"].to_numpy(), before["ordinary_kinds"].to_numpy()]) / np.maximum(followed, 1)
        saved = np.where(followed > 0, saved, 1.0)
        self.unseen_after = np.append(np.log(saved[:, 0] / saved[:, 1]), 0.0)
        together, kinds_after = followed.sum(axis=1), before["all"].to_numpy()
        contexts, words = self.before, self.words

        def pair_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                context, key, toxic, ordinary = (column.to_numpy() for column in batch.columns)
                at, count = np.searchsorted(contexts, context), np.column_stack([toxic, ordinary])
                backoff = DISCOUNT * kinds_after[at] * words.continued[_looked_up(words.keys, key)]
                shared = (count.sum(axis=1) - DISCOUNT + backoff) / together[at]
                given = np.maximum(count - CLASS_DISCOUNT, 0) / np.maximum(followed[at], 1) + saved[at] * shared[:, None]
                pairs = _pair_keys(context.view(np.uint64), key.view(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(np.log(given[:, 0] / given[:, 1]).astype(np.float32))], ["pair", "ratio"])

        pairs = following.select("context", "key", "toxic", "ordinary").mapInArrow(pair_ratios, "pair bigint, ratio float").toArrow()
        order = np.argsort(pairs["pair"].to_numpy())
        self.pairs, self.pair_ratios = pairs["pair"].to_numpy()[order], np.append(pairs["ratio"].to_numpy()[order], np.float32(0))

    def _of_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of every word on its own, and after the word before it."""
        hashes = hash_spans(words.data, words.starts, words.ends)
        if not len(hashes):
            return np.zeros(0), np.zeros(0)
        kinds, sample, back = np.unique(hashes, return_index=True, return_inverse=True)
        runs, first = _runs(words, sample)
        spelled = np.maximum.reduceat(self.runs.ratios(_looked_up(self.runs.keys, runs.view(np.int64))), first)
        alone = self.words.ratios(_looked_up(self.words.keys, kinds.view(np.int64)), spelled)[back]
        before, pairs = _pairs(words, hashes)
        some, back = np.unique(pairs.view(np.int64), return_inverse=True)
        at = _looked_up(self.pairs, some)[back]
        unseen = self.unseen_after[_looked_up(self.before, before.view(np.int64))]
        return alone, np.where(at < len(self.pairs), self.pair_ratios[at], unseen)

    def strongest_passages(self, texts: pa.Array) -> np.ndarray:
        """Highest ratio of a passage in each text; 0 without words."""
        best = [np.zeros(0)]
        for piece in pieces(texts):
            words = text_words(piece)
            alone, after = self._of_words(words)
            sums = np.concatenate([[0.0], np.cumsum(after)])
            ends = np.repeat(words.first[1:], words.counts())
            places = np.arange(len(ends))
            ratios = alone + sums[np.minimum(places + PASSAGE, ends)] - sums[places + 1]
            result, filled = np.zeros(len(piece)), np.flatnonzero(words.counts())
            if len(filled):
                result[filled] = np.maximum.reduceat(ratios, words.first[filled])
            best.append(result)
        return np.concatenate(best)

    def fit_probability(self, passages: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression of the label on the strongest passage, by Newton's method."""
        rows = np.column_stack([passages, np.ones(len(passages))])
        weights = np.zeros(2)
        for _ in range(50):
            share = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
            slope = rows.T @ (share - toxic) + 0.1 * weights
            bend = (rows * (share * (1 - share))[:, None]).T @ rows + 0.1 * np.eye(2)
            weights = weights - np.linalg.solve(bend, slope)
        self.slope, self.offset = map(float, weights)


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", about: int = 10_000
) -> ToxicityModel:
    """Fit the model on about ``about`` labelled documents of each class.

    A fifth of them is kept from the counts and sets how ratios turn into
    probabilities. Repeated texts count once. Without labelled documents of
    both classes every text gets a score of 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull()).select(id, F.col(label).alias("toxic"))
    chosen = sampled(known.where("toxic = 1"), id, about, 1).union(sampled(known.where("toxic = 0"), id, about, 1))
    texts = docs.select(id, F.col(text).alias("text")).join(F.broadcast(chosen), id).where("text is not null")
    texts = texts.groupBy(F.sha2("text", 256).alias("digest")).agg(F.min(F.struct("toxic", "text")).alias("d")).select("digest", "d.*")
    held = fold(F.col("digest"), 5) == 0
    model = ToxicityModel(stored(pair_counts(texts.where(~held), "text", "toxic")))
    model.sent = docs.sparkSession.sparkContext.broadcast(model)
    rest = texts.where(held).select("toxic", _passages(F.col("text"), model).alias("passage")).toPandas()
    if model.words.own.any(axis=0).all() and rest["toxic"].nunique() == 2:
        model.fit_probability(rest["passage"].to_numpy(), rest["toxic"].to_numpy())
    else:
        model.slope = 0.0
    return model


def _passages(text: Column, model: ToxicityModel) -> Column:
    sent = model.sent

    @F.arrow_udf("double")
    def strongest(texts: pa.Array) -> pa.Array:
        return pa.array(sent.value.strongest_passages(texts))

    return strongest(text)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; null counts as empty."""
    return 1 / (1 + F.exp(-(_passages(text, model) * model.slope + model.offset)))
