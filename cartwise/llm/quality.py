"""Quality classifier learned from trusted good texts and unlabelled ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.labelled import sampled
from cartwise.llm.words import WHITE_SPACE, hash_spans, is_separator, pieces, split_words, text_bytes

#: Kinds of bytes whose neighbourhoods describe how a text looks; all others are one more kind.
BYTE_KINDS = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\t\n\r", b".", b",;:", b"!?",
    b"'\"-()", b"|<>=_/\\{}[]", b"#$%&*@~^+`", bytes(range(128, 256)),
]
_KIND = np.full(256, len(BYTE_KINDS), dtype=np.int64)
for _number, _bytes in enumerate(BYTE_KINDS):
    _KIND[list(_bytes)] = _number
_KINDS = len(BYTE_KINDS) + 1

#: Bytes in a run, which are six letters or two Chinese characters, and the bits of the hash that tells runs apart.
RUN, RUN_BITS = 6, 8

FEATURES = _KINDS * _KINDS + 3 + (1 << RUN_BITS)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of neighbouring byte kinds and of hashed runs, and word statistics.

    The runs tell what a text says in any script, the kinds how it looks. The statistics are the logarithm of the word count, the share of different
    words and the mean word length. Null and empty texts are all zeros.
    """
    return np.concatenate([np.zeros((0, FEATURES), dtype=np.float32), *(_features(piece) for piece in pieces(texts))])


def _features(texts: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(texts)
    rows = len(texts)
    owner = np.repeat(np.arange(rows), np.diff(offsets))
    kind = _KIND[data]
    same = owner[:-1] == owner[1:]
    pairs = (owner[:-1] * _KINDS + kind[:-1]) * _KINDS + kind[1:]
    counts = np.bincount(pairs[same], minlength=rows * _KINDS * _KINDS).reshape(rows, -1)
    words = split_words(texts, is_separator(WHITE_SPACE), lower=True)
    total = words.counts()
    own = np.repeat(np.arange(rows), total)
    with np.errstate(over="ignore"):
        marked = hash_spans(words.data, words.starts, words.ends) ^ (own.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    different = np.bincount(own[np.unique(marked, return_index=True)[1]], minlength=rows)
    length = np.bincount(own, weights=words.ends - words.starts, minlength=rows)
    some = np.maximum(total, 1)
    inside = np.flatnonzero(np.arange(len(data)) + RUN <= np.repeat(offsets[1:], np.diff(offsets)))
    hashed = (hash_spans(words.data, inside, inside + RUN) >> np.uint64(64 - RUN_BITS)).astype(np.int64)
    runs = np.bincount((owner[inside] << RUN_BITS) + hashed, minlength=rows << RUN_BITS).reshape(rows, -1)
    return np.column_stack([
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)), np.sqrt(runs / np.maximum(runs.sum(axis=1, keepdims=True), 1)), np.log1p(total), different / some, np.minimum(length / some, 50)
    ]).astype(np.float32)


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear model that minimises the non-negative unbiased risk.

    Both samples are float32 rows of features, and are standardised in place.

    The risk of calling a bad text good can't be measured without bad examples.
    It is the risk over unlabelled texts less the share of it that good texts
    cause, which is their ``prior``. Where that difference turns negative the
    model has begun to learn single examples, and the step goes the other way.
    """
    middle, spread = unlabelled.mean(axis=0), unlabelled.std(axis=0) + np.float32(0.01)
    for rows in (good, unlabelled):  # in place: the driver holds the samples once
        rows -= middle
        rows /= spread
    weights, offset = np.zeros(good.shape[1], dtype=np.float32), 0.0
    speed, drift = np.zeros(len(weights) + 1), np.zeros(len(weights) + 1)
    for step in range(1, steps + 1):
        good_margin, open_margin = good @ weights + offset, unlabelled @ weights + offset
        good_share, open_share = _sigmoid(good_margin), _sigmoid(open_margin)
        bad_risk = np.logaddexp(0, open_margin).mean() - prior * np.logaddexp(0, good_margin).mean()
        for_bad = _slope(unlabelled, open_share) - prior * _slope(good, good_share)
        slope = prior * _slope(good, good_share - 1) + for_bad if bad_risk >= 0 else -for_bad
        slope[:-1] += 1e-3 * weights
        drift = 0.9 * drift + 0.1 * slope
        speed = 0.999 * speed + 0.001 * slope**2
        change = 0.02 * (drift / (1 - 0.9**step)) / (np.sqrt(speed / (1 - 0.999**step)) + 1e-8)
        weights, offset = (weights - change[:-1]).astype(np.float32), offset - change[-1]
    return (weights / spread).astype(np.float64), float(offset - (middle / spread) @ weights)


def _slope(rows: np.ndarray, errors: np.ndarray) -> np.ndarray:
    return np.append(errors.astype(np.float32) @ rows, errors.sum()) / len(rows)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -500, 500)))


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality", about: int = 20_000
) -> tuple[np.ndarray, float]:
    """Fit the model on about ``about`` good and as many unlabelled documents.

    ``labels`` says which documents are good (1); its share of good rows is the
    class prior. The unlabelled documents come from all of ``docs`` and their
    labels are not used. Without good or without any documents the model gives
    every text a score of 0.5.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id).isNotNull())
    share = known.agg(F.avg((F.col(label) == 1).cast("double"))).first()[0]
    chosen = sampled(known.where(F.col(label) == 1).select(id).distinct(), id, about, seed=1)
    good = _sample_features(docs.join(F.broadcast(chosen), id), text)
    unlabelled = _sample_features(sampled(docs, id, about, seed=2), text)
    if not len(good) or not len(unlabelled):
        return np.zeros(FEATURES), 0.0
    return fit_positive_unlabelled(good, unlabelled, min(max(share, 0.01), 0.99))


def _sample_features(docs: DataFrame, text: str) -> np.ndarray:
    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in features(texts)], pa.binary())

    sample = docs.select(packed(F.col(text)).alias("f")).toArrow()["f"]
    return np.frombuffer(bytearray().join(row.as_py() for row in sample), dtype=np.float32).reshape(-1, FEATURES)


def quality_score(text: Column, model: tuple[np.ndarray, float]) -> Column:
    """Probability that a text is good; null counts as empty."""
    weights, offset = model

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_sigmoid(features(texts).astype(np.float64) @ weights + offset))

    return score(text)
