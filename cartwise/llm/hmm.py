"""Hidden Markov language model, trained by Baum-Welch over all of a corpus."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwise.llm.storage import stored
from cartwise.llm.words import WHITE_SPACE, Words, hash_spans, is_separator, pieces, split_words

#: Words with at least this share of all tokens are symbols of their own, so there are 65,536 at most.
SYMBOL_SHARE = 1 / (1 << 16)

#: A word seen less often is never a symbol, so that the last letters stand for unseen words too.
SYMBOL_COUNT = 5

#: Words with at least this share have their counts sent to every task, 524,288 at most. Other counts are joined.
KNOWN_SHARE = 1 / (1 << 19)

#: Rarer words are symbols by their last letters.
CLASSES = 1024

#: Tokens that a training task reads side by side, about 100 MB; a longer text is read on its own.
BLOCK_TOKENS = 1 << 20

#: Training reads a longer text in stretches of this many tokens, all side by side.
STRETCH_TOKENS = 1 << 10

_CLASS_SHIFT = np.uint64(53)


def word_keys(words: Words) -> np.ndarray:
    """63-bit key of every word: its class in the highest ten bits, then a hash."""
    endings = hash_spans(words.data, np.maximum(words.starts, words.ends - 3), words.ends) % np.uint64(CLASSES)
    hashes = hash_spans(words.data, words.starts, words.ends) >> np.uint64(11)
    return ((endings << _CLASS_SHIFT) | hashes).view(np.int64)


#: Key of the token that ends every text. No word has it: it is negative.
END = -1


def _tokens(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the tokens of some texts, end tokens included, and where each text begins."""
    separators = is_separator(WHITE_SPACE)
    for piece in pieces(texts):
        words = split_words(piece, separators, lower=True)
        yield np.insert(word_keys(words), words.first[1:], END), words.first + np.arange(len(words.first))


def token_counts(texts: DataFrame, text: str) -> DataFrame:
    """How often each token occurs, as ``key`` and ``n``. Tasks count before they send."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.zeros(0, dtype=np.int64), *(keys for keys, _ in _tokens(batch[0]))]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(np.concatenate(keys), return_counts=True)], ["key", "n"])

    return texts.select(text).mapInArrow(count, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts, and what rarer ones have in common."""

    keys: np.ndarray  # sorted
    counts: np.ndarray
    symbols: np.ndarray  # for each key, or -1 if it is known by its class
    tokens: int
    types: int
    class_scale: np.ndarray  # for each class, the logarithm that turns a smoothed count into a share of the class

    @property
    def size(self) -> int:
        return CLASSES + 1 + int((self.symbols >= 0).sum())


def build_vocabulary(counts: DataFrame) -> Vocabulary:
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    least = max(tokens * SYMBOL_SHARE, SYMBOL_COUNT)
    known = counts.where(F.col("n") >= tokens * KNOWN_SHARE).orderBy("key").toPandas()
    keys, n = known["key"].to_numpy(np.int64), known["n"].to_numpy(np.int64)
    own = (n >= least) & (keys != END)
    symbols = np.where(own, CLASSES + np.cumsum(own), -1)
    symbols[keys == END] = CLASSES
    rare = counts.where((F.col("n") < least) & (F.col("key") != END))
    totals = np.zeros((2, CLASSES))
    for row in rare.groupBy(F.shiftright("key", int(_CLASS_SHIFT)).alias("c")).agg(F.sum("n").alias("n"), F.count("*").alias("t")).collect():
        totals[:, row.c] = row.n, row.t
    return Vocabulary(keys, n, symbols, tokens, types, np.log10(totals[0] + 0.5 * (totals[1] + 1)))


ENCODED = (
    "struct<symbols:binary,n_tokens:bigint,n_known:bigint,counts:double,class_counts:double,class_scale:double,rare:array<bigint>>"
)
_ENCODED_TYPE = pa.struct([
    ("symbols", pa.binary()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("counts", pa.float64()),
    ("class_counts", pa.float64()), ("class_scale", pa.float64()), ("rare", pa.list_(pa.int64())),
])


def _as_bytes(symbols: np.ndarray, first: np.ndarray) -> pa.Array:
    """The symbols of each text as bytes, which Spark hands to every training round faster than lists of numbers."""
    buffers = [None, pa.py_buffer((4 * first).astype(np.int32)), pa.py_buffer(symbols.astype(np.int32))]
    return pa.Array.from_buffers(pa.binary(), len(first) - 1, buffers)


def _as_lists(texts: pa.Array) -> pa.ListArray:
    """The symbols of each text, from their bytes."""
    if not len(texts):
        return pa.array([], pa.list_(pa.int32()))
    texts = texts.cast(pa.large_binary())
    ends = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    symbols = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[ends[0] : ends[-1]].view(np.int32)
    return pa.ListArray.from_arrays(pa.array(((ends - ends[0]) // 4).astype(np.int32)), pa.array(symbols))


def _encode(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    """Symbols of every text, and the logarithms of its smoothed counts as far as the vocabulary has them."""
    parts = []
    for keys, first in _tokens(texts):
        at = np.minimum(np.searchsorted(vocabulary.keys, keys), max(0, len(vocabulary.keys) - 1))
        known = vocabulary.keys[at] == keys if len(vocabulary.keys) else np.zeros(len(keys), dtype=bool)
        symbols = np.full(len(keys), -1, dtype=np.int64)
        symbols[known] = vocabulary.symbols[at[known]]
        symbols[keys == END] = CLASSES
        by_class = symbols < 0
        symbols[by_class] = keys[by_class] >> int(_CLASS_SHIFT)
        logs = np.where(known | (keys != END), 0, np.log10(0.5))  # without training texts even the end is unknown
        logs[known] = np.log10(vocabulary.counts[at[known]] + 0.5)
        scale = np.where(by_class, vocabulary.class_scale[np.minimum(symbols, CLASSES - 1)], 0)
        rare = np.flatnonzero(~known & (keys != END))

        def sums(values: np.ndarray) -> pa.Array:
            return pa.array(np.add.reduceat(values, first[:-1]))

        lists = [
            _as_bytes(symbols, first),
            pa.array(np.diff(first)), sums(known.astype(np.int64)), sums(logs), sums(np.where(by_class, logs, 0)), sums(scale),
            pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, first).astype(np.int32)), pa.array(keys[rare])),
        ]
        parts.append(pa.StructArray.from_arrays(lists, fields=list(_ENCODED_TYPE)))
    return pa.concat_arrays(parts) if parts else pa.array([], _ENCODED_TYPE)


def _live(sizes: np.ndarray) -> np.ndarray:
    """How many sequences have a first token, a second one and so on; ``sizes`` fall."""
    return len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, int(sizes.max(initial=0)) + 1))


def _steps(live: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Step and sequence of every token that is read side by side."""
    step = np.repeat(np.arange(len(live)), live)
    return step, np.arange(len(step)) - np.repeat(np.cumsum(live) - live, live)


@dataclass
class Stretches:
    """Long sequences cut into stretches, longest first."""

    order: np.ndarray  # where each token of the stretches stands among those of the whole sequences
    sizes: np.ndarray
    texts: list[np.ndarray]  # the first stretch of every sequence, the second of each that has one, and so on


def _stretches(sizes: np.ndarray) -> Stretches:
    """Cut sequences of falling ``sizes`` after every ``STRETCH_TOKENS`` tokens."""
    part, text = _steps(_live(-(-sizes // STRETCH_TOKENS)))
    length = np.minimum(sizes[text] - part * STRETCH_TOKENS, STRETCH_TOKENS)
    order = np.argsort(-length, kind="stable")
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    step, stretch = _steps(_live(length[order]))
    live = _live(sizes)
    tokens = (np.cumsum(live) - live)[part[order][stretch] * STRETCH_TOKENS + step] + text[order][stretch]
    return Stretches(tokens, length[order], np.split(place, np.flatnonzero(np.diff(part)) + 1))


def _effects(back: np.ndarray, emit: np.ndarray, bounds: list[int]) -> np.ndarray:
    """For each stretch and state before it, in proportion, how likely its tokens are with each state at its end."""
    states = len(back)
    emit /= emit.max(axis=0)  # keeps products in range; only proportions count
    result = np.empty((bounds[1], states, states))
    now = np.repeat(np.eye(states, dtype=np.float32)[:, :, None], bounds[1], axis=2)
    for step, (begin, end) in enumerate(zip(bounds, bounds[1:])):
        if end - begin < now.shape[2]:
            result[end - begin : now.shape[2]] = now[:, :, end - begin :].transpose(2, 0, 1)
        now = back @ now[:, :, : end - begin] if step else now
        now *= emit[:, begin:end]
        if step % 4 == 3:
            now /= now.max(axis=(0, 1))
    result[: now.shape[2]] = now.transpose(2, 0, 1)
    return result


@dataclass
class HiddenMarkovModel:
    """Probabilities of the first state, of the next state, and of every symbol in each state."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # a row per symbol

    def log_likelihood(self, symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of every sequence by the scaled forward recursion.

        Sequence i is ``symbols[first[i]:first[i + 1]]``. All are read side by
        side, the longest ones last on their own.
        """
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        begins, ends = first[:-1][order], np.sort(-sizes)
        result = np.zeros(len(sizes))
        state = np.tile(self.start, (len(sizes), 1))
        for step in range(int(sizes.max(initial=0))):
            live = int(np.searchsorted(ends, -step))
            state = (state[:live] @ self.move if step else state[:live]) * self.emit[symbols[begins[:live] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            result[order[:live]] += np.log10(scale)
        return result

    def expected_counts(self, symbols: np.ndarray, sizes: np.ndarray, emitted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often the states start and follow each other in some sequences; symbol counts are added to ``emitted``.

        ``sizes`` are the lengths of the sequences, longest first. ``symbols``
        has the first symbol of each, then the second of each that has one, and
        so on. All sequences are read side by side, forwards and backwards. The
        stretches of a long one are too: what each does to any state is found
        first, which tells what comes before and after it.
        """
        states = len(self.start)
        stretches = _stretches(sizes) if sizes.max(initial=0) > STRETCH_TOKENS else None
        if stretches:
            symbols, sizes = symbols[stretches.order], stretches.sizes
        symbols = symbols.astype(np.intp)  # once, not for every state
        live = _live(sizes)
        bounds = [0, *np.cumsum(live).tolist()]
        move, back = self.move.astype(np.float32), self.move.T.astype(np.float32).copy()
        emit, state, scale = (np.empty((n, len(symbols)), dtype=np.float32) for n in (states, states, 1))
        for row, shares in enumerate(self.emit.T.astype(np.float32)):
            np.take(shares, symbols, out=emit[row], mode="clip")
        moves, after = np.zeros((states, states)), np.ones((states, 0), dtype=np.float32)
        ahead, last, begun = np.repeat(self.start.astype(np.float32)[:, None], len(sizes), axis=1), None, slice(len(sizes))
        if stretches:
            ahead, last, moves = self._around(stretches, _effects(back, emit, bounds))
            begun = stretches.texts[0]
        for step, (begin, end) in enumerate(zip(bounds, bounds[1:])):
            ahead = back @ now[:, : end - begin] if step else ahead
            ahead *= emit[:, begin:end]
            now = np.divide(ahead, np.add.reduce(ahead, axis=0, out=scale[0, begin:end]), out=state[:, begin:end])
        emit /= scale
        for step in range(len(live) - 1, -1, -1):
            begin, end = bounds[step], bounds[step + 1]
            # Sequences that end here have nothing after them, unless they are stretches.
            goes_on = after.shape[1]
            state[:, begin : begin + goes_on] *= after
            if last is not None and goes_on < end - begin:
                state[:, begin + goes_on : end] *= last[:, goes_on : end - begin]
                emit[:, begin + goes_on : end] *= last[:, goes_on : end - begin]
            if step:
                emit[:, begin : begin + goes_on] *= after
                ahead = emit[:, begin:end]
                moves += state[:, bounds[step - 1] : bounds[step - 1] + end - begin] @ ahead.T
                after = move @ ahead
        for row in range(states):
            emitted[row] += np.bincount(symbols, state[row], emitted.shape[1])
        return state[:, : len(sizes)][:, begun].sum(axis=1, dtype=float), self.move * moves

    def _around(self, stretches: Stretches, effects: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """State shares before each stretch, weights of the states at its end by what follows, and the moves between stretches."""
        before, ends, after = (np.ones((len(effects), len(self.start))) for _ in range(3))
        for at, texts in enumerate(stretches.texts):
            before[texts] = ends[stretches.texts[at - 1][: len(texts)]] @ self.move if at else self.start
            ends[texts] = np.einsum("ns,nst->nt", before[texts], effects[texts])
            ends[texts] /= ends[texts].sum(axis=1, keepdims=True)
        moves = np.zeros_like(self.move)
        for texts, earlier in zip(stretches.texts[:0:-1], stretches.texts[-2::-1]):
            earlier = earlier[: len(texts)]
            follows = np.einsum("nst,nt->ns", effects[texts], after[texts])
            follows /= ((ends[earlier] @ self.move) * follows).sum(axis=1, keepdims=True)
            moves += ends[earlier].T @ follows
            after[earlier] = follows @ self.move.T
        return before.T.astype(np.float32), after.T.astype(np.float32), moves

    def updated(self, started: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> HiddenMarkovModel:
        """The model that fits expected counts, smoothed by the symbol's overall share."""
        shares = (emitted.sum(axis=0) + 0.5) / (emitted.sum() + 0.5 * emitted.shape[1])
        emit = emitted + 100 * shares
        return HiddenMarkovModel(
            (started + 1) / (started + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1, keepdims=True), (emit / emit.sum(axis=1, keepdims=True)).T.copy()
        )


def _side_by_side(texts: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Put texts of like length together, up to ``BLOCK_TOKENS`` tokens or a single text, as ``expected_counts`` reads them."""
    offsets = texts.offsets.to_numpy().astype(np.int64)
    symbols, sizes = texts.flatten().to_numpy(), np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    first, sizes = offsets[:-1][order] - offsets[0], sizes[order]
    ends, at = np.cumsum(sizes), 0
    long = int((sizes > STRETCH_TOKENS).sum())
    while at < len(sizes):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BLOCK_TOKENS, side="right")))
        stop = min(stop, long) if at < long else stop  # only long texts are cut
        length = sizes[at:stop]
        step, row = _steps(_live(length))
        yield symbols[first[at:stop][row] + step], length
        at = stop


def _baum_welch(model: HiddenMarkovModel, encoded: DataFrame) -> HiddenMarkovModel:
    """One round of training over all texts. Counts are added up across partitions, one row per symbol.

    Rows from ``symbols`` on are those of the first state and of the moves from each state.
    """
    states, symbols = len(model.start), len(model.emit)
    names = [f"s{state}" for state in range(states)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, others = np.zeros((states, symbols)), np.zeros((states + 1, states))
        for batch in batches:
            for block, sizes in _side_by_side(_as_lists(batch[0])):
                started, moves = model.expected_counts(block, sizes, totals)
                others += np.vstack([started, moves])
        totals = np.hstack([totals, others.T])
        rows = np.flatnonzero(totals.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(total[rows]) for total in totals)], ["row", *names])

    schema = ", ".join(["row bigint", *(f"{name} double" for name in names)])
    found = encoded.mapInArrow(count, schema).groupBy("row").agg(*(F.sum(name).alias(name) for name in names)).toArrow()
    totals = np.zeros((states, symbols + states + 1))
    totals[:, found["row"].to_numpy()] = [found[name].to_numpy() for name in names]
    return model.updated(totals[:, symbols], totals[:, symbols + 1 :].T, totals[:, :symbols])


def _random_states(symbols: int, states: int) -> HiddenMarkovModel:
    """Seeded random states that tend to stay, from which training starts."""
    random = np.random.default_rng(0)
    move = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(move, 0.9)
    emit = random.gamma(1.0, size=(symbols, states)) + 0.1
    return HiddenMarkovModel(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


def score_texts(
    docs: DataFrame, training: Column, id: str = "doc_id", text: str = "text", states: int = 8, rounds: int = 23
) -> DataFrame:
    """Train on the rows where ``training`` is true and score every text.

    Tokens are the words between ASCII white space, with A-Z as a-z, and an end
    for each text. Frequent words are symbols of the hidden Markov model; a
    rarer word is the symbol of its last letters, times its smoothed share of
    the training words with that symbol. So every text has an exact
    probability, unseen words included.

    Returns ``id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed
    single-word counts) and ``score`` (log10 probability by the model). Null
    texts count as empty, which is one end token. A null ``training`` is false.
    Repeated rows each get a row. Without training rows every token is unknown.

    Training starts from seeded random states. All ``rounds`` of Baum-Welch
    training and all counts cover every training text as a whole.
    """
    rows = docs.select(F.col(id).alias("id"), F.coalesce(training, F.lit(False)).alias("training"), F.col(text).alias("text"))
    counts = stored(token_counts(rows.where("training"), "text"))
    vocabulary = build_vocabulary(counts)

    @F.arrow_udf(ENCODED)
    def encode(texts: pa.Array) -> pa.Array:
        return _encode(vocabulary, texts)

    encoded = rows.select("id", "training", F.xxhash64("id", "text").alias("row"), encode(F.col("text")).alias("e"))
    encoded = stored(encoded.select("id", "training", "row", "e.*"))
    trained = encoded.where("training").select("symbols")
    model = _random_states(vocabulary.size, states)
    for _ in range(rounds):
        model = _baum_welch(model, trained)

    @F.arrow_udf("double")
    def likelihood(symbols: pa.Array) -> pa.Array:
        texts = _as_lists(symbols)
        return pa.array(model.log_likelihood(texts.flatten().to_numpy(), texts.offsets.to_numpy().astype(np.int64)))

    # Rows that are equal have the same key here; a mean over their words is the mean over each.
    rare = encoded.select("row", F.explode("rare").alias("key"))
    seen = counts.where(F.col("n") < vocabulary.tokens * KNOWN_SHARE)
    looked_up = rare.join(seen, "key", "left").groupBy("row").agg(
        F.avg(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("log"), F.avg(F.col("n").isNotNull().cast("double")).alias("share")
    )
    n_rare = F.size("rare")
    rare_counts = F.coalesce(F.col("log") * n_rare, F.lit(0.0))
    scale = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.types + 1)))
    scored = encoded.select("*", likelihood(F.col("symbols")).alias("path")).drop("symbols").join(looked_up, "row", "left")
    return scored.select(
        "id", "training", "n_tokens",
        (F.col("n_known") + F.coalesce(F.round(F.col("share") * n_rare), F.lit(0)).cast("bigint")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        (F.col("counts") + rare_counts - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("path") + F.col("class_counts") + rare_counts - F.col("class_scale")).alias("score"),
    )
