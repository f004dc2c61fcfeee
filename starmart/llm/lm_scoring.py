"""Scoring texts with a language model that mixes context predictors.

The model reads a text in order, token by token and bit by bit, in two parts:

* First the token's class, given the words before it.  Each frequent token is a
  class of its own; other tokens belong to the class of their first byte.
* Then, for other tokens, the spelling, given that first byte.

For each bit, several predictors look up how often it was 0 or 1 in the same
context.  Contexts of a class are all texts, the word before and the two words
before; contexts of a spelling are the last one, two or four bytes of the token,
and all of them.  A mixer adds their log odds with weights that a gate picks by
how much the longest known context has been seen, and a last stage corrects the
mixed odds by what really followed such odds before.  Mixer and correction learn
online, bit after bit.

Spark gathers the distinct tokens, and which class followed which context, from
all training texts.  Every distinct token is spelled once, and every class is
valued once after each context; texts then add up these values in their order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, compress, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .storage import stored
from .words import spaced_words

#: Ends every text and is counted as a token; no token can contain it.
END = b"\n"
#: Bytes that a context looks back; the last context has the whole token so far.
ORDERS = (1, 2, 4)
CONTEXTS = len(ORDERS) + 1
SLOT_BITS = 22
#: Log odds of the correction stage's columns.
KNOTS = np.linspace(-8, 8, 17)
_LOWEST, _STEPS = np.float32(KNOTS[0]), np.float32(1 / (KNOTS[1] - KNOTS[0]))
#: Steps of how often the longest known context was seen: below 3, 15, 63, ...
LEVELS = 6
GATES = (CONTEXTS + 1) * LEVELS
#: Classes of tokens: the most frequent ones, the end first, and 256 first bytes.
CLASS_BITS = 10
CLASSES = 1 << CLASS_BITS
FREQUENT = CLASSES - 256
#: Pairs of neighbouring classes that are contexts of their own, at most, and
#: how often training texts must have them.
PAIRS, PAIR_SEEN = 3 * CLASSES, 256
_PRIOR = 0.1
_CHUNK = 1 << 10
_PIECES, _PARAMETERS = "piece int, sums binary", "at int, value double, total double"
_NODES = 256
# odd multipliers that spread contexts over the count table
_CONTEXT, _ORDER, _NODE = np.uint64(0x9E3779B97F4A7C15), 0xC2B2AE3D27D4EB4F, np.uint64(0x165667B19E3779F9)


def spelled(tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``tokens``, each token closed by a space; the hashed
    contexts of every byte, one row per order; and every byte's token."""
    symbols = np.frombuffer(b" ".join(tokens) + b" ", dtype=np.uint8)
    lengths = np.fromiter(map(len, tokens), dtype=np.int64, count=len(tokens)) + 1
    token = np.repeat(np.arange(len(tokens)), lengths)
    place = np.arange(len(symbols)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    wide, code, contexts = symbols.astype(np.uint64), np.zeros(len(symbols), dtype=np.uint64), []
    for back in range(1, max(ORDERS) + 1):
        before = np.zeros_like(code)
        before[back:] = wide[:-back]
        code |= np.where(place >= back, before, 0) << np.uint64(8 * (back - 1))
        if back in ORDERS:
            contexts.append((code * _CONTEXT) ^ np.uint64(back * _ORDER % 2**64))
    powers = np.cumprod(np.full(lengths.max(), _NODE))
    sums = np.concatenate([[np.uint64(0)], np.cumsum((wide + np.uint64(1)) * powers[place])])
    contexts.append((sums[:-1] - sums[np.arange(len(symbols)) - place]) * _CONTEXT)
    return symbols, np.array(contexts), token


def bits(symbols: np.ndarray, contexts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight bits: the bits before it in the byte, the bit,
    and its slots in the count table, one row per order."""
    for i in range(8):
        node = (np.int64(1) << i) | (symbols.astype(np.int64) >> (8 - i))
        bit = (symbols >> np.uint8(7 - i)) & np.uint8(1)
        mixed = (contexts + node.astype(np.uint64) * _NODE) * _CONTEXT
        yield node, bit, (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _log_odds(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    return np.log((ones + np.float32(_PRIOR)) / (zeros + np.float32(_PRIOR)))


def _level(seen: np.ndarray) -> np.ndarray:
    """The step of :data:`LEVELS` that a context seen so often belongs to."""
    return np.minimum(np.log2(seen + 1) / 2, LEVELS - 1).astype(np.int64)


class Mixer:
    """Mixes the predictors' odds and corrects the result, learning online."""

    def __init__(self, counts: np.ndarray | None, parameters: np.ndarray | None = None):
        self.counts = counts
        size = GATES * (CONTEXTS + 1)
        if parameters is None:
            start = np.full((CONTEXTS + 1, GATES), 1.0 / CONTEXTS)
            start[-1] = 0.0
            parameters = np.concatenate([start.ravel(), np.tile(1 / (1 + np.exp(-KNOTS)), _NODES)])
        self.parameters = parameters.copy()
        self.weights = self.parameters[:size].reshape(-1, GATES)
        self.curvature = np.full((CONTEXTS + 1, GATES), 100.0)
        self.correction = self.parameters[size:].reshape(_NODES, len(KNOTS))
        self.mass = np.full(self.correction.shape, 50.0)

    @cached_property
    def known(self) -> tuple[np.ndarray, np.ndarray]:
        """For every slot: its log odds, which are 0 only if it was never
        seen, and its step of :data:`LEVELS`."""
        zeros, ones = self.counts
        odds, seen = _log_odds(zeros, ones), zeros + ones
        odds[(odds == 0) & (seen > 0)] = 1e-30
        return odds, _level(seen).astype(np.int8)

    def mix(self, node: np.ndarray | int, odds: np.ndarray, gate: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of a 1 as mixed from ``odds`` and after correction, and
        the cell of the correction that is nearest."""
        weights = self.weights.astype(np.float32)
        mixed = weights[-1].take(gate)
        for row, by_gate in zip(odds[:-1], weights):
            mixed += by_gate.take(gate) * row
        mixed = np.clip(mixed, -7.999, 7.999)
        plain = 1 / (1 + np.exp(-mixed))
        at = (mixed - _LOWEST) * _STEPS
        column = at.astype(np.int32)
        share = at - column
        cell, correction = node * len(KNOTS) + column, self.correction.astype(np.float32).ravel()
        below = correction.take(cell)
        corrected = below + (correction.take(cell + 1) - below) * share
        return plain, np.clip((plain + corrected) / 2, 1e-5, 1 - 1e-5), cell + (share > 0.5)

    def code(self, tokens: list[bytes], times: np.ndarray | None = None) -> np.ndarray:
        """log2 probability of every token.  With ``times``, the tokens'
        counts, also learn from them; each is then predicted as if it had
        been seen once less, like a text that is still unknown."""
        chance, token = self.byte_chances(tokens, times)
        return np.bincount(token, weights=np.log2(chance), minlength=len(tokens))

    def byte_chances(self, tokens: list[bytes], times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """As :meth:`code`, but the probability of every byte, and its token."""
        symbols, contexts, token = spelled(tokens)
        chance, every = np.ones(len(symbols)), np.arange(len(symbols))
        weight = None if times is None else times[token].astype(np.float64)
        for node, bit, slots in bits(symbols, contexts):
            odds = np.ones((CONTEXTS + 1, len(symbols)), dtype=np.float32)
            if weight is None:
                log_odds, steps = self.known
                odds[:-1] = log_odds.take(slots)
                known = (odds[:-1] != 0).sum(axis=0)
                level = steps.take(slots[np.maximum(known - 1, 0), every])
            else:
                zeros = np.maximum(self.counts[0].take(slots) - (bit == 0), 0)
                ones = np.maximum(self.counts[1].take(slots) - bit, 0)
                odds[:-1], seen = _log_odds(zeros, ones), zeros + ones
                known = (seen > 0).sum(axis=0)
                level = _level(seen[np.maximum(known - 1, 0), every])
            gate = known * LEVELS + level
            plain, one, cell = self.mix(node, odds, gate)
            chance *= np.where(bit, one, 1 - one)
            if weight is not None:
                self._learn(gate, odds, plain, cell, bit, weight)
        return chance, token

    def follow(self, masses: np.ndarray, seen: list[np.ndarray], times: np.ndarray | None = None) -> np.ndarray:
        """log2 probability of every class after some contexts, one row each.

        ``masses`` are the classes' probabilities by spelling; ``seen`` tells
        how often each class came in all texts, after the last word and after
        the last two.  With ``times``, how often it came in just these
        contexts, also learn, as in :meth:`code`.
        """
        chance = np.ones((len(seen[-1]), 1))
        for depth in range(CLASS_BITS):
            halves = lambda counts: counts.reshape(len(counts), 1 << depth, 2, -1).sum(axis=3)
            shape = (len(chance), 1 << depth, 2)
            by_spelling = np.log(halves(masses[None]))
            by_spelling = np.broadcast_to(by_spelling[..., 1] - by_spelling[..., 0], shape[:2])
            counts = [np.broadcast_to(halves(each), shape) for each in seen]
            if times is not None:
                # zeros and ones in one step, or the correction would follow the last
                row, at, bit = np.nonzero(halves(times))
                less = [np.maximum(each[row, at] - (np.arange(2) == bit[:, None]), 0) for each in counts]
                odds, gate = self._class_odds(by_spelling[row, at], less)
                plain, _, cell = self.mix(depth, odds, gate)
                self._learn(gate, odds, plain, cell, bit, halves(times)[row, at, bit].astype(np.float64))
            odds, gate = self._class_odds(by_spelling.ravel(), [each.reshape(-1, 2) for each in counts])
            one = self.mix(depth, odds, gate)[1].reshape(chance.shape).astype(np.float64)
            chance = np.stack([chance * (1 - one), chance * one], axis=2).reshape(len(chance), -1)
        return np.log2(chance)

    @staticmethod
    def _class_odds(by_spelling: np.ndarray, counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        odds = np.ones((CONTEXTS + 1, len(by_spelling)), dtype=np.float32)
        odds[0] = by_spelling
        known, level = np.ones(len(by_spelling), dtype=np.int64), np.zeros(len(by_spelling), dtype=np.int64)
        for row, each in enumerate(counts, 1):
            odds[row], seen = _log_odds(each[:, 0], each[:, 1]), each.sum(axis=1)
            known += seen > 0
            level = np.where(seen > 0, _level(seen), level)
        return odds, known * LEVELS + level

    def _learn(self, gate, odds, plain, cell, bit, weight) -> None:
        """One step: each weight moves by its gradient over the curvature
        gathered so far, so steps get smaller as more has been seen.  All weights
        move at once for much the same error, so each takes its share only."""
        error, bend = (bit - plain) * weight, plain * (1 - plain) * weight
        for i, row in enumerate(odds):
            self.curvature[i] += np.bincount(gate, weights=bend * row * row, minlength=GATES)
            pull = np.bincount(gate, weights=error * row, minlength=GATES)
            self.weights[i] += pull / (len(odds) * self.curvature[i])
        size = self.correction.size
        mass = np.bincount(cell, weights=weight, minlength=size).reshape(self.correction.shape)
        hits = np.bincount(cell, weights=weight * bit, minlength=size).reshape(self.correction.shape)
        self.mass += mass
        self.correction += (hits - mass * self.correction) / self.mass


def _portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), _CHUNK):
            yield batch.iloc[at:at + _CHUNK]


def token_counts(docs: DataFrame, training: Column, open_tokens: int = 300_000) -> DataFrame:
    """Distinct tokens of ``docs``: token, seen (in all texts) and count (in
    texts where ``training`` holds).  Tasks add up what they read first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        trained: Counter = Counter()

        def table() -> pd.DataFrame:
            return pd.DataFrame({"token": list(seen), "seen": list(seen.values()), "count": [trained[t] for t in seen]})

        for batch in batches:
            for text, learn in zip(batch["text"], batch["learn"]):
                tokens = [*spaced_words(text), END]
                seen.update(tokens)
                if learn:
                    trained.update(tokens)
                if len(seen) > open_tokens:
                    yield table()
                    seen.clear()
                    trained.clear()
        yield table()

    parts = docs.select("text", training.alias("learn")).mapInPandas(count, "token binary, seen long, count long")
    return parts.groupBy("token").agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))


def _added(parts: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """The table of ``shape`` whose rows are the sums of ``parts`` (piece, sums)."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, sums in zip(batch["piece"], batch["sums"]):
                totals[piece] = totals.get(piece, 0.0) + np.frombuffer(sums, "<f4").astype(np.float64)
        rows = [(i, total.astype("<f4").tobytes()) for i, total in totals.items()]
        yield pd.DataFrame(rows, columns=["piece", "sums"])

    result = np.zeros(shape, dtype=np.float32)
    for row in parts.repartition("piece").mapInPandas(add, _PIECES).collect():
        result[row["piece"]] = np.frombuffer(row["sums"], "<f4")
    return result


def _pieces(table: np.ndarray) -> pd.DataFrame:
    rows = [(i, part.astype("<f4").tobytes()) for i, part in enumerate(table) if part.any()]
    return pd.DataFrame(rows, columns=["piece", "sums"])


def context_counts(tokens: DataFrame) -> np.ndarray:
    """How often 0 and 1 followed each hashed context: two rows of fixed
    length, added up by Spark from the counts of all training tokens."""
    shape = 64, (2 << SLOT_BITS) // 64

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(2 << SLOT_BITS)
        for part in _portions(batches):
            symbols, contexts, token = spelled(part["token"].tolist())
            times = np.tile(part["count"].to_numpy(np.float64)[token], CONTEXTS)
            for _, bit, slots in bits(symbols, contexts):
                np.add.at(total, (slots + (bit.astype(np.int64) << SLOT_BITS)).ravel(), times)
        yield _pieces(total.reshape(shape))

    return _added(tokens.mapInPandas(count, _PIECES), shape).reshape(2, -1)


def _learned(mixer: Mixer, total: float) -> Iterator[pd.DataFrame]:
    if total:
        yield pd.DataFrame({"at": range(len(mixer.parameters)), "value": mixer.parameters * total, "total": total})


def _averaged(parts: DataFrame) -> np.ndarray:
    """Parameters learned by several tasks, averaged with their totals as weight."""
    parameters = Mixer(None).parameters
    for row in parts.groupBy("at").agg((F.sum("value") / F.sum("total")).alias("value")).collect():
        parameters[row["at"]] = row["value"]
    return parameters


def mixer_parameters(tokens: DataFrame, counts) -> np.ndarray:
    """Parameters that every task learns online from its part of the training
    tokens, averaged with the number of tokens in each part as weight."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, total = Mixer(counts.value), 0
        for part in _portions(batches):
            mixer.code(part["token"].tolist(), part["count"].to_numpy())
            total += int(part["count"].sum())
        yield from _learned(mixer, total)

    return _averaged(tokens.mapInPandas(learn, _PARAMETERS))


def class_masses(mixer: Mixer, frequent: list[bytes]) -> np.ndarray:
    """Probability by spelling of every class, if ``frequent`` are the tokens
    with a class of their own."""
    own = np.exp2(mixer.code(frequent))
    first = mixer.byte_chances([bytes([i]) for i in range(256)])[0][::2]
    taken = np.bincount([token[0] for token in frequent], weights=own, minlength=256)
    masses = np.full(CLASSES, 1e-12)
    masses[:len(own)] = own
    masses[FREQUENT:] = np.maximum(first - taken, first * 1e-9)
    return masses


def contexts_of(classes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The longest known context of every token, in texts that follow each
    other and close with class 0: the two classes before it if ``pairs`` has a
    number for them, else the class before it.  Texts start after class 0."""
    last = np.concatenate([[0], classes[:-1]])
    before = np.where(last == 0, 0, np.concatenate([[0], last[:-1]]))
    pair = pairs.take(before * CLASSES + last)
    return np.where(pair > 0, pair, last)


def following_counts(texts: DataFrame, classes: dict[bytes, int], pairs: np.ndarray) -> np.ndarray:
    """How often each class followed each context in ``texts``, one row per
    context, added up by Spark."""
    shape = CLASSES + int((pairs > 0).sum()), CLASSES
    shared = texts.sparkSession.sparkContext.broadcast((classes, pairs))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (known, pairs), total = shared.value, np.zeros(shape, dtype=np.int32)
        get = known.get
        for part in _portions(batches):
            found = [[get(word, FREQUENT + word[0]) for word in spaced_words(text)] + [0] for text in part["text"]]
            stream = np.fromiter(chain.from_iterable(found), dtype=np.int64)
            np.add.at(total.reshape(-1), contexts_of(stream, pairs) * CLASSES + stream, 1)
        yield _pieces(total)

    return _added(texts.select("text").mapInPandas(count, _PIECES), shape)


def frequent_pairs(counts: np.ndarray) -> np.ndarray:
    """Numbers from :data:`CLASSES` on for the most frequent pairs of
    neighbouring classes, 0 for the others."""
    # what follows an end is the next text
    seen = np.where(np.arange(CLASSES) == 0, 0, counts).ravel()
    most = np.argsort(-seen, kind="stable")[:PAIRS]
    most = most[seen[most] >= PAIR_SEEN]
    pairs = np.zeros(CLASSES * CLASSES, dtype=np.int16)
    pairs[most] = CLASSES + np.arange(len(most))
    return pairs


def following_values(spark: SparkSession, counts: np.ndarray, pairs: np.ndarray, masses: np.ndarray) -> np.ndarray:
    """log2 probability of every class after every context.  Tasks share the
    contexts, both to learn the mixer's parameters and to value the classes."""
    last = np.arange(len(counts))
    last[pairs[pairs > 0]] = np.flatnonzero(pairs) % CLASSES
    shared = spark.sparkContext.broadcast((counts, last))

    def portions(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, list[np.ndarray], np.ndarray]]:
        counts, last = shared.value
        after = np.zeros((CLASSES, CLASSES), dtype=np.float32)
        np.add.at(after, last, counts)
        every = counts.sum(axis=0, dtype=np.float64)[None]
        for batch in batches:
            for at in range(0, len(batch), 16):
                rows = batch["id"].to_numpy()[at:at + 16]
                yield rows, [every, after[last[rows]], counts[rows] * (rows >= CLASSES)[:, None]], counts[rows]

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, total = Mixer(None), 0.0
        for _, seen, times in portions(batches):
            mixer.follow(masses, seen, times)
            total += float(times.sum())
        yield from _learned(mixer, total)

    # neighbouring contexts are about as frequent, so tasks take every 16th
    contexts = spark.range(16).select(F.explode(F.sequence("id", F.lit(len(counts) - 1), F.lit(16))).alias("id"))
    parameters = _averaged(contexts.mapInPandas(learn, _PARAMETERS))

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = Mixer(None, parameters)
        for rows, seen, _ in portions(batches):
            values = mixer.follow(masses, seen).astype("<f4")
            yield pd.DataFrame({"piece": rows, "sums": [row.tobytes() for row in values]})

    result = np.zeros(counts.shape, dtype=np.float32)
    for row in contexts.mapInPandas(value, _PIECES).collect():
        result[row["piece"]] = np.frombuffer(row["sums"], "<f4")
    return result


def score_texts(docs: DataFrame, training: Column, frequent: int = 1 << 16) -> DataFrame:
    """Score the texts of ``docs`` (doc_id, text), learning from those rows
    where ``training`` holds.

    Returns per row: doc_id, n_tokens (words and one end), n_known (tokens
    that training texts have), train_tokens, base_score (log10 probability
    from add-one token frequencies), score (log10 probability from the mixing
    model) and bits_per_byte.  Null texts count as empty.

    At most ``frequent`` tokens can each make up 1 / ``frequent`` of the
    corpus.  Tasks add up the values of these by themselves; only the other
    tokens of a text are shuffled to find their values.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("learn"))
    tokens = stored(token_counts(docs, F.col("learn")), "tokens")
    trained = tokens.where(F.col("count") > 0)
    total, distinct, seen = tokens.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0), F.coalesce(F.sum("seen"), F.lit(0))
    ).first()
    most = trained.where(F.col("token") != END).orderBy(F.desc("count"), "token").limit(FREQUENT - 1).collect()
    classes = {END: 0} | {bytes(row["token"]): i for i, row in enumerate(most, 1)}

    counts = spark.sparkContext.broadcast(context_counts(trained))
    parameters = mixer_parameters(trained, counts)
    masses = class_masses(Mixer(counts.value, parameters), list(classes))

    texts = docs.where("learn")
    pairs = frequent_pairs(following_counts(texts, classes, np.zeros(CLASSES * CLASSES, dtype=np.int16)))
    following = following_values(spark, following_counts(texts, classes, pairs), pairs, masses)

    def value(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer = Mixer(counts.value, parameters)
        for part in _portions(batches):
            tokens = part["token"].tolist()
            own = np.array([classes.get(token, FREQUENT + token[0]) for token in tokens])
            log2 = np.where(own < FREQUENT, 0.0, mixer.code(tokens) - np.log2(masses[own]))
            yield part.assign(log2=log2, own=own)

    valued = stored(tokens.mapInPandas(value, "token binary, seen long, count long, log2 double, own int"), "tokens")
    is_common = (F.col("seen") * frequent >= seen) | (F.col("own") < FREQUENT)
    common = valued.where(is_common).toPandas()
    # codes of other tokens are negative and stand for their first byte
    values = np.zeros((3, 256 + len(common)))
    values[:, 256:] = common["count"] > 0, np.log10(common["count"] + 1), common["log2"]
    own = np.concatenate([FREQUENT + np.arange(255, -1, -1), common["own"].to_numpy(np.int64)])
    codes = {bytes(token): i for i, token in enumerate(common["token"])}
    shared = spark.sparkContext.broadcast((codes, values, own, pairs, following))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, values, own, pairs, following = shared.value
        get = codes.get
        for batch in chain.from_iterable((b.slice(at, _CHUNK) for at in range(0, len(b), _CHUNK)) for b in batches):
            words = [[*spaced_words(text), END] for text in batch["text"].to_pylist()]
            lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
            code = np.fromiter((get(w, ~w[0]) for w in chain.from_iterable(words)), dtype=np.int64, count=lengths.sum())
            doc, stream = np.repeat(np.arange(len(words)), lengths), own[code + 256]
            known, base, log2 = (np.bincount(doc, weights=row[code + 256], minlength=len(words)) for row in values)
            log2 += np.bincount(doc, weights=following.take(contexts_of(stream, pairs) * CLASSES + stream), minlength=len(words))
            # a space cannot be part of a token: these rows find no other
            tokens, times, sizes = [b" %d" % digest for digest in batch["hash"].to_pylist()], [0] * len(words), []
            rest, ends = iter(compress(chain.from_iterable(words), code < 0)), np.bincount(doc[code < 0], minlength=len(words))
            for size in ends.tolist():
                found = Counter(islice(rest, size))
                tokens += found
                times += found.values()
                sizes.append(len(found))
            row = np.concatenate([np.arange(len(words)), np.repeat(np.arange(len(words)), sizes)])
            once = lambda each: np.concatenate([each, np.zeros(len(row) - len(words), dtype=each.dtype)])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"].take(pa.array(row)),
                "hash": batch["hash"].take(pa.array(row)),
                "token": pa.array(tokens, pa.binary()),
                "times": pa.array(times, pa.int64()),
                "rows": once(np.ones(len(words), dtype=np.int64)),
                "n_tokens": once(lengths),
                "n_bytes": once(batch["size"].to_numpy().astype(np.int64) + 1),
                "n_known": once(known.astype(np.int64)),
                "base": once(base),
                "log2": once(log2),
            })

    id_type = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("hash"), F.octet_length("text").alias("size"))
    parts = hashed.mapInArrow(
        add,
        f"doc_id {id_type}, hash long, token binary, times long, rows long, n_tokens long, n_bytes long, "
        "n_known long, base double, log2 double",
    )
    other = valued.where(~is_common).select("token", "count", F.col("log2").alias("token_log2"))
    count = F.coalesce("count", F.lit(0))
    summed = parts.join(other, "token", "left").groupBy("doc_id", "hash").agg(
        F.sum("rows").alias("rows"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_bytes").alias("n_bytes"),
        F.sum(F.col("n_known") + F.when(count > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * F.log10(count + 1)).alias("base"),
        F.sum(F.col("log2") + F.col("times") * F.coalesce("token_log2", F.lit(0.0))).alias("log2"),
    )
    # rows that repeat both doc_id and text were added up together
    each = lambda name: F.col(name) / F.col("rows")
    return summed.select(
        "doc_id",
        each("n_tokens").cast("long").alias("n_tokens"),
        each("n_known").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (each("base") - each("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (each("log2") * float(np.log10(2))).alias("score"),
        (-F.col("log2") / F.col("n_bytes")).alias("bits_per_byte"),
        F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("copy"),
    ).drop("copy")
