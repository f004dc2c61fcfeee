"""Language identification by cross-parsing entropy.

A bounded sample of labelled text per language becomes a suffix automaton.
A text is then parsed greedily into the longest phrases that occur in that
sample; text of the same language needs few, long phrases.  The number of
phrases times the cost of pointing into the sample (log2 of its length), per
character, estimates the cross entropy, and the lowest estimate wins.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .storage import built_once

UNDETERMINED = "und"

_GAPS = re.compile(r"[\W\d_]+")
_RESULT = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def normalised(text: str) -> str:
    """Lower case, with one space for every run of other characters than letters."""
    return " " + _GAPS.sub(" ", text.lower()).strip() + " "


def suffix_automaton(text: str) -> dict:
    """Start state of the suffix automaton of ``text``.

    A state is a dict from character to the next state; a string occurs in
    ``text`` exactly if its characters lead from state to state.
    """
    states, links, lengths = [{}], [-1], [0]
    last = 0
    for ch in text:
        new = len(states)
        states.append({})
        links.append(0)
        lengths.append(lengths[last] + 1)
        at = last
        while at != -1 and ch not in states[at]:
            states[at][ch] = new
            at = links[at]
        if at != -1:
            target = states[at][ch]
            if lengths[target] != lengths[at] + 1:
                clone = len(states)
                states.append(dict(states[target]))
                links.append(links[target])
                lengths.append(lengths[at] + 1)
                links[target] = clone
                while at != -1 and states[at].get(ch) == target:
                    states[at][ch] = clone
                    at = links[at]
                target = clone
            links[new] = target
        last = new
    for state in states:
        for ch, target in state.items():
            state[ch] = states[target]
    return states[0]


def phrase_count(start: dict, text: str) -> int:
    """Phrases in the greedy longest-match parse of ``text``; a character
    that the sample lacks is a phrase of its own."""
    state, phrases = start, 0
    for ch in text:
        following = state.get(ch)
        if following is None:
            if state is not start:
                phrases += 1
            following = start.get(ch)
            if following is None:
                phrases += 1
                following = start
        state = following
    return phrases + (state is not start)


def sample_texts(labelled: DataFrame, pieces_per_language: int = 75, piece_chars: int = 800) -> dict[str, str]:
    """Sample text per language from ``labelled`` (text, lang).

    Every text is divided into pieces of ``piece_chars`` characters.  Of these,
    wherever they stand, about ``pieces_per_language`` different ones are chosen
    by hash for each language, so the result is bounded however large the
    input is.
    """
    known = labelled.where((F.char_length("text") > 0) & F.col("lang").isNotNull()).select(
        "lang", "text", F.xxhash64("text").alias("h"), F.ceil(F.char_length("text") / piece_chars).cast("int").alias("pieces")
    )
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.sum("pieces").alias("n")).collect()}
    if not sizes:
        return {}
    limit = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, pieces_per_language / n * 2.0**53)])
    drawn = F.filter(
        F.sequence(F.lit(0), F.col("pieces") - 1),
        lambda i: F.shiftrightunsigned(F.xxhash64("h", i), 11) < limit[F.col("lang")],
    )
    chosen = (
        known.select("lang", "text", "h", F.explode(drawn).alias("i"))
        .groupBy("lang", "h", "i")
        .agg(F.min(F.substring("text", F.col("i") * piece_chars + 1, F.lit(piece_chars))).alias("piece"))
    )
    pieces: dict[str, list[str]] = {lang: [] for lang in sizes}
    for row in chosen.orderBy("lang", "h", "i").collect():
        pieces[row["lang"]].append(normalised(row["piece"]))
    return {lang: "".join(found) for lang, found in sorted(pieces.items()) if found}


def automata(samples: dict[str, str]) -> list:
    """Language, automaton and cost of a phrase for every sample."""
    return [(lang, suffix_automaton(text), math.log2(len(text) + 1)) for lang, text in samples.items()]


def identify(text: str | None, known: list) -> tuple[str, float]:
    """The language with the lowest cross entropy and its relative margin
    over the next best (1 where only one language is known)."""
    clean = normalised(text or "")
    if not known or not any(map(str.isalpha, clean)):
        return UNDETERMINED, 0.0
    ranked = sorted((phrase_count(start, clean) * cost, lang) for lang, start, cost in known)
    margin = 1.0 - ranked[0][0] / ranked[1][0] if len(ranked) > 1 else 1.0
    return ranked[0][1], margin


def language(spark: SparkSession, samples: dict[str, str]) -> Callable[[Column], Column]:
    """A function from a text column to a column struct(lang, score).

    Null texts and texts without a letter give ``und`` with score 0, as does
    everything when ``samples`` is empty.  Equal estimates go to the language
    that sorts first.
    """
    known = built_once(spark, samples, automata)
    # so marked, Spark does not parse a text once more for a filter on its language
    return F.udf(lambda text: identify(text, known()), _RESULT).asNondeterministic()
