"""Language of whole texts, and of the spans of texts that mix languages.

For each language, training counts hashed four-byte sequences of lower-case
text and the scripts that its letters belong to. In a text, every word gets a
score for each language: the log likelihood of the sequences that start in it.
The script of the word rules out languages that are not written in it. The
Viterbi algorithm then labels the words, with a penalty for each switch, so that
single ambiguous words don't break a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import byte_grams, encoded, joined_bytes, pieces, span_sums

BITS = 15
#: What a change of language between two words costs, in natural log units.
SWITCH = 12.0
#: A script belongs to a language if it holds this share of its letters.
SCRIPT_SHARE = 0.01
#: First code points of the scripts told apart, and from where on other characters follow.
SCRIPTS = {
    "Latin": (0x41, 0x250), "Greek": (0x370, 0x400), "Cyrillic": (0x400, 0x530), "Armenian": (0x530, 0x590),
    "Hebrew": (0x590, 0x600), "Arabic": (0x600, 0x780), "Indic": (0x900, 0xE00), "Thai": (0xE00, 0xE80),
    "Georgian": (0x10A0, 0x1100), "Hangul": (0x1100, 0x1200), "Ethiopic": (0x1200, 0x13A0), "Kana": (0x3040, 0x3100),
    "Han": (0x3400, 0xA000), "Hangul syllables": (0xAC00, 0xD7B0),
}
OTHER = len(SCRIPTS)


@dataclass(frozen=True)
class Model:
    """languages; logs: log likelihood of each hash by language; scripts: whether a language is written in a script."""

    languages: list[str]
    logs: np.ndarray
    scripts: np.ndarray


def _words(texts: pd.Series):
    """Bytes of lower-case texts, the start and end of each word and the number of words of each text."""
    data, starts, ends = joined_bytes(encoded(t.lower()) if t else b"" for t in texts)
    inside = data > 32
    edges = np.diff(inside.astype(np.int8), prepend=0, append=0)
    first, last = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    return data, first, last, np.searchsorted(first, ends) - np.searchsorted(first, starts)


def _scripts(data: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The script of the first letter in each word, by the code point that its UTF-8 bytes hold."""
    # The gap behind the last text lets every character be read in full.
    letter = (data >= 0x80) | ((data >= 97) & (data <= 122))
    nearest = np.where(letter & ((data < 0x80) | (data >= 0xC2)), np.arange(len(data)), len(data) - 1)
    at = np.minimum.accumulate(nearest[::-1])[::-1][first] if len(first) else first
    b = [data[np.minimum(at + k, len(data) - 1)].astype(np.int64) for k in range(3)]
    point = np.where(b[0] < 0x80, b[0], np.where(b[0] < 0xE0, (b[0] & 31) << 6 | b[1] & 63, (b[0] & 15) << 12 | (b[1] & 63) << 6 | b[2] & 63))
    point = np.where(b[0] >= 0xF0, 0x20000, point)
    script = np.full(len(first), OTHER)
    for k, (low, high) in enumerate(SCRIPTS.values()):
        script[(point >= low) & (point < high)] = k
    return script


def _counts(frames) -> Iterator[pd.DataFrame]:
    """How often each hash (script: -1 - script) occurs in each language, over a partition."""
    grams: dict[str, np.ndarray] = {}
    for part in pieces(frames, "text"):
        for lang, texts in part.groupby("lang")["text"]:
            data, first, last, _ = _words(texts)
            total = grams.setdefault(lang, np.zeros(2**BITS + OTHER + 1, np.int64))
            hashes = byte_grams(data, 4, BITS)
            total[: 2**BITS] += np.bincount(hashes[data[: len(hashes)] > 32], minlength=2**BITS)
            total[2**BITS :] += np.bincount(_scripts(data, first), minlength=OTHER + 1)
    for lang, total in grams.items():
        keys = np.flatnonzero(total)
        yield pd.DataFrame({"lang": lang, "key": keys, "count": total[keys]})


def train(documents: DataFrame) -> Model:
    """Learn from all rows of `documents`(text, lang) that have both.

    The driver gets at most 2**15 counts for each language.
    """
    rows = documents.select("lang", "text").where("lang is not null and text is not null")
    counts = rows.mapInPandas(_counts, "lang string, key long, count long").groupBy("lang", "key").agg(F.sum("count").alias("count")).toPandas()
    if counts.empty:
        return Model([], np.zeros((0, 2**BITS), np.float32), np.zeros((0, OTHER + 1), bool))
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), 2**BITS + OTHER + 1))
    table[np.searchsorted(languages, counts["lang"]), counts["key"]] = counts["count"]
    grams, scripts = table[:, : 2**BITS], table[:, 2**BITS :]
    logs = np.log((grams + 0.5) / (grams.sum(axis=1, keepdims=True) + 0.5 * 2**BITS))
    written = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(axis=1, keepdims=True), 1)
    return Model(languages, logs.astype(np.float32), written)


def best_path(scores: np.ndarray, counts: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word on the most likely path through each text.

    scores: words by languages, text after text; counts: words of each text.
    All texts step forward together, so the number of steps is that of the longest.
    """
    order = np.argsort(-counts, kind="stable")
    starts = (counts.cumsum() - counts)[order]
    alive = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
    back = np.zeros(scores.shape, np.int16)
    own = np.arange(scores.shape[1], dtype=np.int16)
    total = np.zeros((len(counts), scores.shape[1]))
    for step, n in enumerate(alive):
        now, at = total[:n], starts[:n] + step
        top = now.argmax(axis=1)
        jump = now[np.arange(n), top][:, None] - switch
        stay = now >= jump
        back[at] = np.where(stay, own, top[:, None])
        total[:n] = np.where(stay, now, jump) + scores[at]
    path = np.zeros(len(scores), np.int16)
    label = total.argmax(axis=1)
    for step in range(len(alive) - 1, -1, -1):
        at = starts[: alive[step]] + step
        path[at] = label[: alive[step]]
        label[: alive[step]] = back[at, path[at]]
    return path


def label_words(model: Model, texts: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The language of each word, its size in bytes, and the number of words of each text."""
    data, first, last, counts = _words(texts)
    hashes = byte_grams(data, 4, BITS)
    last = np.minimum(last, len(hashes))
    scores = np.stack([span_sums(row[hashes], first, last) for row in model.logs], 1) if len(first) else np.zeros((0, len(model.languages)))
    fits = model.scripts[:, _scripts(data, first)].T
    # A word in a script that no language is written in, or without a letter, says nothing.
    scores = np.where(fits.any(axis=1)[:, None], np.where(fits, scores, scores.min(initial=0) - 1e3), 0.0)
    return best_path(scores, counts), last - first, counts


def predict(model: Model, texts: pd.Series) -> pd.DataFrame:
    """lang_pred, score and spans of each text, see `identify`."""
    known = np.array([bool(t) and any(map(str.isalpha, t)) for t in texts], bool) & bool(model.languages)
    found = [("und", 0.0, [])] * len(texts)
    if known.any():
        path, sizes, counts = label_words(model, texts.where(known, ""))
        for k, (end, n) in enumerate(zip(counts.cumsum(), counts)):
            if known[k]:
                own = path[end - n : end]
                shares = np.bincount(own, sizes[end - n : end], len(model.languages))
                turns = np.flatnonzero(np.diff(own, prepend=-1, append=-1))
                spans = [(model.languages[own[a]], int(b - a)) for a, b in zip(turns, turns[1:])]
                found[k] = (model.languages[shares.argmax()], shares.max() / shares.sum(), spans)
    return pd.DataFrame(dict(zip(("lang_pred", "score", "spans"), map(list, zip(*found)))))


def identify(documents: DataFrame, model: Model) -> DataFrame:
    """doc_id, lang_pred, score and spans of each row, from its whole text.

    lang_pred labels most of the text, score is its share, and spans lists
    (lang, words) in order. Without a letter, or with NULL, lang_pred is `und`
    and score 0; so it is for all if nothing was learned. A text in which no
    word tells a language gets the first one.
    """

    def run(frames):
        for part in pieces(frames, "text"):
            yield predict(model, part["text"]).assign(doc_id=part["doc_id"].to_numpy())

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, lang_pred string, score double, spans array<struct<lang: string, words: int>>"
    )
