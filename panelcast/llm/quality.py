"""Text quality: a classifier over learned vectors of words and character n-grams.

Every word, every sequence of three and four bytes and every word said twice in
a row has a vector, found by its hash. A text is the mean of its vectors, half
from words and half from character n-grams, and a softmax layer turns it into
the chance of each label. Training is stochastic gradient descent in numpy.

Since the layer is linear, a trained model reduces to one number for each hash:
a text's score is the logistic function of the mean of its numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.texts import byte_grams, encoded, hash_words, joined_bytes, pieces, span_sums, split_words

BITS = 17
#: Labelled texts of each label to learn from, at most.
SAMPLE = 2000
DIMENSIONS, EPOCHS, RATE = 8, 12, 60.0
AGAIN = np.uint64(0x5EED)


@dataclass(frozen=True)
class Model:
    """The weight of each hash in favour of label 1, and the weight that every text has."""

    weights: np.ndarray
    bias: float


def _features(texts: pd.Series):
    """For words, then for n-grams of 3 and 4 bytes: hashes, and the start and end of each text among them."""
    words, counts = split_words(texts)
    hashes = hash_words(words)
    first = np.zeros(len(hashes), bool)
    first[(counts.cumsum() - counts)[counts > 0]] = True
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]]) & ~first if len(hashes) else first
    both = np.stack([hashes, np.where(again, AGAIN, hashes)], 1).ravel() >> np.uint64(64 - BITS)
    ends = 2 * counts.cumsum()
    yield both.astype(np.uint32), ends - 2 * counts, ends
    data, starts, ends = joined_bytes(map(encoded, texts))
    for size in (3, 4):
        yield byte_grams(data, size, BITS), starts, ends


def score(model: Model, texts: pd.Series) -> np.ndarray:
    """The chance of label 1 for each text."""
    total = np.full(len(texts), model.bias)
    for share, (hashes, starts, ends) in zip((0.5, 0.25, 0.25), _features(texts)):
        total += share * span_sums(model.weights[hashes], starts, ends) / np.maximum(ends - starts, 1)
    return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def _bags(frames):
    """Each text as its distinct hashes with their shares."""
    for part in pieces(frames, "text"):
        rows = [[] for _ in range(len(part))]
        for share, (hashes, starts, ends) in zip((0.5, 0.25, 0.25), _features(part["text"])):
            for row, a, b in zip(rows, starts, ends):
                keys, n = np.unique(hashes[a:b], return_counts=True)
                row.append((keys, share * n / max(b - a, 1)))
        yield pd.DataFrame(
            {
                "doc_id": part["doc_id"].to_numpy(),
                "label": part["label"].to_numpy(),
                "hashes": [np.concatenate([k for k, _ in r]).astype(np.uint32).tobytes() for r in rows],
                "shares": [np.concatenate([s for _, s in r]).astype(np.float32).tobytes() for r in rows],
            }
        )


def _descend(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Model:
    """Learn vectors and the softmax layer, text by text in small batches."""
    rng = np.random.default_rng(7)
    vectors = rng.normal(0, 0.1, (2**BITS, DIMENSIONS)).astype(np.float32)
    layer, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for batch in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 16)):
            sizes = np.array([len(bags[i][0]) for i in batch])
            keys, shares = (np.concatenate([bags[i][k] for i in batch]) for k in (0, 1))
            text = np.repeat(np.arange(len(batch)), sizes)
            means = np.stack([np.bincount(text, vectors[keys, d] * shares, len(batch)) for d in range(DIMENSIONS)], 1)
            logits = means @ layer + bias
            chance = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = chance / chance.sum(axis=1, keepdims=True)
            error[np.arange(len(batch)), labels[batch]] -= 1
            error /= len(batch)
            pull = (error @ layer.T).astype(np.float32)
            layer -= 0.02 * rate * (means.T @ error).astype(np.float32)
            bias -= 0.002 * rate * error.sum(axis=0).astype(np.float32)
            np.subtract.at(vectors, keys, rate * shares[:, None] * pull[text])
    toward = layer[:, 1] - layer[:, 0]
    return Model((vectors @ toward).astype(np.float32), float(bias[1] - bias[0]))


def train(labelled: DataFrame, documents: DataFrame, sample: int = SAMPLE) -> Model:
    """Learn from `labelled`(doc_id, label 0 or 1) and the whole texts of `documents`(doc_id, text).

    At most `sample` texts of each label are used, the ones whose ids hash
    lowest, so the same rows give the same model. With only one label at hand,
    or none, every text gets that label's chance, or one half.
    """
    ranked = labelled.where("doc_id is not null").select("doc_id", "label").distinct().withColumn("order", F.xxhash64("doc_id"))
    chosen = [ranked.where(F.col("label") == k).orderBy("order", "doc_id").limit(sample) for k in (0, 1)]
    chosen = chosen[0].unionByName(chosen[1]).select("doc_id", "label")
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most twice `sample` ids
    found = texts.select("doc_id", "label", "text").mapInPandas(_bags, "doc_id long, label int, hashes binary, shares binary").toPandas()
    found = found.sort_values(["label", "doc_id"])  # rows come in any order
    labels = found["label"].to_numpy(np.int64)
    if len(set(labels)) < 2:
        return Model(np.zeros(2**BITS, np.float32), 0.0 if not len(labels) else 4.0 * (2 * int(labels[0]) - 1))
    bags = [(np.frombuffer(h, np.uint32), np.frombuffer(s, np.float32)) for h, s in zip(found["hashes"], found["shares"])]
    return _descend(bags, labels)


def score_documents(documents: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """doc_id, score (the chance of label 1, from the whole text) and predicted (1 from `threshold`) of each row.

    NULL reads as an empty text; an empty text gets the score that a text without features has.
    """

    def run(frames):
        for part in pieces(frames, "text"):
            s = score(model, part["text"])
            yield pd.DataFrame({"doc_id": part["doc_id"], "score": s, "predicted": (s >= threshold).astype(np.int32)})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, score double, predicted int")
