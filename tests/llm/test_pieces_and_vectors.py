"""Piece encoding against its library, and exact vector operators against plain loops, on small made-up rows."""

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import hard_negatives, piece_bpe, queries, vector_codes


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _texts() -> list[str | None]:
    """Random letters, rows of pieces and damaged input."""
    rng = random.Random(4)
    letters = ["".join(rng.choices("abcdeinrst AB01\n-_", k=120)) for _ in range(150)]
    few = ["".join(rng.choices("ab ", k=80)) for _ in range(150)]
    odd = [None, "", " ", "   ", "▁▁x", "<s></s><0x41>", "café\0", "\U0001d4b3\U0001d4b4 กข", "a" * 5001, " " * 4001, "ab" * 3000]
    return letters + few + odd


def test_pieces_equal_those_of_the_library(spark, model_file):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, decoded string")
    tokens = piece_bpe.encode(docs, model_file)
    rows = piece_bpe.decode(tokens, model_file).orderBy("doc_id").collect()
    library = piece_bpe.SentencePieceProcessor(model_file=model_file)
    assert [r.ids for r in rows] == [library.encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [library.decode(library.encode(t or "")) for t in texts]
    assert piece_bpe.encode(docs.limit(0), model_file).count() == 0


def test_dependent_merges_are_the_same_one_at_a_time(model_file):
    with open(model_file, "rb") as file:
        vocabulary = piece_bpe.Vocabulary(file.read())
    for text in ("▁" * 70, "abababab", "internationalisation"):
        symbols = vocabulary.symbols[[ord(c) for c in text]].tolist()
        assert piece_bpe.merge_in_turn(symbols, vocabulary) == piece_bpe.merge_words([text], vocabulary)[0].tolist()


VECTORS = "vec_id long, embedding array<double>, label int, code string, error string, row string"


def _vectors(spark, n: int = 160, width: int = 16):
    """Vectors in groups, some repeated, some of them unusable, some short; columns have names that the operators use."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(n, width)) + 2 * rng.normal(size=(6, width))[rng.integers(0, 6, n)]
    x[40:60] = x[40]
    rows = [(i, v.tolist(), i % 4, "a", "b", "c") for i, v in enumerate(x / 8)]
    rows[7] = (7, rows[7][1][:5], 1, "a", "b", "c")
    bad = [None, [None] * width, [math.nan] * width, [math.inf] * width, [1e300] * width]
    rows += [(n + i, v, 1, "a", "b", "c") for i, v in enumerate(bad)]
    return spark.createDataFrame(rows + [(n + 9, rows[0][1], None, "a", "b", "c")], VECTORS), n


def _whole(rows, scale, width):
    return [[math.floor(c * scale) for c in r.embedding] + [0] * (width - len(r.embedding)) for r in rows]


def test_hard_negatives_equal_plain_loops(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ASKED", 7)
    vectors, n = _vectors(spark)
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    rows = vectors.where(F.col("vec_id") < n).orderBy("vec_id").collect()
    x = _whole(rows, 256, 16)
    score = lambda a, b: sum(p * q for p, q in zip(x[a], x[b]))
    expected = []
    for a in range(0, n, 10):
        order = sorted((b for b in range(n) if b != a), key=lambda b: (-score(a, b), b))
        for p in [b for b in order if rows[b].label == rows[a].label][:5]:
            s = score(a, p)
            near = [b for b in order if rows[b].label != rows[a].label and 30 * s <= 100 * score(a, b) <= 90 * s]
            expected += [(a, p, k + 1, b, s, score(a, b)) for k, b in enumerate(near[:10])]
    assert sorted(map(tuple, found)) == sorted(expected) and expected
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert hard_negatives.hard_negatives(vectors, F.lit(False)).count() == 0


@pytest.mark.parametrize("size", [1, 100, 100_000])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size + 1, (5, 9)), rng.integers(-size, size + 1, (11, 9))
    assert (hard_negatives.products(a, b) == a @ b.T).all()


def _lloyd(x, parts, entries, rounds):
    """Codebooks and codes by plain loops; x holds vectors in order of their ids."""
    length = len(x[0]) // parts
    cut = lambda v, p: v[p * length : (p + 1) * length]
    far = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b))
    codebooks = [[cut(v, p) for v in x[:entries]] for p in range(parts)]
    nearest = lambda v, p: min(range(len(codebooks[p])), key=lambda e: (far(cut(v, p), codebooks[p][e]), e))
    for _ in range(rounds):
        for p in range(parts):
            chosen = [nearest(v, p) for v in x]
            for e in range(len(codebooks[p])):
                members = [cut(v, p) for v, c in zip(x, chosen) if c == e]
                if members:
                    codebooks[p][e] = [sum(m) // len(members) for m in zip(*members)]
    codes = [[nearest(v, p) for p in range(parts)] for v in x]
    return codebooks, codes, [sum(far(cut(v, p), codebooks[p][c]) for p, c in enumerate(code)) for v, code in zip(x, codes)]


def test_vector_codes_equal_plain_loops(spark):
    vectors, n = _vectors(spark)
    codebooks = vector_codes.train(vectors, parts=4, entries=6, rounds=6)
    coded = vector_codes.encode(vectors, codebooks).orderBy("vec_id").collect()
    rows = vectors.where((F.col("vec_id") < n) | (F.col("vec_id") == n + 9)).orderBy("vec_id").collect()
    expected, codes, errors = _lloyd(_whole(rows, 4096, 16), 4, 6, 6)
    assert codebooks.tolist() == expected
    assert [r.vec_id for r in coded] == [r.vec_id for r in rows]
    assert [r.code for r in coded] == [bytes(c).hex() for c in codes]
    assert [r.error for r in coded] == errors


def test_vector_codes_of_few_or_no_vectors(spark):
    vectors, n = _vectors(spark)
    two = vectors.where("vec_id < 2")
    assert vector_codes.train(two).shape == (8, 2, 2)
    assert {r.error for r in vector_codes.encode(two, vector_codes.train(two)).collect()} == {0}
    none = vectors.where(F.col("vec_id").between(n, n + 4))
    assert vector_codes.encode(none, vector_codes.train(none)).count() == 0


def test_queries_sum_errors_by_label_and_hash_ids(spark, tmp_path, model_file):
    import hashlib

    vectors, _ = _vectors(spark)
    vectors.write.parquet(f"{tmp_path}/embeddings.parquet")
    rows = queries.compressed_embeddings(spark, str(tmp_path)).collect()
    label = {r.vec_id: r.label for r in vectors.collect()}
    for r in rows:
        assert r.label_error == sum(o.error for o in rows if label[o.vec_id] == label[r.vec_id])
    spark.createDataFrame([(1, "Ein Satz."), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = piece_bpe.SentencePieceProcessor(model_file=model_file).encode("Ein Satz.")
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    found = sorted(map(tuple, queries.piece_round_trip(spark, str(tmp_path)).collect()))
    assert found == [(1, len(ids), sha(",".join(map(str, ids))), sha("Ein Satz.")), (2, 0, sha(""), sha(""))]
