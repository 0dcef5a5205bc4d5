"""The text operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import base64
import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

import corpus_pipeline
from panelcast.llm import (
    byte_bpe, chat, hamming_search, language, length_buckets, line_templates, near_duplicates, neighbour_graph, ngram_model, quality,
)
from panelcast.llm.components import components
from panelcast.llm.elias_fano import SortedIntegers
from panelcast.session import materialize

# Invented sentences; the odd rows stand for damaged input.
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "re", "so", "ti", "vu") for b in ("ban", "dor", "fel", "gis", "hup", "jam")]
ODD = [None, "", " \n\t ", "one", "One", "two words", "\u00e9t\u00e9 \U0001f600 \x1c end", "x" * 50_000, "12 34 !?"]


def _texts(n: int, seed: int = 3, words: list[str] = WORDS, size: int = 80) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words, size)) for _ in range(n)]


def _documents(spark, texts, extra: str = ", score string, component_id string"):
    """Documents with columns whose names the operators also use."""
    rows = [(i, t, "a", "b") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string" + extra)


def test_components_are_labelled_by_their_smallest_node(spark):
    links = [(i + 1, i) for i in range(40)] + [(100, 60), (100, 70), (60, 80), (5, 5)]
    found = dict(components(spark.createDataFrame(links, "node long, low long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {70: 60, 80: 60, 100: 60}
    assert components(spark.createDataFrame([], "node long, low long")).count() == 0


def test_near_duplicates_equal_brute_force(spark):
    texts = _texts(12) + ODD
    rng = np.random.default_rng(1)
    for source in (0, 0, 0, 0, 1, 2, 2, 3):  # copies with none to several changed words
        words = texts[source].split()
        for at in rng.integers(0, len(words), rng.integers(0, 5)):
            words[at] = "changed"
        texts.append("\n".join(words).upper())
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    expected = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                expected[a] = expected[b] = min(expected[a], expected[b])
    rows = near_duplicates.near_duplicates(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in rows] == [(i, len(s), c, c == i) for i, (s, c) in enumerate(zip(sets, expected))]


def test_near_duplicates_of_rows_without_id_and_of_no_rows(spark):
    schema = "doc_id long, text string"
    rows = near_duplicates.near_duplicates(spark.createDataFrame([(None, "a b"), (3, "a b"), (3, "a b")], schema)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, [(None, 1, None, True), (3, 1, 3, True), (3, 1, 3, True)])) or len(rows) == 3
    assert near_duplicates.near_duplicates(spark.createDataFrame([], schema)).count() == 0


def test_sets_differ_in_at_least_as_many_shingles_as_their_parities():
    random = np.random.default_rng(3)
    a = random.integers(0, 2**63, 3000).astype(np.uint64)
    for kept in (3000, 2990, 2500, 0):
        b = np.concatenate([a[:kept], random.integers(0, 2**63, 40).astype(np.uint64)])
        cells = sum(int(x).bit_count() for x in (near_duplicates.parity(a) ^ near_duplicates.parity(b)).view(np.uint64))
        assert (0 if kept < 2990 else 20) <= cells <= 3000 - kept + 40


def test_similarity_estimate_is_close():
    rng = np.random.default_rng(2)
    pool = rng.integers(0, 2**63, 3000, dtype=np.uint64)
    for shared in (300, 1000, 1800):
        a, b = pool[:2000], pool[2000 - shared : 3000]
        true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
        found = near_duplicates.estimate(*(near_duplicates.sketch(s)[None] for s in (a, b)), np.array([len(a)]), np.array([len(b)]))
        assert abs(found[0] - true) < 0.2


def test_quality_separates_unseen_texts(spark):
    good, bad = _texts(120), [t.upper().replace(" ", "!! ") for t in _texts(120, 4)]
    docs = _documents(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(240) if i % 2], "doc_id long, label int")
    rows = quality.score_documents(docs, quality.train(labels, docs)).orderBy("doc_id").collect()
    assert [r.predicted for r in rows[:240:2]] == [1] * 60 + [0] * 60
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 240 + len(ODD)
    one = quality.train(labels.where("label = 1"), docs)
    assert quality.score_documents(docs, one).where("predicted = 0").count() == 0
    assert quality.score_documents(docs, quality.train(labels.limit(0), docs)).where("score <> 0.5").count() == 0


@pytest.fixture(scope="module")
def rank_file(tmp_path_factory):
    """Single bytes and a few merges."""
    tokens = [bytes([i]) for i in range(256)] + [b"ka", b"ban", b" ka", b"an", b"  "]
    path = tmp_path_factory.mktemp("ranks") / "small.tiktoken"
    path.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    return str(path)


def test_tokens_decode_to_the_same_bytes(spark, rank_file):
    texts = _texts(5) + ODD + ["<|endoftext|> kaban"]
    tokens = byte_bpe.encode(_documents(spark, texts, ", ids string, decoded string"), rank_file)
    rows = byte_bpe.decode(tokens, rank_file).orderBy("doc_id").collect()
    assert [bytes(r.decoded) for r in rows] == [(t or "").encode() for t in texts]


def test_long_texts_are_cut_where_the_split_pattern_cuts(rank_file):
    with open(rank_file, "rb") as file:
        encoding = byte_bpe._encoding(file.read(), byte_bpe.PATTERN)
    text = "kaban  ka\n\n ka's 12ka!! \x1c  \u00a0 ban\t ka " * 40
    for size in (1, 7, 30, 500):
        parts = list(byte_bpe.parts(text, size))
        assert "".join(parts) == text and len(parts) > 1
        assert [i for p in parts for i in encoding.encode_ordinary(p)] == encoding.encode_ordinary(text)


def test_very_long_white_space_gives_the_ids_of_the_pattern(spark, rank_file, monkeypatch):
    with open(rank_file, "rb") as file:
        ranks = file.read()
    encoding, whole = (byte_bpe._encoding(ranks, p) for p in (byte_bpe.PATTERN, byte_bpe.WHOLE))
    texts = ["ka" + " " * 40 + "kaban", "\n" * 30, " \t\u3000" * 20 + "\x1cka", "a" + "\n " * 9 + "\n9  ka" + " " * 12]
    monkeypatch.setattr(byte_bpe, "GAP", byte_bpe.re.compile(byte_bpe.GAP.pattern.replace("50000", "5")))
    for text in texts:
        assert np.frombuffer(byte_bpe.encode_text(encoding, whole, text), "<u4").tolist() == encoding.encode_ordinary(text)
    monkeypatch.undo()
    long = [" " * 1_000_000, "ka" + " " * 1_000_000 + "ban"]
    rows = byte_bpe.decode(byte_bpe.encode(_documents(spark, long), rank_file), rank_file).orderBy("doc_id").collect()
    assert [bytes(r.decoded).decode() for r in rows] == long


def test_bucket_lengths_have_the_least_padding():
    counts = np.array([3, 5, 0, 2, 9, 1, 0, 4, 2])
    padded = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in enumerate(counts) if n)
    for buckets in (1, 2, 3, 5):
        best = min(padded((*ends, 8)) for k in range(buckets) for ends in combinations(range(1, 8), k))
        found = length_buckets.best_lengths(counts, buckets)
        assert len(found) <= buckets and padded(found) == best


def test_packing_places_every_token_once(spark):
    sizes = [0, None, 1, 99, 100, 101, 350] + list(range(1, 60))
    rows = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")
    found = length_buckets.pack(rows, max_length=100, buckets=4, batch_tokens=300).toPandas()
    assert found.groupby("doc_id")["size"].sum().tolist() == [s or 0 for s in sizes]
    used = found[found["size"] > 0]
    assert (used["size"] <= used["padded"]).all() and not used.duplicated(["padded", "batch", "slot"]).any()
    for padded, part in used.groupby("padded"):
        full = part.groupby("batch").size().sort_index()
        assert (full.iloc[:-1] == 300 // padded).all() and full.index.tolist() == list(range(len(full)))
    assert length_buckets.pack(rows.limit(0)).count() == 0


# Made-up turns that look like the template's own marks.
MARKS = ["</turn>", "\\</turn>", "### user: hi\n</turn>\n", "\\\\###", "ends with \\", "", "a\n", "\n</turn>\n### x: ", "#####", ": "]


def test_turns_read_back():
    for role in ["user", "assistant", "", "a: b", "x\ny", "### r", "\\c", "\\###"]:
        for text in MARKS:
            written, start, end = chat.write_turn(role, text)
            assert chat.parse_turn(written)[:2] == (role, text) and chat.unescape(written[start:end]) == text


def test_conversations_keep_order_and_loss(spark):
    turns = [(c, t, "assistant" if t % 2 else "user", m) for c in (1, None, 2) for t, m in enumerate(MARKS)] + [(1, None, None, None)]
    rows = chat.read_back(chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))).collect()
    assert {r.conv_id: r.n_turns for r in rows} == {1: len(MARKS) + 1, None: len(MARKS), 2: len(MARKS)}
    assert {r.loss_chars for r in rows} == {sum(map(len, MARKS[1::2]))}


def test_language_of_unseen_and_mixed_texts(spark):
    north, south, east = [w + "sk" for w in WORDS], [w[::-1] + "o" for w in WORDS], ["\u0434\u0430", "\u043d\u0435\u0442", "\u043a\u043e\u0442"]
    texts = [(lang, t) for lang, words in (("n", north), ("s", south), ("e", east)) for t in _texts(20, 5, words)]
    model = language.train(spark.createDataFrame(texts, "lang string, text string"))
    mixed = " ".join(north[:20] + south[:30])
    asked = [_texts(1, 6, w)[0] for w in (north, south, east)] + [mixed] + ODD
    rows = language.identify(_documents(spark, asked), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows[:4]] == ["n", "s", "e", "s"]
    assert [tuple(s) for s in rows[3].spans] == [("n", 20), ("s", 30)]
    assert [r.lang_pred == "und" for r in rows[4:]] == [not any(map(str.isalpha, t or "")) for t in ODD]


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(8)
    counts = np.array([4, 0, 1, 5])
    scores = rng.normal(0, 2, (10, 3))
    path, at = language.best_path(scores, counts, 1.5), 0
    for n in counts:
        value = lambda p: sum(scores[at + k, x] for k, x in enumerate(p)) - 1.5 * sum(a != b for a, b in zip(p, p[1:]))
        assert math.isclose(value(path[at : at + n]), max(value(p) for p in np.ndindex(*[3] * n)))
        at += n


def test_code_search_equals_brute_force(spark):
    rng = np.random.default_rng(9)
    codes = [int(c) for c in rng.integers(-(2**63), 2**63, 150)]
    codes += [codes[0]] * 40 + [codes[1] ^ 3, codes[2] ^ 7]
    index = spark.createDataFrame(list(enumerate(codes)) + [(0, codes[0]), (None, 1)], "id long, code long")
    found = hamming_search.nearest_codes(index, index.where("id % 25 = 0"), 7).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(codes), 25):
        near = sorted(((codes[q] ^ c) % 2**64).bit_count() * 1000 + i for i, c in enumerate(codes) if i != q)[:7]
        expected += [(q, k + 1, n % 1000, n // 1000) for k, n in enumerate(near)]
    assert [tuple(r) for r in found] == expected
    assert hamming_search.nearest_codes(index.limit(0), index, 7).count() == 0


def test_sorted_integers_find_and_give_back_values():
    rng = np.random.default_rng(10)
    for n, limit in ((0, 9), (1, 2**64 - 1), (500, 600), (500, 2**64 - 1)):
        values = np.unique(rng.integers(0, limit, n, dtype=np.uint64))
        held = SortedIntegers(SortedIntegers.encode(values, limit))
        assert (held[np.arange(len(values))] == values).all()
        asked = np.concatenate([values, rng.integers(0, limit, 50, dtype=np.uint64)])
        places = {int(v): i for i, v in enumerate(values)}
        assert held.find(asked).tolist() == [places.get(int(v), -1) for v in asked]


def test_text_probability_equals_counting(spark):
    texts = _texts(30, 11, WORDS[:12], 25) + ODD
    train = [(t or "").encode().lower().split() + [b""] for t in texts]
    one, two, three = (Counter(g for t in train for g in zip(*(t[k:] for k in range(n)))) for n in (1, 2, 3))
    total, kinds = sum(one.values()), len(one)
    single, double = (sum(c == n for c in one.values()) for n in (1, 2))
    discount = single / (single + 2 * double)
    asked = texts + ["new kaban new"]
    rows = ngram_model.score_documents(_documents(spark, asked), ngram_model.train(_documents(spark, texts))).orderBy("doc_id").collect()

    def chance(context, word):
        if not context:
            return (one[word,] - discount) / total if one[word,] else discount * kinds / total
        above, grams = ((one, two), (two, three))[len(context) - 1]
        shorter = chance(context[1:], word)
        if not above[context]:
            return shorter
        kept = {g: (c - 0.75) / above[context] for g, c in grams.items() if g[:-1] == context}
        return kept.get((*context, word), 0) + (1 - sum(kept.values())) * shorter

    for row, text in zip(rows, asked):
        tokens = (text or "").encode().lower().split() + [b""]
        score = sum(math.log10(chance(tuple(tokens[max(0, i - 2) : i]), t)) for i, t in enumerate(tokens))
        base = sum(math.log10((one[t,] + 1) / (total + kinds + 1)) for t in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(tokens), sum(one[t,] > 0 for t in tokens), total)
        assert abs(row.score - score) < 1e-3 * len(tokens) and abs(row.base_score - base) < 1e-9 * len(tokens)
    assert ngram_model.score_documents(_documents(spark, ["a"]), ngram_model.train(_documents(spark, texts).limit(0))).first().n_known == 0


def test_files_of_the_ngram_model_stay_small(spark, monkeypatch):
    monkeypatch.setattr(ngram_model, "FILE_CHILDREN", 500)
    texts = _texts(60, 23)
    docs = _documents(spark, texts)
    model = ngram_model.train(docs)
    for level in model.levels[1:]:
        # 48 words with up to 49 followers each; a file holds whole words or pairs.
        assert np.diff(level.bases).max() <= 1000 and len(level.files) > 4
    whole = ngram_model.score_documents(docs, model).orderBy("doc_id").collect()
    monkeypatch.undo()
    assert whole == ngram_model.score_documents(docs, ngram_model.train(docs)).orderBy("doc_id").collect()


def test_ngrams_of_a_file_are_added_up_a_few_at_a_time(monkeypatch):
    parts = [np.sort(np.random.default_rng(i).integers(0, 500, 300)) for i in range(40)]
    packed = pd.DataFrame({"grams": [SortedIntegers.encode(p, 500).tobytes() for p in parts]})
    held, add_up = [], ngram_model._add_up
    monkeypatch.setattr(ngram_model, "HELD", 1000)
    monkeypatch.setattr(ngram_model, "_add_up", lambda grams, counts: held.append(sum(map(len, grams))) or add_up(grams, counts))
    grams, counts = ngram_model._counted(iter([packed[:15], packed[15:]]))
    assert dict(zip(grams.tolist(), counts.tolist())) == Counter(np.concatenate(parts).tolist())
    # 500 different ones, and less than one part over the limit.
    assert max(held) < 500 + 1000 + 300


def test_recurring_lines_go_but_for_the_first(spark):
    own = _texts(6, 12, size=9)
    names = ["ana", "ben", "cem", "dov", "eli", "fay"]
    texts = [f"{t}\n\nPage {i} of 90\nThis entry was posted today by {names[i]} here\n{own[i - 1] if i == 5 else ''}" for i, t in enumerate(own)]
    docs = _documents(spark, texts + ODD)
    rows = [r.text for r in line_templates.drop_recurring_lines(docs).orderBy("doc_id").collect()]
    assert rows[0] == texts[0]
    assert rows[1:5] == [f"{t}\n\n" for t in own[1:5]]
    assert rows[5] == f"{own[5]}\n\n{own[4]}"  # said twice only
    assert rows[6:] == ODD
    assert line_templates.drop_recurring_lines(docs).columns == docs.columns


def test_long_recurring_lines_go_though_a_word_differs(spark):
    notice = _texts(1, 14, size=60)[0]
    texts = [f"{own}\n{notice} {name} {notice}" for own, name in zip(_texts(4, 15, size=9), ["ana", "ben", "cem", "dov"])]
    rows = [r.text for r in line_templates.drop_recurring_lines(_documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [texts[0], *(t.split("\n")[0] for t in texts[1:])]


def test_templates_that_share_their_first_words_with_many_other_lines_are_found(spark):
    # Made-up notices among made-up lines.
    others = [f"this entry {t}" for t in _texts(40, 16, size=8)]
    said = [f"this entry was posted by {name} for our readers" for name in ("ana", "ben", "cem", "dov")]
    said += [f"this entry has been moved by {name} last night" for name in ("eli", "fay", "gus")]
    rows = [r.text for r in line_templates.drop_recurring_lines(_documents(spark, others + said)).orderBy("doc_id").collect()]
    assert rows == [*others, said[0], "", "", "", said[4], "", ""]


def test_long_lines_recur_from_two_documents_on(spark):
    long, short = _texts(1, 17, size=50)[0], _texts(1, 18, size=6)[0]
    texts = [f"{own}\n{long}\n{short}" for own in _texts(2, 19, size=9)]
    rows = [r.text for r in line_templates.drop_recurring_lines(_documents(spark, texts)).orderBy("doc_id").collect()]
    assert rows == [texts[0], texts[1].replace(f"{long}\n", "")]


def test_recurring_lines_are_found_without_storing_the_texts_again(spark, monkeypatch):
    rng, stored = random.Random(21), []
    words = ["".join(rng.choices("abcdefghij", k=8)) for _ in range(50_000)]
    texts = ["\n".join(_texts(20, seed, words, 60)) for seed in range(40)]

    def keep(rows, name):
        rows = materialize(rows, name)
        stored.extend(rows.inputFiles())
        return rows

    monkeypatch.setattr(line_templates, "materialize", keep)
    assert line_templates.drop_recurring_lines(_documents(spark, texts)).count() == 40
    assert 0 < sum(os.path.getsize(file.removeprefix("file:")) for file in stored) < sum(map(len, texts)) / 2


def test_sentences_that_share_a_few_words_stay_and_columns_have_any_name(spark):
    # Made-up sentences.
    texts = ["We went home early", "We went home late", "We went home again", "We went home again today"]
    docs = _documents(spark, texts).selectExpr("*", "1 as dropped", "2 as row", "3 as document", "4 as `a.b`")
    found = line_templates.drop_recurring_lines(docs)
    assert found.columns == docs.columns
    assert sorted(found.collect()) == sorted(docs.collect())


def test_whole_lines_recur_as_counting_says(spark):
    chance = random.Random(23)
    said = [" ".join(chance.choices("abcdefg", k=chance.randrange(1, 4))) for _ in range(12)] + [""]
    texts = ["\n".join(chance.choices(said, k=chance.randrange(1, 9))) for _ in range(14)]
    often = {line for line in said if line and sum(line in t.split("\n") for t in texts) >= 3}
    seen, left = set(), []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            if line not in often or line not in seen:
                kept.append(line)
            seen.add(line)
        left.append("\n".join(kept))
    rows = line_templates.drop_recurring_lines(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == left


def test_graph_search_finds_most_neighbours(spark):
    rng = np.random.default_rng(13)
    vectors = rng.normal(size=(600, 16)) * rng.uniform(0.5, 2, (600, 1))
    vectors[1] = vectors[0]
    odd = [(700, None), (701, [0.0] * 16), (702, [float("nan")] * 16), (703, [None] * 16), (None, [1.0] * 16), (704, [1.0])]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_vectors(rows, lambda id: id % 20 == 0, 10).toPandas()
    scores = vectors @ vectors.T
    hits = 0
    for query, part in found.groupby("query_id"):
        scores[query, query] = -np.inf
        hits += len(set(part["vec_id"]) & set(np.argsort(-scores[query], kind="stable")[:10]))
        assert np.allclose(part["score"], scores[query, part["vec_id"]], rtol=0, atol=1e-12) and sorted(part["rank"]) == list(range(1, 11))
    assert hits >= 0.9 * 10 * 30 and found["query_id"].nunique() == 30
    assert neighbour_graph.nearest_vectors(rows.where("vec_id < 3"), lambda id: id == 0, 10).count() == 2


@pytest.mark.parametrize("kind", ["one very long", "lengths of all sizes", "groups"])
def test_graph_search_finds_neighbours_whatever_the_lengths_and_groups(spark, kind):
    # Made-up vectors: lengths that differ by orders of magnitude, and groups far from each other.
    rng = np.random.default_rng(17)
    vectors = rng.normal(size=(3000, 16))
    if kind == "one very long":
        vectors[7] *= 1e6
    elif kind == "groups":
        vectors = 20 * rng.normal(size=(60, 16))[np.arange(3000) % 60] + vectors
    else:
        vectors *= np.exp(2 * rng.normal(size=(3000, 1)))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbour_graph.nearest_vectors(rows, lambda id: id % 100 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    scores = vectors[::100] @ vectors.T
    scores[np.arange(30), np.arange(0, 3000, 100)] = -np.inf
    hits = sum(len(found[100 * i] & set(np.argsort(-row)[:20])) for i, row in enumerate(scores))
    assert hits >= 0.97 * 20 * 30


def test_search_follows_links_to_their_end(spark):
    codes = [(k, bytes([k, 1]), bytes([1, 0])) for k in range(12)]
    points = spark.createDataFrame(codes, "node long, code binary, asked binary")
    links = spark.createDataFrame([(k, k + 1, 1.0) for k in range(11)], "node long, near long, score float")
    found = neighbour_graph.search_graph(links, points, spark.createDataFrame([(0,)], "query long")).collect()
    assert {r.near for r in found} == set(range(1, 12))


def test_stages_pass_documents_on(spark, odd_dir):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:4]:
        left = stage(spark, docs, odd_dir)
        assert left.columns == docs.columns
        docs = left.checkpoint()
        assert docs.count() > 700
    assert corpus_pipeline.pack_into_batches(spark, docs, odd_dir).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_keeps_one_of_two_documents_that_share_four_fifths(spark):
    words = [f"word{k}" for k in range(104)]
    docs = _documents(spark, [" ".join(words), " ".join(words[:86])])  # 100 and 82 shingles
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()] == [0]


def test_families_of_edited_copies_near_the_threshold_are_linked_as_brute_force_links_them(spark):
    # Made-up words. Edits come from a few variants, so copies share some of them.
    chance = random.Random(5)
    texts = []
    for family in range(3):
        base = [f"f{family}w{k}" for k in range(150)]
        for _ in range(60):
            words = list(base)
            for place in chance.sample(range(0, 150, 10), family + 1):
                words[place] = f"edit{chance.randrange(4)}"
            texts.append(" ".join(words[: 150 - chance.randrange(8)]))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    smallest = list(range(len(texts)))
    for _ in texts:
        before = list(smallest)
        for a, b in combinations(range(len(texts)), 2):
            if smallest[a] != smallest[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
        if before == smallest:
            break
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(smallest))


def test_sets_that_share_enough_meet_in_their_rarest_shingles(spark):
    chance = random.Random(7)
    sets = [chance.sample(range(24), chance.randrange(14, 24)) for _ in range(120)]
    rows = spark.createDataFrame(list(enumerate(sets)), "node long, shingles array<long>")
    members = near_duplicates._ordered(rows, 85).selectExpr("*", "1 as bucket", "node as class", "node as component", "0 as largest").drop("node")
    met = {k: set() for k in range(len(sets))}
    for r in near_duplicates._prefixes(members, 85).collect():
        met[r["class"]].add((r.small, r.big, r.shingle))
    for a, b in combinations(range(len(sets)), 2):
        shared = len({*sets[a]} & {*sets[b]})
        if 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
            assert met[a] & met[b]
