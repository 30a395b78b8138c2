"""Text operators against brute force on small tables with odd rows.

The texts, addresses and numbers are made up for the tests.
"""

import base64
import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from forecourt.llm import (
    byte_bpe, decontamination, embedding_dedup, language_model, licenses, minhash_dedup, personal_data, repeated_text, token_counts, toxicity,
)
from forecourt.session import new_table_folder

WORDS = [f"word{k}" for k in range(400)]
RANDOM = np.random.default_rng(7)
LONG = " ".join(RANDOM.choice(WORDS, 300))
TEXTS = [
    None, "", " \n\t", "one two", "One  TWO", LONG, LONG, LONG + " more", LONG.replace("word7", "other"), "é" * 150,
    "ab" * 2000, LONG[:700] + " apart " + " ".join(RANDOM.choice(WORDS, 40)), "mail a.b@c.example.org or +1 (212) 555-0101 now", "10.0.0.1 999.1.1.1, card 4111 1111 1111 1111",
]
SCHEMA = "doc_id long, text string, id string, label int, band string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(k * 3, text, "x", 1, None) for k, text in enumerate(TEXTS)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text):
    return [w for w in re.split("[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]


def shingles(text):
    words = tokens(text)
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates(documents, empty):
    sets = {k * 3: shingles(t) for k, t in enumerate(TEXTS)}
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash_dedup.near_duplicates(documents).collect()}
    assert found == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert minhash_dedup.near_duplicates(empty).count() == 0


def test_repeated_text(documents, empty):
    seen, wanted = set(), {}
    for k, text in enumerate(TEXTS):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i : i + 100] in seen:
                gone[i : i + 100] = True
            seen.add(raw[i : i + 100])
        wanted[k * 3] = (bytes(np.frombuffer(raw, np.uint8)[~gone]), int(gone.sum()))
    assert {r.doc_id: (bytes(r.kept), r.n_removed) for r in repeated_text.without_repeats(documents).collect()} == wanted
    assert repeated_text.without_repeats(empty).count() == 0


def test_byte_pair_encoding(spark, documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(spark, path)
    with open(path, "rb") as file:
        assert ranks == {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    other = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(documents, ranks)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {k * 3: other.encode_ordinary(t or "") for k, t in enumerate(TEXTS)}
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded, ranks).collect()} == {k * 3: t or "" for k, t in enumerate(TEXTS)}
    digest = {r.doc_id: r.decoded_sha256 for r in byte_bpe.round_trip_digests(documents, ranks).collect()}
    assert digest == {k * 3: hashlib.sha256((t or "").encode()).hexdigest() for k, t in enumerate(TEXTS)}
    assert byte_bpe.encode(empty, ranks).count() == 0


def test_token_counts_use_the_cache(spark, documents, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    cache = new_table_folder(spark, "test_token_counts")
    library = Tokenizer.from_file(path)
    wanted = {k * 3: len(library.encode(t or "", add_special_tokens=False)) for k, t in enumerate(TEXTS)}
    for _ in range(2):
        found = token_counts.count_tokens(documents, path, cache).collect()
        assert {r.doc_id: r.n_tokens for r in found} == wanted and all(r.over_limit == (r.n_tokens > 512) for r in found)
        assert spark.read.parquet(cache).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(empty, path, cache).count() == 0


def test_benchmark_items(spark, documents):
    items = spark.createDataFrame([(1, " ".join(LONG.split()[100:130])), (1, None), (2, "unseen " * 9), (3, ""), (4, "one two")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contained_items(documents, items).collect()}
    inside = {(k * 3, 1) for k, t in enumerate(TEXTS) if len(shingles(t) & (s := shingles(" ".join(LONG.split()[100:130])))) >= 0.75 * len(s)}
    assert inside and found == inside | {(9, 4), (12, 4)}


def test_licenses(spark, empty):
    texts = ["x " * 500 + "Released under the MIT License.\n" + "y " * 500, "released under the license", None, "", "Licensed under the Apache License, Version 2.0."]
    found = licenses.license_matches(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license_id, r.containment) for r in found} == {(0, "MIT", 1.0), (4, "Apache-2.0", 1.0)}
    assert licenses.license_matches(empty).count() == 0


def test_personal_data_from_rules_and_contexts(spark, documents, empty):
    found = {r.doc_id: r.x for r in personal_data.personal_data(documents).select("doc_id", personal_data.as_text("spans").alias("x")).collect()}
    assert found[36] == "email:5:22,phone:26:43" and found[39] == "ip:0:8,card:25:44" and found[0] == ""
    known = [f"please call me on +1 (212) 555-01{k} today" for k in range(10, 40)]
    texts = spark.createDataFrame(list(enumerate([*known, "please call me on 2125550199 today", "about 2125550188 rows"])), "doc_id long, text string")
    learnt = {r.doc_id: [s.kind for s in r.spans] for r in personal_data.personal_data(texts).collect()}
    assert learnt[30] == [3] and learnt[31] == []
    masked = {r.doc_id: r.text for r in personal_data.masked(texts).collect()}
    assert masked[30] == "please call me on <PHONE> today" and len(masked) == 32
    assert personal_data.personal_data(empty).count() == 0


def test_toxicity_on_held_out_texts(spark, empty):
    def text(k):
        words = list(RANDOM.choice(WORDS, 40))
        return " ".join([*words, "horrid"] if k % 3 == 0 else words)

    rows = [(k, text(k), int(k % 3 == 0)) for k in range(300)]
    table = spark.createDataFrame([*rows, (300, None, None)], "doc_id long, text string, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score(table, toxicity.train(table.where("doc_id < 200"))).collect()}
    flagged, wanted = {k for k in range(200, 300) if scores[k] >= 0.7}, {k for k in range(200, 300) if k % 3 == 0}
    assert flagged <= wanted and len(flagged) >= 0.9 * len(wanted)
    assert 0 <= scores[300] < 0.7
    kept = toxicity.without_toxic(table, toxicity.train(table.where("doc_id < 200")))
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {k for k, x in scores.items() if x < 0.7}
    assert {r.score for r in toxicity.score(table, toxicity.train(table.where("false"))).collect()} == {0.5}


def test_language_model(documents, empty):
    model = language_model.train(documents)
    counts = Counter(w for t in TEXTS for w in [*tokens(t), None])
    n, distinct = sum(counts.values()), len(counts)
    assert (model.n, model.distinct) == (n, distinct)
    for r in language_model.score(documents, model).collect():
        words = [*tokens(TEXTS[r.doc_id // 3]), None]
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (distinct + 1))) for w in words)
        assert r.n_tokens == r.n_known == len(words) and math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert language_model.score(empty, model).count() == 0


def test_similar_vectors(spark):
    centre = RANDOM.normal(size=(3, 16))
    vectors = [list(map(float, centre[k % 3] + RANDOM.normal(size=16) * 0.05)) for k in range(90)]
    rows = [(k, v, k % 2) for k, v in enumerate(vectors)] + [(90, None, 1), (91, [0.0] * 16, 1), (92, vectors[0], None), (93, [None] * 16, 0), (94, [], 0)]
    found = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.93) & (np.arange(90)[:, None] % 2 == np.arange(90) % 2)
    assert [found[k].n_links for k in range(90)] == (links.sum(axis=1) - 1).tolist()
    assert [found[k].component_id for k in range(90)] == [int(np.flatnonzero(links[k])[0]) for k in range(90)]
    assert all(found[k].n_links == 0 and found[k].kept for k in range(90, 95))


def test_links_between_large_sets_of_equal_vectors(spark):
    sets = [[1.0, 0.0, 0.0], [0.95, math.sqrt(1 - 0.95**2), 0.0]]
    rows = [(k, sets[k % 2], 1) for k in range(22)] + [(22, [0.0, 0.0, 1.0], 1)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in found} == {(k, 21, 0) for k in range(22)} | {(22, 0, 22)}


def test_lone_pairs_of_a_large_label_share_a_cell():
    first = RANDOM.normal(size=(500, 32))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    aside = RANDOM.normal(size=(500, 32))
    aside -= np.sum(aside * first, axis=1, keepdims=True) * first
    second = 0.93 * first + math.sqrt(1 - 0.93**2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    values = [v.tobytes() for v in np.concatenate([first, second])]
    batch = pa.RecordBatch.from_pydict({"id": list(range(1000)), "label": ["x"] * 1000, "v": values, "size": [10_000_000] * 1000})
    cells = {}
    for found in embedding_dedup._cells(0.93, "f8")([batch]):
        for cell, k in zip(found["cell"].to_pylist(), found["id"].to_pylist(), strict=True):
            cells.setdefault(k, set()).add(cell)
    assert all(cells[k] & cells[k + 500] for k in range(500))


def test_rare_ngrams_count_in_a_large_corpus(spark):
    texts = [" ".join(f"w{k}" for k in RANDOM.integers(0, 20_000, 5000)) for _ in range(60)]
    texts[:3] = [f"{t} seldom seen phrase" for t in texts[:3]]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lists = [[*t.split(), None] for t in texts]
    counts = [Counter(tuple(t[k : k + n]) for t in lists for k in range(len(t) - n + 1)) for n in (1, 2, 3)]
    counts = [counts[0], *({g: c for g, c in found.items() if c >= 2} for found in counts[1:])]
    total = counts[0].total() + 0.1 * (len(counts[0]) + 1)
    after = {}
    for found in counts[1:]:
        for gram in found:
            after.setdefault(gram[:-1], []).append(gram)

    def share(gram):
        if len(gram) == 1:
            return (counts[0].get(gram, 0) + 0.1) / total
        arcs, shorter = after.get(gram[:-1]), share(gram[1:])
        if not arcs:
            return shorter
        times = counts[len(gram) - 2][gram[:-1]]
        left = times - sum(counts[len(gram) - 1][arc] - 0.5 for arc in arcs)
        return (max(counts[len(gram) - 1].get(gram, 0) - 0.5, 0) + left * shorter) / times

    asked = ["seldom seen phrase", "a seldom seen phrase w1 w2", *texts[:2], ""]
    wanted = [sum(math.log10(share(tuple(t[max(0, k - 2) : k + 1]))) for k in range(len(t))) for t in ([*a.split(), None] for a in asked)]
    found = language_model.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), language_model.train(table))
    assert [r.score for r in found.orderBy("doc_id").collect()] == pytest.approx(wanted, rel=1e-9)


def test_many_unknown_numbers_in_a_known_context(spark):
    # The numbers are made up for the test.
    known = [f"please call me on +1 (212) 555-01{k} today" for k in range(10, 40)]
    plain = [f"please call me on {n} today" for n in ["020 7946 0958", "06 12 34 56 78", *(f"21255502{k}" for k in range(10, 20))]]
    rows = [f"there were {n} rows in it" for n in range(70_000, 70_010)]
    texts = spark.createDataFrame(list(enumerate([*known, *plain, *rows])), "doc_id long, text string")
    masked = [r.text for r in personal_data.masked(texts).orderBy("doc_id").collect()]
    assert masked == ["please call me on <PHONE> today"] * 42 + rows


def test_differing_passages_around_a_common_one_stay(spark):
    # Made up so that the upper halves of both texts' hashes are equal.
    texts = [f"Notice 05933: this passage stands in very many documents, {k:08d} and is followed by other words ea" for k in (56307, 267409)]
    found = repeated_text.without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: (r.kept.decode(), r.n_removed) for r in found.collect()} == {k: (t, 0) for k, t in enumerate(texts)}


def test_rare_toxic_texts_are_all_fitted(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(toxicity, "FIT_ROWS", 60)
    monkeypatch.setattr(toxicity, "fit", lambda rows, toxic, ratio: fitted.append(toxic) or (np.zeros(len(ratio), np.float32), 0.0))
    texts = [" ".join(RANDOM.choice(WORDS, 20)) for k in range(2000)] + [LONG] * 500
    toxicity.train(spark.createDataFrame([(k, t, int(k < 8)) for k, t in enumerate(texts)], "doc_id long, text string, toxic int"))
    assert (len(fitted[0]), fitted[0].sum()) == (60, 8)
