"""Aligned tokens of two tokenizers against a byte-by-byte comparison.

The texts are made up for the test.
"""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from forecourt.llm import alignment
from forecourt.llm.token_counts import byte_characters

FOLDER = os.environ.get("TOKENIZER_DIR", "")
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    None, "", " ", "the cat sat", "The cat sat on the mat.\n\nThe  end \r\n ; \r x\t\ty z;\r", "<s>a</s> <unk> <|endoftext|>b", "naïve 東京 🙂 é ñ x",
    "a▁b and more", "x \x00\x1c y", " " * 3000 + "far", "ab" * 3000, "the cat sat", "don't  won't\n  indented\n\ttabbed 12345.6",
]


def expected(texts):
    a, b = Tokenizer.from_file(FILES[0]), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    a.encode_special_tokens = True
    byte_of = byte_characters()

    def ends(tokens):
        return [sum(map(len, tokens[: k + 1])) for k in range(len(tokens))]

    rows, links = [], Counter()
    for text in texts:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(x)) for x in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(x)[3:5], 16)]) if b.is_byte(x) else b.id_to_piece(x).replace("▁", " ").encode() for x in ids_b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append(([], [], [], []))
            continue
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        common = sorted(set(ends_a) & set(ends_b))
        found = [(ids_a[ends_a.index(e)], ids_b[ends_b.index(e)]) for e in common]
        groups, low = [], 0
        for e in common:
            groups.append("|".join(",".join(str(x) for x, at in zip(ids, places) if low < at <= e) for ids, places in ((ids_a, ends_a), (ids_b, ends_b))))
            low = e
        links.update(found)
        rows.append((ids_a, ids_b, groups, found))
    best = Counter()
    for (_, y), n in links.items():
        best[y] = max(best[y], n)
    return [
        (len(x), len(y), len(g), len(f), sum(links[p] == best[p[1]] for p in f), sum(links[p] for p in f), ";".join(g)) for x, y, g, f in rows
    ]


@pytest.fixture(scope="module")
def tokenizers():
    return alignment.Tokenizers.read(*FILES)


def test_equals_comparison_byte_by_byte(spark, tokenizers):
    documents = spark.createDataFrame([(k, text, "x") for k, text in enumerate(TEXTS)], "doc_id long, text string, groups string").repartition(20)
    found = sorted(map(tuple, alignment.align(documents, tokenizers).collect()))
    assert found == [(k, *row) for k, row in enumerate(expected(TEXTS))]
    digests = {row.doc_id: row.groups_sha256 for row in alignment.alignment_digests(documents, tokenizers).collect()}
    assert digests == {row[0]: hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else "" for row in found}


def test_forgotten_stretches_change_nothing(tokenizers, monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED_BYTES", 1)
    aligner = alignment.Aligner(tokenizers)
    for _ in range(2):
        groups = []
        for text in TEXTS:
            numbers = aligner.numbered([text])[0]
            groups.append(b"".join(aligner.groups[k] for k in numbers)[:-1].decode())
        assert groups == [row[-1] for row in expected(TEXTS)]


def test_empty_table(spark, tokenizers):
    assert alignment.align(spark.createDataFrame([], "doc_id long, text string"), tokenizers).count() == 0
