"""Packed sequences: exact round trips and few sequences.  The texts are made up for the test."""

import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import packing, shared

FILE = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
TEXTS = [
    None, "", " \n ", "it's <|endoftext|> A<|startoftext|>b 'S x'll ſ Ḱ é é ΣΑΣ İstanbul \x1cx a\tb\r\nc  12345,6!?x don’t  z",
    "The Cat sat. " * 2000, "word", "word", "x" * 30000, "naïve 東京 🙂",
]


def test_sequences_hold_each_document_whole(spark):
    documents = spark.createDataFrame([(k, text, 5) for k, text in enumerate(TEXTS)], "doc_id long, text string, length int").repartition(3)
    packed = packing.pack(packing.pieces(documents, FILE, capacity=50), capacity=50).collect()
    model = Tokenizer.from_file(FILE)
    parts = {}
    sequences = {}
    for row in packed:
        parts.setdefault(row.doc_id, []).append(row)
        sequences.setdefault(row.sequence_id, []).append(row)
    for k, text in enumerate(TEXTS):
        rows = sorted(parts[k], key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in rows]).tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 1], text
        assert [r.start for r in rows] == [50 * r.piece for r in rows] and [r.piece for r in rows] == list(range(len(rows)))
        assert all(r.length == 50 for r in rows[:-1]) and all(len(r.ids) == 4 * r.length for r in rows)
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(r.length for r in rows[:k]) for k in range(len(rows))]
        assert sum(r.length for r in rows) <= 50


def test_few_sequences_over_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "AT_A_TIME", 300)
    sizes = F.expr("cast(1 + pow(rand(4), 3) * 990 as int)")
    items = spark.range(5000, numPartitions=40).select("id", sizes.alias("length"), F.lit("x").alias("offset"))
    items = spark.createDataFrame(items.collect(), items.schema).repartition(40)
    packed = packing.pack(items, capacity=1000)
    total, used, rows = packed.agg(F.sum("length"), F.countDistinct("sequence_id"), F.countDistinct("id")).first()
    assert rows == 5000 and packed.count() == 5000
    assert used <= 1.01 * total / 1000 + 1


def test_a_task_with_more_items_than_it_packs_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(packing, "AT_A_TIME", 100)
    monkeypatch.setitem(shared._WRITING, "spark.sql.execution.arrow.maxRecordsPerBatch", "60")
    items = spark.range(1000, numPartitions=1).select("id", F.expr("cast(1 + id * 7 % 90 as int)").alias("length"))
    packed = packing.pack(items, capacity=100)
    total, used, rows = packed.agg(F.sum("length"), F.countDistinct("sequence_id"), F.countDistinct("id")).first()
    assert rows == 1000 and packed.count() == 1000
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 100").isEmpty()
    assert used <= 1.1 * total / 100 + 1


def test_items_that_never_share_a_sequence(spark):
    items = spark.createDataFrame([(k, 600 if k else 1500) for k in range(50)], "id long, length int").repartition(5)
    assert packing.pack(items, capacity=1000).select("sequence_id").distinct().count() == 50


def test_best_fit_takes_the_tightest_room():
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


def test_empty_table(spark):
    assert packing.pack(packing.pieces(spark.createDataFrame([], "doc_id long, text string"), FILE)).count() == 0
