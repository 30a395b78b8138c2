"""Token counts with a cache keyed by digests of the content and of the tokenizer.

Counts once stored are joined to the documents by digest.  Only content that no
earlier run has counted is encoded, once however many documents hold it, and its
counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.byte_bpe import PATTERN
from forecourt.sources.tables import append_table, table_exists

CACHE = "content binary, n_tokens long, tokenizer string"


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    itself where it is printable, else the next free character from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def as_ranks(described: dict) -> tiktoken.Encoding | None:
    """The same tokenizer for the faster library, where its description allows it:
    plain byte-level BPE whose merges are in the order of the ids."""
    model, before = described["model"], described.get("pre_tokenizer") or {}
    special = described.get("added_tokens") or []
    plain = (
        model.get("type") == "BPE"
        and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
        and before.get("type") == "ByteLevel" and before.get("use_regex") and not before.get("add_prefix_space")
        and not described.get("normalizer") and not described.get("truncation") and not described.get("padding")
        and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in special)
    )
    if not plain:
        return None
    named = {t["content"]: t["id"] for t in special}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    numbers = [model["vocab"][m] for m in merged]
    if numbers != sorted(numbers):
        return None
    byte_of = byte_characters()
    ranks = {bytes(byte_of[c] for c in token): n for token, n in model["vocab"].items() if token not in named}
    return tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=named)


@lru_cache(maxsize=2)
def counter(kind: str, content: bytes):
    """A function that gives a text's number of tokens, without added special tokens.

    ``kind`` is ``json`` (a tokenizers file) or ``model`` (a sentencepiece file).
    """
    if kind == "model":
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda text: len(model.encode(text))
    fast, model = as_ranks(json.loads(content)), Tokenizer.from_str(content.decode("utf-8"))
    model.no_truncation()
    model.no_padding()

    def count(text: str) -> int:
        if fast:
            try:
                return len(fast.encode(text, allowed_special="all"))
            except ValueError:  # a very long run of white space is too much for its pattern matching
                pass
        return len(model.encode(text, add_special_tokens=False))

    return count


def count_tokens(documents: DataFrame, tokenizer: str, cache: str, key: str = "doc_id", text: str = "text", limit: int = 512) -> DataFrame:
    """``key``, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) per document.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file, ``cache`` the folder of
    the table of counts, in shared storage; it is made when missing.  Null is the empty
    text.  Repeated keys give a row each; other columns are ignored.
    """
    spark = documents.sparkSession
    with open(tokenizer, "rb") as file:
        content = file.read()
    kind, version = os.path.splitext(tokenizer)[1][1:], hashlib.sha256(content).hexdigest()
    shared = spark.sparkContext.broadcast(content)

    def run(batches):
        count = counter(kind, shared.value)
        for batch in batches:
            found = [count(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["content", "n_tokens"])

    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    keyed = documents.select(F.col(key), body.alias("body"), F.unhex(F.sha2(body, 256)).alias("content"))
    wanted = keyed.select("content", "body")
    if table_exists(spark, cache):
        known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        wanted = wanted.join(known.select("content"), "content", "left_anti")
    misses = wanted.groupBy("content").agg(F.first("body").alias("body"))
    append_table(misses.mapInArrow(run, "content binary, n_tokens long").withColumn("tokenizer", F.lit(version)), cache, ["tokenizer"])
    counts = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    counts = counts.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two runs at once may both have counted a text
    return (
        keyed.select(key, F.octet_length("body").cast("long").alias("n_bytes"), "content").join(counts, "content")
        .select(key, "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
    )
