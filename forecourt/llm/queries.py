"""The text jobs: each applies one operator to the whole of its table.

Every function takes a session and the folder of the tables, and returns the result
with the columns that its docstring names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm import (
    alignment, byte_bpe, decontamination, embedding_dedup, language_model, licenses, minhash_dedup, packing, personal_data, repeated_text, token_counts,
    toxicity,
)
from forecourt.llm.shared import stored
from forecourt.session import new_table_folder
from forecourt.sources.tables import read_table


def _remainder(parts: int) -> Column:
    """Deals documents to ``parts`` folds by a checksum of their id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of e-mail and IP addresses, card and phone numbers that the
    fixed rules find, a digest of their places, and all spans with those found by context."""
    found = personal_data.personal_data(read_table(spark, folder, "documents"))
    kinds = F.col("base.kind")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}") for n, kind in enumerate(personal_data.KINDS)]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text("base"), 256).alias("base_sha256"), personal_data.as_text("spans").alias("spans"))


def find_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that documents hold, with the share of each that is there."""
    return decontamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return byte_bpe.round_trip_digests(read_table(spark, folder, "documents"), ranks)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes and tokens, and whether it has more than 512 tokens.

    Each call starts a cache of its own."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer, new_table_folder(spark, "token_counts"))


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its number of shingles, its group of near-duplicates and whether it is the one to keep."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"))


def group_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector, its number of links, its group and whether it is the one to keep."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its toxicity and the decision at 0.7; a third of the labels is held out."""
    documents = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    model = toxicity.train(documents.where(_remainder(3) != 1).select("doc_id", "text").join(labels.hint("merge"), "doc_id"))
    return toxicity.score(documents, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")
    )


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its bytes, how many of them repeat earlier text, in how many runs, and a digest of the rest."""
    found = repeated_text.without_repeats(read_table(spark, folder, "documents"))
    return found.select(
        "doc_id", (F.length("kept") + F.col("n_removed")).cast("long").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses whose notices documents hold, with the share of the notice that is there."""
    return licenses.license_matches(read_table(spark, folder, "documents"))


def score_language(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log-probability from word counts and from the backoff automaton; a tenth is held out."""
    documents = read_table(spark, folder, "documents")
    model = language_model.train(documents.where(_remainder(10) != 0))
    return language_model.score(documents, model).select(
        "doc_id", (_remainder(10) == 0).alias("held_out"), "n_tokens", "n_known", F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score"
    )


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how the tokens of two tokenizers line up, and how common their links are in the corpus."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return alignment.alignment_digests(read_table(spark, folder, "documents"), alignment.Tokenizers.read(*files))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Per document or part of one, its place in a training sequence of at most 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pieces(read_table(spark, folder, "documents"), tokenizer)
    return packing.pack(stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces"))
