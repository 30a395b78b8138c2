"""Finds benchmark items inside documents by MinHash over windows sized to the items.

Items are split into classes by their number of shingles.  For each class, documents
are read in overlapping windows twice as long as the class's largest item, so the
item's share of a window never falls below a known part, however long the document
is.  An item and a window become candidates when they agree on the least shingle
under one of the hash functions.  Each candidate is verified by exact containment:
the share of the item's shingles that the document holds.

Since a window can agree with an item only on a shingle of that item, windows are
looked at only where such a shingle occurs.  The items are the stated queries: they
are taken in blocks of bounded size, and each block meets all documents in one pass
without a shuffle.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.text_arrays import mix, random_values, shingles_by_row

FUNCTIONS = 48
BLOCK_ITEMS = 20_000
_SEEDS = random_values(FUNCTIONS, 5)


class Block:
    """The signatures and shingle sets of some items, ready for lookups."""

    def __init__(self, keys: list[int], sets: list[np.ndarray]):
        self.keys, self.sets = keys, sets
        self.reach = [max(4, 1 << int(len(s) - 1).bit_length()) for s in sets]
        least = [s[mix(s[None, :] ^ _SEEDS[:, None]).argmin(axis=1)] for s in sets]
        shingle = np.concatenate(least) if least else np.zeros(0, np.uint64)
        item = np.repeat(np.arange(len(sets)), FUNCTIONS)
        function = np.tile(np.arange(FUNCTIONS), len(sets))
        order = np.argsort(shingle, kind="stable")
        self.shingle, self.item, self.function = shingle[order], item[order], function[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[(shingle & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def candidates(self, found: np.ndarray) -> set[int]:
        """The items that agree with a window of the document whose shingles are ``found``."""
        at = np.flatnonzero(self.seen[(found & np.uint64((1 << 20) - 1)).astype(np.int64)])
        low, high = np.searchsorted(self.shingle, found[at], "left"), np.searchsorted(self.shingle, found[at], "right")
        agreed: set[int] = set()
        for place, lo, hi in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(), strict=True):
            for entry in range(lo, hi):
                item = int(self.item[entry])
                if item in agreed:
                    continue
                reach, seed = self.reach[item], _SEEDS[self.function[entry]]
                block = place // reach
                for first in (block - 1, block):  # the two windows that hold this place
                    window = found[max(0, first) * reach : (first + 2) * reach]
                    if mix(window ^ seed).min() == mix(found[place : place + 1] ^ seed)[0]:
                        agreed.add(item)
                        break
        return agreed


def contained_items(
    documents: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text", threshold: float = 0.75,
) -> DataFrame:
    """``key``, ``item_key`` and ``containment`` for each item of which a document holds
    at least ``threshold`` of the distinct five-word shingles.

    An item of fewer than five words matches only texts of the same words.  Items and
    texts that are null, empty or blank match nothing; repeated items match each for
    themselves.  Keys are whole numbers; other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(key).cast("long").alias("d"), F.col(text).cast("string").alias("t"))
    wanted = items.where(F.col(item_key).isNotNull()).select(F.col(item_key).cast("long").alias("i"), F.col(item_text).cast("string").alias("t"))
    schema = f"`{key}` long, `{item_key}` long, containment double"

    def sets(batches):
        for batch in batches:
            found = [np.unique(hashes).tobytes() for _, hashes in shingles_by_row(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["i", "s"])

    prepared = wanted.mapInArrow(sets, "i long, s binary").where(F.length("s") > 0)
    blocks = max(1, -(-prepared.count() // BLOCK_ITEMS))
    result = None
    for number in range(blocks):
        rows = prepared.where(F.pmod(F.xxhash64("i"), F.lit(blocks)) == number).collect()
        shared = spark.sparkContext.broadcast(Block([r.i for r in rows], [np.frombuffer(r.s, np.uint64) for r in rows]))
        found = texts.mapInArrow(_search(shared, threshold, key, item_key), schema)
        result = found if result is None else result.union(found)
    return result


def _search(shared, threshold: float, key: str, item_key: str):
    def run(batches):
        block = shared.value
        for batch in batches:
            docs, found_items, shares = [], [], []
            for row, found in shingles_by_row(batch.column(1)):
                agreed = block.candidates(found)
                if agreed:
                    whole = np.unique(found)
                    for item in sorted(agreed):
                        wanted = block.sets[item]
                        share = len(np.intersect1d(wanted, whole, assume_unique=True)) / len(wanted)
                        if share >= threshold:
                            docs.append(row)
                            found_items.append(block.keys[item])
                            shares.append(share)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(docs, pa.int64())), pa.array(found_items, pa.int64()), pa.array(shares, pa.float64())],
                names=[key, item_key, "containment"],
            )

    return run
