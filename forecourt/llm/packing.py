"""Packs tokenized documents into as few sequences of a fixed length as it can.

Each task packs its own documents by best fit: the longest first, each into the
sequence with the least room that still takes it.  Sequences that are nearly full are
finished.  The others are merged in a tree: they go to fewer tasks, which pack them
whole, as if each were one document, until one task has seen what is left or packing
no longer saves anything.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from forecourt.llm.shared import stored
from forecourt.llm.text_arrays import small_batches

CAPACITY = 4096
# A sequence with less room than this counts as full.
LEAST_ROOM = 8
# Sequences packed at a time; what they leave open joins the next ones.
AT_A_TIME = 100_000
REMEMBERED_BYTES = 192 << 20
LETTERS = "a-zªµºß-öø-ÿ"
RUNS = re.compile(f"[{LETTERS}]+|[^{LETTERS}]+").findall
LETTER_RUN = re.compile(f"[{LETTERS}]+").fullmatch
# Contractions, special tokens and combining marks reach across the edges of letter runs.
UNCUT = re.compile(r"'|<\||[^\x00-\xff]").search


class WordEncoder:
    """Token ids of texts, for byte-level tokenizers that lower all letters, ignore white space and
    split words at every edge between letters and other characters.

    A word met before is looked up.  Only new ones are encoded; those of characters up to
    U+00FF are first cut into runs of letters and the rest, because far fewer of these differ.
    The tables are emptied when their size passes ``REMEMBERED_BYTES``.
    """

    def __init__(self, description: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(description)
        self.model.no_truncation()
        self.model.no_padding()
        self.letters = Tokenizer(self.model.model)  # for runs of small letters, which need no other step
        self.letters.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        self.size = 0

    def _learn(self, new: set[str]) -> None:
        """Adds the ids of new words to the table."""
        cut = {word: [word] if UNCUT(word) else RUNS(word.lower()) for word in new}
        parts = set().union(*cut.values()).difference(self.parts)
        letters = set(filter(LETTER_RUN, parts))
        for model, chosen in ((self.letters, list(letters)), (self.model, list(parts - letters))):
            for part, found in zip(chosen, model.encode_batch_fast(chosen, add_special_tokens=False)):
                self.parts[part] = array("I", found.ids).tobytes()
        for word, runs in cut.items():
            self.words[word] = b"".join(map(self.parts.__getitem__, runs))
        self.size += 200 * (len(new) + len(parts)) + 2 * sum(map(len, new))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self._learn(set().union(*split).difference(self.words))
        for words in split:
            yield b"".join(map(self.words.__getitem__, words))
        if self.size > REMEMBERED_BYTES:
            self.words, self.parts, self.size = {}, {}, 0


@lru_cache(maxsize=1)
def _encoder(description: str) -> WordEncoder:
    return WordEncoder(description)


def pieces(documents: DataFrame, tokenizer: str, end: int = 1, capacity: int = CAPACITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``piece``, ``start``, ``length`` and ``ids`` for each part of a document.

    A document is its text's ids by the tokenizer file at ``tokenizer``, which has to drop
    white space, and then the id ``end``.  Documents of more than ``capacity`` ids are cut
    into parts of that many; the last may be shorter.  ``start`` counts the ids before a
    part, and ``ids`` holds its own as little-endian unsigned 32-bit integers.  Null is the
    empty text.  Repeated keys give parts for each row; other columns are ignored.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = documents.sparkSession.sparkContext.broadcast(file.read())
    last, step = np.array([end], "<u4").tobytes(), 4 * capacity

    def run(batches):
        encoder = _encoder(shared.value)
        for batch in small_batches(batches, 1):
            row, start, found = [], [], []
            for k, ids in enumerate(encoder.encode([value.as_py() or "" for value in batch.column(1)])):
                ids += last
                for at in range(0, len(ids), step):
                    row.append(k)
                    start.append(at // 4)
                    found.append(ids[at : at + step])
            start = np.array(start, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())), pa.array((start // capacity).astype(np.int32)), pa.array(start),
                    pa.array([len(x) // 4 for x in found], pa.int64()), pa.array(found, pa.binary()),
                ],
                names=[key, "piece", "start", "length", "ids"],
            )

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, f"`{key}` {kind}, piece int, start long, length long, ids binary"
    )


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Each item's bin: the longest items first, each to the bin with the least room that takes it.

    An item longer than ``capacity`` gets a bin of its own.
    """
    found = np.empty(len(sizes), np.int64)
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, 0  # bit r of rooms: a bin with room r is open
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            number = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            room, number = capacity, bins
            bins += 1
        found[item] = number
        if room > size:
            open_bins[room - size].append(number)
            rooms |= 1 << (room - size)
    return found


def _merged(bins: pa.Table, capacity: int) -> pa.Table:
    """The sequences that best fit makes of ``bins``, each with the members of all that it took in.

    The schema stays, so that what is left open can join the next ``bins``."""
    numbers = best_fit(bins.column("fill").to_numpy(), capacity)
    order = np.argsort(numbers, kind="stable")
    members = bins.column("members").combine_chunks().take(pa.array(order))
    each = pc.list_value_length(members).to_numpy(zero_copy_only=False).astype(np.int64)
    first = np.flatnonzero(np.diff(numbers[order], prepend=-1))
    bounds = np.concatenate([[0], np.cumsum(each)])[np.append(first, len(order))]
    flat = members.flatten()
    size = flat.field("size").to_numpy()
    before = np.cumsum(size) - size
    offset = before - np.repeat(before[bounds[:-1]], np.diff(bounds))
    flat = pa.StructArray.from_arrays([flat.field("item"), flat.field("size"), pa.array(offset)], ["item", "size", "offset"])
    fill = np.add.reduceat(size, bounds[:-1])
    merged = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), flat)
    return pa.table([merged.cast(members.type), pa.array(fill)], schema=bins.schema)


def pack(items: DataFrame, capacity: int = CAPACITY, size: str = "length") -> DataFrame:
    """All columns of ``items`` with ``sequence_id`` and ``offset``, the place in that sequence.

    ``size`` names the column with each item's length, 1 or more.  The items of a sequence
    follow each other without gaps and are ``capacity`` long at most together; a longer item
    gets a sequence of its own.  Equal rows are packed one by one.  Columns of ``items``
    that are called ``sequence_id`` or ``offset`` are replaced.
    """
    columns = [c for c in items.columns if c not in ("sequence_id", "offset")]
    member = F.struct(F.struct(*columns).alias("item"), F.col(size).cast("long").alias("size"), F.lit(0).cast("long").alias("offset"))
    bins = items.select(F.array(member).alias("members"), F.col(size).cast("long").alias("fill"))

    def run(batches):
        left, waiting = [], 0
        for batch in batches:
            left.append(pa.Table.from_batches([batch]))
            waiting += batch.num_rows
            if waiting >= AT_A_TIME:
                packed = _merged(pa.concat_tables(left), capacity)
                full = pc.greater(packed["fill"], capacity - LEAST_ROOM)
                yield from packed.filter(full).to_batches(max_chunksize=1000)
                left, waiting = [packed.filter(pc.invert(full))], 0
        if left and sum(map(len, left)):
            yield from _merged(pa.concat_tables(left), capacity).to_batches(max_chunksize=1000)

    finished, before, tasks = [], math.inf, math.inf
    while True:
        packed = stored(bins.mapInArrow(run, bins.schema), "sequences")
        full = F.col("fill") > capacity - LEAST_ROOM
        count = packed.where(~full).count()
        if tasks == 1 or count == 0 or count > 0.98 * before:
            finished.append(packed)
            break
        finished.append(packed.where(full))
        before, tasks = count, math.ceil(count / AT_A_TIME)
        bins = packed.where(~full).repartition(tasks)
    sequences = reduce(DataFrame.union, finished).select(F.monotonically_increasing_id().alias("sequence_id"), "members")
    placed = sequences.select("sequence_id", F.inline("members"))
    return placed.select("item.*", "sequence_id", "offset")
