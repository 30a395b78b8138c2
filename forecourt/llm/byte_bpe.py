"""Byte-level BPE encoding and decoding from a file of ranks.

A text is split by the vocabulary's pattern.  Each piece is looked up in two tiers:
a minimal perfect hash over the vocabulary answers pieces that are tokens as they
stand; any other piece is merged from its bytes, which form a linked list, by a heap
that always yields the leftmost pair of the lowest rank.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.llm.text_arrays import small_batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_BYTES = 24 << 20
_ENTRY_BYTES = 200
_SHIFT, _SCATTER, _MASK = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, (1 << 64) - 1


class PerfectHash:
    """Gives each of ``n`` known keys a slot of its own among ``n`` slots.

    Keys are dealt to small groups.  Each group has a shift that sends its keys to
    free slots, found for the largest groups first; a group of one key names its slot.
    """

    def __init__(self, keys: list[bytes]):
        self.size = n = len(keys)
        self.groups = n // 4 + 1
        hashes = np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)
        group = (hashes % np.uint64(self.groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        bounds = np.searchsorted(group[order], np.arange(self.groups + 1))
        sizes = np.diff(bounds)
        used = np.zeros(n, bool)
        shifts, slots = np.zeros(self.groups, np.int64), np.zeros(n, np.int64)
        free = None
        for g in np.argsort(-sizes, kind="stable"):
            members = order[bounds[g] : bounds[g + 1]]
            if len(members) == 0:
                break
            if len(members) == 1:
                if free is None:
                    free = iter(np.flatnonzero(~used).tolist())
                slots[members[0]] = slot = next(free)
                shifts[g] = -slot - 1
                continue
            start = 0
            while True:
                tries = np.arange(start, start + 256, dtype=np.uint64)[:, None] * np.uint64(_SHIFT)
                scattered = ((hashes[members][None, :] ^ tries) * np.uint64(_SCATTER)) >> np.uint64(32)
                places = (scattered % np.uint64(n)).astype(np.int64)
                ordered = np.sort(places, axis=1)
                good = ~used[places].any(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1)
                if good.any():
                    k = int(good.argmax())
                    shifts[g], slots[members] = start + k, places[k]
                    used[places[k]] = True
                    break
                start += 256
        self.shifts = shifts.tolist()
        self.keys: list[bytes] = [b""] * n
        self.values = [0] * n
        for number, slot in enumerate(slots.tolist()):
            self.keys[slot], self.values[slot] = keys[number], number

    def find(self, key: bytes) -> int | None:
        """The key's number in the list that the table was built from, or None."""
        hashed = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[hashed % self.groups]
        slot = -shift - 1 if shift < 0 else ((((hashed ^ (shift * _SHIFT & _MASK)) * _SCATTER) & _MASK) >> 32) % self.size
        return self.values[slot] if self.keys[slot] == key else None


class _Remembered(dict):
    """Answers asked for before; emptied at about ``REMEMBERED_BYTES``, so that memory stays bounded."""

    def __init__(self, answer):
        self.answer, self.room = answer, REMEMBERED_BYTES

    def __missing__(self, key):
        value = self.answer(key)
        size = _ENTRY_BYTES + 5 * len(key)
        if size > REMEMBERED_BYTES >> 8:
            return value
        if size > self.room:
            self.clear()
            self.room = REMEMBERED_BYTES
        self.room -= size
        self[key] = value
        return value


class Codec:
    """Encodes and decodes with one vocabulary; ``ranks`` maps each token's bytes to its id."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        tokens = list(ranks)
        self.table, self.ids = PerfectHash(tokens), list(ranks.values())
        self.bytes_of = {number: token for token, number in ranks.items()}
        self.pieces = regex.compile(pattern).findall
        self.single = [ranks[bytes([byte])] for byte in range(256)]
        self.rank = _Remembered(self._rank)
        self.encoded = _Remembered(self._encoded)

    def _rank(self, token: bytes) -> int:
        """The token's id, which is also its rank; -1 for bytes that are no token."""
        number = self.table.find(token)
        return -1 if number is None else self.ids[number]

    def merged(self, piece: bytes) -> list[int]:
        """The ids of a piece that is not a token itself.

        ``ends[i]`` is where the part that starts at ``i`` ends, ``waiting[i]`` the rank of
        that part joined with the next one.  A heap entry is a rank and a start in one
        number; it is stale when the start waits for another rank by now.
        """
        n, rank = len(piece), self.rank
        ids = [self.single[byte] for byte in piece]
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting = [rank[piece[i : i + 2]] for i in range(n - 1)]
        waiting.append(-1)
        heap = [r << 32 | i for i, r in enumerate(waiting) if r >= 0]
        heapq.heapify(heap)
        while heap:
            entry = heapq.heappop(heap)
            i, r = entry & 0xFFFFFFFF, entry >> 32
            if waiting[i] != r:
                continue
            middle = ends[i]
            ends[i] = end = ends[middle]
            ids[i], ids[middle], waiting[middle], waiting[i] = r, -1, -1, -1
            if end < n:
                before[end] = i
                waiting[i] = r = rank[piece[i : ends[end]]]
                if r >= 0:
                    heapq.heappush(heap, r << 32 | i)
            if (left := before[i]) >= 0:
                waiting[left] = r = rank[piece[left:end]]
                if r >= 0:
                    heapq.heappush(heap, r << 32 | left)
        return [number for number in ids if number >= 0]

    def _encoded(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        number = self._rank(raw)
        return array("I", self.merged(raw) if number < 0 else [number]).tobytes()

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.encoded.__getitem__, self.pieces(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: one token in base 64 and its id on each line."""
    lines = spark.read.text(path if ":" in path else f"file://{os.path.abspath(path)}").collect()
    return {base64.b64decode(token): int(number) for token, number in (line.value.split() for line in lines if line.value)}


@lru_cache(maxsize=2)
def _codec(shared) -> Codec:
    return Codec(shared.value)


def encode(texts: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids``, each whole text's token ids as an array; null is the empty text.

    Repeated keys give a row each; other columns are ignored.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        codec = _codec(shared)
        for batch in small_batches(batches, 1):
            ids = [codec.encode(value.as_py() or "") for value in batch.column(1)]
            lengths = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(lengths), values)], names=[key, "ids"])

    return texts.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, f"`{key}` {texts.schema[key].dataType.simpleString()}, ids array<int>")


def decode(encoded: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key`` and ``text``, the text that each row's ids stand for; null is no ids.

    Ids that cut a character in two give the replacement character.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        codec = _codec(shared)
        for batch in batches:
            found = [codec.decode(np.array(value.as_py() or [], "<u4").tobytes()).decode("utf-8", "replace") for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.string())], names=[key, "text"])

    return encoded.select(F.col(key), F.col(ids).cast("array<int>")).mapInArrow(run, f"`{key}` {encoded.schema[key].dataType.simpleString()}, text string")


def round_trip_digests(texts: DataFrame, ranks: dict[bytes, int], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encodes and decodes each whole text; returns its number of tokens and digests of both results.

    ``ids_sha256`` is over the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` over the decoded bytes.
    """
    shared = texts.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        codec = _codec(shared)
        for batch in batches:
            count, first, second = [], [], []
            for value in batch.column(1):
                ids = codec.encode(value.as_py() or "")
                count.append(len(ids) // 4)
                first.append(hashlib.sha256(ids).hexdigest())
                second.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(count, pa.int64()), pa.array(first, pa.string()), pa.array(second, pa.string())],
                names=[key, "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        run, f"`{key}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
