"""Aligns the tokens of two tokenizers over a corpus and counts which ids go together.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, the
two are linked.  The bytes of one are then the end of the other's, so the two vocabularies
alone tell which pairs of ids can ever be linked: a few hundred thousand.  A minimal
perfect hash numbers these pairs, each task counts into a dense vector by that number,
and the vectors are added up in a tree.  A second pass aligns the documents again and
looks up the counts of their links.

Neither tokenizer joins the end of a word to the space or line break after it.  Texts are
therefore cut there, and a stretch that was met before is not tokenized again.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm.text_arrays import mix, small_batches
from forecourt.llm.token_counts import as_ranks, byte_characters

# Runs of white space and others, cut before a space or line break that follows another character.
STRETCHES = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*|\s+").findall
CUT = re.compile(r"\S[ \n]").search
SPACE = "▁"
# Tasks whose counts are added up in one step.
FAN_IN = 16
REMEMBERED_BYTES = 160 << 20
FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _end_pairs(first: list[bytes], second: list[bytes]) -> list[tuple[int, int]]:
    """All pairs of ids whose tokens can end together: one's bytes end the other's."""
    pairs: set[tuple[int, int]] = set()
    for one, other, turn in ((first, second, False), (second, first, True)):
        ids: dict[bytes, list[int]] = {}
        for number, token in enumerate(other):
            if token:
                ids.setdefault(token, []).append(number)
        for number, token in enumerate(one):
            for start in range(len(token)):
                for match in ids.get(token[start:], ()):
                    pairs.add((match, number) if turn else (number, match))
    return sorted(pairs)


@dataclass(frozen=True)
class Tokenizers:
    """The content of the two files: a byte-level tokenizer A and a sentencepiece model B."""

    first: str
    second: bytes

    @classmethod
    def read(cls, first: str, second: str) -> Tokenizers:
        with open(first, encoding="utf-8") as a, open(second, "rb") as b:
            return cls(a.read(), b.read())


class PairNumbers:
    """A minimal perfect hash: numbers ``n`` known keys from 0 to ``n - 1`` without storing an order.

    Each level deals the keys left over to about twice as many slots.  A key alone in its
    slot stays there, and its number is the count of such slots before; others go on to the
    next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[np.ndarray] = []
        left, taken = keys, 0
        while len(left):
            slot = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slot, minlength=2 * len(left)) == 1
            self.levels.append(np.where(alone, taken + np.cumsum(alone) - 1, -1).astype(np.int32))
            taken += int(alone.sum())
            left = left[~alone[slot]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._numbers(keys)] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(level << 56)) % np.uint64(size)).astype(np.int64)

    def _numbers(self, keys: np.ndarray) -> np.ndarray:
        numbers = np.full(len(keys), -1, np.int64)
        for level, slots in enumerate(self.levels):
            open_keys = np.flatnonzero(numbers < 0)
            numbers[open_keys] = slots[self._slots(keys[open_keys], level, len(slots))]
        return numbers

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; a key that the table was not built from is an error."""
        numbers = self._numbers(keys)
        if not np.array_equal(self.keys[numbers], keys):
            raise KeyError("a pair of ids that can't end together")
        return numbers


class Aligner:
    """Aligns texts; all stretches met so far are numbered, with their groups, links and figures."""

    def __init__(self, tokenizers: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        described = json.loads(tokenizers.first)
        self.fast = as_ranks(described)
        self.a = Tokenizer.from_str(tokenizers.first)
        self.a.no_truncation()
        self.a.no_padding()
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.second)
        byte_of = byte_characters()
        special = {t["id"] for t in described.get("added_tokens") or []}
        bytes_a = {number: bytes(byte_of[c] for c in token) for token, number in self.a.get_vocab().items() if number not in special}
        self.bytes_a = [bytes_a.get(number, b"") for number in range(max(bytes_a) + 1)]
        pieces = [self.b.id_to_piece(number).replace(SPACE, " ") for number in range(self.b.vocab_size())]
        self.bytes_b = [self._bytes_b(number, piece) for number, piece in enumerate(pieces)]
        self.stretches = (lambda text: [text]) if any(map(CUT, pieces)) else STRETCHES
        self.before = len(self.b.encode("a"))
        pairs = np.array(_end_pairs(self.bytes_a, self.bytes_b), np.uint64).reshape(-1, 2)
        self.pairs = PairNumbers(pairs[:, 0] << np.uint64(32) | pairs[:, 1])
        # How ids are written: those of A end with a comma or bar, those of B with a comma or semicolon.
        self.written = [f"{k}{end}".encode() for size, ends in ((len(self.bytes_a), ",|"), (len(self.bytes_b), ",;")) for end in ends for k in range(size)]
        self.written_length = np.array([len(x) for x in self.written])
        self.length_a, self.length_b = (np.array([len(x) for x in tokens]) for tokens in (self.bytes_a, self.bytes_b))
        self.forget()

    def _bytes_b(self, number: int, piece: str) -> bytes:
        """The bytes that a piece stands for; none for those that stand for no text."""
        if self.b.is_byte(number):
            return bytes([int(piece[3:5], 16)])
        return b"" if self.b.is_control(number) or self.b.is_unknown(number) else piece.encode("utf-8")

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.groups: list[bytes] = []
        self.figures = np.zeros((0, 5), np.int64)  # FIGURES, then whether the bytes agree
        self.links = np.zeros(0, np.int32)
        self.size = 0

    def _ids_a(self, text: str) -> list[int]:
        """By the faster library, but for long stretches, which its pattern matching may refuse."""
        if self.fast and len(text) < 1000:
            return self.fast.encode_ordinary(text)
        return self.a.encode(text, add_special_tokens=False).ids

    def _learn(self, new: list[str]) -> None:
        """Aligns new stretches, all at once, and adds them to the tables.

        B puts a space before a text.  With a letter there as well, the stretch itself is
        encoded as it stands.
        """
        if not new:
            return
        a = [self._ids_a(text) for text in new]
        b = [ids[self.before :] for ids in self.b.encode(["a" + text for text in new], num_threads=1)]
        raw = [text.encode("utf-8") for text in new]
        joined_a, joined_b = ([b"".join(map(tokens.__getitem__, ids)) for ids in found] for tokens, found in ((self.bytes_a, a), (self.bytes_b, b)))
        good = [x == y == z for x, y, z in zip(raw, joined_a, joined_b)]
        if not all(good):
            a, b = ([ids if fine else [] for ids, fine in zip(found, good)] for found in (a, b))
        flat_a, flat_b = (np.fromiter(chain.from_iterable(found), np.int64) for found in (a, b))
        end_a, end_b = np.cumsum(self.length_a[flat_a]), np.cumsum(self.length_b[flat_b])
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        links = self.pairs.find(flat_a[last_a].astype(np.uint64) << np.uint64(32) | flat_b[last_b].astype(np.uint64))
        # Groups in writing: the ids of A, then those of B, group after group.
        group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        size_a, size_b = len(self.bytes_a), len(self.bytes_b)
        written = np.concatenate([flat_a + size_a * last_a, flat_b + 2 * size_a + size_b * last_b])[order]
        text = b"".join(map(self.written.__getitem__, written.tolist()))
        n_a, n_b = np.array([len(x) for x in a]), np.array([len(x) for x in b])
        until_a, until_b = np.cumsum(n_a), np.cumsum(n_b)
        n_links = np.diff(np.concatenate([[0], np.cumsum(last_a)])[until_a], prepend=0)
        at = np.concatenate([[0], np.cumsum(self.written_length[written])])[until_a + until_b].tolist()
        for k, (stretch, start, end) in enumerate(zip(new, [0, *at], at), len(self.groups)):
            self.numbers[stretch] = k
            self.groups.append(text[start:end])
        self.figures = np.concatenate([self.figures, np.stack([n_a, n_b, n_links, n_links, np.array(good)], axis=1)])
        self.links = np.concatenate([self.links, links.astype(np.int32)])
        self.size += 250 * len(new) + 2 * sum(map(len, new)) + len(text) + 4 * len(links)

    def numbered(self, texts: list[str | None]) -> list[np.ndarray]:
        """The numbers of each text's stretches; none for a text whose bytes the tokenizers change."""
        if self.size > REMEMBERED_BYTES:
            self.forget()
        split = [self.stretches(" " + text) if text else [] for text in texts]
        self._learn(list(set().union(*split).difference(self.numbers)))
        found = [np.fromiter(map(self.numbers.__getitem__, stretches), np.int64, len(stretches)) for stretches in split]
        good = self.figures[:, 4] == 1
        return found if good.all() else [numbers if good[numbers].all() else numbers[:0] for numbers in found]

    def link_bounds(self) -> np.ndarray:
        """Where each stretch's links begin, and the end of the last ones."""
        return np.concatenate([[0], np.cumsum(self.figures[:, 3])])


@lru_cache(maxsize=1)
def _aligner(tokenizers: Tokenizers) -> Aligner:
    return Aligner(tokenizers)


def _texts(documents: DataFrame, key: str, text: str) -> DataFrame:
    return documents.select(F.col(key), F.col(text).cast("string"))


def count_links(documents: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text") -> np.ndarray:
    """How often each pair of ids is linked in all texts, by the pair's number.

    The vector is as long as there are pairs that can be linked, which depends on the
    vocabularies alone.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizers)

    def run(batches):
        aligner, total, task = _aligner(shared.value), None, None
        for batch in small_batches(batches, 1):
            task = batch.column(2)[0].as_py()
            total = np.zeros(len(aligner.pairs.keys), np.int64) if total is None else total
            often = np.bincount(np.concatenate(aligner.numbered(batch.column(1).to_pylist())), minlength=len(aligner.groups))
            total += np.bincount(aligner.links, np.repeat(often, aligner.figures[:, 3]), len(total)).astype(np.int64)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([task], pa.int64()), pa.array([total.tobytes()], pa.binary())], names=["task", "counts"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(row.as_py(), np.int64) for row in group.column("counts"))
        return pa.table([group.column("task").slice(0, 1), pa.array([total.tobytes()], pa.binary())], names=["task", "counts"])

    rows = _texts(documents, key, text).withColumn("task", F.spark_partition_id().cast("long"))
    tasks, schema = rows.rdd.getNumPartitions(), "task long, counts binary"
    parts = rows.mapInArrow(run, schema)
    while tasks > 1:
        parts = parts.withColumn("task", F.expr(f"task div {FAN_IN}")).groupBy("task").applyInArrow(add, schema)
        tasks = -(-tasks // FAN_IN)
    found = parts.collect()
    return np.frombuffer(bytes(found[0]["counts"]), np.int64) if found else np.zeros(len(_aligner(tokenizers).pairs.keys), np.int64)


def align(documents: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document, its aligned groups of tokens and how common its links are in all of them.

    ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of A and of B between two bytes where
    tokens of both end.  ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` count its tokens,
    groups and links.  ``count_sum`` adds up how often each link's pair of ids is linked in
    ``documents``; ``n_best`` counts the links whose pair is the most frequent of its B id,
    ties included.  Both tokenizers see a space before the text.  Texts that are null, empty
    or changed by a tokenizer have no tokens.  Repeated keys give a row each; other columns
    are ignored.
    """
    return _aligned(documents, tokenizers, key, text, lambda groups: groups.decode(), "groups")


def alignment_digests(documents: DataFrame, tokenizers: Tokenizers, key: str = "doc_id", text: str = "text") -> DataFrame:
    """As ``align``, with ``groups_sha256`` in place of the groups; it is empty without tokens."""
    return _aligned(documents, tokenizers, key, text, lambda groups: hashlib.sha256(groups).hexdigest() if groups else "", "groups_sha256")


def _aligned(documents: DataFrame, tokenizers: Tokenizers, key: str, text: str, show: Callable[[bytes], str], name: str) -> DataFrame:
    counts = count_links(documents, tokenizers, key, text)
    context = documents.sparkSession.sparkContext
    shared, shared_counts = context.broadcast(tokenizers), context.broadcast(counts)
    columns = [*FIGURES, "n_best", "count_sum"]

    def run(batches):
        aligner, counts = _aligner(shared.value), shared_counts.value
        ids = (aligner.pairs.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        most = np.zeros(len(aligner.bytes_b), np.int64)
        np.maximum.at(most, ids, counts)
        best = counts == most[ids]
        for batch in small_batches(batches, 1):
            found = aligner.numbered(batch.column(1).to_pylist())
            bounds, totals = aligner.link_bounds(), np.zeros((len(aligner.groups), 6), np.int64)
            totals[:, :4] = aligner.figures[:, :4]
            for column, values in ((4, best), (5, counts)):
                running = np.concatenate([[0], np.cumsum(values[aligner.links], dtype=np.int64)])
                totals[:, column] = running[bounds[1:]] - running[bounds[:-1]]
            sums = np.array([totals[numbers].sum(axis=0) for numbers in found])
            shown = [show(b"".join(map(aligner.groups.__getitem__, numbers.tolist()))[:-1]) for numbers in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, sums.T.copy()), pa.array(shown, pa.string())], names=[key, *columns, name])

    kind = documents.schema[key].dataType.simpleString()
    schema = ", ".join([f"`{key}` {kind}", *(f"{c} long" for c in columns), f"{name} string"])
    return _texts(documents, key, text).mapInArrow(run, schema)
