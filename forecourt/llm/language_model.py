"""Scores texts with an n-gram language model that backs off to shorter contexts.

Every word of the training texts counts, and every longer n-gram that occurs at least
``LEAST`` times, however large the corpus.  The n-grams form a weighted automaton.  Its
states are the known contexts; an arc reads a word and weighs its log-probability in
that context; a state without an arc for a word fails over to its longest suffix, at the
weight of the backoff.  Probabilities are smoothed by absolute discounting: each n-gram
gives up ``DISCOUNT`` occurrences, and a context spreads what its n-grams leave as the
next shorter context would.  A text is read once from left to right: the walk carries the
state and adds up the weights.

The automaton is a table in buckets and may be larger than any machine's memory.
Texts are gathered to blocks of about a megabyte.  Each block asks the buckets for the
n-grams it holds, builds the part of the automaton that its texts can reach, and walks
it.  Very common n-grams, whose number is bounded, are sent to all tasks instead of
being asked for by every block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.packed import pack, packed_schema, planes, unpack
from forecourt.llm.shared import stored
from forecourt.llm.text_arrays import mix, random_values, slices, words

COMMON = 2e-5
LEAST = 2
ORDER = 3
DISCOUNT = 0.5
ADDED = 0.1
END, _JOIN = random_values(1, 9)[0], random_values(1, 10)[0] | np.uint64(1)
_RECORDS = 1 << 20
_COUNTED = {"gram": np.uint64, "context": np.uint64, "times": np.int32}
_WEIGHTS = {"times": np.int64, "followed": np.float64}
_BUCKET_BYTES = 4 << 20


def tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes and text numbers, with the end token after each text's last word."""
    found, text = words(offsets, data)
    ends = np.searchsorted(text, np.arange(len(offsets) - 1), "right")
    return np.insert(found, ends, END), np.insert(text, ends, np.arange(len(offsets) - 1))


def joined(context: np.ndarray, suffix: np.ndarray) -> np.ndarray:
    """The hash of an n-gram from those of it without its last and without its first word."""
    return mix(context * _JOIN + suffix)


def ngrams(word: np.ndarray, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length from one to ``ORDER``: all n-grams, their contexts, suffixes and text numbers."""
    yield word, np.zeros_like(word), word, text
    gram = word
    for n in range(2, ORDER + 1):
        context, suffix = gram[:-1], gram[1:]
        gram = joined(context, suffix)
        inside = text[: len(gram)] == text[n - 1 :]
        yield gram[inside], context[inside], suffix[inside], text[: len(gram)][inside]


def _place(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Each value's place in the sorted ``table``, or -1."""
    if len(table) == 0:
        return np.full(len(values), -1)
    place = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[place] == values, place, -1)


def _count(count: int, n: int):
    def run(batches):
        held, size = [], 0
        for batch in batches:
            for _, offsets, data in slices(batch.column(0)):
                held.append(list(ngrams(*tokens(offsets, data)))[n - 1][:2])
                size += len(held[-1][0])
                if size >= _RECORDS:
                    yield from _packed(held, count)
                    held, size = [], 0
        yield from _packed(held, count)

    return run


def _packed(held: list, count: int):
    if held:
        gram, context = map(np.concatenate, zip(*held, strict=True))
        gram, first, times = np.unique(gram, return_index=True, return_counts=True)
        yield from pack(gram, count, {"gram": gram, "context": context[first], "times": times.astype(np.int32)})


def _total(n: int):
    """The n-grams of a bucket with their counts; longer ones only from ``LEAST`` times."""

    def run(table: pa.Table) -> pa.Table:
        part = unpack(table, _COUNTED)
        gram, first, place = np.unique(part["gram"], return_index=True, return_inverse=True)
        times = np.bincount(place, part["times"], len(gram)).astype(np.int64)
        kept = times >= (1 if n == 1 else LEAST)
        return pa.table({"gram": gram[kept].view(np.int64), "context": part["context"][first][kept].view(np.int64), "times": times[kept]})

    return run


@dataclass
class Model:
    """``states[n - 1]`` has the n-grams of ``n`` words: how often each occurs, and how often less
    its discounts it is followed by a known word.  An n-gram may have two rows that add up.
    ``common`` has the very common n-grams of all lengths as sorted arrays."""

    states: list[DataFrame]
    common: tuple[np.ndarray, np.ndarray, np.ndarray]
    count: int
    n: int
    distinct: int

    @property
    def total(self) -> float:
        return self.n + ADDED * (self.distinct + 1)


def train(texts: DataFrame, text: str = "text") -> Model:
    """Counts all n-grams of all ``texts`` and weighs them; null is the empty text."""
    texts = texts.select(F.col(text).cast("string").alias("t"))
    count = int(texts.agg(F.coalesce(F.sum(F.length("t")), F.lit(0))).first()[0]) // _BUCKET_BYTES + 1
    grams = [
        stored(
            texts.mapInArrow(_count(count, n), packed_schema(list(_COUNTED)))
            .groupBy("bucket").applyInArrow(_total(n), "gram long, context long, times long"),
            f"grams_{n}",
        )
        for n in range(1, ORDER + 1)
    ]
    n, distinct = grams[0].agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    states = [table.select("gram", "times", F.lit(0.0).alias("followed")) for table in grams]
    top = [table.where(F.col("times") >= max(LEAST, COMMON * n)) for table in states]
    for k, longer in enumerate(grams[1:]):
        followed = stored(longer.groupBy(F.col("context").alias("gram")).agg(F.sum(F.col("times") - DISCOUNT).alias("followed")), "followed")
        top[k] = top[k].select("gram", "times").join(followed, "gram", "left").select("gram", "times", F.coalesce("followed", F.lit(0.0)).alias("followed"))
        states[k] = states[k].union(followed.select("gram", F.lit(0).cast("long").alias("times"), "followed"))
    common = pa.concat_tables(table.toArrow() for table in top)
    gram = common["gram"].to_numpy().view(np.uint64)
    order = np.argsort(gram)
    return Model(states, (gram[order], common["times"].to_numpy()[order], common["followed"].to_numpy()[order]), count, n, distinct)


def _blocks(batches):
    """Texts in blocks of whole texts, named by a hash of what they hold."""
    for batch in batches:
        keys = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, offsets, data in slices(batch.column(1)):
            values = [keys[row : row + len(offsets) - 1].tobytes(), offsets.astype(np.int64).tobytes(), data.tobytes()]
            name = xxhash.xxh3_64_intdigest(b"".join(values)) >> 1
            yield pa.RecordBatch.from_arrays([pa.array([name]), *(pa.array([v], pa.binary()) for v in values)], names=["block", "ids", "offsets", "data"])


def _block_ngrams(offsets: bytes, data: bytes) -> list[tuple[np.ndarray, ...]]:
    return list(ngrams(*tokens(np.frombuffer(offsets, np.int64), np.frombuffer(data, np.uint8))))


def _asked(gram: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different n-grams of one length, sorted, and which of them are not very common."""
    found = np.unique(gram)
    return found, _place(found, common) < 0


def _requests(n: int, count: int, shared):
    def run(batches):
        for batch in batches:
            for block, offsets, data in zip(*batch.columns, strict=True):
                found, rare = _asked(_block_ngrams(offsets.as_py(), data.as_py())[n - 1][0], shared.value)
                for packed in pack(found[rare], count, {"gram": found[rare]}):
                    yield pa.RecordBatch.from_arrays([*packed.columns, pa.array([block.as_py()] * len(packed))], names=["bucket", "gram", "block"])

    return run


def _answer(n: int):
    def run(wanted: pa.Table, known: pa.Table) -> pa.Table:
        """For each request, the weights of its n-grams in their order; unknown ones occur 0 times."""
        gram, row = np.unique(known["gram"].to_numpy().view(np.uint64), return_inverse=True)
        sums = {k: np.bincount(row, known[k].to_numpy(), len(gram)).astype(kind) for k, kind in _WEIGHTS.items()}
        answers = {k: [] for k in _WEIGHTS}
        for k in range(len(wanted)):
            place = _place(unpack(wanted.slice(k, 1), {"gram": np.uint64})["gram"], gram)
            for name, kind in _WEIGHTS.items():
                found = np.zeros(len(place), kind)
                found[place >= 0] = sums[name][place[place >= 0]]
                answers[name].append(planes(found))
        columns = {"block": wanted["block"], "n": pa.array([n] * len(wanted), pa.int32()), "bucket": wanted["bucket"]}
        return pa.table(columns | {k: pa.array(v, pa.binary()) for k, v in answers.items()})

    return run


class Automaton:
    """The part of the model that a block's texts can reach.  ``words`` has the number of each
    token's word, ``times`` how often each word occurs in the training texts.

    State 0 is the empty context.  ``arcs`` finds an arc by the number of its state times
    the number of different words, plus the word's number.
    """

    def __init__(self, grams: list[tuple[np.ndarray, ...]], found: np.ndarray, times: np.ndarray, followed: np.ndarray, total: float):
        vocabulary, self.words = np.unique(grams[0][0], return_inverse=True)
        self.times = times[np.searchsorted(found, vocabulary)]
        state = np.zeros(len(found), np.int64)  # of each n-gram that is a context
        left = 1 - followed / np.maximum(times, 1)  # what a context leaves to the next shorter one
        shares = np.zeros(len(found))
        keys, weights, targets, fails, backs = [], [], [], [np.zeros(1, np.int64)], [np.zeros(1)]
        size = 1
        last = self.words
        for n, (gram, context, suffix, _) in enumerate(grams, 1):
            if n > 1:  # the last words of n-grams that lie inside a text
                last = self._last_words(grams, n)
            first = np.unique(gram, return_index=True)[1]
            place = np.searchsorted(found, gram[first])
            if n > 1:
                first, place = first[times[place] > 0], place[times[place] > 0]
            before, after = np.searchsorted(found, context[first]), np.searchsorted(found, suffix[first])
            if n == 1:
                share, source, fail = (times[place] + ADDED) / total, np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
            else:
                share, source, fail = (times[place] - DISCOUNT) / times[before] + left[before] * shares[after], state[before], state[after]
            shares[place] = share
            if n < ORDER:
                known = times[place] > 0
                state[place[known]] = size + np.arange(known.sum())
                size += int(known.sum())
                fails.append(fail[known])
                backs.append(np.log10(left[place[known]]))
                target = state[place]
            else:
                target = fail
            keys.append(source * len(vocabulary) + last[first])
            weights.append(np.log10(share))
            targets.append(target * len(vocabulary))
        self.arcs = dict(zip(np.concatenate(keys).tolist(), zip(np.concatenate(weights).tolist(), np.concatenate(targets).tolist(), strict=True), strict=True))
        self.failures = list(zip(np.concatenate(backs).tolist(), (np.concatenate(fails) * len(vocabulary)).tolist(), strict=True))
        self.width = len(vocabulary)

    def _last_words(self, grams: list[tuple[np.ndarray, ...]], n: int) -> np.ndarray:
        text = grams[0][3]
        return self.words[n - 1 :][text[: len(text) - n + 1] == text[n - 1 :]]

    def walk(self, words: list[int]) -> float:
        """The log-probability of a text, read from left to right."""
        arcs, failures, width = self.arcs, self.failures, self.width
        state, score = 0, 0.0
        for word in words:
            while (arc := arcs.get(state + word)) is None:
                weight, state = failures[state // width]
                score += weight
            weight, state = arc
            score += weight
        return score


def _walked(shared, total: float):
    def run(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        common, common_times, common_followed = shared.value
        answers = answers.sort_by([("n", "ascending"), ("bucket", "ascending")])
        number = answers["n"].to_numpy().astype(np.int64) << 32 | answers["bucket"].to_numpy()
        answered = unpack(answers.take(np.unique(number, return_index=True)[1]), _WEIGHTS)  # equal blocks have equal answers
        rows = []
        for ids, offsets, data in zip(*(blocks[k].to_pylist() for k in ("ids", "offsets", "data")), strict=True):
            grams = _block_ngrams(offsets, data)
            found, rare = map(np.concatenate, zip(*(_asked(gram, common) for gram, *_ in grams), strict=True))
            times, followed = np.zeros(len(found), np.int64), np.zeros(len(found))
            times[rare], followed[rare] = answered["times"], answered["followed"]
            place = _place(found[~rare], common)
            times[~rare], followed[~rare] = common_times[place], common_followed[place]
            order = np.argsort(found)
            found, times, followed = found[order], times[order], followed[order]
            automaton, text = Automaton(grams, found, times, followed, total), grams[0][3]
            count = len(ids) // 8
            bounds = np.searchsorted(text, np.arange(count + 1))
            base = np.log10((automaton.times + ADDED) / total)
            words = automaton.words.tolist()
            rows.append(pa.table({
                "id": np.frombuffer(ids, np.int64), "n_tokens": np.diff(bounds), "n_known": np.bincount(text, (automaton.times > 0)[automaton.words], count).astype(np.int64),
                "base_score": np.bincount(text, base[automaton.words], count),
                "score": np.array([automaton.walk(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]),
            }))
        return pa.concat_tables(rows)

    return run


def score(documents: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, ``n_known`` (tokens that the training texts hold), ``base_score``
    (the log-probability from word counts alone) and ``score`` (from the n-gram model).

    Logarithms are to base 10.  Null is the empty text, which has the end token alone.
    ``key`` holds whole numbers; repeated keys give a row each, other columns are ignored.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("t"))
    blocks = stored(texts.mapInArrow(_blocks, "block long, ids binary, offsets binary, data binary"), "blocks")
    common, bucket = context.broadcast(model.common[0]), F.shiftrightunsigned(F.shiftrightunsigned("gram", 32) * model.count, 32).cast("int")
    answers = None
    for n, states in enumerate(model.states, 1):
        requests = blocks.select("block", "offsets", "data").mapInArrow(_requests(n, model.count, common), "bucket int, gram binary, block long")
        found = requests.groupBy("bucket").cogroup(states.withColumn("bucket", bucket).groupBy("bucket"))
        found = stored(found.applyInArrow(_answer(n), "block long, n int, bucket int, times binary, followed binary"), "answers")
        answers = found if answers is None else answers.union(found)
    return (
        blocks.groupBy("block").cogroup(answers.groupBy("block"))
        .applyInArrow(_walked(context.broadcast(model.common), model.total), "id long, n_tokens long, n_known long, base_score double, score double")
        .withColumnRenamed("id", key)
    )
