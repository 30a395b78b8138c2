"""Toxicity scores from a linear classifier over character n-grams.

Features are the distinct byte n-grams of a lower-cased text, hashed to numbers.
Each is scaled by its naive Bayes log-count ratio: how much more often toxic texts
hold it than other texts.  The ratios come from all labelled texts; n-grams that are
rare or tell nothing are left out, which bounds the model whatever the corpus.  The
logistic weights are then fitted to at most ``FIT_ROWS`` distinct labelled texts, both
classes weighing the same.  Each class has room for half of them, and for what the other
leaves free, so a rare class is used whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.packed import pack, packed_schema, unpack
from forecourt.llm.shared import buckets, stored
from forecourt.llm.text_arrays import mix, slices, small_batches

LENGTHS = (4, 6, 8)
BITS = 20
LEAST_TEXTS = 4
LEAST_RATIO = 1.5
FIT_ROWS = 20_000
PENALTY, STEPS, RATE = 3e-3, 60, 0.02

_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)


def features(offsets: np.ndarray, data: np.ndarray, useful: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct n-grams: the texts' numbers and the n-grams' numbers.

    With ``useful``, n-grams for which it is false are left out.
    """
    byte = _LOWER[data]
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    gram, found = byte, []
    for n in range(2, max(LENGTHS) + 1):
        gram = (gram[:-1] << np.uint64(8)) | byte[n - 1 :]
        if len(gram) == 0:
            break
        if n in LENGTHS:
            hashed = ((gram + np.uint64(n << 57)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BITS)
            at = np.arange(len(gram)) if useful is None else np.flatnonzero(useful[hashed.astype(np.int64)])
            text = owner[at]
            inside = at + n <= offsets[text + 1]
            found.append((text[inside].astype(np.uint64) << np.uint64(BITS)) | hashed[at[inside]])
    both = np.sort(np.concatenate(found)) if found else np.zeros(0, np.uint64)
    both = both[np.concatenate([[True], both[1:] != both[:-1]])[: len(both)]]
    return (both >> np.uint64(BITS)).astype(np.int64), (both & np.uint64((1 << BITS) - 1)).astype(np.int64)


def _count(count: int):
    def run(batches):
        totals = np.zeros((2, 1 << BITS), np.int32)
        for batch in batches:
            label = np.asarray(batch.column(1).to_pylist(), np.int64)
            for row, offsets, data in slices(batch.column(0)):
                text, gram = features(offsets, data)
                toxic = label[row + text] == 1
                totals[1] += np.bincount(gram[toxic], minlength=1 << BITS).astype(np.int32)
                totals[0] += np.bincount(gram[~toxic], minlength=1 << BITS).astype(np.int32)
        gram = np.flatnonzero(totals.any(axis=0))
        yield from pack(mix(gram), count, {"gram": gram.astype(np.int32), "clean": totals[0][gram], "toxic": totals[1][gram]})

    return run


def _add(table: pa.Table) -> pa.Table:
    part = unpack(table, {"gram": np.int32, "clean": np.int32, "toxic": np.int32})
    gram, place = np.unique(part["gram"], return_inverse=True)
    clean, toxic = (np.bincount(place, part[k], len(gram)).astype(np.int64) for k in ("clean", "toxic"))
    kept = clean + toxic >= LEAST_TEXTS
    return pa.table({"gram": gram[kept], "clean": clean[kept], "toxic": toxic[kept]})


def fit(rows: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights for plain presence of each n-gram, and the bias, by gradient descent with adaptive steps."""
    if toxic.all() or not toxic.any():
        return np.zeros(len(ratio), np.float32), 0.0
    gram, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    value, y = ratio[gram], toxic.astype(float)
    share = np.where(toxic, len(y) / 2 / y.sum(), len(y) / 2 / (1 - y).sum())
    w = np.zeros(len(ratio) + 1)  # the last is the bias
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        z = np.bincount(row, value * w[gram], len(rows)) + w[-1]
        error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - y) * share
        slope = np.append(np.bincount(gram, value * error[row], len(ratio)) / len(rows) + PENALTY * w[:-1], error.mean())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return (w[:-1] * ratio).astype(np.float32), float(w[-1])


def train(texts: DataFrame, text: str = "text", label: str = "toxic") -> tuple[np.ndarray, np.ndarray, float]:
    """A model from labelled texts: the n-grams in use, their weights and the bias.

    ``label`` is 1 for toxic texts and 0 for others; rows with another or no label are
    left out, null is the empty text.  Without rows of both classes, every score is 0.5.
    """
    labelled = stored(
        texts.select(F.col(text).cast("string").alias("text"), F.col(label).cast("int").alias("label")).where("label in (0, 1)"), "labelled"
    )
    sizes = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    count = buckets(texts.sparkSession)
    found = (
        labelled.mapInArrow(_count(count), packed_schema(["gram", "clean", "toxic"]))
        .groupBy("bucket").applyInArrow(_add, "gram int, clean long, toxic long")
    )
    clean, toxic = sizes.get(0, 0) + 2, sizes.get(1, 0) + 2
    ratio = F.log((F.col("toxic") + 1) / toxic) - F.log((F.col("clean") + 1) / clean)
    kept = found.select("gram", ratio.alias("ratio")).where(F.abs("ratio") >= LEAST_RATIO).toArrow()
    scale = np.zeros(1 << BITS)
    scale[kept["gram"].to_numpy()] = kept["ratio"].to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(scale != 0)

    def present(batches):
        for batch in batches:
            rows = []
            for _, offsets, data in slices(batch.column(0)):
                place, gram = features(offsets, data, shared.value)
                bounds = np.searchsorted(place, np.arange(len(offsets)))
                rows += [gram[bounds[k] : bounds[k + 1]].astype(np.int32).tobytes() for k in range(len(offsets) - 1)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1), batch.column(2)], names=["grams", "label", "hash"])

    hashed = labelled.select("text", "label", F.xxhash64("text").alias("hash"))
    least = [hashed.where(F.col("label") == k).select("hash").distinct().orderBy("hash").limit(FIT_ROWS).toArrow()["hash"].to_pylist() for k in (0, 1)]
    chosen = F.lit(False)
    for k, found in enumerate(least):
        room = max(FIT_ROWS // 2, FIT_ROWS - len(least[1 - k]))
        if found:
            chosen |= (F.col("label") == k) & (F.col("hash") <= found[:room][-1])
    rows = hashed.where(chosen).mapInArrow(present, "grams binary, label int, hash long").dropDuplicates(["label", "hash"]).toArrow()
    grams = [np.frombuffer(x, np.int32) for x in rows["grams"].to_pylist()]
    weights, bias = fit(grams, rows["label"].to_numpy() == 1, scale)
    return scale != 0, weights, bias


def _likelihoods(column: pa.Array, model: tuple[np.ndarray, np.ndarray, float]) -> np.ndarray:
    useful, weights, bias = model
    scores = np.full(len(column), bias)
    for row, offsets, data in slices(column):
        place, gram = features(offsets, data, useful)
        scores[row : row + len(offsets) - 1] += np.bincount(place, weights[gram], len(offsets) - 1)
    return 1 / (1 + np.exp(-np.clip(scores, -30, 30)))


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``score``, the likelihood from 0 to 1 that the whole text is toxic.

    Null is the empty text.  Repeated keys give a row each; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_likelihoods(batch.column(1), shared.value))], names=[key, "score"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), F.col(text).cast("string")).mapInArrow(run, f"`{key}` {kind}, score double")


def without_toxic(documents: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: str = "text", threshold: float = 0.7) -> DataFrame:
    """The rows of ``documents`` whose text scores below ``threshold``, with all their columns.

    Rows are judged where they are read, so nothing is shuffled.
    """
    shared, place = documents.sparkSession.sparkContext.broadcast(model), documents.columns.index(text)

    def run(batches):
        for batch in small_batches(batches, place):
            yield batch.filter(pa.array(_likelihoods(batch.column(place), shared.value) < threshold))

    return documents.mapInArrow(run, documents.schema)
