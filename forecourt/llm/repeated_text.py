"""Removes long byte strings that occur earlier in the corpus, by suffix arrays.

Every string of ``WINDOW`` bytes is represented by its least gram of ``GRAM`` bytes, so
equal strings always share that anchor, and neighbouring strings mostly share one
anchor and travel as one segment.  Anchors that occur once need no further look.

Segments with equal bytes, by a 64-bit hash, are merged before anything else: all but the earliest are
repeats as a whole.  Segments that share an anchor but differ are joined in corpus
order, and their suffixes are sorted.  The nearest smaller positions before and after
a suffix in that order give its longest previous factor, the longest match that
starts earlier; where it is ``WINDOW`` bytes or longer, the string is a repeat.

The segments come sorted by anchor and are taken in chunks of bounded size.  An anchor
that a chunk may share with its neighbour, as very common passages do, also has the
hashes of its strings compared across chunks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.packed import pack, packed_schema, unpack
from forecourt.llm.shared import buckets, stored
from forecourt.llm.text_arrays import BYTE_CODES, mix, prefix_hashes, slices, small_batches, span_hashes

WINDOW, GRAM = 100, 32
CHUNK_BYTES = 1 << 19
_RECORDS, _SLICE = 1 << 18, 1 << 18
_FIELDS = {"anchor": np.uint64, "content": np.uint64, "doc": np.int64, "start": np.int32, "strings": np.uint8}
_SPANS = "doc long, start int, stop int, anchor long"


def segments(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, text number, start and number of strings of each segment."""
    n = len(data) - WINDOW + 1
    if n <= 0:
        return tuple(np.zeros(0, kind) for kind in _FIELDS.values())
    total = prefix_hashes(BYTE_CODES[data])
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(total, at, at + GRAM)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    width, wanted = 1, WINDOW - GRAM + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:n], least[wanted - width : wanted - width + n])
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.ones(n + 1, bool)
    for end in offsets[1:]:  # strings that would run into the next text
        inside[max(0, end - WINDOW + 1) : end] = False
    inside[n] = False
    fresh = inside[:n].copy()
    fresh[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[: n - 1]
    start = np.flatnonzero(fresh)
    stops = np.ones(n, bool)
    stops[:-1] = fresh[1:] | ~inside[1:n]
    last = np.flatnonzero(stops & inside[:n])
    text = np.searchsorted(offsets, start, "right") - 1
    content = span_hashes(total, start, last + WINDOW)
    return grams[anchor[start]], content, text, (start - offsets[text]).astype(np.int32), (last - start + 1).astype(np.uint8)


def _anchors(count: int):
    def run(batches):
        held, size = [], 0
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for row, offsets, data in slices(batch.column(1), _SLICE):
                anchor, content, text, start, strings = segments(offsets, data)
                held.append((anchor, content, keys[row + text], start, strings))
                size += len(anchor)
                if size >= _RECORDS:
                    yield from _packed(held, count)
                    held, size = [], 0
        yield from _packed(held, count)

    return run


def _packed(held: list, count: int):
    if held:
        columns = dict(zip(_FIELDS, map(np.concatenate, zip(*held, strict=True)), strict=True))
        yield from pack(mix(columns["anchor"]), count, columns)  # as least hashes, anchors are mostly small


def _repeated(table: pa.Table) -> pa.Table:
    """Segments whose anchor occurs again: repeats of an equal segment have no anchor,
    the first ones of anchors with differing segments keep it."""
    part = unpack(table, _FIELDS)
    ordered = np.sort(part["anchor"])
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    place = np.minimum(np.searchsorted(again, part["anchor"]), max(len(again) - 1, 0))
    part = {k: v[again[place] == part["anchor"]] if len(again) else v[:0] for k, v in part.items()}
    order = np.lexsort((part["start"], part["doc"], part["content"], part["anchor"]))
    part = {k: v[order] for k, v in part.items()}
    new_anchor, new_content = np.ones(len(order), bool), np.ones(len(order), bool)
    new_anchor[1:] = part["anchor"][1:] != part["anchor"][:-1]
    new_content[1:] = new_anchor[1:] | (part["content"][1:] != part["content"][:-1])
    group = np.cumsum(new_anchor) - 1
    mixed = new_content & (np.bincount(group[new_content], minlength=len(order) + 1)[group] > 1)
    kept = ~new_content | mixed
    stop = part["start"].astype(np.int32) + part["strings"].astype(np.int32) + np.int32(WINDOW - 1)
    anchor = pa.array(part["anchor"].view(np.int64)[kept], mask=~mixed[kept])
    return pa.table({"doc": part["doc"][kept], "start": part["start"][kept], "stop": stop[kept], "anchor": anchor})


def longest_previous(symbols: np.ndarray, limit: int, at: np.ndarray | None = None) -> np.ndarray:
    """For each position, the length of the longest match that starts earlier, up to ``limit``.

    With ``at``, a mask, only those positions are matched with each other.

    Suffixes are sorted by doubling the compared length.  The ranks of each length are
    kept, which gives the common length of any two suffixes in a few comparisons.
    """
    n = len(symbols)
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    levels, length = [(1, rank)], 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + after
        order = np.argsort(key)
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[False], key[order][1:] != key[order][:-1]]))
        length *= 2
        if length > limit or rank[order[-1]] == n - 1:
            break
        levels.append((length, rank))

    def common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        shared = np.zeros(len(a), np.int64)
        for step, ranks in reversed(levels):
            while True:
                x, y = a + shared, b + shared
                good = (np.maximum(x, y) < n) & (shared < limit)
                good[good] = ranks[x[good]] == ranks[y[good]]
                if not good.any():
                    break
                shared[good] += step
                if step < levels[-1][0]:
                    break
        return shared

    best = np.zeros(n, np.int64)
    order = order if at is None else order[at[order]]
    for direction in (order, order[::-1]):
        nearest = np.arange(-1, len(order) - 1)
        wrong = np.arange(1, len(order))
        while len(wrong := wrong[(nearest[wrong] >= 0) & (direction[nearest[wrong]] > direction[wrong])]):
            nearest[wrong] = nearest[nearest[wrong]]
        has = nearest >= 0
        found = common(direction[has], direction[nearest[has]])
        best[direction[has]] = np.maximum(best[direction[has]], found)
    return best


def _match(batches):
    """Repeats within chunks, and the strings of anchors that may go on in another chunk."""
    held, size = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            held.append(row)
            size += len(row[3])
            if size >= CHUNK_BYTES:
                yield _matched(held)
                held, size = [], 0
    if held:
        yield _matched(held)


def _matched(rows: list) -> pa.RecordBatch:
    anchors, docs = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    starts, sizes = np.array([r[2] for r in rows]), np.array([len(r[3]) for r in rows])
    at = np.cumsum(sizes + 1) - sizes - 1
    symbols = np.frombuffer(b"\0".join(r[3] for r in rows) + b"\0", np.uint8).astype(np.int64)
    symbols[at + sizes] = 256 + np.arange(len(rows))
    left = np.repeat(at + sizes, sizes + 1) - np.arange(len(symbols))
    repeat = np.flatnonzero(longest_previous(symbols, WINDOW, left >= WINDOW) >= WINDOW)
    segment = np.searchsorted(at, repeat, "right") - 1
    begins = starts[segment] + repeat - at[segment]
    edge = np.flatnonzero((anchors == anchors[0]) | (anchors == anchors[-1]))
    offsets = np.concatenate([at[edge], at[edge] + sizes[edge] - WINDOW + 1])
    place = np.concatenate([np.arange(a, b) for a, b in zip(*np.split(offsets, 2), strict=True)]).astype(np.int64)
    place = np.setdiff1d(place, repeat, assume_unique=True)
    owner = np.searchsorted(at, place, "right") - 1
    total = prefix_hashes(BYTE_CODES[(symbols & 255).astype(np.uint8)])
    hashes = span_hashes(total, place, place + WINDOW).view(np.int64)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([docs[segment], docs[owner]])),
            pa.array(np.concatenate([begins, starts[owner] + place - at[owner]]).astype(np.int32)),
            pa.array(np.concatenate([np.zeros(len(repeat), np.int64), hashes]), mask=np.arange(len(repeat) + len(place)) < len(repeat)),
        ],
        names=["doc", "start", "string"],
    )


def _cut(batches):
    for batch in small_batches(batches, 1):
        anchor, doc, start, piece = [], [], [], []
        for key, text, found in zip(*batch.columns, strict=True):
            text, key = text.as_py(), key.as_py()
            for one in found.as_py():
                anchor.append(one["anchor"])
                doc.append(key)
                start.append(one["start"])
                piece.append(text[one["start"] : one["stop"]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(anchor, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()), pa.array(piece, pa.binary())],
            names=["anchor", "doc", "start", "piece"],
        )


def repeated_spans(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc``, ``start`` and ``stop``: byte spans, which may overlap, that together cover
    exactly the strings of ``WINDOW`` bytes that also start earlier, in a document of a
    smaller key or earlier in the same document."""
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").cast("binary").alias("t")).where(F.length("t") >= WINDOW)
    count = buckets(documents.sparkSession)
    found = stored(
        texts.mapInArrow(_anchors(count), packed_schema(list(_FIELDS))).groupBy("bucket").applyInArrow(_repeated, _SPANS), "segments"
    )
    mixed = found.where("anchor is not null").groupBy("doc").agg(F.collect_list(F.struct("anchor", "start", "stop")).alias("found"))
    pieces = texts.join(mixed, "doc").select("doc", "t", "found").mapInArrow(_cut, "anchor long, doc long, start int, piece binary")
    matched = stored(
        pieces.repartitionByRange("anchor", "doc", "start").sortWithinPartitions("anchor", "doc", "start")
        .mapInArrow(_match, "doc long, start int, string long"),
        "matches",
    )
    strings = matched.where("string is not null")
    first = strings.groupBy("string").agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    across = strings.join(first, "string").where(F.struct("doc", "start") != F.col("first"))
    windows = matched.where("string is null").select("doc", "start").union(across.select("doc", "start"))
    return found.where("anchor is null").select("doc", "start", "stop").union(
        windows.select("doc", "start", (F.col("start") + WINDOW).alias("stop"))
    )


def _remove(batches):
    for batch in small_batches(batches, 1):
        kept, removed, runs = [], [], []
        for text, starts, stops in zip(*batch.columns[1:], strict=True):
            text = text.as_py()
            if not starts.is_valid:
                kept.append(text)
                removed.append(0)
                runs.append(0)
                continue
            n = len(text)
            depth = np.bincount(starts.values.to_numpy(), minlength=n + 1) - np.bincount(stops.values.to_numpy(), minlength=n + 1)
            gone = np.cumsum(depth)[:n] > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            runs.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
            names=["doc", "kept", "n_removed", "n_spans"],
        )


def without_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``kept`` (the remaining bytes joined), ``n_removed`` and ``n_spans`` (maximal
    removed runs) for each document.

    Null is the empty text.  ``key`` holds distinct whole numbers; other columns are
    ignored.
    """
    spans = repeated_spans(documents, key, text).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("s"))
    whole = documents.select(F.col(key).cast("long").alias("doc"), F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("t"))
    return (
        whole.join(spans, "doc", "left").select("doc", "t", F.col("s.start").alias("starts"), F.col("s.stop").alias("stops"))
        .mapInArrow(_remove, "doc long, kept binary, n_removed long, n_spans long").withColumnRenamed("doc", key)
    )
