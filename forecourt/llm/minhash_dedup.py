"""Near-duplicate documents by one-permutation MinHash.

Each document's set of five-word shingles is hashed once; the hashes fall into bins,
and the least of each bin is the signature.  Empty bins borrow from a full bin
chosen by a fixed random order, so small sets match as often as their similarity
says.  Bands of the signature are the keys of candidate buckets.

Documents with equal sets are merged first.  In each bucket, every member is then
compared with one centre, the member that shares most buckets with others, so a
bucket gives as many pairs as it has members.  What is left after that are buckets
whose members lie in several groups: their members are compared across groups, found
by the rarest shingles they share, so that no link between them is lost.  Every link
is confirmed on the full sets.

With 48 bands of 5 bins, two documents at a similarity of 0.75 share no bucket with
a probability of 2e-6.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import components
from forecourt.llm.shared import stored
from forecourt.llm.text_arrays import WEIGHTS, mix, random_values, shingles_by_row

BANDS, ROWS = 48, 5
BINS = BANDS * ROWS
_ORDER = (random_values(BINS * BINS, 3) >> np.uint64(32)).astype(np.uint32).reshape(BINS, BINS)
_BAND_SEEDS = random_values(BANDS, 4)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least hash of each bin; ``hashes`` are sorted, distinct and not empty."""
    bins = (hashes % np.uint64(BINS)).astype(np.int64)
    least = np.zeros(BINS, np.uint64)
    least[bins[::-1]] = hashes[::-1]
    full = np.zeros(BINS, bool)
    full[bins] = True
    if not full.all():
        empty, filled = np.flatnonzero(~full), np.flatnonzero(full)
        least[empty] = least[filled[_ORDER[np.ix_(empty, filled)].argmin(axis=1)]]
    return least


def band_keys(hashes: np.ndarray) -> np.ndarray:
    return mix((signature(hashes).reshape(BANDS, ROWS) * WEIGHTS[:ROWS]).sum(axis=1, dtype=np.uint64) + _BAND_SEEDS)


def _features(batches):
    for batch in batches:
        count, digest, keys, lengths = [], [], [], [0]
        for _, found in shingles_by_row(batch.column(1)):
            found = np.unique(found)
            count.append(len(found))
            digest.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
            if len(found):
                keys.append(band_keys(found))
            lengths.append(lengths[-1] + (BANDS if len(found) else 0))
        values = np.concatenate(keys) if keys else np.zeros(0, np.uint64)
        bands = pa.ListArray.from_arrays(pa.array(lengths, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(count, pa.int64()), pa.array(digest, pa.binary()), bands],
            names=["id", "n_shingles", "digest", "bands"],
        )


def _sets(batches):
    for batch in batches:
        sets = [np.unique(found).tobytes() for _, found in shingles_by_row(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "hashes"])


def _listed(batches):
    for batch in batches:
        found = [np.frombuffer(value.as_py(), np.int64) for value in batch.column(2)]
        lengths = np.array([len(x) for x in found], np.int32)
        values = pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))
        ends = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(lengths), pa.ListArray.from_arrays(ends, values)], names=["id", "component", "n", "hashes"]
        )


def _similar(threshold: int):
    def compare(batches):
        for batch in batches:
            kept, last, first = [], None, None
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = one.as_py(), other.as_py()
                if one != last:
                    last, first = one, np.frombuffer(one, np.uint64)
                second = np.frombuffer(other, np.uint64)
                least, most = sorted((len(first), len(second)))
                common = 0
                if 100 * least >= threshold * most:
                    common = len(np.intersect1d(first, second, assume_unique=True))
                kept.append(common > 0 and 100 * common >= threshold * (least + most - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], names=["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return compare


def _linked(pairs: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    one = sets.select(F.col("id").alias("a"), F.col("hashes").alias("hashes_a"))
    other = sets.select(F.col("id").alias("b"), F.col("hashes").alias("hashes_b"))
    return (
        pairs.join(one, "a").join(other, "b").select("a", "b", "hashes_a", "hashes_b")
        .mapInArrow(_similar(threshold), "a long, b long")
    )


def _rare_partners(members: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """All pairs (a, b) of different components whose sets can be similar enough.

    Shingles are ordered from rare to common.  In that order, the first shingle that two
    similar sets share must leave enough of both sets behind it to reach the similarity.
    So only the rare start of each set is joined, and passages that very many documents
    hold give no pairs.
    """
    each = stored(
        sets.join(members, "id").select("id", "component", "hashes").mapInArrow(_listed, "id long, component long, n int, hashes array<long>"), "open_sets"
    )
    each = each.select("id", "component", "n", F.explode("hashes").alias("shingle"))
    counts = each.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    ordered = (
        each.join(counts, "shingle", "left").groupBy("id", "component", "n")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("held", F.lit(1)).alias("held"), "shingle"))).alias("s"))
        .select("id", "component", "n", F.posexplode(F.slice("s", 1, F.col("n") - F.ceil(F.col("n") * threshold / 100).cast("int") + 1)).alias("place", "s"))
        .where("s.held > 1").select("id", "component", (F.col("n") - F.col("place")).alias("rest"), "n", F.col("s.shingle").alias("shingle"))
    )
    start = stored(ordered, "rare_starts")
    a, b = start.alias("a"), start.alias("b")
    reaches = F.least("a.rest", "b.rest") * (100 + threshold) >= threshold * (F.col("a.n") + F.col("b.n"))
    return (
        a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.component") != F.col("b.component")) & reaches)
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()
    )


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", threshold: int = 75) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``threshold`` percent or more.

    Returns ``key``, ``n_shingles``, ``component_id`` (the least key of the group) and
    ``kept`` (true for that document alone), one row per document.  Texts that are
    null, empty or blank have no shingles and stay alone.  ``key`` holds distinct
    whole numbers; other columns are ignored.
    """
    rows = stored(
        documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("t")).mapInArrow(
            _features, "id long, n_shingles long, digest binary, bands array<long>"
        ),
        "signatures",
    )
    copies = stored(rows.where("n_shingles > 0").groupBy("digest").agg(F.min("id").alias("first")), "copies")
    keyed = rows.join(copies.select(F.col("first").alias("id")), "id", "left_semi").select("id", F.explode("bands").alias("band"))
    crowded = keyed.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(keyed.join(crowded, "band"), "buckets")

    rank = shared.groupBy("id").agg(F.sum("n").alias("rank"))
    centres = shared.join(rank, "id").groupBy("band").agg(F.max(F.struct("rank", (-F.col("id")).alias("id"))).alias("c"))
    stars = (
        shared.join(centres, "band").select((-F.col("c.id")).alias("a"), F.col("id").alias("b")).where("a != b").distinct()
    )
    members = shared.select("id").distinct()
    sets = stored(
        documents.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("t"))
        .join(members, "id", "left_semi").mapInArrow(_sets, "id long, hashes binary"),
        "sets",
    )
    links = stored(_linked(stars, sets, threshold), "star_links")
    groups = components(links, "a", "b").withColumnRenamed("node", "id")

    placed = stored(
        shared.select("band", "id").join(groups, "id", "left").select("band", "id", F.coalesce("component", "id").alias("component")),
        "placed",
    )
    split = placed.groupBy("band").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other")
    open_ids = placed.join(split, "band", "left_semi").select("id", "component").distinct()
    left = _rare_partners(open_ids, sets, threshold)
    more = stored(_linked(left, sets, threshold), "other_links")
    if not more.isEmpty():
        groups = components(links.union(more), "a", "b").withColumnRenamed("node", "id")

    found = rows.select("id", "n_shingles", "digest").join(copies, "digest", "left")
    group = F.coalesce("component", "first", "id")
    return (
        found.join(groups.withColumnRenamed("id", "first"), "first", "left")
        .select(F.col("id").alias(key), "n_shingles", group.alias("component_id"), (F.col("id") == group).alias("kept"))
    )
