"""Near-duplicate vectors: every link at the threshold, whatever the size of its group.

Vectors with equal components are merged first.  The vectors of one label are compared
with each other in blocks while they are few.  Labels with more are dealt to cells by
random hyperplanes, once for each of several trees, and compared within cells.  Two
vectors at the threshold share a cell of one tree with a known chance, which falls with
the number of planes; there are so many trees that the pair misses all of them with a
chance of at most ``MISSED``, at any size and for any data.

A cell returns which of its vectors hang together, not its links, so a large group
stays as small as its vectors.  Links are counted afterwards, within whole groups, to
which all links belong.  Cosines are computed in double precision.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import components
from forecourt.llm.shared import stored

BLOCK = 4096
MISSED = 1e-4
MOST_PLANES = 40
_ROWS = 512


@lru_cache(maxsize=None)
def planes_and_trees(doublings: int, threshold: float) -> tuple[int, int]:
    """The numbers of planes and trees that copy the vectors of a label the least, for up
    to ``2 ** doublings`` of them.  Without planes, all pairs are compared."""
    same_side = 1 - np.arccos(np.clip(threshold, -1, 1)) / np.pi
    best = (2.0**doublings / BLOCK, 0, 1)
    for planes in range(1, MOST_PLANES + 1):
        meet = same_side**planes
        trees = 1 if meet >= 1 else int(np.ceil(np.log(MISSED) / np.log1p(-meet)))
        best = min(best, (trees * max(1.0, 2.0 ** (doublings - planes) / BLOCK), planes, trees))
    return best[1:]


def _packed(kind: str):
    def run(batches):
        for batch in batches:
            found = []
            for value in batch.column(2):
                vector = np.array([np.nan if x is None else x for x in value.as_py() or [np.nan]], dtype=kind)
                found.append(vector.tobytes() if np.isfinite(vector).all() and vector.any() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())], names=["id", "label", "v"])

    return run


def _unit(values: list[bytes], kind: str) -> np.ndarray:
    """The vectors as rows of length one."""
    rows = np.frombuffer(b"".join(values), kind).reshape(len(values), -1).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt(np.einsum("ij,ij->i", rows, rows))[:, None]


def _cells(threshold: float, kind: str):
    """Each vector's cell in every tree of its label."""

    def run(batches):
        for batch in batches:
            ids, labels, values, sizes = (c.to_pylist() for c in batch.columns)
            alike: dict = {}
            for row, (v, n) in enumerate(zip(values, sizes, strict=True)):
                alike.setdefault((len(v), (n - 1).bit_length()), []).append(row)
            for (size, doublings), rows in alike.items():
                planes, trees = planes_and_trees(doublings, threshold)
                unit = _unit([values[r] for r in rows], kind)
                for tree in range(trees):
                    sides = unit @ np.random.default_rng([tree, unit.shape[1]]).standard_normal((unit.shape[1], planes)) > 0
                    cells = sides @ (1 << np.arange(planes, dtype=np.int64))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([f"{size}/{tree}/{cell}/{labels[r]}" for r, cell in zip(rows, cells.tolist(), strict=True)], pa.string()),
                            pa.array([ids[r] for r in rows], pa.int64()), pa.array([values[r] for r in rows], pa.binary()),
                        ],
                        names=["cell", "id", "v"],
                    )

    return run


def _block_pairs(members: DataFrame) -> DataFrame:
    """``members`` with ``a``, ``b`` and ``block``: every two blocks of a ``cell`` meet once, and
    each block meets itself."""
    sizes = members.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = members.join(sizes, "cell", "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    return (
        dealt.withColumn("with", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("a", F.least("block", "with")).withColumn("b", F.greatest("block", "with")).drop("blocks", "with")
    )


def _links(table: pa.Table, threshold: float, kind: str):
    """The links between a pair's two blocks, or within its one block: slabs of rows of the
    first, with the places of both sides."""
    block, unit = table["block"].to_numpy(), _unit(table["v"].to_pylist(), kind)
    left, right = np.flatnonzero(block == table["a"][0].as_py()), np.flatnonzero(block == table["b"][0].as_py())
    for at in range(0, len(left), _ROWS):
        rows = left[at : at + _ROWS]
        yield rows, right, (unit[rows] @ unit[right].T >= threshold) & (rows[:, None] != right[None, :])


def _joined(threshold: float, kind: str):
    """For each vector with a link, the first vector of those it hangs together with."""

    def run(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        root = np.arange(len(ids))
        for rows, right, links in _links(table, threshold, kind):
            for k in np.flatnonzero(links.any(axis=1)):
                both = np.unique(root[np.append(right[links[k]], rows[k])])
                if len(both) > 1:
                    root[np.isin(root, both)] = both[0]
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.table({"id": ids[linked], "other": ids[root[linked]]})

    return run


def _counted(threshold: float, kind: str):
    """The number of links of each vector, where a merged vector counts as often as it occurs."""

    def run(table: pa.Table) -> pa.Table:
        ids, group, copies = (table[k].to_numpy() for k in ("id", "component", "copies"))
        n = np.zeros(len(ids), np.int64)
        within = table["a"][0].as_py() == table["b"][0].as_py()
        for rows, right, links in _links(table, threshold, kind):
            links &= group[rows][:, None] == group[right][None, :]
            n[rows] += links @ copies[right]
            if not within:
                n[right] += copies[rows] @ links
        return pa.table({"id": ids, "n": n})

    return run


def near_duplicates(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label", threshold: float = 0.93) -> DataFrame:
    """Links between vectors of equal labels with a cosine of ``threshold`` or more.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (the least
    key reachable by links, its own included) and ``kept`` (true for that one), one row
    per vector.  Null labels, and vectors that are null, empty, zero or hold a null or
    non-finite component, link with nothing, nor do vectors of different lengths.
    ``key`` holds distinct whole numbers; other columns are ignored.
    """
    single = table.schema[vector].dataType.simpleString() == "array<float>"
    kind, element = ("f4", "float") if single else ("f8", "double")
    chosen = table.select(F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).cast(f"array<{element}>").alias("e"))
    vectors = stored(chosen.where("label is not null").mapInArrow(_packed(kind), "id long, label string, v binary").where("v is not null"), "vectors")
    merged = stored(vectors.groupBy("label", "v").agg(F.min("id").alias("first"), F.count("*").alias("copies")), "distinct_vectors")
    sizes = merged.groupBy("label").agg(F.count("*").alias("size"))
    cells = merged.join(sizes, "label").select(F.col("first").alias("id"), "label", "v", "size").mapInArrow(_cells(threshold, kind), "cell string, id long, v binary")
    joined = _block_pairs(cells).groupBy("cell", "a", "b").applyInArrow(_joined(threshold, kind), "id long, other long")
    groups = stored(components(joined, "id", "other").withColumnRenamed("node", "id"), "groups")

    # Small groups share cells, so that there are not as many cells as groups.
    members = groups.join(merged.select(F.col("first").alias("id"), "v", "copies"), "id")
    large = groups.groupBy("component").count().where(F.col("count") > BLOCK // 4).select("component", F.lit(True).alias("large"))
    shared = F.pmod(F.xxhash64("component"), F.lit(groups.count() // (BLOCK // 4) + 1))
    cell = F.when(F.col("large"), F.concat(F.lit("group/"), "component")).otherwise(F.concat_ws("/", F.length("v"), shared))
    counts = (
        _block_pairs(members.join(large, "component", "left").select(cell.alias("cell"), "id", "component", "copies", "v"))
        .groupBy("cell", "a", "b").applyInArrow(_counted(threshold, kind), "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    )
    known = (
        merged.select("label", "v", F.col("first").alias("id"), "copies").join(counts, "id", "left").join(groups, "id", "left")
        .select("label", "v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component"))
    )
    found = vectors.join(known, ["label", "v"]).select("id", "n", "component")
    group = F.coalesce("component", "id")
    return (
        chosen.select("id").join(found, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), group.alias("component_id"), (F.col("id") == group).alias("kept"))
    )
