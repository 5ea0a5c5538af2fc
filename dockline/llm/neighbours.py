"""Link vectors that point almost the same way, found by NN-descent.

Every vector keeps a short list of its nearest known neighbours.  The lists
begin with the best of a few random-projection cells and are refined by joining
neighbours of neighbours.  Each also keeps the weakest link it has met, which
holds tight groups together that are close to each other.

An audit compares a sample of vectors with all others.  Vectors with few and
with many links are judged apart, so a large group cannot hide that small ones
are torn.  Until no more than a tolerated share is missing from any of them,
the lists are refined again from new cells.  Where the sample has few linked
vectors, new cells must also have stopped finding others.

The lists only tell which vectors belong together.  Links are then counted by
comparing all vectors of a component with each other, tile by tile; small
components share a tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.components import components
from dockline.llm.tables import kept

LIST_LENGTH = 12
#: Vectors of a random-projection cell on average; larger cells are divided at random.
CELL = 256
#: Cells are drawn anew this many times at once.
TREES = 4
#: Vectors that the audit compares with all others at first, and at most if few of them have links.
AUDITED = 1_000
MOST_AUDITED = 16_000
#: Linked vectors from which the audit can tell the recall by itself.
ENOUGH_LINKED = 500
#: The share of links that must be found, on average over audited vectors with about as many links.
LEAST_RECALL = 0.995
#: A search that still misses more after so many rounds fails.
MOST_ROUNDS = 16


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors, one a row, in double precision."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _best(ids: np.ndarray, near: np.ndarray, length: int, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row of a similarity matrix, its best other entries and its weakest link as (a, b, similarity)."""
    np.fill_diagonal(near, -2)
    take = min(length, len(ids) - 1)
    if take < 1:
        return ids[:0], ids[:0], np.empty(0)
    at = np.argpartition(-near, take - 1, axis=1)[:, :take]
    if take < len(ids) - 1:
        weakest = np.where(near >= threshold, near, 2).argmin(axis=1)
        linked = near[np.arange(len(ids)), weakest] >= threshold
        at = np.column_stack([at, np.where(linked, weakest, at[:, 0])])
        take += 1
    return np.repeat(ids, take), ids[at].ravel(), np.take_along_axis(near, at, axis=1).ravel()


def _links(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    a, b, near = (np.concatenate([np.empty(0, kind), *(p[i] for p in parts)]) for i, kind in enumerate((np.int64, np.int64, np.float64)))
    return pa.table({"a": a, "b": b, "near": near})


_SHAPE = "a long, b long, near double"


def _cell(threshold: float) -> Callable:
    def joined(cell: pa.Table) -> pa.Table:
        rows = _matrix(cell.column("vector"))
        return _links([_best(cell.column("node").to_numpy(), rows @ rows.T, LIST_LENGTH, threshold)])

    return joined


def _hubs(threshold: float) -> Callable:
    """Join the neighbourhoods of several hubs; a task sees each of their vectors once."""

    def joined(cell: pa.Table) -> pa.Table:
        hubs, nodes = cell.column("hub").to_numpy(), cell.column("node").to_numpy()
        rows = _matrix(cell.column("vector"))
        order = np.argsort(hubs, kind="stable")
        found = []
        for members in np.split(order, np.flatnonzero(np.diff(hubs[order])) + 1):
            own = rows[members]
            found.append(_best(nodes[members], own @ own.T, LIST_LENGTH, threshold))
        table = _links(found).to_pandas().drop_duplicates(["a", "b"]).sort_values("near", ascending=False, ignore_index=True)
        best = table.groupby("a", sort=False).head(LIST_LENGTH).index
        weakest = table[table["near"] >= threshold].groupby("a", sort=False).tail(1).index
        return pa.Table.from_pandas(table.loc[best.union(weakest)], preserve_index=False)

    return joined


def _projected(seeds: list[int], bits: int) -> Callable:
    """The cell of each vector under several sets of random planes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                vectors = _matrix(part.column("vector"))
                for seed in seeds:
                    planes = np.random.default_rng([seed, size]).standard_normal((int(size), bits))
                    code = (vectors @ planes > 0) @ (1 << np.arange(bits))
                    yield part.append_column("cell", pa.array(code * 64 + seed % 64, pa.int64()))

    return rows


def _shortest(pairs: DataFrame, threshold: float) -> DataFrame:
    """Each vector's best neighbours and its weakest link; lists are merged before they are sent, so a hub is no burden."""
    near = F.array_distinct(F.flatten(F.collect_list(F.array(F.struct("near", "b")))))
    best = F.slice(F.sort_array(near, asc=False), 1, LIST_LENGTH)
    weakest = F.min(F.when(F.col("near") >= threshold, F.struct("near", "b")))
    lists = pairs.groupBy("a").agg(best.alias("best"), weakest.alias("weakest"))
    return lists.select("a", F.inline(F.array_distinct(F.concat("best", F.array_compact(F.array("weakest")))))).select("a", "b", "near")


def _in_cells(nodes: DataFrame, seeds: list[int], threshold: float) -> DataFrame:
    """Best pairs within random cells; a cell with many vectors is divided at random."""
    parts = nodes.groupBy("part").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, min(40, int(np.ceil(np.log2(parts / CELL))))) if parts > CELL else 0
    dealt = nodes.mapInArrow(_projected(seeds, bits), nodes.withColumn("cell", F.lit(0).cast("long")).schema)
    sizes = dealt.groupBy("part", "cell").agg(F.ceil(F.count("*") / (2 * CELL)).alias("chunks"))
    chunk = F.pmod(F.xxhash64("node", "cell"), F.col("chunks")).alias("chunk")
    placed = dealt.join(sizes, ["part", "cell"]).select("part", "cell", chunk, "node", "vector")
    return placed.groupBy("part", "cell", "chunk").applyInArrow(_cell(threshold), _SHAPE)


def _descended(lists: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Compare all neighbours, in either direction, of each vector with each other."""
    both = lists.select(F.col("a").alias("hub"), F.col("b").alias("node")).union(lists.select("b", "a")).union(lists.select("a", "a")).distinct()
    degrees = both.groupBy("hub").agg(F.ceil(F.count("*") / CELL).alias("chunks"))
    # A vector that very many others hold near is divided; each part is joined in itself.
    spread = both.join(degrees, "hub").select(F.xxhash64("hub", F.pmod(F.xxhash64("node"), F.col("chunks"))).alias("hub"), "node")
    cells = max(1, nodes.count() // CELL)
    rows = spread.join(nodes.select("node", "vector", "part", "size"), "node")
    return rows.groupBy(F.pmod("hub", F.lit(cells)).alias("cell"), "size").applyInArrow(_hubs(threshold), _SHAPE)


def _against_all(sample, threshold: float) -> Callable:
    """All links of a few vectors, by comparing them with every vector."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = sample.value
        for batch in batches:
            ids, parts = np.asarray(batch.column("node")), np.asarray(batch.column("part"))
            for part in np.unique(parts):
                if part in asked:
                    nodes, vectors = asked[part]
                    own = ids[parts == part]
                    others = _matrix(batch.column("vector").filter(pa.array(parts == part))).T
                    for at in range(0, len(nodes), AUDITED):
                        some = nodes[at : at + AUDITED]
                        a, b = np.nonzero((vectors[at : at + AUDITED] @ others >= threshold) & (some[:, None] != own[None, :]))
                        yield pa.RecordBatch.from_arrays([pa.array(some[a]), pa.array(own[b])], ["a", "b"])

    return rows


def _audit(nodes: DataFrame, threshold: float) -> tuple[DataFrame, bool]:
    """All links (a, b) of a sample of vectors, and whether enough of them have any to tell the recall."""
    size = AUDITED
    while True:
        sample = nodes.orderBy(F.xxhash64("node"), "node").limit(size).select("part", "node", "vector").toArrow()
        asked, parts = {}, sample.column("part").to_numpy()
        for part in np.unique(parts):
            own = sample.filter(pa.array(parts == part))
            asked[part] = (own.column("node").to_numpy(), _matrix(own.column("vector")))
        truth = kept(nodes.mapInArrow(_against_all(nodes.sparkSession.sparkContext.broadcast(asked), threshold), "a long, b long"))
        if len(parts) < size:
            return truth, True
        enough = truth.select("a").distinct().count() >= ENOUGH_LINKED
        if enough or size >= MOST_AUDITED:
            return truth, enough
        size *= 4


def _recall(truth: DataFrame, groups: DataFrame) -> float:
    """The share of an audited vector's links that lie within its group: the mean over vectors with about as many links, where it is least."""
    a, b = (groups.select(F.col("node").alias(x), F.col("component").alias(f"of_{x}")) for x in "ab")
    own = truth.join(a, "a", "left").join(b, "b", "left").groupBy("a").agg(F.count("*").alias("links"), F.count_if(F.col("of_a") == F.col("of_b")).alias("found"))
    alike = own.groupBy(F.floor(F.log2("links"))).agg(F.avg(F.col("found") / F.col("links")).alias("recall"))
    return alike.agg(F.coalesce(F.min("recall"), F.lit(1.0))).first()[0]


def _tile(threshold: float) -> Callable:
    """Count links between two blocks of one component, or within each component of one block."""

    def count(tile: pa.Table) -> pa.Table:
        block, weight = tile.column("block").to_numpy(), tile.column("copies").to_numpy()
        nodes, rows = tile.column("node").to_numpy(), _matrix(tile.column("vector"))
        component = tile.column("component").to_numpy()
        linked = (rows @ rows.T >= threshold) & (component[:, None] == component[None, :])
        np.fill_diagonal(linked, False)
        low, high = tile.column("low")[0].as_py(), tile.column("high")[0].as_py()
        if low != high:
            linked &= block[:, None] != block[None, :]
        return pa.table({"node": nodes, "links": linked @ weight})

    return count


def _link_counts(groups: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """How many rows each vector of a component is linked with directly: (node, links)."""
    sizes = kept(groups.groupBy("component").agg(F.count("*").alias("members")))
    small = F.col("members") <= 2 * CELL
    packs = (sizes.where(small).agg(F.sum("members")).first()[0] or 0) // CELL + 1
    members = groups.join(sizes, "component").join(nodes.select("node", "vector", "copies", "size"), "node")
    tiles = (
        members.withColumn("blocks", F.ceil(F.col("members") / (2 * CELL)).cast("int"))
        # Components of one block are packed together; a larger one has its tiles for itself.
        .withColumn("pack", F.when(small, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component")))
        .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("component", "node", "vector", "copies", "size", small.alias("small"), "pack", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    counts = tiles.groupBy("small", "pack", "size", "low", "high").applyInArrow(_tile(threshold), "node long, links long")
    return counts.groupBy("node").agg(F.sum("links").alias("links"))


def link_near_vectors(
    vectors: DataFrame, threshold: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label"
) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id reachable by links, itself
    included) and ``kept`` (whether that is its own id).  Vectors that are
    missing, empty, zero or hold a missing or non-finite component, and rows
    without a label, link with nothing; vectors of different lengths neither.
    Equal vectors are compared once.  Rows without an id get no component.
    """
    finite = F.forall(vector_column, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = F.coalesce(finite & F.exists(vector_column, lambda x: x != 0) & F.col(label_column).isNotNull(), F.lit(False))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label"), usable.alias("usable"))
    key = [F.xxhash64("label").alias("part"), F.size("vector").alias("size"), F.xxhash64("label", "vector").alias("same")]
    rows = kept(rows.select("vec_id", "usable", F.when(F.col("usable"), F.col("vector")).alias("vector"), *key))
    nodes = rows.where("usable and vec_id is not null").groupBy("part", "size", "same")
    nodes = kept(nodes.agg(F.min("vec_id").alias("node"), F.first("vector").alias("vector"), F.count("*").alias("copies")))
    nodes = nodes.withColumn("part", F.xxhash64("part", "size"))

    truth, telling = _audit(nodes, threshold)
    lists, linked = None, None
    for turn in range(MOST_ROUNDS):
        found = _in_cells(nodes, [turn * TREES + i for i in range(TREES)], threshold)
        lists = kept(_shortest(found if lists is None else found.union(lists), threshold))
        lists = kept(_shortest(lists.union(_descended(lists, nodes, threshold)), threshold))
        links = lists.where(F.col("near") >= threshold).select("a", "b")
        groups = kept(components(links))
        before, linked = linked, groups.count()
        settled = telling or (before is not None and before >= LEAST_RECALL * linked)
        recall = _recall(truth, groups)
        if settled and recall >= LEAST_RECALL:
            break
    else:
        raise RuntimeError(f"links are still missing after {MOST_ROUNDS} rounds: recall {recall:.4f}, {linked - before} vectors linked by the last round")

    counts = _link_counts(groups, nodes, threshold)
    named = nodes.select("node", "same", "copies").join(counts, "node", "left").join(groups, "node", "left")
    named = named.select("same", F.lit(True).alias("usable"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    result = rows.select("vec_id", "same", "usable").join(named, ["same", "usable"], "left")
    return result.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))
