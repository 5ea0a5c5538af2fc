"""Documents whose sets of word n-grams overlap almost entirely, found by their rare n-grams and compared by whole sets.

Rows are distinct n-gram sets, columns are n-grams.  Only pairs of rows that can
reach the similarity are compared:

* Columns are ordered rare first and cut for each row into a head and a tail
  block.  The head is just long enough that two similar rows must meet in it.
* Rows that meet in a head are candidates.  Pairs whose sizes and first common
  column rule the similarity out are discarded; for the rest the two whole sets
  are intersected.
* Of the rows that meet in one column, first only the smallest row is
  compared with the others.  Then only rows that are still in different
  groups are, so a large group of near copies costs about its size.

Equal sets are one row, however many documents have them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.components import components
from dockline.llm.tables import dense, kept, may_hold, membership
from dockline.llm.words import NOT_BLANK, distinct_shingles, mix

#: Frequent n-grams are known by count in so many cells, whatever their number; the order of columns never changes a result.
FREQUENT_CELLS = 1 << 20
#: An n-gram counts as frequent in a batch of documents from so many documents on.
FREQUENT_IN_BATCH = 3


def _frequent(width: int) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(distinct_shingles(batch.column("text"), NOT_BLANK, width))
            found, times = np.unique(np.concatenate([*sets, np.empty(0, np.uint64)]), return_counts=True)
            often = times >= FREQUENT_IN_BATCH
            yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["gram", "times"])

    return count


def _rows(width: int, percent: int, frequent) -> Callable:
    """Each document's set: its size, a 128-bit key that equal sets share, and its head."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = frequent.value
        for batch in batches:
            sizes, keys, others, heads = [], [], [], []
            for found in distinct_shingles(batch.column("text"), NOT_BLANK, width):
                n = len(found)
                head = n - (percent * n + 99) // 100 + 1 if n else 0
                first = found[np.argsort(times[found & np.uint64(FREQUENT_CELLS - 1)], kind="stable")[:head]]
                sizes.append(n)
                keys.append(int(found.sum().view(np.int64)))
                others.append(int(mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)))
                heads.append(first.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.int64()),
                    pa.array(others, pa.int64()),
                    pa.array(heads, pa.list_(pa.int64())),
                ],
                ["id", "n", "key_a", "key_b", "head"],
            )

    return rows


def _whole_sets(width: int, wanted) -> Callable:
    """The whole sets of the documents that a membership filter lets pass."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("id").fill_null(0))
            batch = batch.filter(pa.array(may_hold(wanted.value, ids)))
            sets = [found.view(np.int64) for found in distinct_shingles(batch.column("text"), NOT_BLANK, width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))], ["id", "grams"])

    return whole


def _reach(percent: int, n_a: str, at_a: str, n_b: str, at_b: str) -> F.Column:
    """Whether two rows of these sizes can be similar enough if their first common column has these places in them.

    From there on the shorter remainder bounds the overlap, which must come to
    ``percent / (100 + percent)`` of both sizes together.
    """
    rest = F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b))
    return rest * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent


def _similar(pairs: DataFrame, heads: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Of pairs (a, b), those with a similarity of at least ``percent``, by the exact overlap of their whole sets.

    The overlap in the head block plus the longer tail bounds a pair's whole
    overlap, which rules out most pairs before any whole set is read.
    """

    def of(node: str) -> DataFrame:
        return heads.select(F.col("node").alias(node), F.col("n").alias(f"n_{node}"), F.col("head").alias(f"head_{node}"))

    tail = F.greatest(F.col("n_a") - F.size("head_a"), F.col("n_b") - F.size("head_b"))
    most = F.size(F.array_intersect("head_a", "head_b")) + tail
    near = pairs.join(of("a"), "a").join(of("b"), "b").where(most * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent)
    pairs = kept(near.select("a", "b").distinct())
    members = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    sets = texts.mapInArrow(_whole_sets(width, membership(members)), "id long, grams array<long>")
    left = sets.select(F.col("id").alias("a"), F.col("grams").alias("grams_a"))
    right = sets.select(F.col("id").alias("b"), F.col("grams").alias("grams_b"))
    overlap = F.size(F.array_intersect("grams_a", "grams_b"))
    union = F.size("grams_a") + F.size("grams_b") - overlap
    return pairs.join(left, "a").join(right, "b").where(overlap * 100 >= union * percent).select("a", "b")


def near_duplicate_groups(docs: DataFrame, width: int = 4, percent: int = 85, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word n-grams have a Jaccard similarity of at least ``percent`` per cent.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of its set)
    and ``component_id``, the smallest id reachable through similar documents,
    itself included.  Words are parted by blanks and A-Z counts as a-z; a text
    of fewer than ``width`` words has one n-gram of all its words.  Missing,
    empty and blank texts have none and stay alone.  Other columns of the
    input are ignored.  Rows that share an id form one group.  Rows without an
    id are grouped by the ids of their copies, or get no group.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    cells = (
        texts.select("text")
        .mapInArrow(_frequent(width), "gram long, times long")
        .groupBy(F.pmod("gram", F.lit(FREQUENT_CELLS)).alias("cell"))
        .agg(F.sum("times").alias("times"))
    )
    frequent = docs.sparkSession.sparkContext.broadcast(dense(cells, FREQUENT_CELLS))
    rows = kept(texts.mapInArrow(_rows(width, percent, frequent), "id long, n long, key_a long, key_b long, head array<long>"))

    same_set = ["n", "key_a", "key_b"]
    distinct = kept(rows.where("n > 0").groupBy(*same_set).agg(F.min("id").alias("node"), F.min_by("head", "id").alias("head")))
    entries = distinct.where("node is not null").select("node", "n", F.posexplode("head").alias("at", "gram"))
    columns = entries.groupBy("gram").agg(F.min("node").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    meeting = kept(entries.join(columns, "gram"))

    sizes = meeting.where("node = first").select("gram", F.col("n").alias("first_n"), F.col("at").alias("first_at"))
    stars = meeting.where("node <> first").join(sizes, "gram").where(_reach(percent, "n", "at", "first_n", "first_at"))
    links = kept(_similar(stars.select(F.col("first").alias("a"), F.col("node").alias("b")).distinct(), distinct, texts, width, percent))

    groups = components(links)
    parted = meeting.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node"))
    open_columns = parted.groupBy("gram").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low <> high").select("gram")
    rest = kept(parted.join(open_columns, "gram").select("gram", "node", "n", "at", "group", "first"))
    others = rest.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("node", "n", "at", "group")))
    crossing = (
        rest.join(others, "gram")
        .where((F.col("node") < F.col("other_node")) & (F.col("group") != F.col("other_group")) & (F.col("node") != F.col("first")))
        .where(_reach(percent, "n", "at", "other_n", "other_at"))
    )
    links = links.union(_similar(crossing.select(F.col("node").alias("a"), F.col("other_node").alias("b")).distinct(), distinct, texts, width, percent))

    groups = components(links)
    named = distinct.join(groups, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component_id"))
    return rows.drop("head").join(named, same_set, "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
