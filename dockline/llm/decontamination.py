"""Find test items of a benchmark inside documents, however long those are.

A test item is a few dozen words, a document may have many thousands, so their
overlap says nothing against the document's size: what counts is the share of
the item that the document contains.  The search works on MinHash sketches of
the items, partitioned by the items' sizes:

* A sketch holds an item's smallest shingle hashes.  Items of one size get one
  sketch length, just long enough that a document holding the required share of
  an item must also hold a sketched shingle, so no match can be missed.
* Documents stream past a filter of fixed size that knows all items' shingles;
  only matching shingles leave the scan.
* Candidates that share a sketched shingle are verified by the exact share of
  the item's shingles that the document holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.tables import kept, may_hold, membership
from dockline.llm.words import ALPHANUMERIC, shingles, words_of


def _item_shingles(width: int, percent: int) -> Callable:
    """Each item's distinct shingles, their number of words, and which of them make up its sketch.

    ``item_text`` tells texts under one id apart; texts with equal shingles count as one.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, spans, grams, sizes, sketched = [], [], [], [], [], []
            for words in words_of(batch.column("text"), ALPHANUMERIC):
                hashes, bounds = shingles(words, width)
                for i, count in enumerate(np.diff(words.bounds)):
                    found = np.unique(hashes[bounds[i] : bounds[i + 1]])
                    n = len(found)
                    needed = (percent * n + 99) // 100
                    ids += [batch.column("id")[words.first + i].as_py()] * n
                    texts.append(np.full(n, found.sum(dtype=np.uint64)).view(np.int64))
                    spans += [min(int(count), width)] * n
                    grams.append(found.view(np.int64))
                    sizes += [n] * n
                    sketched += [rank <= n - needed for rank in range(n)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(ids, pa.int64()),
                    pa.array(np.concatenate([*texts, np.empty(0, np.int64)])),
                    pa.array(spans, pa.int32()),
                    pa.array(np.concatenate([*grams, np.empty(0, np.int64)])),
                    pa.array(sizes, pa.int64()),
                    pa.array(sketched, pa.bool_()),
                ],
                ["item_id", "item_text", "words", "gram", "item_size", "sketched"],
            )

    return rows


def _matching(widths: list[int], wanted, sketches) -> Callable:
    """Documents that may hold a sketched shingle, each with all its shingles that may belong to an item."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, grams = [], []
            for words in words_of(batch.column("text"), ALPHANUMERIC):
                hits = []
                for width in widths:
                    hashes, bounds = shingles(words, width)
                    places = np.flatnonzero(may_hold(wanted.value, hashes))
                    hits.append((np.searchsorted(bounds, places, side="right") - 1, hashes[places]))
                documents = np.concatenate([document for document, _ in hits])
                found = np.concatenate([gram for _, gram in hits])
                for i in np.unique(documents[may_hold(sketches.value, found)]):
                    at.append(words.first + int(i))
                    grams.append(np.unique(found[documents == i]).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(at, pa.int64())), pa.array(grams, pa.list_(pa.int64()))], ["doc_id", "grams"]
            )

    return rows


def find_test_items(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    item_column: str = "item_id",
    text_column: str = "text",
) -> DataFrame:
    """Find (document, item) pairs where the document holds ``percent`` per cent of the item's shingles.

    Shingles are ``width`` words long; case and punctuation do not count.  An
    item of fewer words is one shingle of all its words.  Items and documents
    without words, and rows without an id, match nothing; repeated rows count
    once.  Of several texts under one item id, the best found counts.  Returns ``doc_id``, ``item_id``, ``found`` and ``item_size`` (distinct
    shingles found, and of the item) and ``share``, their ratio.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    tests = benchmark.select(F.col(item_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    columns = "item_id long, item_text long, words int, gram long, item_size long, sketched boolean"
    items = kept(tests.mapInArrow(_item_shingles(width, percent), columns).distinct())
    widths = sorted(row["words"] for row in items.select("words").distinct().collect())  # at most ``width`` values
    if not widths:
        widths = [width]
    hits = texts.mapInArrow(
        _matching(widths, membership(items.select("gram")), membership(items.where("sketched").select("gram"))),
        "doc_id long, grams array<long>",
    )
    held = kept(hits.select("doc_id", F.explode("grams").alias("gram")).distinct())
    keys = ["item_id", "item_text", "item_size"]
    candidates = held.join(items.where("sketched").select("gram", *keys), "gram").select("doc_id", *keys).distinct()
    return (
        held.join(items.select("gram", *keys), "gram")
        .groupBy("doc_id", *keys)
        .agg(F.count("*").alias("found"))
        .join(candidates, ["doc_id", *keys], "left_semi")
        .where(F.col("found") * 100 >= F.col("item_size") * percent)
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct((F.col("found") / F.col("item_size")).alias("share"), "found", "item_size")).alias("best"))
        .select("doc_id", "item_id", "best.found", "best.item_size", "best.share")
    )


def without_test_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no test item; rows without an id stay."""
    return docs.join(find_test_items(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti")
