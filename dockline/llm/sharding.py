"""Shuffle a corpus into training shards with a two-pass external shuffle.

Pass one scatters records uniformly into buckets that fit into a task's
memory, by seeded hashes.  Pass two draws a Fisher-Yates permutation of each
bucket and lays the buckets of a shard end to end.  Both passes depend only on
the seed and the records, so a task that runs again after an executor was lost
gives the same order.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text that a bucket holds on average; a task needs a few times as much memory.
BUCKET_BYTES = 8 << 20
#: Added to each record's text when sizes are counted.
RECORD_BYTES = 16
#: The columns that the shuffle adds.
MADE = ["size", "text_crc32", "shard", "slot", "grown_shard"]


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard for which the key's seeded hash is highest.

    Hashes for other shards do not change when one more is added, so the new
    shard takes its share of the keys and no other key moves.
    """
    weights = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(shard)), F.lit(shard).alias("shard")) for shard in range(shards)]
    return (F.greatest(*weights) if shards > 1 else weights[0])["shard"]


def _permuted(seed: int, columns: list[str]) -> Callable:
    def permute(bucket: pa.Table) -> pa.Table:
        # Arrival order differs between runs, so records are put in a fixed order before the draw.
        bucket = bucket.take(pc.sort_indices(bucket, sort_keys=[("_order", "ascending")]))
        first = {name: bucket.column(name)[0].as_py() for name in ("shard", "_bucket", "_start")}
        order = np.random.default_rng([seed, first["shard"], first["_bucket"]]).permutation(len(bucket))  # Fisher-Yates
        slots = pa.array(first["_start"] + np.arange(len(bucket), dtype=np.int64))
        return bucket.take(pa.array(order)).append_column("slot", slots).select(columns)

    return permute


def shuffle_into_shards(docs: DataFrame, shards: int = 40, seed: int = 17, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Give every record a shard and a slot in it, in random order.

    The shard depends on the record's id and the number of shards alone.
    Returns all columns and ``size`` (UTF-8 bytes of the text plus 16),
    ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps in each shard) and
    ``grown_shard`` (the shard if there were one more).  Input columns of these
    names are replaced.  Records with equal ids go to one shard and keep a slot
    each; records without an id go by the checksum of their text; a missing
    text counts as empty.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rest = [c for c in docs.columns if c not in MADE]
    made = docs.select(
        F.struct(*rest).alias("_row"),  # packed, so that no input column clashes with the names below
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.when(F.col(id_column).isNull(), F.xxhash64(text)).otherwise(F.xxhash64(id_column)).alias("_key"),
    )
    total = made.agg(F.sum("size")).first()[0] or 0
    per_shard = max(1, -(-total // (BUCKET_BYTES * shards)))
    dealt = made.select(
        "*",
        shard_of(F.col("_key"), shards, seed).alias("shard"),
        shard_of(F.col("_key"), shards + 1, seed).alias("grown_shard"),
        F.pmod(F.xxhash64("_key", "text_crc32", F.lit(seed)), F.lit(per_shard)).alias("_bucket"),
        F.xxhash64("_row").alias("_order"),
    )
    earlier = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "_bucket")
        .agg(F.count("*").alias("_rows"))
        .select("shard", "_bucket", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    )
    shape = dealt.withColumn("slot", F.lit(0).cast("long")).select("_row", *MADE).schema
    placed = dealt.join(starts, ["shard", "_bucket"]).groupBy("shard", "_bucket").applyInArrow(_permuted(seed, ["_row", *MADE]), shape)
    return placed.select("_row.*", *MADE)
