"""Mix sources towards target weights by temperature.

A source's weight is its share of all tokens raised to an exponent between 0
(all sources alike) and 1 (as they are).  The exponent is found by bisection,
so that the mix reaches a wanted entropy, or repeats no source more often than
a limit allows.  The weights are then realised as token budgets: each source is
read in passes, every pass in a new random order and divided into blocks, and
the last pass stops where the budget ends.  The budgets are as small as they
can be with every record used at least once, so mixing never drops a record.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.llm.tables import kept

#: Exponents tried in one aggregation; four rounds narrow the exponent to a millionth.
TRIED_AT_ONCE = 33
ROUNDS = 4
#: Plans with more sources are joined without a broadcast.
BROADCAST_SOURCES = 10_000
#: Blocks of a pass; also the resolution in which a budget's end is first located.
BLOCKS = 4096
#: The columns that mixing adds.
MADE = ["tokens", "weight", "mix_pass", "mix_block", "mix_order"]


def token_count(text: Column) -> Column:
    """Number of words between blanks, at least one, so that empty records also have a place in a budget."""
    return F.greatest(F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)), F.lit(1)).cast("long")


def _measures(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """For each exponent, the mix's entropy in nats and the passes that its most repeated source needs."""
    columns = []
    for i, x in enumerate(exponents):
        raised = F.pow("share", F.lit(x))
        columns += [
            F.sum(raised).alias(f"sum_{i}"),
            F.sum(raised * F.log("share")).alias(f"log_{i}"),
            (F.max(F.pow("share", F.lit(x - 1))) / F.min(F.pow("share", F.lit(x - 1)))).alias(f"passes_{i}"),
        ]
    row = sources.agg(*columns).first()
    return [(math.log(row[f"sum_{i}"]) - x * row[f"log_{i}"] / row[f"sum_{i}"], row[f"passes_{i}"]) for i, x in enumerate(exponents)]


def find_exponent(sources: DataFrame, target_entropy: float | None = None, max_passes: float | None = None) -> float:
    """The smallest exponent whose mix stays within the limits; ``sources`` has a row with its ``share`` for each source.

    Entropy and passes both fall as the exponent rises to 1, where nothing is
    repeated.  With an entropy target, the mix is no more even than wanted; an
    entropy below that of the sources as they are gives 1.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * i / (TRIED_AT_ONCE - 1) for i in range(TRIED_AT_ONCE)]
        measured = _measures(sources, tried)
        within = [
            (target_entropy is None or entropy <= target_entropy) and (max_passes is None or passes <= max_passes)
            for entropy, passes in measured
        ]
        first = next((i for i, good in enumerate(within) if good), TRIED_AT_ONCE - 1)
        if first == 0:
            return tried[0]
        low, high = tried[first - 1], tried[first]
    return high


def mix_sources(
    docs: DataFrame,
    target_entropy: float | None = None,
    max_passes: float | None = 2.0,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Repeat records so that the sources' tokens come to the mix's weights.

    Returns all columns, a row for each use of a record, and ``tokens``,
    ``weight`` (the source's share of the mix), ``mix_pass`` (from 0),
    ``mix_block`` and ``mix_order``: reading by pass, block and order gives the
    permutation.  Input columns of these names are replaced.  Records without a
    source form a source of their own; a source's budget is met to within one
    record, or the rows that repeat one record.
    """
    rest = [c for c in docs.columns if c not in MADE]
    source, text = F.coalesce(F.col(source_column).cast("string"), F.lit("")), F.coalesce(F.col(text_column), F.lit(""))
    missing = F.col(source_column).isNull()
    records = docs.select(
        F.struct(*rest).alias("_row"),  # packed, so that no input column clashes with the names below
        token_count(F.col(text_column)).alias("tokens"),
        F.xxhash64(source, missing).alias("_source"),
        F.xxhash64(id_column, F.crc32(text)).alias("_record"),
    )
    totals = kept(records.groupBy("_source").agg(F.sum("tokens").alias("_tokens")))
    summary = totals.agg(F.sum("_tokens").alias("tokens"), F.count("*").alias("sources"), F.max("_tokens").alias("most")).first()
    sources = totals.withColumn("share", F.col("_tokens") / F.lit(summary["tokens"] or 1))
    if not summary["sources"]:
        return records.select("_row.*", "tokens", *(F.lit(None).cast(t).alias(c) for c, t in zip(MADE[1:], ("double", "int", "int", "long"), strict=True)))
    exponent = find_exponent(sources, target_entropy, max_passes)
    weights = sources.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0]
    # The largest source is read exactly once, all others at least once.
    passes = F.pow(F.col("_tokens") / F.lit(summary["most"]), F.lit(exponent - 1))
    plan = sources.select(
        "_source",
        (F.pow("share", F.lit(exponent)) / weights).alias("weight"),
        F.floor(passes).cast("int").alias("_whole"),
        (F.col("_tokens") * (passes - F.floor(passes))).alias("_rest"),
    )
    small = summary["sources"] <= BROADCAST_SOURCES

    def with_plan(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(table) if small else table, "_source")

    def order(number: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64("_record", number, F.lit(seed)), 1)

    # Where the last pass ends: first the block, then the record in it.
    width = 2**63 // BLOCKS
    last = with_plan(records.select("_source", "_record", "tokens"), plan).where("_rest >= 1").withColumn("_at", order(F.col("_whole")))
    last = last.withColumn("_block", F.floor(F.col("_at") / width))
    blocks = last.groupBy("_source", "_block", "_rest").agg(F.sum("tokens").alias("_n"))
    by_block = Window.partitionBy("_source").orderBy("_block")
    cut = (
        blocks.withColumn("_until", F.sum("_n").over(by_block))
        .where("_until > _rest and _until - _n <= _rest")
        .select("_source", F.col("_block").alias("_cut"), (F.col("_until") - F.col("_n")).alias("_before"))
    )
    inside = with_plan(last, cut).where("_block = _cut")
    by_record = Window.partitionBy("_source").orderBy("_at")
    ends = (
        inside.withColumn("_until", F.col("_before") + F.sum("tokens").over(by_record))
        .groupBy("_source", "_cut")
        .agg(F.max(F.when(F.col("_until") <= F.col("_rest"), F.col("_at"))).alias("_end"))
        .select("_source", F.coalesce("_end", (F.col("_cut") * width - 1).cast("long")).alias("_end"))
    )
    plan = kept(plan.join(ends, "_source", "left").withColumn("_end", F.coalesce("_end", F.lit(-1))))

    planned = with_plan(records, plan)
    uses = F.col("_whole") + (order(F.col("_whole")) <= F.col("_end")).cast("int")
    used = planned.withColumn("mix_pass", F.explode(F.sequence(F.lit(0), uses - 1))).withColumn("mix_order", order(F.col("mix_pass")))
    return used.withColumn("mix_block", F.floor(F.col("mix_order") / width).cast("int")).select("_row.*", *MADE)
