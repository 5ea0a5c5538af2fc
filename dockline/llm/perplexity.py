"""Judge texts by how well a language model of trusted text predicts them.

The model is an interpolated modified Kneser-Ney model over runs of three words.
What it leaves to unknown words is shared out by their spelling, by a second such
model over the bytes of UTF-8, which also predicts what stands between words; so
one model serves all languages.  The counts are tables sharded by n-gram.

Trusted documents are dealt into folds.  Each is scored by the counts of all other
folds, so it can help to set the thresholds; all other documents are scored by the
counts of all trusted text.

Documents are gathered into batches; a batch asks for each of its n-grams once,
the requests are joined with the counts of all orders, and the probabilities
return to the batch, where they add up to each document's perplexity.  What is
too surprising for its language, by quantiles of trusted text, is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.tables import kept
from dockline.llm.words import ALPHANUMERIC, blocks, mix, spans

ORDER = 5
#: Text in one partition: the larger its batches, the fewer n-grams are asked for twice.
PARTITION_BYTES = 64 << 20
#: Parts of the trusted documents, seven at most; each part is scored by the counts of the others.
FOLDS = 4
#: A language's threshold: this quantile of its trusted documents' surprise, and a margin in nats a byte.
QUANTILE = 0.99
MARGIN = 0.1
#: A document's surprise is averaged with so many bytes of its language's typical text, as short texts vary more.
TYPICAL_BYTES = 64
#: Trusted ids up to this number are sent to all tasks; beyond it, texts are joined with them by a shuffle.
BROADCAST_IDS = 4_000_000


def _grams(data: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, as one number; line feeds stand before the text."""
    padded = np.concatenate([np.full(ORDER - 1, 10, np.uint8), data]).astype(np.int64)
    found = np.zeros(len(data), dtype=np.int64)
    for i in range(ORDER):
        found = (found << 8) | padded[i : i + len(data)]
    return found


def _of_models(offsets: np.ndarray, data: np.ndarray, models: np.ndarray) -> np.ndarray:
    """The n-gram that ends at each byte, marked with its document's model."""
    return _grams(data) | np.repeat(models << (8 * ORDER), np.diff(offsets))


class Runs(NamedTuple):
    """Words of joined texts; ``keys`` and ``contexts`` name the runs of one, two and three words that end at each, and what stands before its end."""

    starts: np.ndarray
    ends: np.ndarray
    keys: list[np.ndarray]
    contexts: list[np.ndarray]


def _runs(offsets: np.ndarray, data: np.ndarray, models: np.ndarray) -> Runs:
    found = spans(data, ALPHANUMERIC)
    document = np.searchsorted(offsets, found.starts, side="right") - 1
    word = found.hashes()

    def before(steps: int) -> np.ndarray:
        moved = np.zeros(len(word), np.uint64)
        moved[steps:] = np.where(document[steps:] == document[:-steps], word[:-steps], np.uint64(0))
        return moved

    def joined(*parts: np.ndarray) -> np.ndarray:
        total = np.full(len(word), len(parts), np.uint64)
        for part in parts:
            total = mix(total * np.uint64(0xD6E8FEB86659FD93) + part)
        return total.view(np.int64) ^ model

    model = models[document] << 60
    one, two = before(1), before(2)
    return Runs(found.starts, found.ends, [joined(word), joined(one, word), joined(two, one, word)], [model, joined(one), joined(two, one)])


def _distinct(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    models = np.asarray(batch.column("model"))
    parts = [np.unique(_of_models(offsets, data, models[first : first + len(offsets) - 1]), return_counts=True) for first, offsets, data in blocks(batch.column("text"))]
    grams, where = np.unique(np.concatenate([*(g for g, _ in parts), np.empty(0, np.int64)]), return_inverse=True)
    return grams, np.bincount(where, weights=np.concatenate([*(n for _, n in parts), np.empty(0)]), minlength=len(grams)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _distinct(batch)], ["gram", "times"])


_KEYS = ["key1", "key2", "key3", "context1", "context2", "context3"]


def _counted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        models = np.asarray(batch.column("model"))
        for first, offsets, data in blocks(batch.column("text")):
            runs = _runs(offsets, data, models[first : first + len(offsets) - 1])
            _, at, times = np.unique(runs.keys[2], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(x[at]) for x in (*runs.keys, *runs.contexts)] + [pa.array(times)], [*_KEYS, "times"])


def _name(batch: pa.RecordBatch) -> int:
    """A batch's name follows from its documents, so a scan that runs again gives the same one."""
    ids = np.asarray(batch.column("id").fill_null(0)).astype(np.int64).view(np.uint64)
    return int(mix(np.array([mix(ids + np.arange(len(ids), dtype=np.uint64)).sum() + np.uint64(len(ids))]))[0].astype(np.int64))


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            grams, _ = _distinct(batch)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), _name(batch))), pa.array(grams)], ["batch", "gram"])


def _run_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            models, keys = np.asarray(batch.column("model")), [np.empty(0, np.int64)]
            for first, offsets, data in blocks(batch.column("text")):
                runs = _runs(offsets, data, models[first : first + len(offsets) - 1])
                keys.append(np.unique(np.concatenate([*runs.keys, *runs.contexts])))
            asked = np.unique(np.concatenate(keys))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(asked), _name(batch))), pa.array(asked)], ["batch", "gram"])


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A batch's documents as one compressed value, a small fraction of what its rows would take."""
    for batch in batches:
        if batch.num_rows:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_arrays([pa.array([_name(batch)]), pa.array([zlib.compress(sink.getvalue(), 1)], pa.binary())], ["batch", "packed"])


def _surprise(answers: pa.Table, packed: pa.Table) -> pa.Table:
    """Each document's negative log probability, from the answers to its batch's requests."""
    answers = answers.sort_by("gram")
    of_words = answers.column("of_words").to_numpy()
    grams, own, left = (answers.column(name).to_numpy() for name in ("gram", "own", "left"))
    keys, key_own, key_left = (np.append(x[of_words], end) for x, end in ((grams, np.iinfo(np.int64).max), (own, 0.0), (left, 1.0)))
    grams, logs = grams[~of_words], own[~of_words]

    def known(values: np.ndarray, asked: np.ndarray, otherwise: float) -> np.ndarray:
        at = np.searchsorted(keys, asked)
        return np.where(keys[at] == asked, values[at], otherwise)

    out = {"doc_id": [], "lang": [], "bytes": [], "surprise": []}
    for value in packed.column("packed"):
        batch = pa.ipc.open_stream(zlib.decompress(value.as_py())).read_all().combine_chunks()
        models = batch.column("model").combine_chunks().to_numpy()
        for first, offsets, data in blocks(batch.column("text").combine_chunks()):
            own_models = models[first : first + len(offsets) - 1]
            spelled = logs[np.searchsorted(grams, _of_models(offsets, data, own_models))]
            total = np.concatenate(([0.0], np.cumsum(spelled)))
            runs = _runs(offsets, data, own_models)
            log_p = total[runs.ends] - total[runs.starts]
            for key, context in zip(runs.keys, runs.contexts, strict=True):
                # In logarithms, as the spelling of a very long word has no probability above zero in floating point.
                with np.errstate(divide="ignore"):
                    log_p = np.logaddexp(np.log(known(key_own, key, 0.0)), np.log(known(key_left, context, 1.0)) + log_p)
            inside = np.zeros(len(data) + 1, np.int64)
            inside[runs.starts], inside[runs.ends] = 1, -1
            spelled[np.cumsum(inside[:-1]) > 0] = 0
            spelled[runs.starts] = log_p
            total = np.concatenate(([0.0], np.cumsum(spelled)))
            out["bytes"].append(np.diff(offsets) - 1)
            out["surprise"].append(total[offsets[:-1]] - total[offsets[1:] - 1])
        out["doc_id"].append(batch.column("id").combine_chunks())
        out["lang"].append(batch.column("lang").combine_chunks())
    return pa.table(
        {
            "doc_id": pa.chunked_array(out["doc_id"], pa.int64()),
            "lang": pa.chunked_array(out["lang"], pa.string()),
            "bytes": np.concatenate([*out["bytes"], np.empty(0, np.int64)]),
            "surprise": np.concatenate([*out["surprise"], np.empty(0)]),
        }
    )


def _lowest(gram: Column, order: int) -> Column:
    """The last bytes of an n-gram, and its model."""
    return gram.bitwiseAND(F.lit((1 << (8 * order)) - 1 | 15 << (8 * ORDER)))


def _discount(grams: DataFrame) -> Column:
    n = grams.agg(*(F.count_if(F.col("times") == i).alias(f"n{i}") for i in range(1, 5))).first()
    share = n["n1"] / (n["n1"] + 2 * n["n2"]) if n["n1"] else 0.5
    discounts = [min(i, max(0.1, i - (i + 1) * share * n[f"n{i + 1}"] / n[f"n{i}"])) if n[f"n{i}"] else 0.5 * i for i in (1, 2, 3)]
    return F.when(F.col("times") == 1, discounts[0]).when(F.col("times") == 2, discounts[1]).otherwise(discounts[2])


def word_shares(counts: DataFrame) -> DataFrame:
    """The model over words: each run's discounted share after its context (``own``), and what it leaves as a context (``left``)."""
    rows, found = kept(counts), None
    for order in (3, 2, 1):
        sized = rows.select(F.col(f"key{order}").alias("gram"), F.col(f"context{order}").alias("context"), "times", _discount(rows).alias("off"))
        left = sized.groupBy("context").agg(F.sum("times").alias("total"), (F.sum("off") / F.sum("times")).alias("left"))
        own = sized.join(left, "context").select("gram", ((F.col("times") - F.col("off")) / F.col("total")).alias("own"), F.lit(None).cast("double").alias("left"))
        both = own.union(left.select("context", F.lit(None).cast("double"), "left"))
        found = both if found is None else found.union(both)
        if order > 1:
            others = [F.any_value(c).alias(c) for i in range(1, order) for c in (f"key{i}", f"context{i}") if c != f"key{order - 1}"]
            rows = kept(rows.groupBy(f"key{order - 1}").agg(*others, F.count("*").alias("times")))
    return found.groupBy("gram").agg(F.coalesce(F.max("own"), F.lit(0.0)).alias("own"), F.coalesce(F.max("left"), F.lit(1.0)).alias("left"))


def kneser_ney(counts: DataFrame) -> list[tuple[DataFrame, DataFrame]]:
    """Tables of an interpolated modified Kneser-Ney model, from the lowest order to the highest.

    For each order, ``own`` has the discounted share of every n-gram after its
    context, and ``left`` the weight that a context leaves to the order below.
    """
    orders = [kept(counts)]
    for order in range(ORDER - 1, 0, -1):
        # Below the highest order, what counts is how many different bytes stand before an n-gram.
        orders.append(kept(orders[-1].groupBy(_lowest(F.col("gram"), order).alias("gram")).agg(F.count("*").alias("times"))))
    tables = []
    for grams in reversed(orders):
        rows = grams.select(F.shiftright("gram", 8).alias("context"), "gram", "times", _discount(grams).alias("off"))
        left = rows.groupBy("context").agg(F.sum("times").alias("total"), (F.sum("off") / F.sum("times")).alias("left"))
        own = rows.join(left, "context").select("gram", ((F.col("times") - F.col("off")) / F.col("total")).alias("own"))
        tables.append((own, left.select("context", "left")))
    return tables


def perplexities(docs: DataFrame, counts: DataFrame, run_counts: DataFrame) -> DataFrame:
    """Score ``docs`` (id, lang, text, model) by models of these counts: doc_id, lang, bytes and surprise in nats."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    docs = docs.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, size // PARTITION_BYTES))
    requests = docs.mapInArrow(_requests, "batch long, gram long")
    answers = requests.select("gram").distinct().withColumn("p", F.lit(1 / 256))
    for order, (own, left) in enumerate(kneser_ney(counts), 1):
        answers = answers.withColumn("part", _lowest(F.col("gram"), order)).withColumn("before", F.shiftright("part", 8))
        answers = answers.join(own.withColumnRenamed("gram", "part"), "part", "left").join(left.withColumnRenamed("context", "before"), "before", "left")
        answers = answers.select("gram", (F.coalesce("own", F.lit(0.0)) + F.coalesce("left", F.lit(1.0)) * F.col("p")).alias("p"))
    spelling = requests.join(answers.select("gram", F.log("p").alias("own")), "gram").select("batch", "gram", "own", F.lit(1.0).alias("left"), F.lit(False).alias("of_words"))
    runs = docs.mapInArrow(_run_requests, "batch long, gram long").join(word_shares(run_counts), "gram")
    answered = spelling.union(runs.select("batch", "gram", "own", "left", F.lit(True)))
    packed = docs.mapInArrow(_packed, "batch long, packed binary")
    return (
        answered.groupBy("batch").cogroup(packed.groupBy("batch")).applyInArrow(_surprise, "doc_id long, lang string, bytes long, surprise double")
    )


def judge_quality(
    docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """Perplexity of every document, and whether it is usual for trusted text of its language.

    ``trusted`` holds the ids of trusted documents.  Returns one row per input
    row: ``doc_id``, ``lang``, ``perplexity`` (a byte; 1 for a text without
    any), ``threshold`` and ``keep``.  A missing text counts as empty and is
    kept.  Rows without a language, and languages without trusted text, are
    judged by the thresholds of all trusted text; without any, all are kept.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    ids = kept(trusted.select(F.col(trusted.columns[0]).cast("long").alias("id")).where("id is not null").distinct())
    folds = ids.select("id", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("model"))
    few_ids = ids.count() <= BROADCAST_IDS
    texts = texts.join(F.broadcast(folds) if few_ids else folds, "id", "left").select("id", "lang", "text", F.coalesce("model", F.lit(FOLDS)).cast("long").alias("model"))
    if not few_ids:
        texts = kept(texts)  # a shuffle may order rows differently when it runs again
    learned = texts.where(F.col("model") < FOLDS).select("text", "model")

    def others(fold: Column) -> Column:
        """The models that count a fold: those of the other folds, and that of all trusted text."""
        return F.explode(F.array_remove(F.sequence(F.lit(0).cast("long"), F.lit(FOLDS).cast("long")), fold)).alias("of")

    counts = learned.mapInArrow(_counted, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))
    counts = counts.select("gram", "times", others(F.shiftright("gram", 8 * ORDER)))
    marked = F.col("gram").bitwiseAND(F.lit((1 << 8 * ORDER) - 1)).bitwiseOR(F.shiftleft("of", 8 * ORDER))
    counts = counts.groupBy(marked.alias("gram")).agg(F.sum("times").alias("times"))
    runs = learned.mapInArrow(_counted_runs, ", ".join(f"{c} long" for c in [*_KEYS, "times"]))
    runs = runs.select("*", others(F.shiftrightunsigned("context1", 60)))
    change = F.col("context1").bitwiseXOR(F.shiftleft("of", 60))
    runs = runs.select(*(F.col(c).bitwiseXOR(change).alias(c) for c in _KEYS), "times")
    runs = runs.groupBy("key3").agg(*(F.any_value(c).alias(c) for c in _KEYS if c != "key3"), F.sum("times").alias("times"))
    scored = kept(perplexities(texts, counts, runs))

    judges = scored.join(ids.withColumnRenamed("id", "doc_id"), "doc_id", "left_semi").where("bytes > 0")
    typical = F.sum("surprise") / F.sum("bytes")
    level = judges.groupBy("lang").agg(typical.alias("usual")).where("lang is not null")
    overall = judges.agg(typical.alias("usual")).first()["usual"]

    def smoothed(rows: DataFrame) -> DataFrame:
        usual = F.coalesce("usual", F.lit(overall), F.lit(0.0))
        value = (F.col("surprise") + usual * TYPICAL_BYTES) / (F.col("bytes") + TYPICAL_BYTES)
        return rows.join(F.broadcast(level) if few else level, "lang", "left").withColumn("value", value)

    few = level.count() <= 10_000
    judged = smoothed(judges)
    limits = judged.groupBy("lang").agg((F.percentile_approx("value", F.lit(QUANTILE), F.lit(10_000)) + MARGIN).alias("own_limit")).where("lang is not null")
    limit = judged.agg(F.percentile_approx("value", F.lit(QUANTILE), F.lit(10_000))).first()[0]
    threshold = F.coalesce("own_limit", F.lit(None if limit is None else limit + MARGIN))
    return (
        smoothed(scored)
        .join(F.broadcast(limits) if few else limits, "lang", "left")
        .select(
            "doc_id",
            "lang",
            F.exp(F.when(F.col("bytes") > 0, F.col("surprise") / F.col("bytes")).otherwise(0.0)).alias("perplexity"),
            F.exp(threshold).alias("threshold"),
            F.coalesce((F.col("value") <= threshold) | (F.col("bytes") == 0), F.lit(True)).alias("keep"),
        )
    )
