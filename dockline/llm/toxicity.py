"""Score texts for toxicity with gradient-boosted trees over a few dense features.

The features are densities, so they mean the same in a short and a long text:
words of an insult lexicon, words that begin like those of labelled toxic texts,
how many of them stand near a second-person pronoun, capitals, punctuation, and
letters disguised as digits or signs.  Isotonic regression on labelled rows that
the trees have not seen turns their output into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.llm.tables import kept
from dockline.llm.words import ALPHANUMERIC, Spans, blocks, pieces, spans, words_of

#: Insults and terms of abuse in English, German, French and Spanish.
INSULTS = (
    "idiot idiots idiotic moron moronic stupid dumb dumbass pathetic worthless disgusting loser losers scum trash clown bastard "
    "bitch asshole jerk retard imbecile cretin "
    "arschloch dummkopf wichser hurensohn trottel depp abschaum widerlich "
    "connard connasse salaud salope imbécile crétin abruti dégoûtant "
    "idiota estúpido estúpida imbécil gilipollas cabrón pendejo asqueroso"
).split()
#: Second-person pronouns of the same languages.
PRONOUNS = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split()
#: Digits and signs that stand for letters in disguised words.
DISGUISES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

#: Labelled rows that the classifier is fitted on at most, drawn by a hash of their id.
MAX_LABELLED = 20_000
#: Lengths, in bytes, of the word beginnings that can enter the learned lexicon.
STEMS = (4, 5, 6, 7, 9, 12)
#: Word beginnings that a task holds, about, before it passes their counts on.
MOST_STEMS = 1 << 19
#: A beginning is learned if this share of the toxic texts has it, and so many times that of the clean ones.
LEAST_SHARE = 0.02
LEAST_RATIO = 5.0
#: Words between an insult and a pronoun that count as near.
NEAR = 3

_SLOTS = 1 << 16
_UPPER, _LETTER, _MARK, _SIGN, _DISGUISE = (np.zeros(256, dtype=bool) for _ in range(5))
_UPPER[0x41:0x5B] = True
_LETTER[0x41:0x5B] = _LETTER[0x61:0x7B] = True
_MARK[[ord(c) for c in "!?"]] = True
_SIGN[0x21:0x7F] = ~ALPHANUMERIC[0x21:0x7F]
_DISGUISE[[ord(c) for c in DISGUISES]] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[ord(c) for c in DISGUISES]] = [ord(c) for c in DISGUISES.values()]
FEATURES = 10


def _word_hashes(words: list[str]) -> np.ndarray:
    return np.unique(np.concatenate([w.hashes for w in words_of(pa.array(words), ALPHANUMERIC)]))


class Lexicon:
    """Weights of words by hash; a table of slots settles most lookups."""

    def __init__(self, hashes: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(hashes)
        self.hashes, self.weights = hashes[order], weights[order]
        self.slots = np.zeros(_SLOTS, dtype=bool)
        self.slots[hashes & np.uint64(_SLOTS - 1)] = True

    def weigh(self, hashes: np.ndarray) -> np.ndarray:
        found = np.zeros(len(hashes))
        at = np.flatnonzero(self.slots[hashes & np.uint64(_SLOTS - 1)])
        if len(at):
            place = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
            found[at] = np.where(self.hashes[place] == hashes[at], self.weights[place], 0)
        return found


def _stem_counts(wanted: Broadcast | None) -> Callable:
    """In how many texts each word beginning occurs, in parts to be added up; only those in ``wanted``, if given."""

    def distinct(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The beginnings in a block of whole texts, once for each text that has them."""
        stems, texts = [], []
        for at, piece in pieces(data, ALPHANUMERIC):
            found = spans(piece, ALPHANUMERIC)
            documents = np.searchsorted(offsets, found.starts + at, side="right") - 1
            for length in STEMS:
                hashes = found.hashes(length)
                chosen = slice(None) if wanted is None else wanted.value.weigh(hashes) > 0
                stems.append(hashes[chosen])
                texts.append(documents[chosen])
        return np.unique(np.rec.fromarrays([np.concatenate(stems), np.concatenate(texts)]))["f0"]

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate([*parts, np.empty(0, np.uint64)]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(times, pa.int64())], ["stem", "texts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for _, offsets, data in blocks(batch.column("text")):
                parts.append(distinct(offsets, data))
                size += len(parts[-1])
                if size >= MOST_STEMS:
                    yield counted(parts)
                    parts, size = [], 0
        yield counted(parts)

    return count


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Word beginnings that are far more frequent in toxic texts, weighted by the logarithm of how much more.

    What reaches the driver is bounded: at ``LEAST_SHARE`` of all toxic texts
    each, only so many beginnings can be that frequent.
    """
    sizes = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}

    def counted(toxic: int, wanted: Broadcast | None) -> DataFrame:
        rows = labelled.where(F.col("toxic") == toxic).select("text").mapInArrow(_stem_counts(wanted), "stem long, texts long")
        return rows.groupBy("stem").agg(F.sum("texts").alias("texts"))

    often = counted(1, None).where(F.col("texts") >= max(3.0, LEAST_SHARE * sizes.get(1, 0))).toPandas()
    stems = often["stem"].to_numpy(dtype=np.int64).view(np.uint64)
    if not len(stems):
        return Lexicon(np.zeros(1, np.uint64), np.zeros(1))
    toxic = Lexicon(stems, often["texts"].to_numpy(dtype=float))
    clean = counted(0, labelled.sparkSession.sparkContext.broadcast(toxic)).toPandas()
    other = np.zeros(len(stems))
    other[np.searchsorted(toxic.hashes, clean["stem"].to_numpy(dtype=np.int64).view(np.uint64))] = clean["texts"]
    ratio = (toxic.weights / (sizes.get(1, 0) + 1)) / ((other + 0.5) / (sizes.get(0, 0) + 1))
    chosen = ratio >= LEAST_RATIO
    return Lexicon(toxic.hashes[chosen], np.log(ratio[chosen])) if chosen.any() else Lexicon(np.zeros(1, np.uint64), np.zeros(1))


def _learned(lexicon: Lexicon, found: Spans) -> np.ndarray:
    """For each word, the largest weight of its beginnings."""
    return np.max([lexicon.weigh(found.hashes(length)) for length in STEMS], axis=0)


def _near(places: np.ndarray, words: int) -> np.ndarray:
    """Which of so many words stand within ``NEAR`` words of the places."""
    near = np.zeros(words + 2 * NEAR, dtype=bool)
    for shift in range(2 * NEAR + 1):
        near[places + shift] = True
    return near[NEAR : NEAR + words]


def text_features(texts: pa.Array, insults: Lexicon, pronouns: Lexicon, learned: Lexicon) -> np.ndarray:
    """One row of dense features for each text; zeros for a missing or empty one."""
    result = np.zeros((len(texts), FEATURES))
    for first, offsets, data in blocks(texts):
        rows = len(offsets) - 1
        sums = np.zeros((FEATURES + 2, rows))
        for at, piece in pieces(data, ALPHANUMERIC):
            found = spans(piece, ALPHANUMERIC)
            words = np.searchsorted(offsets, found.starts + at, side="right") - 1
            hashes = found.hashes()
            abuse, weight = insults.weigh(hashes), _learned(learned, found)
            hit = (abuse > 0) | (weight > 0)
            hidden = np.zeros(0, dtype=np.int64)
            inner = np.flatnonzero(_DISGUISE[piece[1:-1]] & _LETTER[piece[:-2]] & _LETTER[piece[2:]]) + 1 if len(piece) > 2 else hidden
            if len(inner):
                shown = spans(_PLAIN[piece], ALPHANUMERIC)
                abusive = np.flatnonzero(insults.weigh(shown.hashes()))
                hidden = shown.starts[abusive][~np.isin(shown.starts[abusive], found.starts[abuse > 0])]
            near = _near(np.flatnonzero(pronouns.weigh(hashes)), len(hashes))
            for i, places in enumerate(
                [np.flatnonzero(abuse), np.flatnonzero(weight), np.flatnonzero(hit & near)],
            ):
                sums[i] += np.bincount(words[places], minlength=rows)[:rows]
            sums[3] += np.bincount(words, weights=weight, minlength=rows)[:rows]
            for i, bytes_at in enumerate([np.flatnonzero(_UPPER[piece]), np.flatnonzero(_MARK[piece]), np.flatnonzero(_SIGN[piece]), inner, hidden], 4):
                sums[i] += np.bincount(np.searchsorted(offsets, bytes_at + at, side="right") - 1, minlength=rows)[:rows]
            sums[10] += np.bincount(words, minlength=rows)[:rows]
            sums[11] += np.bincount(np.searchsorted(offsets, np.flatnonzero(_LETTER[piece]) + at, side="right") - 1, minlength=rows)[:rows]
        count, letters, size = np.maximum(sums[10], 1), np.maximum(sums[11], 1), np.maximum(np.diff(offsets), 1)
        parts = [*(sums[i] / count for i in range(4)), sums[4] / letters, sums[5] / size, sums[6] / size, sums[7] / count, sums[8] / count, np.log1p(sums[10])]
        result[first : first + rows] = np.stack(parts, axis=1)
    return result


def _with_features(lexicons: Broadcast, text_column: str) -> Callable:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("_row")
            texts = batch.column("_text") if "_text" in batch.schema.names else row.field(text_column)
            values = text_features(texts, *lexicons.value)
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1, dtype=np.int32) * FEATURES), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([row, lists], ["_row", "_features"])

    return rows


def _featured(docs: DataFrame, lexicons: Broadcast, columns: list[str], text_column: str) -> DataFrame:
    """The features of each text beside its ``columns``, packed as ``_row`` so that their names clash with no other.

    A text that is among the columns is sent only once.
    """
    row = F.struct(*columns).alias("_row")
    shape = docs.select(row, F.array(F.lit(0.0)).alias("_features")).schema
    text = [] if text_column in columns else [F.col(text_column).alias("_text")]
    rows = docs.select(row, *text).mapInArrow(_with_features(lexicons, text_column), shape)
    return rows.withColumn("_features", array_to_vector("_features"))


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    columns: list[str] | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``toxicity``, the probability that a text is toxic, to the documents' ``columns`` (all, if not given).

    ``labels`` has ``toxic`` (0 or 1) by id; rows where it is missing do not
    count.  The classifier is fitted on at most ``MAX_LABELLED`` of them, each
    text once.  Only the text enters a score: missing and empty texts get that
    of a text without words, equal texts get equal scores.  Without labels of
    both kinds, the density of the insult lexicon alone gives the score.
    """
    columns = [c for c in (docs.columns if columns is None else columns) if c != "toxicity"]
    context = docs.sparkSession.sparkContext
    drawn = labels.where("toxic in (0, 1)").groupBy(id_column).agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = drawn.orderBy(F.xxhash64(id_column), id_column).limit(MAX_LABELLED)
    labelled = kept(
        docs.select(id_column, F.coalesce(text_column, F.lit("")).alias("text"))
        .join(F.broadcast(drawn), id_column)
        .withColumn("key", F.xxhash64("text"))
        .repartition(context.defaultParallelism, "key")  # few bytes, but much work for each
        .groupBy("key")
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
    )
    learned = learn_lexicon(labelled)
    ones = [Lexicon(hashes, np.ones(len(hashes))) for hashes in (_word_hashes(INSULTS), _word_hashes(PRONOUNS))]
    lexicons = context.broadcast((*ones, learned))
    scored = _featured(docs, lexicons, columns, text_column)

    rows = kept(_featured(labelled, lexicons, ["toxic", "key"], "text").select("_row.*", "_features").withColumn("fold", F.pmod("key", F.lit(4))))
    rows = rows.coalesce(context.defaultParallelism)  # the trees pass over these small rows many times
    fitting, checking = rows.where("fold > 0"), rows.where("fold = 0")
    kinds = [{row["toxic"] for row in part.select("toxic").distinct().collect()} for part in (fitting, checking)]
    if not all(kind == {0, 1} for kind in kinds):
        density = vector_to_array("_features")[0]
        return scored.select("_row.*", (1 - F.exp(-50 * density)).alias("toxicity"))
    trees = GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_prediction", maxIter=12, maxDepth=3, stepSize=0.3, seed=5)
    trees = trees.setRawPredictionCol("_margin").setProbabilityCol("_probability").fit(fitting)

    def raw(frame: DataFrame) -> DataFrame:
        return trees.transform(frame).withColumn("_raw", vector_to_array("_probability")[1])

    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_calibrated").fit(raw(checking).select("_raw", "toxic"))
    # Calibration gives many texts the same probability; the trees' output keeps those in order.
    score = F.col("_calibrated") * 0.999 + F.col("_raw") * 0.001
    return calibration.transform(raw(scored)).select("_row.*", score.alias("toxicity"))
