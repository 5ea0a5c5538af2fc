"""Find secrets in whole texts, with a random forest that removes false positives.

Patterns propose every long token that mixes letters and digits, every value that
is assigned to the name of a credential, and every password in a URL.  The forest
then judges each by its length, its changes between kinds of characters, how
much of it is made of ordinary words, and what stands around it: the path of
the text and the neighbouring words.  Everything runs as built-in expressions.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockline.llm.tables import kept

#: A token of 16 or more characters with a digit among them.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}"
#: Words that name a credential.
NAMING = "password|passwd|pwd|secret|token|credential|bearer|auth|api_?key|access_?key|private_?key|key"
#: A value assigned to a name of a credential.  MARK stands before the word in question, and the value must begin after it.
MARK = "\x01"
ASSIGNED = rf"""(?i)(?:{NAMING})[\w.-]*["'\])]*[\s\x01]*(?::=|=>|==?|:)[\s\x01]*["'(]*([^\s\x01"'&]*[^\s\x01"'&,;])(?!.*\x01)"""
#: The password of a URL.
IN_URL = r"://[^\s/:@]*:([^\s/]+)@"
#: Words that name other long tokens, or say that one is not real.
HARMLESS = "commit|sha1|sha256|md5|digest|checksum|hash|uuid|guid|revision|build|version|example|sample|dummy|placeholder|test|order|invoice|phone|card"
#: Words of which ordinary identifiers and paths are made.
ORDINARY = (
    "about account admin archive article asset author backup banner blog build button cache category client cloud code color comment common config "
    "contact content control cookie data date default device docs document download draft edit email error event example export file folder footer "
    "form forum gallery group guide header help history home html http icon image index info input item lang layout library license link list local "
    "login logo main manager member menu message module name network news node note number object online option order output page panel parent part "
    "path photo picture plugin policy post preview print private product profile project public query question read release remote report request "
    "resource response result review sample screen script search section server service session setting share shop site size source static status "
    "store style summary support system table team template test text theme thread title tool track type update upload user value version video view "
    "week widget window world year"
)
#: Labelled findings that the forest is fitted on at most, drawn by a hash of their text.
MAX_FINDINGS = 20_000
FEATURES = ["length", "changes", "digits", "upper", "hex", "signs", "ordinary", "path_harmless", "named", "named_before", "harmless", "assigned", "in_url"]


def candidates(docs: DataFrame, columns: list[str], text_column: str, path_column: str | None) -> DataFrame:
    """One row per proposed token: ``columns``, ``word`` (its place among the text's words), ``token`` and the forest's features."""
    path = F.coalesce(F.col(path_column).cast("string"), F.lit("")) if path_column else F.lit("")
    words = (
        docs.where(F.col(text_column).rlike(CANDIDATE) | F.col(text_column).rlike(rf"(?i)(?:{NAMING})[^\s=:]*\s*[=:]") | F.col(text_column).rlike(IN_URL))
        .select(*(F.col(c).alias(f"in_{c}") for c in columns), path.alias("path"), F.split(text_column, r"\s+").alias("words"))
        .select("*", F.posexplode("words").alias("word", "own"))
    )

    def at(shift: int) -> Column:
        return F.coalesce(F.get("words", F.col("word") + shift), F.lit(""))

    marked = F.concat(at(-2), F.lit(" "), at(-1), F.lit(f" {MARK}"), "own")
    none = F.array().cast("array<string>")
    values = F.when(marked.rlike("[=:]"), F.array_union(F.regexp_extract_all(marked, F.lit(ASSIGNED), F.lit(1)), F.regexp_extract_all("own", F.lit(IN_URL), F.lit(1)))).otherwise(none)
    long = F.when(F.col("own").rlike(CANDIDATE), F.regexp_extract_all("own", F.lit(CANDIDATE), F.lit(0))).otherwise(none)
    words = words.withColumn("values", values).withColumn("long", long).where("size(values) + size(long) > 0")
    # A long token within a value is part of the same secret.
    apart = F.filter("long", lambda token: ~F.exists("values", lambda value: F.contains(value, token)))
    around = words.select(
        *(F.col(f"in_{c}") for c in columns),
        "word",
        "path",
        "own",
        F.concat_ws(" ", at(-2), at(-1)).alias("before"),
        at(1).alias("after"),
        F.explode(F.concat("values", apart)).alias("token"),
    )
    token, size = F.col("token"), F.length("token")

    def share(pattern: str) -> Column:
        return F.regexp_count("token", F.lit(pattern)) / size

    def has(text: Column, pattern: str) -> Column:
        return text.rlike(f"(?i)({pattern})").cast("double")

    without_words = F.regexp_replace(F.lower(token), "|".join(ORDINARY.split()), "")
    prefix = F.call_function("substring_index", F.col("own"), token, F.lit(1))
    return around.select(
        *(F.col(f"in_{c}") for c in columns),
        "word",
        "token",
        size.cast("double").alias("length"),
        (F.regexp_count("token", F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) / size).alias("changes"),
        share("[0-9]").alias("digits"),
        share("[A-Z]").alias("upper"),
        share("[0-9a-f]").alias("hex"),
        share("[^A-Za-z0-9]").alias("signs"),
        (1 - F.length(without_words) / size).alias("ordinary"),
        has(F.col("path"), HARMLESS).alias("path_harmless"),
        has(prefix, NAMING).alias("named"),
        has(F.col("before"), NAMING).alias("named_before"),
        has(F.concat_ws(" ", "before", prefix, "after"), HARMLESS).alias("harmless"),
        has(F.concat_ws(" ", "before", prefix), "[=:]").alias("assigned"),
        has(prefix, "://[^/]*:$").alias("in_url"),
    )


def fit_filter(findings: DataFrame, text_column: str = "text", path_column: str | None = None, label_column: str = "secret") -> PipelineModel:
    """Fit the forest on labelled findings: a text around one candidate each, and whether it is a secret (1) or not (0)."""
    labelled = findings.where(F.col(label_column).isin(0, 1)).orderBy(F.xxhash64(text_column), text_column).limit(MAX_FINDINGS)
    rows = kept(candidates(labelled, [label_column], text_column, path_column))
    kinds = rows.select(f"in_{label_column}").distinct().count()
    if kinds != 2:
        raise ValueError("findings of both kinds are needed, secrets and others")
    gather = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(featuresCol="features", labelCol=f"in_{label_column}", numTrees=30, maxDepth=7, seed=3)
    return PipelineModel([gather, forest.fit(gather.transform(rows))])


def find_secrets(
    docs: DataFrame, judge: PipelineModel, id_column: str = "doc_id", text_column: str = "text", path_column: str | None = "source"
) -> DataFrame:
    """Judge every candidate in every text.

    Returns a row per candidate: ``doc_id``, ``word`` (from 0, parted by
    blanks), ``shown`` (its first four characters and its length; the secret
    itself is not repeated), ``fingerprint`` (SHA-256, to find the same secret
    again), ``score`` and ``secret`` (a score of a half or more).  Missing and
    empty texts have no candidates; repeated rows are reported each.
    """
    judged = judge.transform(candidates(docs, [id_column], text_column, path_column))
    score = vector_to_array("probability")[1]
    return judged.select(
        F.col(f"in_{id_column}").alias("doc_id"),
        "word",
        F.concat(F.substring("token", 1, 4), F.lit("... ("), F.length("token").cast("string"), F.lit(")")).alias("shown"),
        F.sha2("token", 256).alias("fingerprint"),
        score.alias("score"),
        (score >= 0.5).alias("secret"),
    )
