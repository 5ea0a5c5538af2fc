"""Rearrange texts so that a model learns to fill in their middle.

A text is a run of units: a word of ASCII letters, or any other single
character.  One match of the whole text keeps every repetition of the unit, and
their ends give the number of units and the places to cut.  Cuts and forms
follow from a hash of the document's id, so a rerun gives the same texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNITS = regex.compile("([A-Za-z]++|[^A-Za-z])*+")
#: What stands before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_MARKS = f"{PREFIX}|{SUFFIX}|{MIDDLE}"


def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """The number of units, and the characters before the first and the second cut."""
    units, cuts = [], []
    for text, *draws in zip(texts, one.to_pylist(), other.to_pylist(), strict=True):
        ends = [0, *UNITS.fullmatch(text.as_py()).ends(1)]
        units.append(len(ends) - 1)
        cuts.append(sorted(ends[draw % len(ends)] for draw in draws))
    first, second = zip(*cuts, strict=True) if cuts else ((), ())
    return pa.StructArray.from_arrays([pa.array(units, pa.int64()), pa.array(first, pa.int32()), pa.array(second, pa.int32())], ["units", "first", "second"])


def to_infill(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add ``infill``, the rearranged text, and how it was made.

    ``infill_form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first)
    or ``plain`` (unchanged).  Plain are the given share of texts, empty and
    missing ones, and those that hold a mark themselves.  ``infill_units``
    counts the text's units; ``prefix_chars`` and ``middle_chars`` are missing
    for plain texts.  Columns of these names are replaced, all others stay.
    Rows that repeat an id are cut by the same draws, also rows without one.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]
    form = (
        F.when((text == "") | text.rlike(_MARKS) | (draws[2] % 100 >= 100 - plain_percent), "plain")
        .when(draws[3] % 100 < suffix_first_percent, "spm")
        .otherwise("psm")
    )
    cuts = F.arrow_udf(_cuts, "struct<units: long, first: int, second: int>")(text, draws[0], draws[1])
    first, second = F.col("infill_units.first"), F.col("infill_units.second")
    prefix, suffix = F.substring(text, F.lit(1), first), F.substring(text, second + 1, F.length(text))
    middle = F.substring(text, first + 1, second - first)
    cut = docs.withColumn("infill_units", cuts).withColumn("infill_form", form)
    arranged = (
        F.when(F.col("infill_form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .when(F.col("infill_form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(text)
    )
    changed = F.col("infill_form") != "plain"
    return cut.withColumns(
        {
            "infill": arranged,
            "prefix_chars": F.when(changed, first.cast("long")),
            "middle_chars": F.when(changed, (second - first).cast("long")),
            "infill_units": F.col("infill_units.units"),
        }
    )


def original_text(infill: Column, form: Column) -> Column:
    """The text from which ``to_infill`` made a rearranged one."""
    part = F.split(infill, _MARKS)
    return F.when(form == "psm", F.concat(part[1], part[3], part[2])).when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(infill)
