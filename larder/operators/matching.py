"""Which stocked names the names in other tables probably misspell.

Comparing every listed name with every stocked one would cost the product of both tables. Two names
within ``max_distance`` edits instead meet on a key they are sure to share:

* shorter names on what is left when up to ``max_distance`` characters are deleted from each;
* longer ones, which would have too many such keys, on one of ``max_distance + 1`` pieces. Edits
  leave one piece whole, and move it by at most ``max_distance`` characters.

Only names that meet have their exact distance computed. A name has hundreds of keys, so they travel
with a hash of it instead of its text, and are never gathered in one place: their number can't be told
from the size of the names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.session import stored

# Longest name found by deletions; all longer ones, and some more, are found by pieces.
MAX_DELETION_CHARS = 48


def _deletion_keys(names: DataFrame, max_distance: int) -> DataFrame:
    """``name`` with a key for each text left by up to ``max_distance`` deletions, in rising order."""
    level = names.select("name", F.col("name").alias("text"), F.lit(1).alias("at"))
    found = level
    for _ in range(max_distance):
        level = (level.where(F.length("text") >= F.col("at"))
                 .select("name", "text", F.explode(F.sequence("at", F.length("text"))).alias("at"))
                 .select("name", F.expr("left(text, at - 1) || substring(text, at + 1)").alias("text"), "at"))
        found = found.unionByName(level)
    return found.select("name", F.xxhash64(F.lit(0), "text").alias("key"))


def _span(index: Column, length: Column, pieces: int) -> tuple[Column, Column]:
    """The start (from 0) and the length of a piece of a name that is ``length`` characters long."""
    start, end = (F.floor((index + k) * length / pieces).cast("int") for k in (0, 1))
    return start, end - start


def _piece_keys(names: DataFrame, max_distance: int, moved: bool) -> DataFrame:
    """``name`` with keys of its pieces: its own, or if ``moved`` all that a near name can have in it."""
    pieces, reach = max_distance + 1, F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance)))
    cut = names.select("name", F.explode(F.sequence(F.lit(0), F.lit(max_distance))).alias("piece"),
                       F.length("name").alias("length"))
    if moved:
        cut = cut.select("name", "piece", "length", reach.alias("longer")).select(
            "name", "piece", (F.col("length") + F.col("longer")).alias("length"), reach.alias("by"))
    else:
        cut = cut.withColumn("by", F.lit(0))
    start, size = _span(F.col("piece"), F.col("length"), pieces)
    at = start + F.col("by")
    return (cut.where(at >= 0).select("name", F.xxhash64("length", "piece", F.substring("name", at + 1, size)).alias("key"))
            .distinct())


def misspelt_names(stocked: DataFrame, listed: DataFrame, max_distance: int = 2) -> DataFrame:
    """For every listed name that isn't stocked, the nearest stocked names within ``max_distance`` edits.

    Both inputs have lower-case ``material_name`` keys, which may repeat; nulls and empty ones are left
    out. An edit inserts, deletes or replaces one character. Equally near names give a row each.
    """
    def names(df: DataFrame) -> DataFrame:
        return df.select(F.col("material_name").alias("name")).where("name != ''").distinct()

    stocked = stored(names(stocked), "stocked-names")
    unknown = stored(names(listed).join(stocked, "name", "left_anti"), "unknown-names")
    # A pair lies in the first case if both names are short enough for it, else both are long enough for the second.
    short = F.length("name") <= MAX_DELETION_CHARS + max_distance
    long = F.length("name") > MAX_DELETION_CHARS
    suggested = (_deletion_keys(stocked.where(short), max_distance)
                 .unionByName(_piece_keys(stocked.where(long), max_distance, moved=False)))
    asked = (_deletion_keys(unknown.where(short), max_distance)
             .unionByName(_piece_keys(unknown.where(long), max_distance, moved=True)))
    met = stored(suggested.select("key", F.xxhash64("name").alias("near"))
                 .join(asked.select("key", F.xxhash64("name").alias("id")).hint("shuffle_hash"), "key")
                 .select("id", "near").distinct(), "names-that-meet")
    pairs = (met.join(unknown.select(F.xxhash64("name").alias("id"), F.col("name").alias("material_name")), "id")
             .join(stocked.select(F.xxhash64("name").alias("near"), F.col("name").alias("suggestion")), "near")
             .select("material_name", "suggestion"))
    distance = F.levenshtein("material_name", "suggestion", max_distance)  # -1 if greater
    nearest = F.min("distance").over(Window.partitionBy("material_name"))
    return (pairs.withColumn("distance", distance.cast("bigint")).where("distance > 0")
            .withColumn("nearest", nearest).where("distance = nearest").drop("nearest"))
