"""Strict parsing of the date text in a stock export.

Exports carry dates as text in several layouts. Each accepted layout is an anchored regular
expression; a value matching one is rewritten as ISO text and cast, so impossible calendar dates
(30 February, hour 24) parse to null instead of rolling over, and no session time zone takes part.
Everything stays a JVM-side column expression, and a short one: Spark may repeat it wherever a
parsed date is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import every

# English month abbreviations, January first, as written in the dd-MMM-yyyy layout.
MONTH_ABBREVIATIONS = ("jan", "feb", "mar", "apr", "may", "jun",
                       "jul", "aug", "sep", "oct", "nov", "dec")

# The accepted layouts: a label, an anchored pattern, and the ISO text made of the pattern's groups;
# None if it is ISO text already. Missing parts are midnight. Slashes are read month first.
DATE_FORMS = (
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z", None),
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z", None),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z", None),
    ("M/d/yyyy", r"^(\d{1,2})/(\d{1,2})/(\d{4})\z", "$3-$1-$2"),
    ("M/d/yyyy H:mm", r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}:\d{2})\z", "$3-$1-$2 $4:00"),
    ("dd-MMM-yyyy", r"^(\d{2})-([A-Za-z]{3})-(\d{4})\z", "$3-$2-$1"),
)


def _iso_text(text: Column) -> Column:
    """The text in ISO layout, or null when it is in no accepted layout."""
    iso = None
    for _, pattern, groups in DATE_FORMS:
        value = text if groups is None else F.regexp_replace(text, pattern, groups)
        if "A-Za-z" in pattern:
            months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
            month = F.array_position(months, F.lower(F.substring(text, 4, 3))).cast("string")
            value = F.concat(F.right(text, F.lit(4)), F.lit("-"), month, F.lit("-"), F.left(text, F.lit(2)))
        matches = text.rlike(pattern)
        iso = F.when(matches, value) if iso is None else iso.when(matches, value)
    return iso


def parse_date_text(text: Column) -> Column:
    """The timestamp a date text names, or null when it is null or in no accepted layout."""
    return _iso_text(text).try_cast("timestamp_ntz")


def date_text_error(text: Column, parsed: Column, column_name: str) -> Column:
    """``parsed``, or a job failure naming the text when non-null text did not parse."""
    message = F.concat(F.lit(f"unrecognised date text in {column_name}: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def is_valid_date_text(text: Column) -> Column:
    """True for null and for text in an accepted layout naming a real date and time."""
    return text.isNull() | parse_date_text(text).isNotNull()


def parse_timestamp(text: Column, column_name: str, on_error: str = "raise") -> Column:
    """Parse date text to ``timestamp_ntz``; null stays null.

    ``on_error="raise"`` fails the job on text in no accepted layout, because a silent null
    would read as "never expires". ``on_error="null"`` returns null for such text instead.
    """
    parsed = parse_date_text(text)
    if on_error == "null":
        return parsed
    if on_error != "raise":
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    return date_text_error(text, parsed, column_name)


def with_timestamps(df: DataFrame, texts: dict[str, Column]) -> DataFrame:
    """``df`` with a timestamp column for each date text, null for text in no accepted layout."""
    return df.select(*every(df), *[parse_date_text(text).alias(name) for name, text in texts.items()])
