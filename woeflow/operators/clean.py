"""Decoding packed profile strings and scaling numeric features.

Profile cells arrive as packed text: ``label&confidence``, ``x&number``,
weighted tag lists ``tag,w&tag,w``, ``width*height``, sizes with a unit, and
partial release dates. Each decoder is a Column expression, so a whole
cleaning dictionary compiles to one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from woeflow.functions.columns import col_of, parse_number


def split_exact(c, sep: str, parts: int) -> Column:
    """The split array when the text splits on ``sep`` into exactly
    ``parts`` pieces, else NULL."""
    arr = F.split(col_of(c), _escape(sep), -1)
    return F.when(F.size(arr) == parts, arr)


def _escape(sep: str) -> str:
    return "".join("\\" + ch if ch in ".*+?^$()[]{}|\\" else ch for ch in sep)


def label_confidence(c) -> tuple[Column, Column]:
    """``label&number`` -> (label as is, number); both NULL unless the text
    has exactly two parts."""
    arr = split_exact(c, "&", 2)
    return F.try_element_at(arr, F.lit(1)), parse_number(F.try_element_at(arr, F.lit(2)))


def pair_value(c) -> Column:
    """The number after '&' in ``x&number``; NULL unless exactly two parts."""
    return parse_number(F.try_element_at(split_exact(c, "&", 2), F.lit(2)))


def pixels(c) -> Column:
    """``width*height`` -> width * height; NULL unless exactly two numbers."""
    arr = split_exact(c, "*", 2)
    first, second = F.try_element_at(arr, F.lit(1)), F.try_element_at(arr, F.lit(2))
    return parse_number(first) * parse_number(second)


def strip_unit(c, unit: str) -> Column:
    """Number written with a unit suffix; NULL when the suffix is missing."""
    x = col_of(c)
    body = F.left(x, F.length(x) - F.lit(len(unit)))
    return F.when(x.endswith(unit), parse_number(body))


def release_year_month(c) -> tuple[Column, Column]:
    """(year, month) of a partial release date: ``y年m月`` or ``y年m月d日``
    (month of one or two digits), ``y年`` (January), or six digits
    ``yyyyMM``. A bare year, other text, or a month outside 1..12 is NULL."""
    x = F.trim(col_of(c))
    ymd = r"^([0-9]{4})年([0-9]{1,2})月(([0-9]{1,2})日)?\z"
    y_only = r"^([0-9]{4})年\z"
    digits = r"^([0-9]{4})([0-9]{2})\z"
    year = (F.when(x.rlike(ymd), F.regexp_extract(x, ymd, 1))
            .when(x.rlike(y_only), F.regexp_extract(x, y_only, 1))
            .when(x.rlike(digits), F.regexp_extract(x, digits, 1))).cast("int")
    month = (F.when(x.rlike(ymd), F.regexp_extract(x, ymd, 2).cast("int"))
             .when(x.rlike(y_only), F.lit(1))
             .when(x.rlike(digits), F.regexp_extract(x, digits, 2).cast("int")))
    valid = (month >= 1) & (month <= 12)
    return F.when(valid, year), F.when(valid, month)


def months_since(release, observed) -> Column:
    """Calendar months from a partial release date to an observation date:
    12 * (year difference) + (month difference); days play no part."""
    y, m = release_year_month(release)
    d = col_of(observed)
    return (F.lit(12) * (F.year(d) - y) + (F.month(d) - m)).cast("int")


def tag_weights(c, tags: list[str], zero_as_missing: bool = False) -> list[Column]:
    """Per listed tag, the weight of the first entry with exactly that tag
    (NULL if absent or unparsable; 0 becomes NULL with ``zero_as_missing``).

    Entries are ``&``-separated; an entry's tag is its text up to the first
    comma and its weight the text between the first and second comma. Each
    weight is one regular-expression extraction of the leftmost entry whose
    tag matches, which stays inside generated code (array lambdas would
    not). An entry without a weight, an empty weight and no entry at all
    extract as empty text, which reads as NULL.
    """
    x = col_of(c)
    out = []
    for t in tags:
        if "&" in t:
            # Entries are split on '&', so no entry can carry such a tag.
            w = F.lit(None).cast("double")
        else:
            pattern = r"(?:^|&)" + _escape(t) + r"(?:,([^,&]*)[^&]*)?(?=&|\z)"
            w = parse_number(F.regexp_extract(x, pattern, 1))
        if zero_as_missing:
            w = F.when(w != 0, w)
        out.append(F.when(x.isNotNull(), w))
    return out


def entry_count(c) -> Column:
    """Number of ``&``-separated entries, as text (a categorical feature)."""
    x = col_of(c)
    return F.when(x.isNotNull(), F.size(F.split(x, "&", -1)).cast("string"))


def empty_to_null(c) -> Column:
    x = col_of(c)
    return F.when(x != "", x)


def cap_and_scale(df: DataFrame, scaled: list[str], keep: list[str]) -> DataFrame:
    """Cap each scaled column at mean + 4 sample standard deviations of its
    non-NULL values and divide by the cap (no lower cap; NULL when the cap is
    0 or undefined). Statistics come from one global aggregate that is
    broadcast back as a single row."""
    stats = df.agg(*[(F.avg(c) + F.lit(4.0) * F.stddev_samp(c)).alias(f"_cap_{c}")
                     for c in scaled])
    joined = (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(stats.withColumn("_one", F.lit(1))), "_one"))
    out = []
    for c in df.columns:
        if c in scaled:
            cap = F.col(f"_cap_{c}")
            x = F.col(c).cast("double")
            capped = F.when(x > cap, cap).otherwise(x)
            out.append(F.when(cap != 0, F.try_divide(capped, cap)).alias(c))
        elif c in keep:
            out.append(F.col(c))
    return joined.select(*out)
