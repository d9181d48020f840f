"""Column expressions for typed text: the form's number rule and CSV cell typing.

All are built from Spark SQL functions, but for :func:`with_form_numbers`, which
reads the many fields of whole forms a batch at a time.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal: optional sign; digits with optional point and fraction, or
# point and digits; optional exponent.  \z ends the text; $ would also match before a final line break.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# An optional sign followed by ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# An underscore standing between two digits (a digit-group separator).
_DIGIT_GROUP_UNDERSCORE = r"(?<=[0-9])_(?=[0-9])"

# Text a form value may hold to mean "not a number" (compared in lower case).
NAN_WORDS = ("nan", "+nan", "-nan")


def _finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def form_number(raw: Column) -> tuple[Column, Column]:
    """Parse one form field under the number rule.

    Returns ``(value, bad)``: ``value`` is the double, or null when the field
    is missing or bad; ``bad`` is true when the text breaks the rule.  Null and
    the empty string are missing.  Otherwise spaces and tabs around the text
    are dropped; ``nan`` in any case and sign is missing; underscores between
    digits are removed; what remains must be an ASCII decimal with a finite
    value.
    """
    trimmed = F.btrim(raw, F.lit(" \t"))
    is_missing = raw.isNull() | (raw == F.lit("")) | F.lower(trimmed).isin(*NAN_WORDS)
    cleaned = _without_digit_groups(trimmed)
    parsed = F.when(cleaned.rlike(DECIMAL_PATTERN), cleaned.try_cast("double"))
    good = parsed.isNotNull() & _finite(parsed)
    bad = ~is_missing & ~F.coalesce(good, F.lit(False))
    value = F.when(~is_missing & good, parsed)
    return value, bad


def _without_digit_groups(text: Column) -> Column:
    # Most values hold no underscore; skip the regular expression for them.
    return F.when(F.instr(text, "_") > 0, F.regexp_replace(text, _DIGIT_GROUP_UNDERSCORE, "")).otherwise(text)


def read_form_numbers(raw: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The values and bad flags of :func:`form_number` for a batch of texts."""
    trimmed = pc.utf8_trim(raw, " \t")
    missing = pc.or_(pc.equal(pc.fill_null(raw, ""), ""), pc.is_in(pc.utf8_lower(trimmed), pa.array(NAN_WORDS, trimmed.type)))
    if pc.any(pc.match_substring(trimmed, "_")).as_py():
        trimmed = pa.array([t and re.sub(_DIGIT_GROUP_UNDERSCORE, "", t) for t in trimmed.to_pylist()], trimmed.type)
    decimal = pc.and_not(pc.fill_null(pc.match_substring_regex(trimmed, DECIMAL_PATTERN), False), missing)
    texts = pc.if_else(decimal, trimmed, None)
    try:
        numbers = pc.cast(pc.utf8_ltrim(texts, "+"), pa.float64())
    except pa.ArrowInvalid:  # numbers too large or too small for a double
        numbers = pa.array([None if t is None else float(t) for t in texts.to_pylist()], pa.float64())
    good = pc.fill_null(pc.is_finite(numbers), False)
    return pc.if_else(good, numbers, None), pc.invert(pc.or_(missing, good))


def with_form_numbers(df, fields, value_prefix: str, bad_prefix: str):
    """Add ``<value_prefix><field>`` doubles and ``<bad_prefix><field>`` flags for each form field.

    The same rule as :func:`form_number`.  So many fields together are more than
    Spark compiles as SQL expressions, so they are read by column in Arrow batches.
    """
    if not fields:
        return df
    kinds = ", ".join(f"v{i} double, b{i} boolean" for i in range(len(fields)))

    @F.arrow_udf(f"struct<{kinds}>")
    def read(*columns: pa.Array) -> pa.Array:
        parts = [part for column in columns for part in read_form_numbers(column)]
        return pa.StructArray.from_arrays(parts, names=[f"{kind}{i}" for i in range(len(columns)) for kind in "vb"])

    texts = [F.col(f).cast("string") if f in df.columns else F.lit(None).cast("string") for f in fields]
    parsed = df.withColumn("__numbers", read(*texts))
    return parsed.select(*df.columns, *[F.col(f"__numbers.{kind}{i}").alias(prefix + f) for i, f in enumerate(fields)
                                        for kind, prefix in (("v", value_prefix), ("b", bad_prefix))])


def typed_cell(cell: Column, type_name: str) -> tuple[Column, Column]:
    """Read CSV cell text as ``type_name``; return ``(value, misfit)``.

    ``misfit`` is true for a non-null cell that does not fit the type.  Doubles
    are decimal text with an optional exponent, bigints optional sign and
    digits; strings are kept exactly.
    """
    if type_name == "string":
        return cell, F.lit(False)
    if type_name == "double":
        fits = cell.rlike(DECIMAL_PATTERN)
        value = F.when(fits, cell.try_cast("double"))
        return value, cell.isNotNull() & ~F.coalesce(fits, F.lit(False))
    if type_name == "bigint":
        fits = cell.rlike(INTEGER_PATTERN)
        value = F.when(fits, cell.try_cast("bigint"))
        return value, cell.isNotNull() & ~(F.coalesce(fits, F.lit(False)) & value.isNotNull())
    raise ValueError(f"unsupported cell type {type_name}")


def nan_to_null(value: Column) -> Column:
    """NaN read as missing: null for NaN, the value otherwise."""
    return F.nanvl(value, F.lit(None).cast("double"))
