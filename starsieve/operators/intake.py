"""Candidate intake: parse, clean, accept or quarantine raw form records.

Raw records carry every field as text.  Numbers follow the form's number rule
(:func:`starsieve.functions.numbers.form_number`), categories the form's
defaults; a record with any bad number is quarantined with its first bad field.
Fields are parsed map-side first; redeliveries of a submission are then
collapsed by a keyed aggregate whose partial step merges copies before the
shuffle, so the shuffle carries typed values and a submission delivered a
million times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsieve.functions.numbers import with_form_numbers
from starsieve.spec import DEFAULT_SPEC, CatalogSpec, require_columns

BAD_FIELDS = "bad_fields"


def first_deliveries(raw: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, received_col: str = "received_at") -> DataFrame:
    """One row per submission: its earliest delivery, with the earliest ``received_at``."""
    key = spec.candidate_key
    rest = [c for c in raw.columns if c not in (key, received_col)]
    first = F.min_by(F.struct(*[F.col(c) for c in rest]), F.col(received_col)).alias("__first")
    return (
        raw.groupBy(key)
        .agg(F.min(received_col).alias(received_col), first)
        .select(key, received_col, "__first.*")
        .select(*[c for c in raw.columns])
    )


_VALUE = "__value_"
_BAD = "__bad_"


def _parsed(df: DataFrame, spec: CatalogSpec) -> tuple[DataFrame, dict[str, Column], dict[str, Column]]:
    names = spec.form_numeric_fields
    out = with_form_numbers(df, names, _VALUE, _BAD)
    return out, {c: F.col(_VALUE + c) for c in names}, {c: F.col(_BAD + c) for c in names}


def clean_category(df: DataFrame, column: str, default: str | None) -> Column:
    """An absent column takes the form default; an empty or null cell is missing; other text is kept."""
    if column not in df.columns:
        return F.lit(default).cast("string")
    return F.nullif(F.col(column), F.lit(""))


def parse_numeric_fields(df: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Parsed doubles for every numeric form field, plus the bad fields in declared order."""
    parsed, values, bads = _parsed(df, spec)
    names = list(values)
    bad_list = F.filter(F.array(*[F.when(bads[c], F.lit(c)) for c in names]), lambda x: x.isNotNull())
    return parsed.select(spec.candidate_key, *[values[c].alias(c) for c in names], bad_list.alias(BAD_FIELDS))


def clean_categories(df: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    return df.select(
        spec.candidate_key,
        *[clean_category(df, c, spec.form_defaults.get(c)).alias(c) for c in spec.form_category_fields],
    )


def validated(df: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, times=("submitted_at", "received_at")) -> DataFrame:
    """Parse and clean every record; ``bad_field``/``bad_value`` name the first failure (null if none)."""
    parsed, values, bads = _parsed(df, spec)
    names = list(values)
    first_bad = F.coalesce(*[F.when(bads[c], F.lit(c)) for c in names]) if names else F.lit(None)
    first_raw = F.coalesce(*[F.when(bads[c], F.col(c).cast("string")) for c in names]) if names else F.lit(None)
    keep_times = [t for t in times if t in df.columns]
    return parsed.select(
        spec.candidate_key,
        *keep_times,
        *[values[c].alias(c) for c in names],
        *[clean_category(df, c, spec.form_defaults.get(c)).alias(c) for c in spec.form_category_fields],
        first_bad.cast("string").alias("bad_field"),
        first_raw.cast("string").alias("bad_value"),
    )


def checked_submissions(raw: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, deduplicate: bool = True) -> DataFrame:
    """Every submission validated once, its earliest delivery kept.

    Parsing runs before the keyed aggregate, map-side, so the shuffle that
    collapses redeliveries carries parsed doubles instead of raw text.
    """
    checked = validated(raw, spec)
    return first_deliveries(checked, spec) if deduplicate else checked


def accepted_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("bad_field").isNull()).drop("bad_field", "bad_value")


def rejected_rows(checked: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    return checked.where(F.col("bad_field").isNotNull()).select(spec.candidate_key, "bad_field", "bad_value", "received_at")


def accept_valid_candidates(raw: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, deduplicate: bool = True) -> DataFrame:
    """One row per submission whose numeric fields all pass, values parsed, categories cleaned."""
    return accepted_rows(checked_submissions(raw, spec, deduplicate))


def reject_invalid_candidates(raw: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, deduplicate: bool = True) -> DataFrame:
    """One row per submission with a bad number: first bad field, its raw text, earliest ``received_at``."""
    return rejected_rows(checked_submissions(raw, spec, deduplicate), spec)


def form_field_profile(raw: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Per numeric form field: submissions leaving it missing, with a bad value, or with a number.

    Counted once per submission (earliest delivery), every bad field counted,
    not only the first.  One partial aggregation, unpivoted afterwards.
    """
    base = first_deliveries(raw, spec)
    parsed, values, bads = _parsed(base, spec)
    names = list(values)
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, c in enumerate(names):
        aggs += [F.count_if(bads[c]).alias(f"__b{i}"), F.count(values[c]).alias(f"__v{i}")]
    counts = parsed.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("field"), F.col("__n").alias("submissions"), F.col(f"__b{i}").alias("bad"),
                 F.col(f"__v{i}").alias("parsed"))
        for i, c in enumerate(names)
    ])
    return counts.select(F.inline(rows)).select(
        "field", "submissions",
        (F.col("submissions") - F.col("bad") - F.col("parsed")).alias("missing"),
        "bad", "parsed",
        F.coalesce(F.try_divide(F.col("bad").cast("double"), F.col("submissions")), F.lit(0.0)).alias("bad_share"),
    )


def conform_candidates(accepted: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, keep=()) -> DataFrame:
    """The full form record shape: key, then every form field in declared order.

    Numeric fields are doubles, categories as cleaned, and the placeholders are
    typed nulls whatever the raw record held.
    """
    cols = []
    for c in spec.form_fields:
        if c in spec.form_placeholders:
            cols.append(F.lit(None).cast(spec.type_of(c)).alias(c))
        elif c in spec.categorical:
            cols.append(F.col(c).cast("string").alias(c) if c in accepted.columns else F.lit(None).cast("string").alias(c))
        else:
            cols.append(F.col(c).cast("double").alias(c) if c in accepted.columns else F.lit(None).cast("double").alias(c))
    return accepted.select(spec.candidate_key, *cols, *keep)


def scoring_projection(conformed: DataFrame, spec: CatalogSpec = DEFAULT_SPEC, keep=()) -> DataFrame:
    """Reduce conformed candidates to the key and the classifier's features in training order."""
    require_columns(conformed, spec.scoring_dropped, "column to drop")
    features = [c for c in spec.feature_columns]
    require_columns(conformed, features, "feature column")
    return conformed.select(spec.candidate_key, *features, *keep)


def rejection_summary(rejected: DataFrame, raw: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Rejected submissions per first bad field and their share of all distinct submissions."""
    total = raw.agg(F.count_distinct(spec.candidate_key).alias("n")).collect()[0]["n"]
    return (
        rejected.groupBy("bad_field").agg(F.count_distinct(spec.candidate_key).alias("rejected"))
        .select("bad_field", "rejected", (F.col("rejected") / F.lit(float(total))).alias("share"))
    )
