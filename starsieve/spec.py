"""Description of a labelled catalogue: its columns, their roles and the form rules.

Every job in the library is written against a :class:`CatalogSpec` rather than
hard-coded names, so the same plans run over any labelled table.  The default
spec describes the exoplanet habitability catalogue.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# The exoplanet catalogue's 29 columns in file order, with their Spark types.
CATALOG_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Planet_Name", "string"),
    ("Planet_Detection_Method", "string"),
    ("Planet_Mass", "double"),
    ("Planet_Radius", "double"),
    ("Planet_Period", "double"),
    ("Planet_Semimajor_Axis", "double"),
    ("Planet_Gravity", "double"),
    ("Planet_Density", "double"),
    ("Planet_Hill_Sphere", "double"),
    ("Planet_Distance", "double"),
    ("Planet_Periastron", "double"),
    ("Planet_Apastron", "double"),
    ("Planet_Flux", "double"),
    ("Planet_Equilibrium_Temperature", "double"),
    ("Planet_Surface_Temperature", "double"),
    ("Planet_Type", "string"),
    ("Planet_Habitability_Zone_Location", "bigint"),
    ("Planet_Temperature_Type", "string"),
    ("Planet_Habitability", "bigint"),
    ("Planet_Earth_Similarity_Index", "double"),
    ("Star_Name", "string"),
    ("Star_Magnitude", "double"),
    ("Star_Distance", "double"),
    ("Star_Temperature", "double"),
    ("Star_Mass", "double"),
    ("Star_Radius", "double"),
    ("Star_Temperature_Type", "string"),
    ("Star_Luminosity", "double"),
    ("Star_Snow_Line", "double"),
)

# Columns the classifier never uses as features (the name stays as row identifier).
EXCLUDED_COLUMNS = ("Planet_Name", "Planet_Detection_Method", "Planet_Habitability_Zone_Location", "Star_Name")

# Text columns that are one-hot encoded.
CATEGORICAL_COLUMNS = ("Planet_Type", "Planet_Temperature_Type", "Star_Temperature_Type")

# Values an untouched candidate form field takes.
FORM_DEFAULTS = {"Planet_Type": "Terran", "Planet_Temperature_Type": "Warm", "Star_Temperature_Type": "G"}

# Form fields that are always empty placeholders on a candidate record.
FORM_PLACEHOLDERS = ("Planet_Habitability", "Star_Name")

# Verdict words for predicted class 1 and for anything else.
POSITIVE_VERDICT = "Habitable"
NEGATIVE_VERDICT = "Unhabitable"

_TYPE_NAMES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(), "boolean": T.BooleanType()}


def spark_type(type_name: str) -> T.DataType:
    return _TYPE_NAMES[type_name]


def type_name(data_type: T.DataType) -> str:
    """Short SQL name of a Spark type (``double``, ``bigint``, ``string`` ...)."""
    return data_type.simpleString()


@dataclass(frozen=True)
class CatalogSpec:
    """Columns and roles of a labelled table.

    ``columns`` lists every catalogue column with its type, in file order.
    ``name_col`` identifies a row, ``label_col`` holds the class.  Columns in
    ``excluded`` are dropped before fitting; ``categorical`` columns are
    imputed with the mode and one-hot encoded; every other numeric column is a
    numeric feature; ``passthrough`` columns are appended unimputed.
    ``form_fields`` are the fields a candidate record carries.
    """

    columns: tuple[tuple[str, str], ...] = CATALOG_COLUMNS
    name_col: str = "Planet_Name"
    label_col: str = "Planet_Habitability"
    excluded: tuple[str, ...] = EXCLUDED_COLUMNS
    categorical: tuple[str, ...] = CATEGORICAL_COLUMNS
    passthrough: tuple[str, ...] = ()
    label_map: tuple[tuple[int, int], ...] = ((2, 1),)
    form_defaults: dict = field(default_factory=lambda: dict(FORM_DEFAULTS))
    form_placeholders: tuple[str, ...] = FORM_PLACEHOLDERS
    form_fields: tuple[str, ...] = tuple(name for name, _ in CATALOG_COLUMNS[2:])
    candidate_key: str = "submission_id"
    positive_verdict: str = POSITIVE_VERDICT
    negative_verdict: str = NEGATIVE_VERDICT

    # ----- derived views -------------------------------------------------
    @property
    def column_names(self) -> list[str]:
        return [name for name, _ in self.columns]

    def type_of(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, spark_type(t), True) for n, t in self.columns])

    @property
    def numeric_features(self) -> list[str]:
        """Numeric feature columns in catalogue order."""
        skip = set(self.excluded) | set(self.categorical) | set(self.passthrough) | {self.label_col}
        return [n for n, t in self.columns if n not in skip and t in ("double", "bigint")]

    @property
    def feature_columns(self) -> list[str]:
        """All 24-style training features (numeric and categorical) in catalogue order."""
        keep = set(self.numeric_features) | set(self.categorical)
        return [n for n in self.column_names if n in keep]

    @property
    def dropped_columns(self) -> list[str]:
        """Columns removed from the training table (excluded ones but the row name)."""
        return [c for c in self.excluded if c != self.name_col]

    @property
    def form_numeric_fields(self) -> list[str]:
        """Form fields parsed as numbers, in declared order."""
        return [
            c
            for c in self.form_fields
            if c not in self.form_placeholders and self.type_of(c) in ("double", "bigint")
        ]

    @property
    def form_category_fields(self) -> list[str]:
        return [c for c in self.form_fields if c in self.categorical]

    @property
    def scoring_dropped(self) -> list[str]:
        """Form fields that a conformed candidate carries but the classifier does not use."""
        features = set(self.feature_columns)
        return [c for c in self.form_fields if c not in features]

    def with_roles(self, **changes) -> "CatalogSpec":
        return replace(self, **changes)


DEFAULT_SPEC = CatalogSpec()


def spec_from_field_roles(field_roles: DataFrame, base: CatalogSpec = DEFAULT_SPEC) -> CatalogSpec:
    """Build a spec from a column-role table.

    The table has one row per catalogue column (``column_name``, ``ordinal``,
    ``source_type``, ``role``, ``form_default``, ``on_form``).  It is a fixed,
    catalogue-sized table, so collecting it is bounded by the column count.
    """
    rows = sorted(field_roles.collect(), key=lambda r: r["ordinal"])
    columns = tuple((r["column_name"], r["source_type"]) for r in rows)
    labels = [r["column_name"] for r in rows if r["role"] == "label"]
    if len(labels) != 1:
        raise ValueError(f"expected exactly one label column, found {labels}")
    return replace(
        base,
        columns=columns,
        name_col=rows[0]["column_name"] if base.name_col not in dict(columns) else base.name_col,
        label_col=labels[0],
        excluded=tuple(r["column_name"] for r in rows if r["role"] == "excluded"),
        categorical=tuple(r["column_name"] for r in rows if r["role"] == "categorical"),
        form_defaults={r["column_name"]: r["form_default"] for r in rows if r["form_default"] is not None},
        form_fields=tuple(r["column_name"] for r in rows if r["on_form"]),
    )


def require_columns(df: DataFrame, names, what: str = "column") -> None:
    """Fail naming every listed column that ``df`` does not have."""
    present = set(df.columns)
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"{what} not found: {', '.join(missing)}")
