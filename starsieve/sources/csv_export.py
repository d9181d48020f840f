"""Catalogue CSV exports: read files as numbered lines, type cells by each file's header.

Export files may order their columns differently or omit some, so one
``spark.read.csv`` over all files (which aligns by position) would mix columns.
Instead every file is read as text lines, numbered, and each data line is split
and matched to the catalogue by the names in its own file's header.  Headers
and line offsets are written as small tables first, so Spark knows their size
and broadcasts them only while they are below its threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsieve.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, typed_cell
from starsieve.session import work_path
from starsieve.sources.sinks import read_table, write_table
from starsieve.spec import DEFAULT_SPEC, CatalogSpec

# Cell text read as a missing value in an export.
MISSING_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, with its size known to the planner."""
    path = work_path(df.sparkSession, name)
    write_table(df, path)
    return read_table(df.sparkSession, path, df.schema)


def write_csv_lines(lines: DataFrame, path: str) -> None:
    """Write numbered lines as one text file per export, in a folder ``source_file=NAME`` each."""
    (lines.repartition("source_file").sortWithinPartitions("source_file", "line_no")
     .select("source_file", "line").write.partitionBy("source_file").text(path))


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text lines of every file under ``path`` as ``(source_file, line_no, line)``.

    A file is named by its folder ``source_file=NAME`` if it lies in one.
    ``line_no`` is 1-based within the file, empty lines included.  Spark splits
    large files across tasks, and differently whenever its settings or cores
    change, so the text is read once and stored with each line's split and
    position.  The stored splits' line counts give every split's offset in its
    file: one row per split, never per line.
    """
    text = spark.read.text(path)
    raw = _stored(text.select(
        F.col("source_file" if "source_file" in text.columns else "_metadata.file_name").cast("string").alias("source_file"),
        F.col("_metadata.file_path").alias("__path"),
        F.col("_metadata.file_block_start").alias("__block"),
        F.col("value").alias("line"),
        F.monotonically_increasing_id().alias("__row"),
    ), "csv-lines")
    splits = raw.groupBy("__path", "__block").agg(
        F.count(F.lit(1)).alias("__n"), F.min("__row").alias("__first"))
    offsets = _stored(splits.select(
        "__path", "__block", "__first",
        (F.sum("__n").over(Window.partitionBy("__path").orderBy("__block")) - F.col("__n")).alias("__offset"),
    ), "line-offsets")
    return (
        raw.join(offsets, ["__path", "__block"])
        .select("source_file",
                (F.col("__offset") + F.col("__row") - F.col("__first") + 1).alias("line_no"),
                "line")
    )


def _headers(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line_no") == 1).select("source_file", F.split("line", ",", -1).alias("header"))


def _data_lines(lines: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & (F.col("line") != F.lit("")))


def parse_catalog_lines(lines: DataFrame, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed catalogue rows from numbered CSV lines, each file aligned by its own header.

    Empty lines are skipped; missing tokens are null; a column absent from a
    file's header is null.  A cell that does not fit its catalogue type (or a
    line whose cell count differs from its header) fails the job with an error
    naming the file, line and column.
    """
    rows = _data_lines(lines).join(_stored(_headers(lines), "headers"), "source_file").select(
        "source_file", "line_no", "header", F.split("line", ",", -1).alias("cells"))
    where = F.concat(F.lit("file "), F.col("source_file"), F.lit(" line "), F.col("line_no").cast("string"))
    width_ok = F.size("cells") == F.size("header")
    width_error = F.raise_error(F.concat(where, F.lit(": cell count differs from the header")))
    out = [F.col("source_file"), F.when(~width_ok, width_error).otherwise(F.col("line_no")).alias("line_no")]
    for name, type_name in spec.columns:
        pos = F.array_position(F.col("header"), F.lit(name))
        cell = F.when(pos > 0, F.element_at(F.col("cells"), F.greatest(pos, F.lit(1)).cast("int")))
        cell = F.when(~cell.isin(*MISSING_TOKENS), cell)
        value, misfit = typed_cell(cell, type_name)
        message = F.concat(where, F.lit(f" column {name}: cannot read "), F.coalesce(cell, F.lit("")),
                           F.lit(f" as {type_name}"))
        checked = F.when(misfit, F.raise_error(message)).otherwise(value)
        out.append(checked.cast(type_name).alias(name))
    return rows.select(*out)


def infer_csv_types(lines: DataFrame) -> DataFrame:
    """Per file and header column, the type a header-driven loader would infer.

    ``bigint`` when every non-missing cell is sign and digits, else ``double``
    when every one is a decimal number, else ``string``; a column with no
    present cell is ``double``.  Cells are aggregated per (file, position)
    with a partial aggregation before any shuffle; header names are attached
    to the aggregated rows afterwards.
    """
    headers = _headers(lines)
    cells = (
        _data_lines(lines)
        .select("source_file", F.posexplode(F.split("line", ",", -1)).alias("pos", "cell"))
        .where(~F.col("cell").isin(*MISSING_TOKENS))
        .groupBy("source_file", "pos")
        .agg(
            F.count(F.lit(1)).alias("present_cells"),
            F.bool_and(F.col("cell").rlike(INTEGER_PATTERN)).alias("all_int"),
            F.bool_and(F.col("cell").rlike(DECIMAL_PATTERN)).alias("all_dec"),
        )
    )
    columns = headers.select("source_file", F.posexplode("header").alias("pos", "column_name"))
    return (
        columns.join(cells, ["source_file", "pos"], "left")
        .select(
            "source_file", "column_name",
            F.when(F.coalesce(F.col("present_cells"), F.lit(0)) == 0, F.lit("double"))
            .when(F.col("all_int"), F.lit("bigint"))
            .when(F.col("all_dec"), F.lit("double"))
            .otherwise(F.lit("string")).alias("inferred_type"),
            F.coalesce(F.col("present_cells"), F.lit(0)).cast("bigint").alias("present_cells"),
        )
    )


def _bad_cell(cell: Column, kind: Column) -> Column:
    """Whether a cell's text cannot stand in a column of this kind: name, label, double, bigint or other text."""
    missing, number = cell.isin(*MISSING_TOKENS), F.btrim(cell, F.lit(" \t"))
    decimal = F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))
    whole = F.when(number.rlike(INTEGER_PATTERN), number.try_cast("bigint"))
    return (F.when(kind == "name", missing)
            .when(kind == "label", missing | ~F.coalesce(whole.isin(0, 1, 2), F.lit(False)))
            .when(kind == "double", ~missing & ~F.coalesce(F.abs(decimal) < float("inf"), F.lit(False)))
            .when(kind == "bigint", ~missing & whole.isNull())
            .otherwise(False))


def _header_check(lines: DataFrame, spec: CatalogSpec) -> DataFrame:
    """Per file with a header: its names, the kind of each, and the missing and unexpected columns."""
    kinds = {name: kind for name, kind in spec.columns} | {spec.name_col: "name", spec.label_col: "label"}
    kind_of = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    header = F.col("header")
    first_known = lambda name, i: F.array_contains(F.lit(spec.column_names), name) & (F.array_position(header, name) == i + 1)
    return _headers(lines.where(F.col("line") != "")).select(
        "source_file", "header",
        F.transform(header, lambda name, i: F.when(first_known(name, i), F.try_element_at(kind_of, name))).alias("kinds"),
        F.filter(F.lit(spec.column_names), lambda name: ~F.array_contains(header, name)).alias("missing_columns"),
        F.filter(header, lambda name, i: ~first_known(name, i)).alias("unexpected_columns"))


def csv_problems(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every line whose cell count differs from its header, and every bad cell of the other lines.

    A ragged line has one row without a column.  ``headers`` comes from the
    same lines; a file without one has only ragged lines.
    """
    cells = F.col("cells")
    rows = _data_lines(lines).join(headers, "source_file", "left").select(
        "source_file", "line_no", "line", "header", "kinds", F.split("line", ",", -1).alias("cells"))
    ragged = ~F.coalesce(F.size(cells) == F.size("header"), F.lit(False))
    problem = lambda column, value: F.struct(column.cast("string").alias("column_name"), value.alias("value"))
    bad = F.filter(
        F.transform(cells, lambda cell, i: F.when(_bad_cell(cell, F.get("kinds", i)), problem(F.get("header", i), cell))),
        lambda found: found.isNotNull())
    return rows.select("source_file", "line_no", F.inline(F.when(ragged, F.array(problem(F.lit(None), F.col("line")))).otherwise(bad)))


def check_csv_exports(lines: DataFrame, problems_path: str, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per export file: what would keep it from being loaded.

    All problems are written to ``problems_path`` first, each with its file,
    line, column and text, and counted from there.
    """
    headers = _stored(_header_check(lines, spec), "header-check")
    found = csv_problems(lines, headers)
    write_table(found, problems_path)
    counted = read_table(lines.sparkSession, problems_path, found.schema).groupBy("source_file").agg(
        F.count_if(F.col("column_name").isNull()).alias("ragged_lines"), F.count("column_name").alias("bad_cells"),
        F.min("line_no").alias("first_bad_line"))
    files = lines.groupBy("source_file").agg(F.count_if((F.col("line_no") > 1) & (F.col("line") != "")).alias("data_lines"))
    count = lambda name: F.coalesce(F.col(name), F.lit(0)).alias(name)
    report = files.join(headers, "source_file", "left").join(counted, "source_file", "left").select(
        "source_file", "data_lines", F.coalesce("missing_columns", F.lit(spec.column_names)).alias("missing_columns"),
        F.coalesce("unexpected_columns", F.array().cast("array<string>")).alias("unexpected_columns"),
        count("ragged_lines"), count("bad_cells"), "first_bad_line")
    needed_missing = F.arrays_overlap("missing_columns", F.lit([spec.name_col, spec.label_col]))
    return report.withColumn("loadable", F.col("first_bad_line").isNull() & (F.size("unexpected_columns") == 0) & ~needed_missing)


def load_catalog_csv(spark: SparkSession, path: str, spec: CatalogSpec = DEFAULT_SPEC) -> DataFrame:
    """Read a folder of catalogue CSV exports into one typed table."""
    return parse_catalog_lines(read_csv_lines(spark, path), spec)
