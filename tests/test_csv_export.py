import os

import pytest

from starsieve.sources import csv_export
from starsieve.spec import CatalogSpec

SPEC = CatalogSpec()


def _write(folder, name, lines):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines))


def _row(values):
    return [values.get(c, "") for c in SPEC.column_names]


def test_files_align_by_their_own_headers(spark, scratch):
    cols = SPEC.column_names
    a = {c: "1" for c in cols} | {"Planet_Name": "A b", "Planet_Type": " Terran", "Planet_Mass": "1.5e2",
                                  "Planet_Radius": "NA", "Star_Magnitude": "null"}
    _write(scratch, "first.csv", [",".join(cols), ",".join(_row(a)), "", ",".join(_row(a))])
    reordered = list(reversed([c for c in cols if c != "Star_Magnitude"]))
    b = {c: "2" for c in cols} | {"Planet_Name": "B c", "Planet_Type": "Jovian", "Planet_Flux": "N/A"}
    _write(scratch, "second.csv", [",".join(reordered), ",".join(b[c] for c in reordered)])
    rows = csv_export.load_catalog_csv(spark, scratch, SPEC).orderBy("source_file", "line_no").collect()
    assert [(r["source_file"], r["line_no"]) for r in rows] == [("first.csv", 2), ("first.csv", 4), ("second.csv", 2)]
    first, second = rows[0], rows[2]
    assert first["Planet_Mass"] == 150.0 and first["Planet_Radius"] is None and first["Star_Magnitude"] is None
    assert first["Planet_Type"] == " Terran" and first["Planet_Habitability"] == 1
    assert second["Planet_Name"] == "B c" and second["Star_Magnitude"] is None and second["Planet_Flux"] is None
    assert second["Planet_Mass"] == 2.0


def test_misfit_cell_names_file_line_and_column(spark, scratch):
    cols = SPEC.column_names
    bad = {c: "1" for c in cols} | {"Planet_Habitability": "1.5"}
    _write(scratch, "bad.csv", [",".join(cols), ",".join(_row(bad))])
    with pytest.raises(Exception, match="bad.csv line 2 column Planet_Habitability"):
        csv_export.load_catalog_csv(spark, scratch, SPEC).collect()


def test_line_numbers_survive_file_splits(spark, scratch):
    lines = ["h"] + [f"line {i}" if i % 7 else "" for i in range(2, 3001)]
    _write(scratch, "big.csv", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = csv_export.read_csv_lines(spark, scratch)
        assert spark.read.text(scratch).rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["line"]) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, text) for i, text in enumerate(lines)]


def test_no_line_is_lost_when_files_are_split_differently_later(spark, scratch):
    lines = ["h"] + [f"line {i}" for i in range(2, 5001)]
    _write(scratch, "big.csv", lines)
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for built, run in (("2048", "5000"), ("1g", "3000")):
            spark.conf.set("spark.sql.files.maxPartitionBytes", built)
            df = csv_export.read_csv_lines(spark, scratch)
            spark.conf.set("spark.sql.files.maxPartitionBytes", run)
            assert sorted((r["line_no"], r["line"]) for r in df.collect()) == list(enumerate(lines, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_type_inference_per_file(spark):
    lines = spark.createDataFrame([
        ("f.csv", 1, "a,b,c,d"), ("f.csv", 2, "1,1.5,x,NA"), ("f.csv", 3, "-2,3,y,"), ("f.csv", 4, ""),
    ], "source_file string, line_no bigint, line string")
    got = {r["column_name"]: (r["inferred_type"], r["present_cells"]) for r in csv_export.infer_csv_types(lines).collect()}
    assert got == {"a": ("bigint", 2), "b": ("double", 2), "c": ("string", 2), "d": ("double", 0)}


def test_line_numbers_when_files_share_a_task(spark, scratch):
    expected = set()
    for f in range(6):
        # Empty lines inside the file count; a text file cannot end on an empty line.
        lines = [f"h{f}"] + [f"file {f} line {i}" if i % 5 else "" for i in range(2, 40 + f)] + ["last"]
        _write(scratch, f"part{f}.csv", lines)
        expected |= {(f"part{f}.csv", i + 1, text) for i, text in enumerate(lines)}
    old = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        df = csv_export.read_csv_lines(spark, scratch)
        got = {(r["source_file"], r["line_no"], r["line"]) for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", old)
    assert got == expected


def test_written_exports_read_back_with_their_lines(spark, scratch):
    expected = [(f"{name}.csv", i, text) for name in ("a b", "c=d") for i, text in enumerate(["h,i", "", " 1,é", "1,2"], 1)]
    lines = spark.createDataFrame(expected, "source_file string, line_no bigint, line string").repartition(3)
    csv_export.write_csv_lines(lines, f"{scratch}/exports")
    assert sorted(map(tuple, csv_export.read_csv_lines(spark, f"{scratch}/exports").collect())) == expected
