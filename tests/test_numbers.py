from pyspark.sql import functions as F

from starsieve.functions.numbers import form_number, typed_cell, with_form_numbers


def _parse(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    value, bad = form_number(F.col("v"))
    return [(r["value"], r["bad"]) for r in df.select("i", value.alias("value"), bad.alias("bad")).orderBy("i").collect()]


def test_missing_and_accepted_numbers(spark):
    got = _parse(spark, [None, "", " 1.5 ", "\t2\t", "1_000", "nan", "-NaN", "+nan", "1e3", ".5", "5.", "-7", "+1E-2"])
    assert got == [
        (None, False), (None, False), (1.5, False), (2.0, False), (1000.0, False), (None, False), (None, False),
        (None, False), (1000.0, False), (0.5, False), (5.0, False), (-7.0, False), (0.01, False),
    ]


def test_bad_numbers(spark):
    bad_texts = [" ", "\t", "abc", "1,5", "1d", "1f", "0x1p3", "inf", "-Infinity", "1e999", "٢.5", "1__0", "_1", "1_", "e5"]
    got = _parse(spark, bad_texts)
    assert all(bad and value is None for value, bad in got), list(zip(bad_texts, got))


def test_csv_cells(spark):
    df = spark.createDataFrame([("1.5",), ("2",), ("x",), (None,)], "c string")
    dv, dbad = typed_cell(F.col("c"), "double")
    iv, ibad = typed_cell(F.col("c"), "bigint")
    rows = df.select(dv.alias("d"), dbad.alias("db"), iv.alias("i"), ibad.alias("ib")).collect()
    assert [tuple(r) for r in rows] == [
        (1.5, False, None, True), (2.0, False, 2, False), (None, True, None, True), (None, False, None, False)]


def test_whole_forms_follow_the_same_rule_and_are_read_in_one_step(spark):
    texts = [None, "", " 1.5 ", "\t2\t", "1_000", "1_2_3", "nan", "-NaN", " nAn", "1e3", ".5", "5.", "-7", "+1E-2", "-0", "1e-400", " ", "\t", "abc",
             "1,5", "1d", "0x1p3", "inf", "-Infinity", "1e999", "٢.5", "1__0", "_1", "1_", "e5", "+-1", "1\n", " 1"]
    df = spark.createDataFrame([(v, "1") for v in texts], "v string, w string")
    value, bad = form_number(F.col("v"))
    read = with_form_numbers(df, ["v", "w", "absent"], "value_", "bad_")
    got = read.select("v", "value_v", "bad_v", "value_w", "bad_absent").collect()
    assert [tuple(r) for r in got] == [(*r, 1.0, False) for r in df.select("v", value, bad).collect()]
    assert read._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
