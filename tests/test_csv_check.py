"""The check of CSV exports before loading, on lines made up for the test."""

from starsieve.sources.csv_export import check_csv_exports
from starsieve.sources.sinks import read_table
from starsieve.spec import CatalogSpec

COLUMNS = CatalogSpec().column_names
GOOD = {c: "1" for c in COLUMNS}


def _line(columns, **changes):
    return ",".join((GOOD | changes).get(c, "x") for c in columns)


def test_every_problem_of_every_file_is_reported(spark, scratch):
    short = [c for c in COLUMNS if c not in ("Star_Mass", "Planet_Habitability")]
    odd = ["Extra", *COLUMNS, "Planet_Mass"]
    files = {
        "good.csv": [",".join(COLUMNS), _line(COLUMNS), "", _line(COLUMNS, Planet_Mass=" -1.5e3 ", Planet_Radius="NA", Star_Name="")],
        "bad.csv": [",".join(COLUMNS), _line(COLUMNS, Planet_Mass="1e999", Planet_Habitability="3"), _line(COLUMNS) + ",1",
                    _line(COLUMNS, Planet_Name="null", Planet_Habitability="", Planet_Habitability_Zone_Location="9223372036854775808"),
                    _line(COLUMNS, Planet_Radius="٣", Planet_Flux="Infinity", Star_Mass=" ")],
        "short.csv": [",".join(short), _line(short)],
        "odd.csv": [",".join(odd), _line(odd, Extra="?")],
        "headless.csv": ["", _line(COLUMNS), "", "a"],
        "header-only.csv": [",".join(COLUMNS)],
    }
    lines = spark.createDataFrame([(f, i, t) for f, texts in files.items() for i, t in enumerate(texts, 1)],
                                  "source_file string, line_no bigint, line string")
    lines = lines.union(spark.createDataFrame([("late.csv", 2, "a,b")], lines.schema))  # its first line is absent
    rows = {r["source_file"]: tuple(r)[1:] for r in check_csv_exports(lines, f"{scratch}/problems").collect()}
    assert rows == {
        "good.csv": (2, [], [], 0, 0, None, True),
        "bad.csv": (4, [], [], 1, 8, 2, False),
        "short.csv": (1, ["Planet_Habitability", "Star_Mass"], [], 0, 0, None, False),
        "odd.csv": (1, [], ["Extra", "Planet_Mass"], 0, 0, None, False),
        "headless.csv": (2, COLUMNS, [], 2, 0, 2, False),
        "header-only.csv": (0, [], [], 0, 0, None, True),
        "late.csv": (1, COLUMNS, [], 1, 0, 2, False),
    }
    problems = {tuple(r)[:3] for r in read_table(spark, f"{scratch}/problems").where("source_file = 'bad.csv'").collect()}
    assert problems == {("bad.csv", *p) for p in [
        (2, "Planet_Mass"), (2, "Planet_Habitability"), (3, None), (4, "Planet_Name"), (4, "Planet_Habitability"),
        (4, "Planet_Habitability_Zone_Location"), (5, "Planet_Radius"), (5, "Planet_Flux"), (5, "Star_Mass")]}


def test_no_lines_give_no_files(spark, scratch):
    lines = spark.createDataFrame([], "source_file string, line_no bigint, line string")
    assert check_csv_exports(lines, f"{scratch}/problems").isEmpty()
