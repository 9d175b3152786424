"""Published files, read back."""

import csv
import json
import threading
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kohyo import jobs
from kohyo.operators.reshape import COMMON_COLUMNS, TABLE_NAMES
from kohyo.plans import publish


def test_release_files_hold_the_tables(spark, small_dir, tmp_path):
    files = {r.file_name: r for r in jobs.export_release_files(spark, small_dir, out=str(tmp_path)).collect()}
    assert files.keys() == {p.name for p in tmp_path.iterdir() if not p.name.startswith(".")}
    study = jobs.Study(spark, small_dir)
    common = {(r.review_year, r.project_id): r for r in study.build.common_columns().collect()}
    as_text = lambda v: "" if v is None else repr(v) if isinstance(v, float) else str(v)
    for name in TABLE_NAMES:
        table = study.table(name)
        own = [c for c in table.columns if c not in COMMON_COLUMNS]
        expected, found = Counter(), Counter()
        for r in table.collect():
            expected[(*map(as_text, common[r.review_year, r.project_id]), *(as_text(r[c]) for c in own))] += 1
        for info in (f for f in files.values() if f.table_name == name):
            path = tmp_path / info.file_name
            assert path.read_bytes().startswith(b"\xef\xbb\xbf")
            header, *rows = csv.reader(path.open(encoding="utf-8-sig", newline=""))
            assert len(rows) == info.rows and {row[1] for row in rows} == {str(info.review_year)}
            assert header[:3] == ["シート種別", "事業年度", "予算事業ID"] and header[13:] == own
            assert header[4:6] == (["建制順", "所管府省庁"] if name == "organizations" else ["府省庁の建制順", "政策所管府省庁"])
            found.update(tuple(row) for row in rows)
        numbers = {13 + i for i, c in enumerate(own) if dict(table.dtypes)[c] == "double"}
        plain = lambda rows: Counter({tuple(float(v) if i in numbers and v else v for i, v in enumerate(row)): n for row, n in rows.items()})
        assert plain(found) == plain(expected)


def test_text_with_quotes_and_line_breaks_and_a_second_run(spark, tmp_path):
    """Made-up values that need quoting; a second run replaces the file and leaves no other."""
    rows = [("a=1 表.csv", 1, 'say "x", \\ and\nnext line', "007"), ("a=1 表.csv", 2, " spaces ", None), ("b.csv", 1, "y", "z")]
    df = spark.createDataFrame(rows, "file_name string, id int, value string, code string")
    for chosen in (df, df.where("id = 1")):
        publish.write_named_files(chosen, str(tmp_path), "csv", ["id"], header=True, escape='"', emptyValue="",
                                  ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        found = list(csv.reader((tmp_path / "a=1 表.csv").open(encoding="utf-8", newline="")))
        assert found == [["id", "value", "code"]] + [[str(i), v, c or ""] for f, i, v, c in rows if f == "a=1 表.csv" and (chosen is df or i == 1)]
        assert {p.name for p in tmp_path.iterdir() if not p.name.startswith(".")} == {"a=1 表.csv", "b.csv"}


def test_profile_documents_nest_the_profiles_in_column_order(spark, small_dir, tmp_path):
    rows = {r.document: r for r in jobs.write_profiles(spark, small_dir, out=str(tmp_path)).collect()}
    profile = {(f"{r.table_name}_{r.review_year}", r.column_name): r for r in spark.read.parquet(f"{tmp_path}/profile").collect()}
    assert {p.name: json.loads(p.read_text()) for p in Path(tmp_path, "documents").glob("*.json")} == {d: json.loads(r.json) for d, r in rows.items()}
    unified = json.loads(rows.pop("unified_schema.json").json)
    documents = {d: json.loads(r.json) for d, r in rows.items()}
    assert sorted(unified["files"], key=lambda f: f["file_name"]) == sorted(documents.values(), key=lambda f: f["file_name"])
    assert unified["total_files"] == len(documents) and unified["statistics"]["total_rows"] == sum(f["row_count"] for f in documents.values())
    study, seen = jobs.Study(spark, small_dir), 0
    for document, found in documents.items():
        table, year = document.removesuffix("_schema.json").rsplit("_", 1)
        assert found["file_name"] == f"{table}_{year}" and found["column_count"] == len(found["columns"])
        assert [c["name"] for c in found["columns"]] == study.table(table).columns == rows[document].column_names
        assert [c["index"] for c in found["columns"]] == list(range(found["column_count"]))
        for c in found["columns"]:
            r, s = profile[found["file_name"], c["name"]], c["statistics"]
            seen += 1
            assert (c["data_type"], c["nullable"], c["sample_values"]) == (r.data_type, r.null_count > 0, r.samples)
            expected = dict(total_count=r.total_rows, non_null_count=r.non_null, null_count=r.null_count, unique_count=r.distinct_count)
            if r.data_type == "string":
                expected |= dict(min_length=r.min_length, max_length=r.max_length, avg_length=pytest.approx(r.mean_length))
            elif r.data_type != "boolean":
                expected |= dict(min=r.min_value, max=r.max_value, mean=pytest.approx(r.mean_value), median=r.median_value)
            assert s == expected
    assert seen == len(profile)


def test_statistics_that_are_no_numbers_become_null(spark):
    nan, inf = float("nan"), float("inf")
    row = ("budgets", 2020, "initial", "number", 3, 3, 0, 3, nan, inf, 1.5, None, None, None, None, ["x"])
    schema = ("table_name string, review_year int, column_name string, data_type string, total_rows long, non_null long, null_count long, "
              "distinct_count long, min_value double, max_value double, mean_value double, median_value double, min_length int, "
              "max_length int, mean_length double, samples array<string>")
    documents = publish.profile_documents(spark.createDataFrame([row], schema), {"budgets": ["initial"]})
    column, = json.loads(documents.where("row_count = 3").first().json)["columns"]
    assert column["statistics"] == dict(total_count=3, non_null_count=3, null_count=0, unique_count=3, min=None, max=None, mean=1.5, median=None)


def test_several_tables_are_written_at_a_time(spark, tmp_path, monkeypatch):
    years = spark.createDataFrame([(2020, 1, "a")], "review_year int, project_id long, text string")
    for name in ("projects", "remarks"):
        years.write.partitionBy("review_year").parquet(str(tmp_path / name))
    common = years.select(*[F.col(c) if c in years.columns else F.lit("x").alias(c) for c in COMMON_COLUMNS])
    both = threading.Barrier(2, timeout=60)
    monkeypatch.setattr(publish, "write_named_files", lambda *args, **options: both.wait())
    assert publish.export_release_files(spark, str(tmp_path), common, str(tmp_path)).count() == 2
