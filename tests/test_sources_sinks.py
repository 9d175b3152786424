"""Sources and sinks: archives with CSV members, and CSV export read back."""

import io
import os
import tempfile
import zipfile
from decimal import Decimal

import pyarrow as pa

from kohyo.plans.build import write_table
from kohyo.sources.cells import filled_rows, rows_of
from kohyo.sources.tables import read_sheets
from kohyo.sources.workbooks import _parse_files, cells_of, ingest_errors, ingest_workbooks


def test_zip_with_csv_member_and_a_bad_archive(spark):
    folder = tempfile.mkdtemp(prefix="kohyo-zip-")
    # Made-up release rows for the test, with a BOM, a quoted newline and an empty field.
    text = "﻿事業名,金額\n\"一行目\n二行目\",\"1,234\"\n予算事業,\n"
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("deep/dir/open_2024_budget.csv", text.encode("utf-8"))
    with open(os.path.join(folder, "release_2024.zip"), "wb") as f:
        f.write(buf.getvalue())
    with open(os.path.join(folder, "bad_2024.zip"), "wb") as f:
        f.write(b"PK but not really")
    ingested = ingest_workbooks(spark, folder)
    cells = sorted((r.sheet, r.row, r.position, r.header, r.value, r.review_year)
                   for r in cells_of(ingested).collect())
    assert cells == [
        ("open_2024_budget", 1, 1, "事業名", "一行目\n二行目", 2024),
        ("open_2024_budget", 1, 2, "金額", "1,234", 2024),
        ("open_2024_budget", 2, 1, "事業名", "予算事業", 2024),
        ("open_2024_budget", 2, 2, "金額", "", 2024),
    ]
    assert [r.file for r in ingest_errors(ingested).collect()] == ["bad_2024.zip"]


def test_csv_export_round_trip(spark):
    rows = [(2020, 1, "名前\n改行あり", Decimal("1.500000"), None), (2021, 2, " 前後の空白 ", None, "x")]
    df = spark.createDataFrame(rows, "review_year int, project_id bigint, name string, "
                                     "amount decimal(28,6), note string")
    path = os.path.join(tempfile.mkdtemp(prefix="kohyo-csv-"), "t")
    write_table(df, path, fmt="csv")
    first = next(f for root, _, fs in os.walk(path) for f in fs if f.endswith(".csv"))
    assert first
    back = read_sheets(spark, [path])
    got = sorted((int(r.review_year), r.project_id, r.name, r.amount, r.note) for r in back.collect())
    assert got == [(2020, "1", "名前\n改行あり", "1.500000", None), (2021, "2", " 前後の空白 ", None, "x")]


def test_large_files_are_handed_on_in_parts():
    # Made-up archives: one of 25,000 cells, and one whose last member is no UTF-8 text.
    def archive(*members):
        data = io.BytesIO()
        with zipfile.ZipFile(data, "w") as z:
            for i, member in enumerate(members):
                z.writestr(f"{i}.csv", member)
        return data.getvalue()

    sheet = b"head\n" + b"cell\n" * 25_000
    files = pa.record_batch({"path": ["/in/good_2020.zip", "/in/bad.zip"], "content": [archive(sheet), archive(sheet, b"head\n\xff\n")],
                             "modificationTime": pa.array([0, 0], pa.timestamp("us", "UTC"))})
    found = list(_parse_files([files]))
    assert [b.num_rows for b in found] == [10_000, 10_000, 5_000, 1]
    assert found[2].to_pylist()[-1] | {"modified_at": None} == {
        "review_year": 2020, "file": "good_2020.zip", "sheet": "0", "row": 25_000, "position": 1, "header": "head", "value": "cell", "modified_at": None, "error": None}
    assert found[3]["file"][0].as_py() == "bad.zip" and "UnicodeDecodeError" in found[3]["error"][0].as_py()


def test_source_rows_come_from_the_marks_of_the_columns(spark):
    rows = [(2020, "f", "s", row, position, "h") for position, found in enumerate([[0, 1, 63, 64, 511], [512, 1, 70000, 3_000_000_000], [None, 1]]) for row in found]
    cells = spark.createDataFrame(rows * 2 + [(2021, "g", "s", 5, 0, "h")], "review_year int, file string, sheet string, row bigint, position int, header string")
    found = [tuple(r) for r in rows_of(filled_rows(cells)).collect()]
    assert len(found) == len(set(found)) and set(found) == {row[:4] for row in rows} | {(2021, "g", "s", 5)}
