"""CSV export and workbook cells with awkward values parse as stated."""

from __future__ import annotations

import datetime as dt

import pytest

from tillroll.sources import export_csv, workbooks
from tillroll.sources.landed import merge_landed_files

from edge_rows import LOADED, RAW_SCHEMA

EXPORT_SCHEMA = ("FileName string, LineNumber bigint, InvoiceNo string, StockCode string, Description string, "
                 "Quantity string, InvoiceDate string, UnitPrice string, CustomerID string, Country string")


def test_csv_fields_parse_or_quarantine(spark):
    # Export lines made up for the test, one kind of dirt per line.
    lines = spark.createDataFrame([
        ("f.csv", 1, "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
         "CustomerID", "Country"),
        ("f.csv", 2, "501", "10", " red mug ", " 6", "12/1/2023 7:05", "2.50", "12345.0", "France"),
        ("f.csv", 3, "502", "10", "mug", "1O", "31/13/2024 25:61", "2,50", "N/A", "NA"),
        ("f.csv", 4, "", "NULL", "NaN", "-3", "2/29/2024 23:59", "NaN", "", "Spain"),
        ("f.csv", 5, "503", "11", "x", "+4", "2/30/2023 10:00", "-1.75", " 77 ", None),
    ], EXPORT_SCHEMA)
    rows = {r["LineNumber"]: r for r in export_csv.ingest_csv(lines).collect()}
    assert sorted(rows) == [2, 3, 4, 5]
    assert tuple(rows[2])[2:] == ("501", "10", " red mug ", 6, dt.datetime(2023, 12, 1, 7, 5), 2.5, "12345",
                                  "France")
    assert (rows[3]["Quantity"], rows[3]["InvoiceDate"], rows[3]["UnitPrice"], rows[3]["CustomerID"],
            rows[3]["Country"]) == (None, None, None, None, None)
    assert (rows[4]["InvoiceNo"], rows[4]["StockCode"], rows[4]["Description"], rows[4]["Quantity"],
            rows[4]["InvoiceDate"]) == (None, None, None, -3, dt.datetime(2024, 2, 29, 23, 59))
    assert (rows[5]["Quantity"], rows[5]["InvoiceDate"], rows[5]["UnitPrice"], rows[5]["CustomerID"]) == \
        (4, None, -1.75, "77")
    bad = {r["LineNumber"]: r["BadFields"] for r in export_csv.quarantine_export_lines(lines).collect()}
    assert bad == {3: ["Quantity", "InvoiceDate", "UnitPrice"], 5: ["InvoiceDate"]}


CELL_SCHEMA = ("Workbook string, SheetIndex int, SheetName string, RowNum int, ColNum int, CellType string, "
               "TextValue string, NumValue double")


def test_workbook_cells_match_headers_by_name(spark):
    header = ["Country", "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice",
              "CustomerID", "Notes"]
    # Cells of a made-up workbook: columns out of order, a notes column and a second sheet.
    cells = [("b.xlsx", 0, "Sheet1", 1, i + 1, "s", name, None) for i, name in enumerate(header)]
    cells += [
        ("b.xlsx", 0, "Sheet1", 2, 1, "s", "France", None),
        ("b.xlsx", 0, "Sheet1", 2, 2, "n", None, 536365.0),
        ("b.xlsx", 0, "Sheet1", 2, 3, "s", "85123A", None),
        ("b.xlsx", 0, "Sheet1", 2, 4, "s", "WHITE HANGING HEART", None),
        ("b.xlsx", 0, "Sheet1", 2, 5, "n", None, 6.0),
        ("b.xlsx", 0, "Sheet1", 2, 6, "d", None, 40148.5),
        ("b.xlsx", 0, "Sheet1", 2, 7, "n", None, 2.55),
        ("b.xlsx", 0, "Sheet1", 2, 8, "n", None, 17850.0),
        ("b.xlsx", 0, "Sheet1", 3, 7, "e", "#VALUE!", None),
        ("b.xlsx", 0, "Sheet1", 3, 8, "s", "N/A", None),
        ("b.xlsx", 0, "Sheet1", 4, 9, "s", "a note only", None),
        ("b.xlsx", 1, "Notes", 1, 1, "s", "InvoiceNo", None),
        ("b.xlsx", 1, "Notes", 2, 1, "s", "999", None),
    ]
    got = {r["RowNum"]: r for r in workbooks.ingest_workbooks(spark.createDataFrame(cells, CELL_SCHEMA)).collect()}
    assert sorted(got) == [2, 3, 4]
    assert tuple(got[2])[2:] == ("536365", "85123A", "WHITE HANGING HEART", 6, dt.datetime(2009, 12, 1, 12, 0),
                                 2.55, "17850", "France")
    assert (got[3]["UnitPrice"], got[3]["CustomerID"]) == (None, None)
    assert all(got[4][c] is None for c in ("InvoiceNo", "Quantity", "InvoiceDate"))


def test_redelivered_file_replaces_earlier_copy(spark):
    later = LOADED + dt.timedelta(days=3)
    row = ("1", "10", "mug", 1, dt.datetime(2011, 1, 3), 1.0, "9", "France")
    lines = spark.createDataFrame([
        row + ("a.csv", LOADED), row + ("a.csv", LOADED),
        row + ("a.csv", later), row + ("b.csv", LOADED),
    ], RAW_SCHEMA)
    merged = merge_landed_files(lines).collect()
    assert sorted((r["SourceFile"], r["LoadedAt"]) for r in merged) == [("a.csv", later), ("b.csv", LOADED)]


def test_export_files_keep_line_numbers_and_quotes(spark, tmp_path):
    # A made-up export file with a quoted comma, a stray header line and a trailing newline.
    text = ("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
            '501,10,"MUG, RED",6,12/1/2023 7:05,2.50,12345.0,France\n'
            "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
            "502,11, tin ,1O,12/2/2023 8:00,1.00,N/A,Spain\n")
    (tmp_path / "part-1.csv").write_text(text)
    lines = export_csv.read_export_files(spark, str(tmp_path))
    assert [tuple(r)[1:] for r in lines.orderBy("LineNumber").collect()] == [
        (2, "501", "10", "MUG, RED", "6", "12/1/2023 7:05", "2.50", "12345.0", "France"),
        (3, "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"),
        (4, "502", "11", " tin ", "1O", "12/2/2023 8:00", "1.00", "N/A", "Spain")]
    typed = {r["LineNumber"]: r for r in export_csv.ingest_csv(lines).collect()}
    assert sorted(typed) == [2, 4]
    assert (typed[2]["Description"], typed[2]["CustomerID"], typed[4]["Quantity"]) == ("MUG, RED", "12345", None)
    assert [r["LineNumber"] for r in export_csv.quarantine_export_lines(lines).collect()] == [4]


def test_export_files_match_columns_by_name(spark, tmp_path):
    # Made-up exports: columns in another order with one more, and a quoted line break.
    (tmp_path / "a.csv").write_text("StockCode,InvoiceNo,Notes,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
                                    "10,501,new,mug,6,12/1/2023 7:05,2.50,77,France\n")
    (tmp_path / "b.csv").write_text("InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country\n"
                                    '502,11,"tin,\n""large""",1,12/2/2023 8:00,1.00,78,Spain\n'
                                    "503,12,cup,2,12/2/2023 8:00,1.00,78,Spain\n")
    lines = export_csv.read_export_files(spark, str(tmp_path)).orderBy("InvoiceNo").collect()
    assert [tuple(r)[1:5] for r in lines] == [
        (2, "501", "10", "mug"), (2, "502", "11", 'tin,\n"large"'), (3, "503", "12", "cup")]
    assert [r["Country"] for r in lines] == ["France", "Spain", "Spain"]


def test_export_file_without_a_needed_column_fails(spark, tmp_path):
    (tmp_path / "a.csv").write_text("InvoiceNo,StockCode\n501,10\n")
    with pytest.raises(Exception, match="no column Description"):
        export_csv.read_export_files(spark, str(tmp_path)).collect()


def test_export_files_may_have_many_columns(spark, tmp_path):
    others = [f"Extra{i}" for i in range(150)]
    names = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country"]
    (tmp_path / "wide.csv").write_text(",".join(others + names) + "\n" + "," * 150 + "1,2,mug,3,1/2/2011 9:00,4.5,7,France\n")
    (tmp_path / "plain.csv").write_text(",".join(names) + "\n5,2,mug,3,1/2/2011 9:00,4.5,7,France\n")
    lines = export_csv.read_export_files(spark, str(tmp_path)).collect()
    assert sorted((r["InvoiceNo"], r["LineNumber"], r["Country"]) for r in lines) == [("1", 2, "France"), ("5", 2, "France")]
