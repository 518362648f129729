"""Workbook folder reader on small workbooks built here (shared and inline strings, gaps)."""

from __future__ import annotations

import datetime
import os
import tempfile
import zipfile

from gradewise.functions.grades import ingest_score
from gradewise.operators.catalog import CURRICULUM_COLUMNS, typed_curriculum
from gradewise.plans.transcripts import clean_uploads
from gradewise.sources.sinks import write_csv_table
from gradewise.sources.tables import GRADE_ENTRY, read_csv

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELNS = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'


def _book(path, sheet_rows_xml, shared=None):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("[Content_Types].xml", "<Types/>")
        zf.writestr(
            "xl/workbook.xml",
            f'<workbook {NS} {RELNS}><sheets><sheet name="s" sheetId="1" r:id="rId7"/></sheets></workbook>',
        )
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId7" Type="worksheet" Target="worksheets/data.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/data.xml", f"<worksheet {NS}><sheetData>{sheet_rows_xml}</sheetData></worksheet>")
        if shared is not None:
            items = "".join(f"<si><t>{s}</t></si>" for s in shared)
            zf.writestr("xl/sharedStrings.xml", f"<sst {NS}>{items}</sst>")


def test_uploaded_workbooks_are_cleaned(spark, tmp_path):
    # Made-up grade rows: a day number, a written time and an unreadable one.
    cells = [
        ("course_id", "student_id", "grade", "exported_at"),
        ("CS1001", "2000000001", "4", "45292.5"),
        ("CS1001", "2000000001", "7.5", "2024-02-01T08:00:00"),
        ("CS1002", "2000000001", "VT", "soon"),
    ]
    rows = "".join(
        f'<row>{"".join(f"<c t=\"inlineStr\"><is><t>{v}</t></is></c>" for v in row)}</row>' for row in cells
    )
    _book(str(tmp_path / "grades.xlsx"), rows)
    _book(str(tmp_path / "early.xlsx"), rows.replace("2000000001", "2000000002").replace("7.5", "1"))
    got = {(r.student_id, r.course_id): r for r in clean_uploads(spark, str(tmp_path)).collect()}
    assert {k: r.score for k, r in got.items()} == {
        (2000000001, "CS1001"): 7.5,
        (2000000001, "CS1002"): 0.0,
        (2000000002, "CS1001"): 4.0,
        (2000000002, "CS1002"): 0.0,
    }
    assert got[2000000001, "CS1001"].exported_at == datetime.datetime(2024, 2, 1, 8)
    assert got[2000000002, "CS1001"].exported_at == datetime.datetime(2024, 1, 1, 12)
    assert got[2000000001, "CS1002"].exported_at is None
    assert got[2000000001, "CS1001"].source_file == "grades.xlsx"


def test_csv_with_declared_schema(spark, tmp_path):
    # Made-up courses, one with a line break, a comma and quotes in its name.
    (tmp_path / "a.csv").write_text('course_id,course_name,credits,grade\n007,"Two\nlines, ""so""",3,8.0\nCS1,,x,\n')
    rows = [tuple(r) for r in read_csv(spark, str(tmp_path), GRADE_ENTRY).collect()]
    assert rows == [("007", 'Two\nlines, "so"', 3, "8.0"), ("CS1", None, None, None)]


def test_csv_tables_keep_their_texts(spark, tmp_path):
    # Made-up cells that CSV files easily lose.
    rows = [("007", ' two\r\nlines, "so" ', 3, "1e1"), ("a\rb", None, None, "\\"), ('"', "x\n", -1, " ")]
    stored = write_csv_table(spark.createDataFrame(rows, GRADE_ENTRY), str(tmp_path / "t"))
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(rows, key=repr)


def test_csv_folders_keep_codes(spark, tmp_path):
    rows = [("007", "a", 3, "8"), ("7", "b", None, None), (None, "c", 1, "D")]
    stored = write_csv_table(spark.createDataFrame(rows, GRADE_ENTRY), str(tmp_path / "t"), ("course_id",))
    assert sorted(map(tuple, stored.collect()), key=repr) == sorted(rows, key=repr)
    assert len(list((tmp_path / "t").glob("course_id_folder=*"))) == 3


def test_curriculum_cells_are_typed(spark):
    # Made-up cells of an uploaded curriculum.
    cells = [("2020", "007", "F1", "ALL", " Logic ", "3.0", "Base", "GEN", "1"), ("x", "C", None, "T", None, "2.5", None, None, None)]
    got = typed_curriculum(spark.createDataFrame(cells, ", ".join(f"{c} string" for c in CURRICULUM_COLUMNS))).collect()
    assert tuple(got[0]) == (2020, "007", "F1", "ALL", " Logic ", 3, "Base", "GEN", 1)
    assert tuple(got[1]) == (None, "C", None, "T", None, None, None, None, None)


def test_numbers_end_where_the_text_ends(spark):
    grades = spark.createDataFrame([("5",), ("5\n",), (" 5 ",)], "grade string")
    assert [r.s for r in grades.select(ingest_score("grade").alias("s")).collect()] == [5.0, None, 5.0]
