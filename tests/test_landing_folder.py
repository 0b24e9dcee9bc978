"""Landing tables built from a raw folder: exact lines, decoded workbook cells, and an
ingest over them. Every file is made up for the test."""

import datetime as dt
import io
import os
import zipfile

from pyspark.sql import functions as F

from spokeflow.plans.ingest import Landing, ingest_trips
from spokeflow.session import fresh_dir
from spokeflow.sources import landing

HEADER = "Departure,Return,Bike,Departure station,Return station,Duration (sec.)"


def _xlsx(rows):
    """A minimal workbook: first sheet 'Trips' with the given rows, a second 'Notes' sheet."""
    strings = []

    def cell(ref, v):
        if isinstance(v, bool):
            return f'<c r="{ref}" t="b"><v>{int(v)}</v></c>'
        if isinstance(v, (int, float)):
            return f'<c r="{ref}"><v>{v}</v></c>'
        strings.append(v)
        return f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>'

    sheet_rows = []
    for r, values in enumerate(rows, start=1):
        cells = "".join(cell(f"{chr(65 + c)}{r}", v) for c, v in enumerate(values) if v is not None)
        sheet_rows.append(f'<row r="{r}">{cells}</row>')
    main = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel_ns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {main} {rel_ns}><sheets>'
                   '<sheet name="Trips" sheetId="1" r:id="rId1"/><sheet name="Notes" sheetId="2" r:id="rId2"/>'
                   '</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/>'
                   '<Relationship Id="rId2" Target="worksheets/sheet2.xml"/></Relationships>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {main}><sheetData>{"".join(sheet_rows)}</sheetData></worksheet>')
        z.writestr("xl/worksheets/sheet2.xml", f'<worksheet {main}><sheetData><row r="1"><c r="A1" t="inlineStr"><is><t>note</t></is></c></row></sheetData></worksheet>')
        sst = "".join(f"<si><t>{s}</t></si>" for s in strings)
        z.writestr("xl/sharedStrings.xml", f'<sst {main}>{sst}</sst>')
    return buf.getvalue()


def _write(folder, name, data):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def test_folder_to_landing_tables_and_ingest(spark):
    folder = fresh_dir(spark, "raw-landing")
    latin = (HEADER.replace("Duration", "Duration") + "\r\n"
             "2024-01-05 07:42,2024-01-05 08:00,12,0001 Café,0002 Dock,600\r\n").encode("latin-1")
    utf8 = ("﻿" + HEADER + "\n" "1/6/2024 9:05,,13,0002 Dock,0001 Café,60.5\n\n").encode("utf-8")
    _write(folder, "Trip Export_2024-01.csv", latin)
    _write(folder, "trips+more_2024-02.csv", utf8)
    _write(folder, "archive/old_2023.csv", b"x\n")
    _write(folder, "notes.txt", b"hello")
    _write(folder, "book_2024-03.xlsx", _xlsx([
        ["Departure", "Return", "Bike", "Departure station", "Return station", "Duration (sec.)", "Electric"],
        [45356.5, 45356.52083333, 14, "0003 Elm", "0001 Café", 1800, True],
        [None, 45356.6, 15, "NA", "0001 Café", 60, False],
    ]))

    land = Landing.from_folder(spark, folder)
    files, lines, cells = land.files, land.lines, land.cells
    paths = {r.path for r in files.collect()}
    assert paths == {"Trip Export_2024-01.csv", "trips+more_2024-02.csv", "archive/old_2023.csv",
                     "notes.txt", "book_2024-03.xlsx"}

    by_path = {r.path: r.file_id for r in files.collect()}
    got = {(r.line_no, bytes(r.content)) for r in lines.where(F.col("file_id") == by_path["Trip Export_2024-01.csv"]).collect()}
    assert got == {(0, latin.split(b"\n")[0]), (1, latin.split(b"\n")[1])}
    utf_lines = sorted((r.line_no, bytes(r.content)) for r in lines.where(F.col("file_id") == by_path["trips+more_2024-02.csv"]).collect())
    assert [n for n, _ in utf_lines] == [0, 1, 2] and utf_lines[2][1] == b""

    sheet0 = {(r.row_no, r.col_no): (r.cell_type, r.value) for r in cells.where("sheet_no = 0").collect()}
    assert sheet0[(0, 0)] == ("s", "Departure")
    assert sheet0[(1, 0)] == ("n", "45356.5")
    assert sheet0[(1, 6)] == ("b", "1")
    assert (2, 0) not in sheet0
    assert {r.sheet_name for r in cells.where("sheet_no = 1").collect()} == {"Notes"}

    result = ingest_trips(spark, land, fresh_dir(spark, "raw-landing-trips"))
    trips = {r.bike: r for r in result.trips().collect()}
    assert sorted(trips) == [12, 13, 14]
    assert trips[12].departure_station == "0001 Café" and trips[12].duration_sec == 600.0
    assert trips[13].departure == dt.datetime(2024, 1, 6, 9, 5) and trips[13].duration_sec == 60.5
    assert trips[14].departure == dt.datetime(2024, 3, 5, 12, 0) and trips[14].electric_bike is True
    assert trips[14]["return"] == dt.datetime(2024, 3, 5, 12, 30)


def test_lines_of_split_files_keep_their_numbers_and_bytes(spark):
    """Files read in many splits give the same lines as files read whole."""
    folder = fresh_dir(spark, "split-landing")
    long = "\n".join(f"{i},{'x' * (i % 90)}é\r" for i in range(3000))
    texts = {"a b_2024.csv": ("\ufeff" + long).encode(), "b_2024.CSV": (long + "\n").encode("latin-1"), "c.csv": b"", "d.csv": b"\n\n\nlast",
             "e.csv": b"\xef\xbb\xbfone\n", "f.Csv": b"\n", "sub/g.csv": b"\xff\xfe\x00\n\r\n", "h.txt": b"not\nread"}
    for name, data in texts.items():
        _write(folder, name, data)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        split = landing.folder_lines(spark, folder)
        found = sorted((r.file_id, r.line_no, bytes(r.content)) for r in split.collect())
        whole = landing.export_lines(landing.folder_files(spark, folder))
        assert found == sorted((r.file_id, r.line_no, bytes(r.content)) for r in whole.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    ids = {r.path: r.file_id for r in landing.folder_files(spark, folder).collect()}
    expected = [(ids[name], i, line) for name, data in texts.items() if name != "h.txt" and data
                for i, line in enumerate((data[:-1] if data.endswith(b"\n") else data).split(b"\n"))]
    assert found == sorted(expected)
