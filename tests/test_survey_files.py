"""Landed survey files with differing columns, quotes, garbled text and bad lines."""

from __future__ import annotations

from shelfnet.sources.survey_files import load_survey_files, survey_lines, survey_outlets

# Made-up survey lines, some deliberately corrupted.
LINES = {
    "outlets_2015_00.csv": [
        "FSCSKEY,LIBNAME,FSCS_SEQ,EXTRA,SQ_FEET",
        'KS1,"THE ""OLD"" BRANCH, NORTH",1,x,1200.5',
        "KS1,PE\u00c3\u0091ASCO,2,x,N/A",
        'KS1,"OPEN,3,x,1',
        "KS1,SHORT,4",
        ",NO KEY,5,x,1",
        "KS1,NO NUMBER,1.5,x,1",
        ",,,,",
        "KS1, CAF\u00c9 ,6,x,many",
    ],
    "outlets_2015_01.csv": ["FSCS_SEQ,FSCSKEY,LIBNAME,STATSTRU", "1,KS1,LATER,3", "1,KS1,LAST,\r"],
    "payments_00_001.json": ["{}"],
}


def test_lines_become_outlets(spark):
    rows = [(name, i + 1, line) for name, lines in LINES.items() for i, line in enumerate(lines)]
    lines = survey_lines(spark.createDataFrame(rows[::-1] + rows[:2], "file_name string, line_number int, line string"))
    got = {r.FSCS_SEQ: (r.PLS_YEAR, r.LIBNAME, r.SQ_FEET, r.STATSTRU, r.ZIP) for r in survey_outlets(lines).collect()}
    assert got == {
        1: (2015, "LAST", None, None, None),
        2: (2015, "PE\u00d1ASCO", None, None, None),
        6: (2015, "CAF\u00c9", None, None, None),
    }
    first = lines.filter("line_number = 2 and file_name like '%00.csv'").first()
    assert (first.LIBNAME, first.SQ_FEET) == ('THE "OLD" BRANCH, NORTH', 1200.5)
    bad = {r.line_number: r.rejected for r in lines.filter("rejected is not null").collect()}
    assert bad == {4: "open quote", 5: "number of fields", 6: "no outlet key", 7: "no outlet key", 8: "no outlet key"}


def test_landed_files(spark, dataset):
    folder, duck = dataset
    outlets = load_survey_files(spark, folder)
    lines = duck.execute("SELECT count(DISTINCT (file_name, line_number)) FROM landed_lines WHERE file_name LIKE 'outlets%'").fetchone()[0]
    assert 0.8 * lines < outlets.count() < lines
    assert outlets.groupBy("FSCSKEY", "FSCS_SEQ", "PLS_YEAR").count().filter("count > 1").isEmpty()
