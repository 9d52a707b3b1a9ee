"""CSV import with declared types: what is loaded, what is set aside, and the report.  All rows are made up."""

import pytest

from quarry.jobs import csv_import_job
from quarry.jobs.passenger_cleaning_job import run as clean_passengers

EXPORT = (
    "id,age,note\n"
    "1,22,fine\n"
    '2,22 years,"two\nlines, and ""quotes"""\n'
    "9999999999,3.5e1,\n"
    "4, 7,spaces belong to the field\n"
    "5,,\n"
    "6,8\n"
    "7,9,more,fields\n"
)


@pytest.fixture(scope="module")
def imported(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("import")
    (folder / "export.csv").write_text(EXPORT)
    csv_import_job.run(spark, str(folder / "export.csv"), str(folder / "out"), {"id": "int", "age": "double"})
    return lambda part: spark.read.parquet(str(folder / "out" / part))


def test_sound_rows_have_their_types(imported):
    rows = imported("rows")
    assert rows.dtypes == [("id", "int"), ("age", "double"), ("note", "string")]
    assert sorted(map(tuple, rows.collect())) == [(1, 22.0, "fine"), (5, None, None)]


def test_other_rows_keep_their_text(imported):
    found = {r["id"]: r for r in imported("quarantine").collect()}
    assert set(found) == {"2", "9999999999", "4", "6", "7"}
    assert (found["2"]["age"], found["2"]["note"]) == ("22 years", 'two\nlines, and "quotes"')
    assert {key: r["misfit_columns"] for key, r in found.items()} == {
        "2": ["age"], "9999999999": ["id"], "4": ["age"], "6": [], "7": [],
    }
    assert {key for key, r in found.items() if r["broken_row"]} == {"6", "7"}


def test_report_counts_and_infers(imported):
    assert sorted(map(tuple, imported("report").collect())) == [
        ("age", "double", 6, 2, "string"),
        ("id", "int", 7, 1, "bigint"),
        ("note", "string", 4, 0, "string"),
    ]


def test_unknown_columns_and_types_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n1\n")
    for declared in ({"number": "int"}, {"id": "date"}):
        with pytest.raises(ValueError):
            csv_import_job.run(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"), declared)


def test_cleaning_refuses_numbers_it_cannot_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
        "1,0,3,A,male,22 years,0,0,T,1.0,,S\n"
    )
    with pytest.raises(ValueError, match="'Age': 1"):
        clean_passengers(spark, str(tmp_path / "a.csv"), str(tmp_path / "out"))
