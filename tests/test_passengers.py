"""Passenger preparation on hand-built rows: age filling, flags and family size."""

import pytest

from quarry.plans import passengers

# Passenger rows made up for the test.
ROWS = [
    (1, 1, 3, "A, Mr. B", "male", 2.0, 0, 0, "T1", 7.25, None, "S"),
    (2, 0, 1, "C, Mrs. D", "female", 3.0, 1, 0, "T2", 71.3, "C85", None),
    (3, 1, 2, "E, Miss. F", "female", None, 0, 2, "T3", None, None, "Q"),
]
SCHEMA = (
    "PassengerId long, Survived int, Pclass int, Name string, Sex string, Age double, SibSp int, "
    "Parch int, Ticket string, Fare double, Cabin string, Embarked string"
)


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_features_fill_rounded_mean_half_to_even(df):
    out = {r["PassengerId"]: r for r in passengers.features(df).collect()}
    assert out[3]["Age"] == 2.0  # mean 2.5 rounds half to even
    assert out[2]["Embarked"] == "S"
    assert out[3]["Fare"] is None
    assert (out[1]["Family_Size"], out[1]["Alone"]) == (0, 1)
    assert (out[3]["Family_Size"], out[3]["Alone"]) == (2, 0)


def test_cleaning_fills_unrounded_mean_and_flags_sex(spark, df):
    # The export arrives as text, as from a headed CSV without a schema.
    as_text = spark.createDataFrame([tuple(None if v is None else str(v) for v in r) for r in ROWS], ", ".join(f"{c.split()[0]} string" for c in SCHEMA.split(", ")))
    out = {r["PassengerId"]: r for r in passengers.clean(as_text).collect()}
    assert out[3]["Age"] == pytest.approx(2.5)
    assert (out[1]["M"], out[1]["W"]) == (True, False)
    assert (out[2]["M"], out[2]["W"]) == (False, True)
    assert out[3]["FamilySize"] == 3
    assert passengers.clean(as_text).columns == [f.name for f in passengers.CLEANED_SCHEMA.fields]
