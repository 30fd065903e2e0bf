import datetime as dt

from stagecraft.plans import readings as R

# Export rows made up for the test, covering padding, unpadded and impossible dates.
RAW = [
    ("f.csv", " a1 ", "Room 1", "08-12-2018 09:30", "29", "In"),
    ("f.csv", "a2", "Room 1", "8-1-2018 9:5", " 29 ", "In"),
    ("f.csv", "a3", "Room 1", "31-02-2018 09:30", "NaN", "In"),
    ("f.csv", "a4", "Room 1", "08-12-2018 09:30:15", "N/A", "In"),
    ("f.csv", "a5", "Room 1", "2018-12-08 09:30", "29.5", "In"),
    ("f.csv", None, "Room 1", "", "abc", "In"),
    ("f.csv", "a7", "NA", " 08-12-2018 09:30", "-127", "null"),
    ("f.csv", "  ", "Room 1", "08-12-2018 24:00", "1e1", "In"),
]
SCHEMA = "source_file string, id string, room_id string, noted_date string, temp string, in_out string"


def test_cleaning_keeps_every_row(spark):
    rows = R.cleaned_readings(spark.createDataFrame(RAW, SCHEMA)).collect()
    assert [r.id for r in rows] == ["a1", "a2", "a3", "a4", "a5", None, "a7", ""]
    assert [r.noted_date for r in rows] == [
        dt.datetime(2018, 12, 8, 9, 30), dt.datetime(2018, 1, 8, 9, 5), None, None, None, None, None, None]


def test_typing_nulls_tokens_and_bad_numbers(spark):
    rows = R.typed_readings(R.cleaned_readings(spark.createDataFrame(RAW, SCHEMA))).collect()
    assert [r.temp for r in rows] == [29.0, 29.0, None, None, 29.5, None, -127.0, 10.0]
    assert rows[6].room_id is None and rows[6].in_out is None
    assert rows[7].id is None
