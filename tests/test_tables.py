"""Clean tables over several runs, stopped ones included, and corrected readings."""

from datetime import datetime
from itertools import permutations

import pytest

from feedline.plans import clean_tables, temperatures, voters

SCHEMA = "path STRING, offset BIGINT, line STRING, arrived_at TIMESTAMP_NTZ"
T1, T2 = datetime(2020, 1, 1), datetime(2020, 3, 1)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up deliveries for the tests: a is delivered three times, once without a reading.
READINGS = [
    [("a", 0, "2020-01-01,S,1", None), ("a", 15, "2020-01-02,S,2", None), ("a", 15, "2020-01-02,S,2", None)],
    [("a", 0, "2020-01-01,S,5", T1), ("b", 0, "date,station,temp", T1), ("b", 18, "2020-01-03,S,3", T1)],
    [("a", 0, "withdrawn", T2)],
]


@pytest.mark.parametrize("order", list(permutations(range(3))))
def test_readings_do_not_depend_on_the_order_of_landing(spark, tmp_path, order):
    table, folder, landed = clean_tables.CLEAN_TABLES["readings"], str(tmp_path / "t"), []
    for i in order:
        landed += READINGS[i]
        assert clean_tables.refresh(spark.createDataFrame(landed, SCHEMA), folder, table)
    assert not clean_tables.refresh(spark.createDataFrame(landed, SCHEMA), folder, table)
    found = clean_tables.current_rows(spark, folder, table)
    assert _rows(found) == [("b", 18, T1, "2020-01-03", "2020", "S", 3)]


def test_records_are_replaced_by_newer_ones(spark, tmp_path):
    table, folder = clean_tables.CLEAN_TABLES["reviews"], str(tmp_path / "t")
    first = [("a", 0, "1,u,good, very good,", T1), ("a", 9, "2,,", T1), ("a", 12, "3,u", T1), ("b", 0, "07,u,x", None), ("b", 9, None, None)]
    later = [("c", 0, "1,u,bad", T2), ("d", 0, "1,u,old", None), ("d", 9, "7,u,y", None), ("d", 9, "7,u,y", None)]
    clean_tables.refresh(spark.createDataFrame(first, SCHEMA), folder, table)
    clean_tables.refresh(spark.createDataFrame(first + later, SCHEMA), folder, table)
    found = clean_tables.current_rows(spark, folder, table).select("review_id", "user_id", "review", "arrived_at")
    assert _rows(found) == [("07", "u", "x", None), ("1", "u", "bad", T2), ("2", "", "", T1), ("7", "u", "y", None)]


def test_a_stopped_run_is_taken_up_again(spark, tmp_path, monkeypatch):
    table, folder = clean_tables.CLEAN_TABLES["voters"], str(tmp_path / "t")
    # Made-up voter records for the test.
    rows = [("a", 0, "1,Ann Lee,F,30", T1), ("a", 15, "2,Bo Ray,M,41", T1)]
    clean_tables.refresh(spark.createDataFrame(rows[:1], SCHEMA), folder, table)
    write = clean_tables.write_batch

    def stop_before_deliveries(records, path, batch):
        if path.endswith("deliveries"):
            raise RuntimeError("stopped")
        write(records, path, batch)

    monkeypatch.setattr(clean_tables, "write_batch", stop_before_deliveries)
    with pytest.raises(RuntimeError):
        clean_tables.refresh(spark.createDataFrame(rows, SCHEMA), folder, table)
    monkeypatch.setattr(clean_tables, "write_batch", write)
    assert clean_tables.refresh(spark.createDataFrame(rows, SCHEMA), folder, table)
    found = clean_tables.current_rows(spark, folder, table).select("voter_id", "name")
    assert _rows(found) == [("1", "Ann Lee"), ("2", "Bo Ray")]
    assert sorted(p.name for p in (tmp_path / "t" / "rows").glob("batch=*")) == ["batch=0", "batch=1"]


def test_corrections_follow_line_numbers_not_offsets(spark):
    def delivery(path, arrived, lines):
        rows, offset = [], 0
        for line in lines:
            rows.append((path, offset, line, arrived))
            offset += len(line.encode()) + 1
        return rows

    # Made-up readings for the test: the re-delivery corrects '5' to '15', shifting later offsets.
    first = delivery("w/a.csv", T1, ["date,station,temp", "2020-01-01,S1,5", "2020-01-02,S1,7"])
    again = delivery("w/a.csv", T2, ["date,station,temp", "2020-01-01,S1,15", "2020-01-02,S1,7"])
    other = delivery("w/b.csv", None, ["2020-01-03,S2,1"])
    df = spark.createDataFrame(first + [first[1]] + again + other, SCHEMA)
    got = _rows(temperatures.corrected_readings(df))
    assert got == [("w/a.csv", 1, "2020-01-01,S1,5", T1, "2020-01-01,S1,15", T2)]


def test_daily_minimum_counts_corrected_readings(spark):
    def delivery(path, arrived, lines):
        rows, offset = [], 0
        for line in lines:
            rows.append((path, offset, line, arrived))
            offset += len(line.encode()) + 1
        return rows

    # Made-up readings for the test: the re-delivery corrects one reading of S1 on 2020-01-01.
    first = delivery("w/a.csv", T1, ["2020-01-01,S1,5", "2020-01-01,S1,9", "2020-01-02,S2,7"])
    again = delivery("w/a.csv", T2, ["2020-01-01,S1,-15", "2020-01-01,S1,9", "2020-01-02,S2,7"])
    got = _rows(temperatures.daily_station_minimum_corrected(spark.createDataFrame(first + again, SCHEMA)))
    assert got == [("S1", "2020-01-01", -15, 2, 1), ("S2", "2020-01-02", 7, 1, 0)]
