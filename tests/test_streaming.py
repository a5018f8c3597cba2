"""Streaming jobs fed file by file, stopped and restarted from their checkpoints."""

import glob
import os
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feedline.plans import reviews, text, voters
from feedline.streaming import jobs, late_readings

SCHEMA = "path STRING, offset BIGINT, line STRING, arrived_at TIMESTAMP_NTZ"
T0 = datetime(2021, 3, 1, 8, 0, 0)


def _deliveries(specs):
    """Landing rows from (path, arrived_at, lines) deliveries."""
    rows = []
    for path, arrived, lines in specs:
        offset = 0
        for line in lines:
            rows.append((path, offset, line, arrived))
            offset += len((line or "").encode()) + 1
    return rows


def _land(spark, source, rows, tick):
    """Write one arrival file into ``source`` with a later modification time."""
    tmp = f"{source}-tmp-{uuid.uuid4().hex}"
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(tmp)
    os.makedirs(source, exist_ok=True)
    for i, name in enumerate(sorted(glob.glob(f"{tmp}/part-*.parquet"))):
        target = f"{source}/arrival-{tick:04d}-{i}.parquet"
        os.rename(name, target)
        os.utime(target, (1_000_000 + tick, 1_000_000 + tick))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


# Made-up deliveries for the tests.
TEXT_SPECS = [
    ("landing/books/2021/02/27/a.txt", None, ["old backfill line", ""]),
    ("landing/books/2021/02/28/b.txt", T0, ["the cat", "  the dog  ", "", "\t", None]),
    ("landing/books/2021/02/28/b.txt", T0 + timedelta(days=1), ["the cat", "the cat"]),
    ("landing/books/2021/03/01/c.txt", T0 + timedelta(days=2), ["Cat the", "dog\x0bdog"]),
]


def test_token_count_survives_restart(spark, tmp_path):
    source, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    rows = _deliveries(TEXT_SPECS)
    _land(spark, source, rows[:2], 1)
    _land(spark, source, rows[2:7], 2)
    jobs.run_token_count(spark, source, table, ckpt)
    _land(spark, source, rows[7:], 3)
    jobs.run_token_count(spark, source, table, ckpt)
    jobs.run_token_count(spark, source, table, ckpt)
    expected = _rows(text.count_tokens(spark.createDataFrame(rows, SCHEMA)))
    assert _rows(jobs.current_token_counts(spark, table)) == expected


def test_reviews_streams_match_batch(spark, tmp_path):
    specs = [
        ("landing/reviews/2021/02/28/r.csv", None, ["ID,USER_ID,REVIEW", "1,u1,good"]),
        ("landing/reviews/2021/02/28/r.csv", T0, ["1,u1,good", "2,u2,a, b", "3,,ok", "4,u1,"]),
        ("landing/reviews/2021/03/01/s.csv", T0 + timedelta(hours=20), ["5,u2,fine", "5,u2,fine"]),
        ("landing/reviews/2021/03/02/t.csv", T0 + timedelta(days=2), ["6,u1,loud"]),
    ]
    rows = _deliveries(specs)
    src = str(tmp_path / "src")
    _land(spark, src, rows[:2], 1)
    _land(spark, src, rows[2:6], 2)
    jobs.run_reviews_per_user(spark, src, str(tmp_path / "t1"), str(tmp_path / "c1"))
    jobs.run_reviews_per_arrival_day(spark, src, str(tmp_path / "t2"), str(tmp_path / "c2"))
    _land(spark, src, rows[6:8], 3)
    _land(spark, src, rows[8:], 4)
    jobs.run_reviews_per_user(spark, src, str(tmp_path / "t1"), str(tmp_path / "c1"))
    jobs.run_reviews_per_arrival_day(spark, src, str(tmp_path / "t2"), str(tmp_path / "c2"))
    batch = spark.createDataFrame(rows, SCHEMA)
    assert _rows(jobs.current_reviews_per_user(spark, str(tmp_path / "t1"))) == _rows(reviews.count_per_user(batch))
    daily = (
        reviews.well_formed_reviews(batch.where("arrived_at IS NOT NULL"))
        .groupBy(F.to_date("arrived_at").cast("timestamp_ntz").alias("window_start"), "user_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    assert _rows(jobs.current_reviews_per_arrival_day(spark, str(tmp_path / "t2"))) == _rows(daily)


def test_voter_roll_stream_matches_batch_roll(spark, tmp_path):
    # Made-up voter records for the test.
    specs = [
        ("landing/voters/2021/02/01/v.csv", None, ["id,name,gender,age", "1,Ann Lee,F,30", "2,Bo Ray,M,41"]),
        ("landing/voters/2021/02/02/v.csv", T0, ["1,Ann Lee,F,31", "3,Cy Dee,f,22", "x,Bad Id,F,20"]),
        ("landing/voters/2021/02/03/v.csv", T0 + timedelta(days=3), ["2,Bo Ray,M,42,x", "3,Cy Dee,F,23"]),
    ]
    rows = _deliveries(specs)
    src = str(tmp_path / "src")
    _land(spark, src, rows[:3], 1)
    jobs.run_voter_roll(spark, src, str(tmp_path / "t"), str(tmp_path / "c"))
    _land(spark, src, rows[3:], 2)
    jobs.run_voter_roll(spark, src, str(tmp_path / "t"), str(tmp_path / "c"))
    expected = _rows(voters.current_roll(spark.createDataFrame(rows, SCHEMA)))
    assert _rows(jobs.current_voter_roll(spark, str(tmp_path / "t"))) == expected


def test_file_ingest_and_alerts_are_exactly_once(spark, tmp_path):
    specs = [
        ("landing/weather/2021/01/05/o.csv", None, ["date,station,temp", "2021-01-01,S1,-25", None]),
        ("landing/weather/2021/01/06/o.csv", T0, ["2021-01-02,S1,-20", "2021-01-02,S1,-20", "2021-01-03,S2,-19"]),
        ("landing/weather/2021/01/07/o.csv", T0 + timedelta(days=1), ["2021-01-04,S2,-30,QC", "2021-01-05,,-21"]),
    ]
    rows = _deliveries(specs)
    rows.append(rows[4])
    src = str(tmp_path / "src")
    _land(spark, src, rows[:3], 1)
    jobs.run_file_ingest(spark, src, str(tmp_path / "hist"), str(tmp_path / "c1"))
    jobs.run_cold_alerts(spark, src, str(tmp_path / "alerts"), str(tmp_path / "c2"))
    _land(spark, src, rows[3:], 2)
    for _ in range(2):
        jobs.run_file_ingest(spark, src, str(tmp_path / "hist"), str(tmp_path / "c1"))
        jobs.run_cold_alerts(spark, src, str(tmp_path / "alerts"), str(tmp_path / "c2"))
    assert _rows(spark.read.parquet(str(tmp_path / "hist"))) == sorted(rows, key=repr)
    alerts = sorted((r.date, r.station, r.temperature) for r in spark.read.parquet(str(tmp_path / "alerts")).collect())
    assert alerts == [("2021-01-01", "S1", -25), ("2021-01-02", "S1", -20), ("2021-01-02", "S1", -20),
                      ("2021-01-02", "S1", -20), ("2021-01-05", "", -21)]


def test_late_readings_are_counted_not_lost(spark, tmp_path):
    specs = [
        ("landing/weather/2020/03/02/a.csv", None, ["2019-01-01,S1,-50"]),
        ("landing/weather/2020/03/02/a.csv", T0, ["2020-03-01,S1,5", "2020-02-20,S1,3"]),
        ("landing/weather/2020/01/03/b.csv", T0 + timedelta(days=1), ["2020-01-01,S1,-9", "2020-02-15,S1,1"]),
        ("landing/weather/2020/01/03/c.csv", T0 + timedelta(days=1), ["2020-01-30,S2,-7", "20200101,S1,-99"]),
        ("landing/weather/2019/12/03/d.csv", T0 + timedelta(days=2), ["2019-12-01,S1,-8", "2020-04-01,S3,9"]),
    ]
    rows = _deliveries(specs)
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")
    _land(spark, src, rows[:5], 1)
    _land(spark, src, rows[5:7], 2)
    late_readings.run_min_temperature_watermarked(spark, src, table, ckpt)
    _land(spark, src, rows[7:], 3)
    late_readings.run_min_temperature_watermarked(spark, src, table, ckpt)
    got = _rows(late_readings.current_min_temperature(spark, table))
    # mark before arrival T0+1d is 2020-03-01: 2020-01-01 and 2020-01-30 are late, 2020-02-15 is not;
    # before T0+2d it is still 2020-03-01, so 2019-12-01 is late; 20200101 is not an ISO date.
    assert got == [("2019", None, 0, 1), ("2020", 1, 4, 2)]


def test_token_count_recovers_from_a_stop_around_a_write(spark, tmp_path, monkeypatch):
    rows = _deliveries(TEXT_SPECS)
    expected = _rows(text.count_tokens(spark.createDataFrame(rows, SCHEMA)))
    write = jobs.write_batch
    for after_write in (True, False):
        base = tmp_path / ("after" if after_write else "before")
        source, table, ckpt = str(base / "src"), str(base / "table"), str(base / "ckpt")
        _land(spark, source, rows[:4], 1)
        _land(spark, source, rows[4:7], 2)
        _land(spark, source, rows[7:], 3)

        def stop(batch, folder, number, after_write=after_write):
            if number != 1 or after_write:
                write(batch, folder, number)
            if number == 1:
                raise RuntimeError("stopped")

        monkeypatch.setattr(jobs, "write_batch", stop)
        with pytest.raises(Exception, match="stopped"):
            jobs.run_token_count(spark, source, table, ckpt, max_files_per_trigger=1)
        monkeypatch.setattr(jobs, "write_batch", write)
        jobs.run_token_count(spark, source, table, ckpt, max_files_per_trigger=1)
        assert _rows(jobs.current_token_counts(spark, table)) == expected


# Made-up readings for the tests.
LATE_SPECS = [
    ("landing/weather/2020/03/02/a.csv", T0, ["2020-03-01,S1,5", "2020-02-20,S1,3"]),
    ("landing/weather/2020/01/03/b.csv", T0 + timedelta(days=1), ["2020-01-01,S1,-9", "2020-02-15,S1,1"]),
    ("landing/weather/2019/12/03/d.csv", T0 + timedelta(days=2), ["2019-12-01,S1,-8", "2020-04-01,S3,9"]),
]


def test_late_readings_recover_between_their_two_writes(spark, tmp_path, monkeypatch):
    rows = _deliveries(LATE_SPECS)
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")
    for i in range(3):
        _land(spark, src, rows[2 * i: 2 * i + 2], i + 1)
    write = late_readings.write_batch

    def stop(batch, folder, number):
        if number == 1 and folder.endswith("marks"):
            raise RuntimeError("stopped")
        write(batch, folder, number)

    monkeypatch.setattr(late_readings, "write_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        late_readings.run_min_temperature_watermarked(spark, src, table, ckpt, max_files_per_trigger=1)
    monkeypatch.setattr(late_readings, "write_batch", write)
    late_readings.run_min_temperature_watermarked(spark, src, table, ckpt, max_files_per_trigger=1)
    got = _rows(late_readings.current_min_temperature(spark, table))
    assert got == [("2019", None, 0, 1), ("2020", 1, 4, 1)]


def test_readings_out_of_order_stop_the_stream(spark, tmp_path):
    rows = _deliveries(LATE_SPECS)
    src = str(tmp_path / "src")
    _land(spark, src, rows[2:4], 1)
    _land(spark, src, rows[:2], 2)
    with pytest.raises(Exception, match="came after one of"):
        late_readings.run_min_temperature_watermarked(spark, src, str(tmp_path / "t"), str(tmp_path / "c"), max_files_per_trigger=1)


def test_an_arrival_may_go_on_in_the_next_batch(spark, tmp_path):
    # Made-up readings: both lines arrived together, the second is read in a later batch.
    rows = _deliveries([("landing/weather/2020/03/02/a.csv", T0, ["2020-03-01,S1,5", "2020-01-01,S1,-9"])])
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")
    for i, row in enumerate(rows):
        _land(spark, src, [row], i + 1)
    late_readings.run_min_temperature_watermarked(spark, src, table, ckpt, max_files_per_trigger=1)
    assert _rows(late_readings.current_min_temperature(spark, table)) == [("2020", -9, 2, 0)]


def test_reviews_of_a_very_late_file_count(spark, tmp_path):
    # Made-up reviews: the file of the first day is read last.
    rows = _deliveries(
        [
            ("landing/reviews/2020/01/20/b.csv", T0 + timedelta(days=15), ["1,A,fine"]),
            ("landing/reviews/2020/01/05/a.csv", T0, ["2,A,good", "3,B,good"]),
        ]
    )
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")
    _land(spark, src, rows[:1], 1)
    _land(spark, src, rows[1:], 2)
    jobs.run_reviews_per_arrival_day(spark, src, table, ckpt, max_files_per_trigger=1)
    found = jobs.current_reviews_per_arrival_day(spark, table).groupBy("user_id").sum("n").collect()
    assert sorted(map(tuple, found)) == [("A", 2), ("B", 1)]


def test_review_bursts_survive_restart_and_equal_the_batch(spark, tmp_path):
    # Made-up reviews: A is silent for exactly a week, then for longer; 3 is delivered again, 5 has no user.
    hours = [0, 24, 192, 361, 400]
    rows = _deliveries(
        [(f"landing/reviews/2020/01/0{i}/r.csv", T0 + timedelta(hours=h), [f"{i},A,fine, really", f"{i}0,B,good"]) for i, h in enumerate(hours, 1)]
        + [("landing/reviews/2020/01/09/r.csv", T0 + timedelta(hours=500), ["3,A,fine", "5,,fine", "x,A,fine", None])]
        + [("landing/reviews/2020/01/08/r.csv", None, ["9,A,fine"])]
    )
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "t"), str(tmp_path / "c")
    for i, part in enumerate((rows[:3], rows[3:8], rows[8:])):
        _land(spark, src, part + part[:1], i + 1)
        jobs.run_review_bursts(spark, src, table, ckpt, max_files_per_trigger=1)
    found = _rows(jobs.current_review_bursts(spark, table))
    at = lambda h: T0 + timedelta(hours=h)
    assert found == _rows(reviews.bursts_of_reviews(reviews.first_records(spark.createDataFrame(rows, SCHEMA))))
    assert found == [(user, at(0), at(192), 3) if early else (user, at(361), at(400), 2) for user in "AB" for early in (True, False)]
