"""Readers and raw tables round-trip small files written by the tests.

The rows are made up for the tests, with placeholders, NULLs, accents and a
bad start time among them.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from pitwall.plans import ingestion as IN
from pitwall.plans.layers import Layers
from pitwall.plans.shaping import processed_rows
from pitwall.sources import feeds as FD
from pitwall.sources import raw_tables
from pitwall.sources import readers as RD


@pytest.fixture(scope="module")
def landing(spark):
    root = tempfile.mkdtemp(prefix="pitwall-landing-")
    day = os.path.join(root, "2024-01-07")
    os.makedirs(os.path.join(day, "lap_times"))
    os.makedirs(os.path.join(day, "qualifying"))
    with open(os.path.join(day, "circuits.csv"), "w", encoding="utf-8") as f:
        f.write("circuitId,circuitRef,name,location,country,lat,lng,alt,url\n")
        f.write("1,albert_park,Albert Park Grand Prix Circuit ,Melbourne,Australia,-37.8497,144.968,10,http://x\n")
        f.write("2,interlagos,Autódromo José Carlos Pace,São Paulo,Brazil,-23.7036,-46.6997,\\N,http://y\n")
    with open(os.path.join(day, "races.csv"), "w", encoding="utf-8") as f:
        f.write("raceId,year,round,circuitId,name,date,time,url\n")
        f.write("10,2020,1,1,Australian Grand Prix,2020-03-15,06:10:00,http://r\n")
        f.write("11,2020,2,2,Brazilian Grand Prix,2020-11-15,\\N,http://r\n")
        f.write("12,2020,3,2,Brazilian Grand Prix,2020-11-22,2 pm,http://r\n")
        f.write("13,2020,4,2,Brazilian Grand Prix,2020-11-29,25:00:00,http://r\n")
    with open(os.path.join(day, "drivers.json"), "w", encoding="utf-8") as f:
        f.write('{"driverId":1,"driverRef":"hamilton","number":44,"code":"HAM",'
                '"name":{"forename":"Lewis","surname":"Hamilton"},"dob":"1985-01-07","nationality":"British"}\n')
        f.write('{"driverId":2,"driverRef":"x","number":"7","name":{"forename":"Kimi "},"dob":"1979-10-17",'
                '"nationality":"Finnish"}\n')
    with open(os.path.join(day, "constructors.json"), "w", encoding="utf-8") as f:
        f.write('{"constructorId":1,"constructorRef":"mercedes","name":"Mercedes","nationality":"German"}\n')
    with open(os.path.join(day, "results.json"), "w", encoding="utf-8") as f:
        f.write('{"resultId":1,"raceId":10,"driverId":1,"constructorId":1,"grid":1,"position":1,'
                '"positionText":"1","positionOrder":1,"points":25.0,"laps":58,"time":"1:24:05.123",'
                '"milliseconds":5045123,"statusId":1}\n')
        f.write("this line is not JSON\n")
    with open(os.path.join(day, "pit_stops.json"), "w", encoding="utf-8") as f:
        f.write('[\n {"raceId":10,"driverId":1,"stop":1,"lap":20,"time":"14:35:10","duration":"22.5",'
                '"milliseconds":22500},\n {"raceId":10,"driverId":1,"stop":2,"lap":40,"time":"15:05:10",'
                '"duration":"1:02.5","milliseconds":62500}\n]\n')
    for i in (1, 2):
        with open(os.path.join(day, "lap_times", f"lap_times_split_{i}.csv"), "w") as f:
            f.write(f"10,1,{i},1,1:34.015,94015\n")
    for i in (1, 2):
        with open(os.path.join(day, "qualifying", f"qualifying_split_{i}.json"), "w") as f:
            f.write(f'[{{"qualifyId":{i},"raceId":10,"driverId":{i},"constructorId":1,"number":{i},'
                    f'"position":{i},"q1":"","q2":null,"q3":null}}]\n')
    return root


def test_csv_with_schema(spark, landing):
    df = RD.read_delivered_files(spark, landing, "2024-01-07", FD.CIRCUITS)
    rows = {r.circuitId: r for r in df.collect()}
    assert rows[1].name == "Albert Park Grand Prix Circuit "
    assert rows[2].name == "Autódromo José Carlos Pace"
    assert rows[2].alt is None          # \N in an INT column becomes NULL


def test_csv_texts_survive(spark, tmp_path):
    # made up for the test: texts that a careless reader changes
    texts = ['""', '" a "', '"say ""hi"", now"', '"two\nlines"', '"back\\"', "NULL", ""]
    (tmp_path / "2024-01-07").mkdir()
    (tmp_path / "2024-01-07" / "circuits.csv").write_text(
        "circuitId,circuitRef,name,location,country,lat,lng,alt,url\n" + "".join(f"{i},r,{t},l,c,,1.5,,u\n" for i, t in enumerate(texts)))
    want = ["", " a ", 'say "hi", now', "two\nlines", "back\\", "NULL", None]
    rows = sorted(RD.read_delivered_files(spark, str(tmp_path), "2024-01-07", FD.CIRCUITS).collect())
    assert [r.name for r in rows] == want and all(r.lat is None and r.alt is None and r.lng == 1.5 for r in rows)
    spark.sql("CREATE DATABASE IF NOT EXISTS raw_texts")
    name = raw_tables.register_feed_table(spark, "raw_texts", FD.CIRCUITS, f"{tmp_path}/2024-01-07/circuits.csv")
    assert sorted(spark.table(name).collect()) == rows


def test_race_start_times(spark, landing):
    raw = RD.read_delivered_files(spark, landing, "2024-01-07", FD.RACES)
    rows = {r.race_id: r.race_timestamp for r in processed_rows(FD.RACES, raw, None, "2024-01-07").collect()}
    assert rows[10] == dt.datetime(2020, 3, 15, 6, 10)
    assert rows[11] is None and rows[12] is None and rows[13] is None
    assert raw.filter("raceId = 11").first().time == "\\N"   # stays literal text in a STRING column


def test_nested_json_and_full_name(spark, landing):
    raw = RD.read_delivered_files(spark, landing, "2024-01-07", FD.DRIVERS)
    rows = {r.driver_id: r for r in processed_rows(FD.DRIVERS, raw, "s", "2024-01-07").collect()}
    assert rows[1].name == "Lewis Hamilton"
    assert rows[2].name is None           # no surname
    assert rows[2].number is None         # quoted number in an INT field


def test_unparsable_json_line_is_all_null(spark, landing):
    df = RD.read_delivered_files(spark, landing, "2024-01-07", FD.RESULTS)
    assert df.count() == 2
    assert df.filter(F.col("resultId").isNull()).count() == 1


def test_multiline_file_glob_and_folder(spark, landing):
    assert RD.read_delivered_files(spark, landing, "2024-01-07", FD.PIT_STOPS).count() == 2
    assert RD.read_delivered_files(spark, landing, "2024-01-07", FD.LAP_TIMES).count() == 2
    q = RD.read_delivered_files(spark, landing, "2024-01-07", FD.QUALIFYING)
    assert q.count() == 2 and q.filter("q1 = ''").count() == 2


def test_untyped_and_inferred_csv(spark, landing):
    path = os.path.join(landing, "2024-01-07", "circuits.csv")
    untyped = RD.read_csv_untyped(spark, path)
    assert untyped.count() == 3 and untyped.columns[0] == "_c0"
    inferred = RD.read_csv_infer_schema(spark, path)
    assert dict(inferred.dtypes)["lat"] == "double"


def test_inferred_json_schema(spark, landing):
    df = RD.read_json_infer_schema(spark, os.path.join(landing, "2024-01-07", "drivers.json"))
    types = dict(df.dtypes)
    assert types["driverId"] == "bigint" and types["dob"] == "string"
    assert df.columns == sorted(df.columns)


def test_raw_tables_register_and_keep_files(spark, landing):
    counts = {r.table_name: (r.row_count, r.column_count)
              for r in raw_tables.register_delivery(spark, "raw_test", landing, "2024-01-07").collect()}
    assert counts["circuits"] == (2, 9) and counts["pit_stops"] == (2, 7)
    spark.sql("DROP TABLE raw_test.circuits")
    assert os.path.exists(os.path.join(landing, "2024-01-07", "circuits.csv"))


def test_landing_store_feeds_the_loads(spark, landing):
    store = RD.LandingStore(spark, landing)
    assert store.delivery_dates() == ["2024-01-07"]
    layers = Layers.fresh(spark, "test-landing")
    contents = {r.table_name: r for r in IN.load_files_into(layers, store).collect()}
    assert len(contents) == 8 and contents["constructors"].text_length == len("mercedesMercedesGerman")
    assert IN.processed_table(layers, FD.PIT_STOPS).count() == 2
    assert IN.processed_table(layers, FD.QUALIFYING).count() == 2
    races = IN.processed_table(layers, FD.RACES)
    assert races.columns[-2:] == ["race_timestamp", "ingestion_date"]
