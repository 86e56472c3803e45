"""The eight raw feeds: declared schemas, delivery formats and load policies.

Each feed is described once here; readers, raw catalog tables, ingestion jobs
and quality checks all derive from the same specification, so the schema and
the column mapping cannot drift apart between them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Raw column declarations of each feed, in delivery order.  Ids are BIGINT.
CIRCUITS_DDL = ("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
                "lat DOUBLE, lng DOUBLE, alt INT, url STRING")
RACES_DDL = ("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
             "time STRING, url STRING")
CONSTRUCTORS_DDL = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
DRIVERS_DDL = ("driverId BIGINT, driverRef STRING, number INT, code STRING, "
               "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING")
RESULTS_DDL = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, grid INT, "
               "position INT, positionText STRING, positionOrder INT, points FLOAT, laps INT, time STRING, "
               "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, fastestLapSpeed STRING, "
               "statusId INT")
PIT_STOPS_DDL = ("raceId BIGINT, driverId BIGINT, stop INT, lap INT, time STRING, duration STRING, "
                 "milliseconds INT")
LAP_TIMES_DDL = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
QUALIFYING_DDL = ("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
                  "position INT, q1 STRING, q2 STRING, q3 STRING")


@dataclass(frozen=True)
class Feed:
    """How one raw feed is delivered and how it lands in the processed layer.

    ``renames`` maps raw names to processed names, in processed column order;
    raw columns missing from it are dropped.  ``load`` is ``replace`` for
    dimensions (delivered whole each time) and ``upsert`` for facts.
    """

    name: str                      # feed name as delivered
    table: str                     # processed table name
    ddl: str                       # declared raw schema
    file_format: str               # csv or json
    path: str                      # file or folder inside a delivery folder
    renames: tuple[tuple[str, str], ...]
    load: str                      # replace | upsert
    keys: tuple[str, ...]          # processed merge key
    raw_keys: tuple[str, ...]      # the same key in raw names
    partition: str | None = None   # processed partition column
    header: bool = True
    multiline: bool = False
    audit: bool = True             # adds data_source and file_date columns
    dedupe_by: tuple[str, ...] = ()          # raw keys reduced to one row per delivery
    dedupe_order: tuple[str, ...] = ()       # lowest value wins
    reject_conflicts: bool = False           # two different rows for one key fail the load
    id_columns: tuple[str, ...] = field(default=())   # raw id columns checked for NULLs/orphans

    @property
    def cluster_by(self) -> str:
        """Raw column whose hash partitioning serves every per-key step of a load.

        All within-delivery and across-delivery keys of a fact contain the
        race, except qualifying, whose rows can move between races.
        """
        return "raceId" if "raceId" in self.raw_keys else self.raw_keys[0]

    @property
    def schema(self) -> T.StructType:
        return T._parse_datatype_string(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def processed_columns(self) -> list[str]:
        return [new for _, new in self.renames]


CIRCUITS = Feed(
    name="circuits", table="circuits", ddl=CIRCUITS_DDL, file_format="csv", path="circuits.csv",
    renames=(("circuitId", "circuit_id"), ("circuitRef", "circuit_ref"), ("name", "name"),
             ("location", "location"), ("country", "country"), ("lat", "latitude"),
             ("lng", "longitude"), ("alt", "altitude")),
    load="replace", keys=("circuit_id",), raw_keys=("circuitId",), id_columns=("circuitId",))

RACES = Feed(
    name="races", table="races", ddl=RACES_DDL, file_format="csv", path="races.csv",
    renames=(("raceId", "race_id"), ("year", "race_year"), ("round", "round"),
             ("circuitId", "circuit_id"), ("name", "name")),
    load="replace", keys=("race_id",), raw_keys=("raceId",), partition="race_year", audit=False,
    id_columns=("raceId", "circuitId"))

CONSTRUCTORS = Feed(
    name="constructors", table="constructors", ddl=CONSTRUCTORS_DDL, file_format="json",
    path="constructors.json",
    renames=(("constructorId", "constructor_id"), ("constructorRef", "constructor_ref"), ("name", "name"),
             ("nationality", "nationality")),
    load="replace", keys=("constructor_id",), raw_keys=("constructorId",), id_columns=("constructorId",))

DRIVERS = Feed(
    name="drivers", table="drivers", ddl=DRIVERS_DDL, file_format="json", path="drivers.json",
    renames=(("driverId", "driver_id"), ("driverRef", "driver_ref"), ("number", "number"), ("code", "code"),
             ("name", "name"), ("dob", "dob"), ("nationality", "nationality")),
    load="replace", keys=("driver_id",), raw_keys=("driverId",), id_columns=("driverId",))

RESULTS = Feed(
    name="results", table="results", ddl=RESULTS_DDL, file_format="json", path="results.json",
    renames=(("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
             ("constructorId", "constructor_id"), ("number", "number"), ("grid", "grid"),
             ("position", "position"), ("positionText", "position_text"), ("positionOrder", "position_order"),
             ("points", "points"), ("laps", "laps"), ("time", "time"), ("milliseconds", "milliseconds"),
             ("fastestLap", "fastest_lap"), ("rank", "rank"), ("fastestLapTime", "fastest_lap_time"),
             ("fastestLapSpeed", "fastest_lap_speed")),
    load="upsert", keys=("result_id", "race_id"), raw_keys=("resultId", "raceId"), partition="race_id_from",
    dedupe_by=("raceId", "driverId"), dedupe_order=("resultId",),
    id_columns=("resultId", "raceId", "driverId", "constructorId"))

PIT_STOPS = Feed(
    name="pit_stops", table="pitstop", ddl=PIT_STOPS_DDL, file_format="json", path="pit_stops.json",
    renames=(("raceId", "race_id"), ("driverId", "driver_id"), ("stop", "stop"), ("lap", "lap"),
             ("time", "time"), ("duration", "duration"), ("milliseconds", "milliseconds")),
    load="upsert", keys=("race_id", "driver_id", "stop"), raw_keys=("raceId", "driverId", "stop"),
    partition="race_id_from", multiline=True, reject_conflicts=True, id_columns=("raceId", "driverId"))

LAP_TIMES = Feed(
    name="lap_times", table="laptime", ddl=LAP_TIMES_DDL, file_format="csv", path="lap_times",
    renames=(("raceId", "race_id"), ("driverId", "driver_id"), ("lap", "lap"), ("position", "position"),
             ("time", "time"), ("milliseconds", "milliseconds")),
    load="upsert", keys=("race_id", "driver_id", "lap"), raw_keys=("raceId", "driverId", "lap"),
    partition="race_id_from", header=False, reject_conflicts=True, id_columns=("raceId", "driverId"))

QUALIFYING = Feed(
    name="qualifying", table="qualifying", ddl=QUALIFYING_DDL, file_format="json", path="qualifying",
    renames=(("qualifyId", "qualify_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
             ("constructorId", "constructor_id"), ("number", "number"), ("position", "position"),
             ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
    load="upsert", keys=("qualify_id",), raw_keys=("qualifyId",), partition="race_id_from", multiline=True,
    reject_conflicts=True, id_columns=("qualifyId", "raceId", "driverId", "constructorId"))

#: What the status ids of results mean; only looked up, never loaded into a table.
STATUS = Feed(
    name="status", table="status", ddl="statusId BIGINT, status STRING", file_format="csv", path="status.csv",
    renames=(("statusId", "status_id"), ("status", "status")), load="replace", keys=("status_id",), raw_keys=("statusId",))

DIMENSIONS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS)
FACTS = (RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
ALL_FEEDS = (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)

# Which dimension feed an id column refers to.
REFERENCES = {"raceId": RACES, "driverId": DRIVERS, "constructorId": CONSTRUCTORS, "circuitId": CIRCUITS}
