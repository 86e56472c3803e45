"""Reference SQL (DuckDB dialect) for the tables as they stand after the last delivery.

The test suite registers each raw feed as a view under its own name and runs
these statements as an independent statement of what the Spark jobs must
return.  They are composed into the report queries' reference SQL.
"""

LATEST_DELIVERY_SQL = "(SELECT max(file_date) FROM circuits)"

# Start time ``HH:mm:ss`` on the race date, NULL when the time is not of that form.
RACE_TIMESTAMP_TEMPLATE = ("CASE WHEN regexp_full_match({t}, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') "
                           "THEN strptime(strftime({d}, '%Y-%m-%d') || ' ' || {t}, '%Y-%m-%d %H:%M:%S') END")
RACE_TIMESTAMP_SQL = RACE_TIMESTAMP_TEMPLATE.format(d="date", t="time")

DRIVER_FULL_NAME_SQL = "(name.forename || ' ' || name.surname)"

# Results each delivery writes: lowest resultId per (race, driver) within the delivery.
DELIVERED_RESULTS_SQL = """
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
       number, grid, position, positionText AS position_text, positionOrder AS position_order, points, laps,
       time, milliseconds, fastestLap AS fastest_lap, "rank", fastestLapTime AS fastest_lap_time,
       fastestLapSpeed AS fastest_lap_speed, file_date
FROM (SELECT *, row_number() OVER (PARTITION BY file_date, raceId, driverId ORDER BY resultId) AS pw_first
      FROM results) d
WHERE pw_first = 1
"""

PROCESSED_RESULTS_SQL = f"""
SELECT * EXCLUDE (pw_last)
FROM (SELECT *, row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) AS pw_last
      FROM ({DELIVERED_RESULTS_SQL}) a) b
WHERE pw_last = 1
"""

PROCESSED_LAP_TIMES_SQL = """
SELECT race_id, driver_id, lap, position, time, milliseconds, file_date
FROM (SELECT raceId AS race_id, driverId AS driver_id, lap, position, time, milliseconds, file_date,
             row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) AS pw_last
      FROM (SELECT DISTINCT * FROM lap_times) d) l
WHERE pw_last = 1
"""

PROCESSED_PIT_STOPS_SQL = """
SELECT race_id, driver_id, stop, lap, time, duration, milliseconds, file_date
FROM (SELECT raceId AS race_id, driverId AS driver_id, stop, lap, time, duration, milliseconds, file_date,
             row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) AS pw_last
      FROM (SELECT DISTINCT * FROM pit_stops) d) p
WHERE pw_last = 1
"""

PROCESSED_QUALIFYING_SQL = """
SELECT qualify_id, race_id, driver_id, constructor_id, number, position, q1, q2, q3, file_date
FROM (SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id,
             number, position, q1, q2, q3, file_date,
             row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) AS pw_last
      FROM (SELECT DISTINCT * FROM qualifying) d) q
WHERE pw_last = 1
"""

LATEST_CIRCUITS_SQL = f"""
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat AS latitude,
       lng AS longitude, alt AS altitude, file_date
FROM circuits WHERE file_date = {LATEST_DELIVERY_SQL}
"""

LATEST_RACES_SQL = f"""
SELECT raceId AS race_id, year AS race_year, round, circuitId AS circuit_id, name,
       {RACE_TIMESTAMP_SQL} AS race_timestamp, date
FROM races WHERE file_date = {LATEST_DELIVERY_SQL}
"""

LATEST_DRIVERS_SQL = f"""
SELECT driverId AS driver_id, driverRef AS driver_ref, number, code, {DRIVER_FULL_NAME_SQL} AS name, dob,
       nationality, file_date
FROM drivers WHERE file_date = {LATEST_DELIVERY_SQL}
"""

LATEST_CONSTRUCTORS_SQL = f"""
SELECT constructorId AS constructor_id, constructorRef AS constructor_ref, name, nationality, file_date
FROM constructors WHERE file_date = {LATEST_DELIVERY_SQL}
"""

# race_results after the last delivery, without the run-time created_date column.
RACE_RESULTS_SQL = f"""
WITH res AS ({DELIVERED_RESULTS_SQL}),
src AS (
  SELECT r.race_id, ra.year AS race_year, ra.name AS race_name,
         {RACE_TIMESTAMP_TEMPLATE.format(d="ra.date", t="ra.time")} AS race_date,
         c.location AS circuit_location, (d.name.forename || ' ' || d.name.surname) AS driver_name,
         d.number AS driver_number, d.nationality AS driver_nationality, co.name AS team, r.grid, r.fastest_lap,
         r.time AS race_time, r.points, r.position, r.file_date, r.result_id
  FROM res r
  JOIN races ra ON ra.raceId = r.race_id AND ra.file_date = r.file_date
  JOIN circuits c ON c.circuitId = ra.circuitId AND c.file_date = r.file_date
  JOIN drivers d ON d.driverId = r.driver_id AND d.file_date = r.file_date
  JOIN constructors co ON co.constructorId = r.constructor_id AND co.file_date = r.file_date
),
named AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_date, race_id, driver_name
                                              ORDER BY result_id) AS pw_first
                 FROM src WHERE driver_name IS NOT NULL) n
  WHERE pw_first = 1
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY race_id, driver_name ORDER BY file_date DESC) AS pw_last
                 FROM named) l
  WHERE pw_last = 1
)
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality,
       team, grid, fastest_lap, race_time, points, position, file_date FROM latest
UNION ALL
SELECT race_id, race_year, race_name, race_date, circuit_location, driver_name, driver_number, driver_nationality,
       team, grid, fastest_lap, race_time, points, position, file_date FROM src WHERE driver_name IS NULL
"""

# calculated_race_results after the last delivery, without its run-time columns;
# ``was_updated`` tells whether a later delivery scored the pair again.
CALCULATED_RACE_RESULTS_SQL = f"""
WITH res AS ({DELIVERED_RESULTS_SQL}),
scored AS (
  SELECT ra.year AS race_year, co.name AS team_name, r.driver_id,
         (d.name.forename || ' ' || d.name.surname) AS driver_name, r.race_id, r.position,
         CAST(trunc(r.points) AS INTEGER) AS points, CAST(11 - r.position AS INTEGER) AS calculated_points,
         r.file_date
  FROM res r
  JOIN drivers d ON d.driverId = r.driver_id AND d.file_date = r.file_date
  JOIN constructors co ON co.constructorId = r.constructor_id AND co.file_date = r.file_date
  JOIN races ra ON ra.raceId = r.race_id AND ra.file_date = r.file_date
  WHERE r.position <= 10
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date) AS pw_first,
            row_number() OVER (PARTITION BY driver_id, race_id ORDER BY file_date DESC) AS pw_last,
            count(*) OVER (PARTITION BY driver_id, race_id) AS pw_n
  FROM scored
)
SELECT f.race_year, f.team_name, f.driver_id, f.driver_name, f.race_id, l.position, l.points, l.calculated_points,
       f.pw_n > 1 AS was_updated
FROM ordered f JOIN ordered l ON f.driver_id = l.driver_id AND f.race_id = l.race_id
WHERE f.pw_first = 1 AND l.pw_last = 1
"""
