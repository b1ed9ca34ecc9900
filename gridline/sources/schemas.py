"""Declared read schemas of the eight raw feeds.

Each feed is read with a fixed schema, never inferred: CSV binds columns by position and
JSON by field name, and a field that does not parse as its declared type reads as null.
``file_date`` is not part of a delivered file; it comes from the delivery folder.
"""

CIRCUITS = ("circuitId BIGINT, circuitRef STRING, name STRING, location STRING, country STRING, "
            "lat DOUBLE, lng DOUBLE, alt INT, url STRING")
RACES = ("raceId BIGINT, year INT, round INT, circuitId BIGINT, name STRING, date DATE, "
         "time STRING, url STRING")
CONSTRUCTORS = "constructorId BIGINT, constructorRef STRING, name STRING, nationality STRING, url STRING"
DRIVERS = ("driverId BIGINT, driverRef STRING, number INT, code STRING, "
           "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, url STRING")
RESULTS = ("resultId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
           "grid INT, position INT, positionText STRING, points FLOAT, laps INT, time STRING, "
           "milliseconds INT, fastestLap INT, rank INT, fastestLapTime STRING, "
           "fastestLapSpeed FLOAT, statusId STRING")
PIT_STOPS = ("raceId BIGINT, driverId BIGINT, stop STRING, lap INT, time STRING, duration STRING, "
             "milliseconds INT")
LAP_TIMES = "raceId BIGINT, driverId BIGINT, lap INT, position INT, time STRING, milliseconds INT"
QUALIFYING = ("qualifyId BIGINT, raceId BIGINT, driverId BIGINT, constructorId BIGINT, number INT, "
              "position INT, q1 STRING, q2 STRING, q3 STRING")

BY_FEED = {
    "circuits": CIRCUITS,
    "races": RACES,
    "constructors": CONSTRUCTORS,
    "drivers": DRIVERS,
    "results": RESULTS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
}


def with_file_date(schema: str) -> str:
    """The schema of a landing table that carries its delivery date as a column."""
    return f"{schema}, file_date STRING"
