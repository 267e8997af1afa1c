"""Column names and Spark SQL types of the input tables."""

from collections.abc import Mapping

# Raw flight schema, in file column order. Numeric columns that can contain NA are strings.
RAW_FLIGHTS = {
    "year": "int",
    "month": "string",
    "dayofmonth": "int",
    "dayofweek": "int",
    "deptime": "string",
    "crsdeptime": "int",
    "arrtime": "string",
    "crsarrtime": "int",
    "uniquecarrier": "string",
    "flightnum": "bigint",
    "tailnum": "string",
    "actualelapsedtime": "string",
    "crselapsedtime": "string",
    "airtime": "string",
    "arrdelay": "string",
    "depdelay": "string",
    "origin": "string",
    "dest": "string",
    "distance": "string",
    "taxiin": "string",
    "taxiout": "string",
    "cancelled": "int",
    "cancellationcode": "string",
    "diverted": "int",
    "carrierdelay": "string",
    "weatherdelay": "string",
    "nasdelay": "string",
    "securitydelay": "string",
    "lateaircraftdelay": "string",
}

DELAY_MEASURES = ("arrdelay", "depdelay")
DELAY_CAUSES = (
    "carrierdelay",
    "weatherdelay",
    "nasdelay",
    "securitydelay",
    "lateaircraftdelay",
)

# String columns that are cast to integers before any analysis.
NUMBER_TEXT_COLUMNS = ("month", *DELAY_MEASURES, *DELAY_CAUSES)

TYPED_FLIGHTS = RAW_FLIGHTS | dict.fromkeys(NUMBER_TEXT_COLUMNS, "int")

# The columns most consumers need: date, carrier, flight number, route and delays.
CORE_COLUMNS = (
    "year",
    "month",
    "dayofmonth",
    "dayofweek",
    "uniquecarrier",
    "flightnum",
    "origin",
    "dest",
    "arrdelay",
    "depdelay",
)

# The business key that matches a correction to a flight. It is not unique in the raw data.
FLIGHT_KEY = ("year", "month", "dayofmonth", "uniquecarrier", "flightnum", "origin")

CARRIERS = {"code": "string", "description": "string"}

AIRPORTS = {
    "iata": "string",
    "airport": "string",
    "city": "string",
    "state": "string",
    "lat": "double",
    "lon": "double",
}

FLIGHT_UPDATES = {
    "update_id": "bigint",
    "reported_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "change_kind": "string",
    **{name: RAW_FLIGHTS[name] for name in CORE_COLUMNS},
    "remark": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {sql_type}" for name, sql_type in columns.items())
