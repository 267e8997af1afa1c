"""The nine analyses in the standard delay report, each defined as a query on a ``DelayCube``."""

from pyspark.sql import DataFrame

from skylag.delays.study import DelayCube
from skylag.presets import EAST_COAST, FOCUS_AIRPORT, MAIN_HUB


def sfo_monthly_arrival_delay(study: DelayCube) -> DataFrame:
    """Aggregate late arrivals at SFO by month. ``total_arrival_delay`` is a mean, not a sum."""
    return study.at(FOCUS_AIRPORT).by_month("arrdelay", "total_arrival_delay")


def sfo_monthly_departure_delay(study: DelayCube) -> DataFrame:
    """Compute the monthly mean delay of late departures bound for SFO."""
    return study.at(FOCUS_AIRPORT).by_month("depdelay", "avg_dep_delay")


def ord_monthly_departure_delay(study: DelayCube) -> DataFrame:
    """Compute the monthly mean delay of late departures bound for ORD."""
    return study.at(MAIN_HUB).by_month("depdelay", "avg_dep_delay")


def sfo_weekday_arrival_delay(study: DelayCube) -> DataFrame:
    """Compute the mean delay of late arrivals at SFO by weekday."""
    return study.at(FOCUS_AIRPORT).by_weekday("arrdelay", "avg_arrival_delay")


def carrier_arrival_delay(study: DelayCube) -> DataFrame:
    """Compute the mean delay of each carrier's late arrivals across all airports."""
    return study.by_carrier("arrdelay", "average_arrival_delay")


def sfo_carrier_ranking(study: DelayCube) -> DataFrame:
    """Rank carriers by mean arrival delay at SFO for flights that departed late."""
    sfo_cube = study.at(FOCUS_AIRPORT)
    return sfo_cube.carrier_ranking(
        "arrdelay", "average_arrival_delay", delayed_on="depdelay"
    )


def carrier_city_pair_delay(study: DelayCube, airports: DataFrame) -> DataFrame:
    """Compute the mean delay of late arrivals by airline and city pair."""
    return study.by_city_pair(airports, "arrdelay", "average_arrival_delay")


def east_coast_departure_delay(study: DelayCube) -> DataFrame:
    """Compute the monthly mean delay of late departures bound for the east coast."""
    return study.at(EAST_COAST).by_month("depdelay", "average_dep_delay")


def east_coast_arrival_delay(study: DelayCube) -> DataFrame:
    """Compute the monthly mean delay of late arrivals on the east coast."""
    return study.at(EAST_COAST).by_month("arrdelay", "average_arr_delay")
