"""Small tables of edge-case values. All rows, including the malformed values, are synthetic."""

import random
from datetime import datetime, timedelta

from skylag.schema import DELAY_CAUSES

CARRIERS = [
    {"code": code, "description": description}
    for code, description in [
        ("AA", "Alpha Air"),
        ("AA", "Alpha Air"),
        ("BB", 'Beta "B" Air, Inc.'),
        ("BB", None),
        ("NA", "Alpha Air"),
        ("", ""),
        ("é", " padded\nname "),
        (None, "Nobody"),
    ]
]

AIRPORTS = [
    {"iata": iata, "airport": f"{iata} Field", "city": city, "state": state}
    for iata, city, state in [
        ("SFO", "Bay", "CA"),
        ("SFO", "bay", "CA"),
        ("ORD", "Lake", "IL"),
        ("ORD", "Lake", "IL"),
        ("MDW", "Lake", "IL"),
        ("RNO", None, "XN"),
        ("RNO", "", "NV"),
        ("SJC", "NA", None),
        ("STL", "River", "XS"),
        ("JFK", "Isle", "NY"),
        ("BOS", "Åby", "XS"),
        ("", "Blank", ""),
        ("QQQ", "Quiet", "XN"),
        (None, "Nowhere", "XN"),
    ]
]

_ROUTES = [
    tuple(route.split(">"))
    for route in (
        "ORD>SFO ORD>SJC ORD>JFK ORD>ORD SFO>ORD SFO>RNO SFO>JFK SFO>XXX SFO> >ORD SJC>RNO RNO>SJC "
        "RNO>SFO SJC>STL JFK>BOS JFK>STL JFK>ORD BOS>JFK MDW>SFO YYY>ORD ord>SFO"
    ).split()
]

_EDGE_CASE_NUMBERS = [
    "NA",
    " NA ",
    "",
    " 7 ",
    "+4",
    "0012",
    "12.7",
    "-0.5",
    ".5",
    "1e2",
    "\t7",
    "7\n",
]
_INT32_BOUNDARY_VALUES = ["2147483647", "-2147483648", "2147483648"]


def flights(count=1500, seed=1):
    """Generate flights over a few routes and days, a third of them duplicates of one record."""
    rng = random.Random(seed)
    records = [_random_flight(rng) for _ in range(count * 2 // 3)]
    duplicate = records[0] | {
        "year": 2008,
        "month": "1",
        "dayofmonth": 1,
        "uniquecarrier": "AA",
    }
    return records + [duplicate] * (count // 3)


def flight_updates(count=300, seed=2):
    """Generate updates with key conflicts, tied and null times, invalid kinds and duplicates."""
    rng = random.Random(seed)
    target_flights = rng.sample(flights(), 60) + [
        _random_flight(rng) for _ in range(10)
    ]
    messages = []
    for update_id in rng.sample(range(10 * count), count):
        reported_at = datetime(2008, 3, 7, 2, 30) + timedelta(
            hours=12 * rng.randrange(6)
        )
        latency = timedelta(
            hours=rng.choice([-1, 0, 24, 24, 240]), seconds=rng.randrange(2)
        )
        changes = {
            "update_id": update_id,
            "reported_at": rng.choice([None, *[reported_at] * 9]),
            "received_at": reported_at + latency,
            "change_kind": rng.choice(["U"] * 7 + ["D"] * 3 + ["u", "X", None]),
            "arrdelay": _random_number_text(rng, -20, 90),
        }
        messages.append(rng.choice(target_flights) | changes)
    return messages + rng.sample(messages, count // 10)


def _random_flight(rng):
    origin, dest = rng.choice(_ROUTES)
    record = {
        "year": rng.choice(
            [2008] * 20 + [2007] * 5 + [2005, 2009, 0, 2147483647, -2147483648]
        ),
        "month": rng.choice(
            ["1"] * 12 + ["2"] * 6 + ["3", "12", "01", "2.0", "0", "13", "NA"]
        ),
        "dayofmonth": rng.choice([1] * 8 + [2] * 4 + [29, 30, 31, 0, 32]),
        "dayofweek": rng.randrange(9),
        "crsdeptime": rng.randrange(-1, 25) * 100
        + rng.choice([0, 0, 15, 30, 45, 45, 59, 60]),
        "uniquecarrier": rng.choice(
            ["AA"] * 5 + ["BB"] * 3 + ["NA", "", "é", "aa", "ZZ"]
        ),
        "flightnum": rng.choice([1, 2, 3, 2**40]),
        "tailnum": rng.choice(["N1", "N1", "N2", "N3", "NA", ""]),
        "origin": origin,
        "dest": dest,
        "arrdelay": _random_number_text(rng, -20, 90),
        "depdelay": _random_number_text(rng, -20, 120),
        "crselapsedtime": rng.choice(
            ["15", "60", "60", "75", "1500", "0", "NA", "2147483647"]
        ),
        "actualelapsedtime": _random_number_text(rng, 10, 90),
        "taxiout": _random_number_text(rng, 1, 30),
        "distance": _random_number_text(rng, 100, 900),
        "cancelled": rng.choice([0] * 8 + [1, 2]),
        "cancellationcode": rng.choice(["A", "B", "C", "D", "a", ""]),
        "diverted": rng.choice([0] * 8 + [1, 2]),
        **{cause: _random_number_text(rng, -1, 12) for cause in DELAY_CAUSES},
    }
    return {
        name: None if rng.random() < 0.02 else value for name, value in record.items()
    }


def _random_number_text(rng, low, high):
    if rng.random() < 0.1:
        return rng.choice(_EDGE_CASE_NUMBERS + _INT32_BOUNDARY_VALUES)
    return str(rng.randint(low, high))
