"""Small synthetic data deliveries and their hand-calculated expected totals."""

import json
from datetime import date
from decimal import Decimal

from tests.support import to_epoch_ms

MONDAY = date(2025, 2, 3)
TUESDAY = date(2025, 2, 4)
CUSTOMERS_HEADER = "customer_id,cust_name,city,grade,salesman_id\n"
SALESMEN_HEADER = "salesman_id,name,city,commission\n"
ORDERS_HEADER = "order_id,purch_amt,order_date,customer_id,salesman_id\n"
# Customer 1 is an exact duplicate; customer 3 differs by region. Salesmen 10 and 14 share a name.
# Order 103 references an unknown salesman and order 104 an unknown customer.
DELIVERY_FILES = {
    "customer_lo": CUSTOMERS_HEADER
    + "1,Ada,London,100,10\n2,Bo,London,,10\n3,Cy,London,200,11\n",
    "customer_ny": CUSTOMERS_HEADER
    + "1,Ada,London,100,10\n3,Cy,New York,200,11\n4,Di,New York,300,12\n",
    "salesman_lo": SALESMEN_HEADER + "10,Sam,London,0.15\n11,Tai,London,0.12\n",
    "salesman_ny": SALESMEN_HEADER
    + "12,Uma,New York,0.13\n13,Val,New York,0.11\n14,Sam,London,0.10\n",
    "orders": ORDERS_HEADER
    + "100,10.25,,1,10\n101,5.25,,3,11\n102,,,2,12\n103,7,,2,99\n104,9,,77,10\n105,1,,2,14\n",
}
EXPECTED_REFRESH_ROWS = [
    ("Sam", "London", Decimal("11.25")),
    ("Tai", "London", Decimal("10.50")),
    ("Uma", "New York", None),
]
EXPECTED_APPEND_ROWS = [
    ("Sam", "London", 21.5),
    ("Tai", "London", 10.5),
    ("Uma", "New York", 0),
    (None, None, 7),
]

NEW_YEARS_EVE_MS = to_epoch_ms("2018-12-31")
ONE = dict(
    song_id="S1",
    title="One",
    artist_id="007",
    year=2001,
    duration=200.5,
    artist_name="Kit",
)
SONG_TWO = ONE | dict(song_id="S2", title="Two", year=0, artist_location="Oslo")
PLAY_EVENT = dict(
    page="NextSong", userId="7", level="free", artist="Kit", song="One", length=200.5
)
LOG_EVENTS = [
    PLAY_EVENT | dict(ts=NEW_YEARS_EVE_MS + 999),
    PLAY_EVENT | dict(ts=NEW_YEARS_EVE_MS + 999),
    PLAY_EVENT | dict(ts=NEW_YEARS_EVE_MS + 1, level="paid", song="Two"),
    PLAY_EVENT | dict(ts=to_epoch_ms("2021-01-03"), userId="8", length=200.501),
    PLAY_EVENT | dict(userId="8"),
    dict(ts=1, page="Home", userId="9"),
]


def json_lines(*records):
    return "".join(json.dumps(record) + "\n" for record in records)
