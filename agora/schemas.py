"""Declared schemas of every table the library reads or writes.

Money is ``decimal(19,4)`` (exact, four places); timestamps are UTC instants.
Source tables are always read with these schemas, never inferred, so a file
with a drifted type fails at read time instead of producing wrong sums.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
# Sums of money keep four places; 38 digits is the widest exact decimal.
MONEY_SUM = T.DecimalType(38, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, S, B, TS = T.LongType(), T.StringType(), T.BooleanType(), T.TimestampType()

STATE_PROVINCE = _schema(
    ("state_province_id", L),
    ("state_province_code", S),
    ("name", S),
    ("country_region_code", S),
    ("country_name", S),
    ("territory_id", L),
)

SALES_TERRITORY = _schema(
    ("territory_id", L),
    ("name", S),
    ("country_region_code", S),
    ("territory_group", S),
)

PERSON = _schema(
    ("business_entity_id", L),
    ("person_type", S),
    ("first_name", S),
    ("middle_name", S),
    ("last_name", S),
    ("modified_date", TS),
)

STORE = _schema(
    ("business_entity_id", L),
    ("name", S),
    ("sales_person_id", L),
    ("modified_date", TS),
)

SALES_CUSTOMER = _schema(
    ("customer_id", L),
    ("person_id", L),
    ("store_id", L),
    ("territory_id", L),
    ("account_number", S),
)

ADDRESS = _schema(
    ("address_id", L),
    ("address_line1", S),
    ("address_line2", S),
    ("city", S),
    ("state_province_id", L),
    ("postal_code", S),
)

ENTITY_ADDRESS = _schema(
    ("business_entity_id", L),
    ("address_id", L),
    ("address_type", S),
)

ORDER_HEADER = _schema(
    ("sales_order_id", L),
    ("order_date", TS),
    ("customer_id", L),
    ("online_order_flag", B),
    ("ship_to_address_id", L),
    ("territory_id", L),
    ("sales_person_id", L),
    ("sub_total", MONEY),
    ("tax_amt", MONEY),
    ("freight", MONEY),
    ("total_due", MONEY),
    ("comment", S),
)

PRODUCT = _schema(
    ("product_id", L),
    ("name", S),
    ("product_number", S),
    ("make_flag", B),
    ("list_price", MONEY),
    ("sell_end_date", TS),
    ("discontinued_date", TS),
)

AUCTION = _schema(
    ("auction_id", L),
    ("product_id", L),
    ("initial_bid_price", MONEY),
    ("expire_date", TS),
    ("auction_status", S),
    ("listed_date", TS),
    ("updated_date", TS),
    ("winning_customer_id", L),
)

BID = _schema(
    ("bid_id", L),
    ("auction_id", L),
    ("customer_id", L),
    ("bid_amount", MONEY),
    ("bid_date", TS),
)

AUCTION_COMMAND = _schema(
    ("command_id", L),
    ("ts", TS),
    ("kind", S),
    ("product_id", L),
    ("customer_id", L),
    ("amount", MONEY),
    ("expire_date", TS),
)

COMMAND_ARRIVAL = _schema(("command_id", L), ("arrived_at", TS))

# Candidate bid rules: the least raise, and the cap as a multiple of the list price.
BID_RULE = _schema(("rule_id", L), ("increment", MONEY), ("maximum_bid_limit", T.DecimalType(10, 4)))

CITY_LOCATION = _schema(
    ("city_id", L),
    ("city", S),
    ("state_province_id", L),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
)

# One row per judged command: the result of a listing, bid, cancel or close.
OUTCOME = _schema(
    ("command_id", L),
    ("kind", S),
    ("product_id", L),
    ("auction_id", L),
    ("accepted", B),
    ("reason", S),
    ("error_code", T.IntegerType()),
    ("stored_amount", MONEY),
    ("status_after", S),
)

# A row of an audit: which rule a row of which table breaks.
VIOLATION = _schema(("rule", S), ("table_name", S), ("row_id", L))

TABLES: dict[str, T.StructType] = {
    "state_province": STATE_PROVINCE,
    "sales_territory": SALES_TERRITORY,
    "person": PERSON,
    "store": STORE,
    "sales_customer": SALES_CUSTOMER,
    "address": ADDRESS,
    "entity_address": ENTITY_ADDRESS,
    "order_header": ORDER_HEADER,
    "product": PRODUCT,
    "auction": AUCTION,
    "bid": BID,
    "auction_command": AUCTION_COMMAND,
    "command_arrival": COMMAND_ARRIVAL,
    "bid_rule": BID_RULE,
    "city_location": CITY_LOCATION,
}
