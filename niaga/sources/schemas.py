"""Declared schemas of the seller's twelve exported tables.

Money and quantities are ``decimal(18,4)`` in base units (rupiah, pieces,
grams); times are UTC instants; ids are 64-bit. Reading with these schemas
instead of inferring them keeps a drifted export from silently changing a
report's arithmetic.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 4)
LONG = LongType()
INT = IntegerType()
STR = StringType()
TS = TimestampType()
BOOL = BooleanType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SALESORDER_HEADER = _struct(
    ("salesorder_id", LONG), ("salesorder_no", STR), ("source", INT), ("store_id", LONG),
    ("location_id", LONG), ("contact_id", LONG), ("transaction_date", TS), ("created_date", TS),
    ("due_date", TS), ("is_paid", BOOL), ("is_canceled", BOOL), ("is_cod", BOOL),
    ("sub_total", MONEY), ("total_disc", MONEY), ("add_disc", MONEY), ("add_fee", MONEY),
    ("service_fee", MONEY), ("shipping_cost", MONEY), ("insurance_cost", MONEY),
    ("buyer_shipping_cost", MONEY), ("grand_total", MONEY), ("total_amount_mp", MONEY),
    ("customer_name", STR), ("channel_status", STR), ("wms_status", STR), ("payment_method", STR),
    ("note", STR), ("username", STR), ("booking_no", STR), ("tracking_number", STR),
    ("dropshipper", STR), ("district_cd", STR), ("sort_code", STR), ("destination_code", STR),
    ("zone_name", STR), ("zone_id", LONG), ("return_zone_id", LONG), ("shipping_address", STR),
    ("shipping_area", STR), ("shipping_city", STR), ("shipping_province", STR),
    ("shipping_post_code", STR), ("shipping_country", STR), ("shipping_subdistrict", STR),
    ("extra_info", STR), ("picked_in", LONG),
)

SALESORDER_DETAIL = _struct(
    ("salesorder_detail_id", LONG), ("salesorder_id", LONG), ("item_id", LONG),
    ("qty_in_base", MONEY), ("price", MONEY), ("disc_amount", MONEY), ("tax_amount", MONEY),
    ("shipper", STR), ("tracking_no", STR), ("ticket_no", STR),
)

SALESORDER_STATUS = _struct(
    ("salesorder_id", LONG), ("action_id", STR), ("created_date", TS), ("received_at", TS),
)

INVOICE_HEADER = _struct(
    ("invoice_id", LONG), ("invoice_no", STR), ("ref_no", STR), ("contact_id", LONG),
    ("store_id", LONG), ("location_id", LONG), ("source", INT), ("transaction_date", TS),
    ("customer_name", STR), ("sub_total", MONEY), ("total_disc", MONEY), ("add_disc", MONEY),
    ("add_fee", MONEY), ("service_fee", MONEY), ("shipping_cost", MONEY), ("insurance_cost", MONEY),
)

INVOICE_DETAIL = _struct(
    ("invoice_detail_id", LONG), ("invoice_id", LONG), ("item_id", LONG),
    ("salesorder_detail_id", LONG), ("qty_in_base", MONEY), ("price", MONEY),
    ("disc_amount", MONEY), ("tax_amount", MONEY),
)

ITEM_MOVEMENT = _struct(
    ("item_movement_id", LONG), ("trx_no", STR), ("item_id", LONG), ("location_id", LONG),
    ("qty", MONEY), ("amount", MONEY), ("invoice_detail_id", LONG), ("created_date", TS),
)

CONTACT = _struct(
    ("contact_id", LONG), ("contact_name", STR), ("email", STR), ("phone", STR),
    ("s_address", STR), ("s_area", STR), ("s_city", STR), ("s_province", STR),
    ("s_post_code", STR), ("is_dropshipper", BOOL),
)

PICKLIST_DETAIL = _struct(
    ("picklist_id", LONG), ("picklist_no", STR), ("picklist_created_date", TS),
    ("salesorder_id", LONG), ("salesorder_detail_id", LONG), ("bin_id", LONG),
    ("bin_final_code", STR),
)

LABEL_REQUEST = _struct(
    ("request_id", LONG), ("requested_at", TS), ("requested_by", STR), ("payload", STR),
)

ITEM = _struct(
    ("item_id", LONG), ("item_group_id", LONG), ("item_code", STR), ("item_name", STR),
    ("rack_no", STR), ("is_bundle", BOOL), ("package_weight", MONEY),
    ("group_package_weight", MONEY),
    ("variation_values", ArrayType(_struct(("value", STR)))),
    ("components", ArrayType(_struct(("item_id", LONG), ("qty", MONEY)))),
    ("average_costs", ArrayType(MONEY)),
)

STORE = _struct(
    ("store_id", LONG), ("store_name", STR), ("store_phone", STR), ("address", STR),
    ("setting", STR), ("logo", ArrayType(_struct(("thumbnail", STR)))),
)

CHANNEL_STATUS = _struct(
    ("source", INT), ("channel_name", STR), ("channel_status", STR), ("status", STR),
    ("internal_status", STR),
)

# One record of a label request payload (a JSON array of these). The order id
# is read as text so that quoted ids can be converted explicitly.
LABEL_RECORD = _struct(
    ("salesorder_id", STR), ("city_code", STR), ("district_code", STR),
    ("shipping_service", STR), ("logo_dropoff", STR), ("logo_delivery", STR),
    ("masked_customer_name", STR), ("masked_customer_phone", STR),
)

TABLE_SCHEMAS: dict[str, StructType] = {
    "salesorder_header": SALESORDER_HEADER,
    "salesorder_detail": SALESORDER_DETAIL,
    "salesorder_status": SALESORDER_STATUS,
    "invoice_header": INVOICE_HEADER,
    "invoice_detail": INVOICE_DETAIL,
    "item_movement": ITEM_MOVEMENT,
    "contact": CONTACT,
    "picklist_detail": PICKLIST_DETAIL,
    "label_request": LABEL_REQUEST,
    "item": ITEM,
    "store": STORE,
    "channel_status": CHANNEL_STATUS,
}
