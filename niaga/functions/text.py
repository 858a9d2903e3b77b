"""Column expressions for label text: order numbers, notes, payment flags,
addresses, variants, store details.

All are built from Spark's own functions so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters trimmed from both ends of a note: space, zero-width space,
# zero-width non-joiner, zero-width joiner and no-break space.
NOTE_TRIM_CHARS = " \u200b\u200c\u200d\u00a0"
# Runs of these become one space inside a note: the trimmed set plus the
# ASCII whitespace class (tab, LF, CR, vertical tab, form feed). Spelled out
# because "\s" differs between regex engines.
NOTE_SPACE_RUN = "[ \\t\\n\\r\\x0B\\f\\u200B\\u200C\\u200D\\u00A0]+"

# Payment method texts that mean cash on delivery, checked in this order
# after an exact "NON COD": LIKE patterns, exact texts, and substrings.
NON_COD_TEXT = "NON COD"
COD_LIKE_PATTERNS = ("Cash on Delivery", "Cash_on_Delivery")
COD_EXACT_TEXTS = ("CashOnDelivery",)
COD_SUBSTRINGS = ("COD", "Bayar di Tempat")

# Shipping services printed as "instant": case-insensitive substrings.
INSTANT_SERVICE_SUBSTRINGS = ("sameday", "int")

# Keys read from the order's extra_info JSON and the store's setting JSON.
COD_CHECK_KEY = "cod_mutual_check"
PICKUP_CODE_KEY = "pickup_code"
PICKUP_ADDRESS_KEY = "default_pickup_address"
COD_CHECK_TRUE_TEXTS = ("true", "on")

# Channel codes with special label rules.
SOURCE_NO_STREET = 0      # the street line is blanked
SOURCE_NO_REGION = 64     # area, city, province, post code and country are blanked


def order_number(salesorder_no: Column) -> Column:
    """The order number without its channel prefix: everything after the first '-'."""
    return F.substr(salesorder_no, F.instr(salesorder_no, "-") + F.lit(1))


def clean_note(note: Column) -> Column:
    """Trim invisible and plain spaces from both ends, then collapse space runs to one space."""
    trimmed = F.btrim(note, F.lit(NOTE_TRIM_CHARS))
    return F.regexp_replace(trimmed, F.lit(NOTE_SPACE_RUN), F.lit(" "))


def payment_type(payment_method: Column, is_cod: Column) -> Column:
    """'cod' or 'non cod' from the payment text, first rule that holds."""
    cod = F.lit(False)
    for pattern in COD_LIKE_PATTERNS:
        cod = cod | payment_method.like(pattern)
    for text in COD_EXACT_TEXTS:
        cod = cod | (payment_method == F.lit(text))
    for sub in COD_SUBSTRINGS:
        cod = cod | payment_method.contains(sub)
    cod = F.coalesce(cod, F.lit(False)) | F.coalesce(is_cod, F.lit(False))
    return (
        F.when(payment_method == F.lit(NON_COD_TEXT), F.lit("non cod"))
        .when(cod, F.lit("cod"))
        .otherwise(F.lit("non cod"))
    )


_MALFORMED = "_malformed"
_STRICT_JSON = {"columnNameOfCorruptRecord": _MALFORMED, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_EXTRA_INFO_SCHEMA = T.StructType(
    [T.StructField(COD_CHECK_KEY, T.StringType()), T.StructField(PICKUP_CODE_KEY, T.StringType())]
)


def json_value(text: Column, value_type: str) -> Column:
    """A text's JSON value as ``value_type``; NULL unless the text is one JSON value of that type and nothing else.

    Keys may be repeated (the last one counts). Spark's parser stops after the
    first value of a text; within an object and within an array, anything after
    the value is an error.
    """

    def within(start: str, end: str, kind: str) -> Column:
        return F.from_json(F.concat(F.lit(start), text, F.lit(end)), f"v {kind}, {_MALFORMED} string", _STRICT_JSON)

    in_object, in_array = within('{"v":', "}", value_type), within('{"v":[', "]}", "string")
    return F.when(in_object[_MALFORMED].isNull() & in_array[_MALFORMED].isNull(), in_object["v"])


def extra_info_fields(extra_info: Column) -> Column:
    """Parse the order's extra_info JSON; text that is not strictly JSON gives NULL fields."""
    return json_value(extra_info, _EXTRA_INFO_SCHEMA.simpleString())


def cod_check_raw(extra_info: Column) -> Column:
    """The COD-check flag as text ('true', 'off', ...), NULL when missing or unparseable."""
    return extra_info_fields(extra_info)[COD_CHECK_KEY]


def cod_check_label(raw_flag: Column) -> Column:
    """'Yes' when the flag text is 'true' or 'on', else 'No'."""
    return F.when(raw_flag.isin(*COD_CHECK_TRUE_TEXTS), F.lit("Yes")).otherwise(F.lit("No"))


def pickup_code(extra_info: Column) -> Column:
    """The pickup code from extra_info, '' when missing or unparseable."""
    return F.coalesce(extra_info_fields(extra_info)[PICKUP_CODE_KEY], F.lit(""))


def instant_flag(shipping_service: Column) -> Column:
    """1 when the shipping service names a same-day or international-like service, else 0."""
    low = F.lower(shipping_service)
    hit = F.lit(False)
    for sub in INSTANT_SERVICE_SUBSTRINGS:
        hit = hit | low.contains(sub)
    return F.when(F.coalesce(hit, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def express_flag(booking_no: Column) -> Column:
    """'Ya' when the order carries a booking number (a space counts), else 'Tidak'."""
    return F.when(booking_no.isNull() | (booking_no == F.lit("")), F.lit("Tidak")).otherwise(F.lit("Ya"))


def yes_no(flag: Column) -> Column:
    """'Ya' for true, 'Tidak' for false or NULL."""
    return F.when(F.coalesce(flag, F.lit(False)), F.lit("Ya")).otherwise(F.lit("Tidak"))


def variant_label(variation_values: Column) -> Column:
    """Variation values joined with '-' in order, NULL values skipped; ' ' for NULL or empty."""
    joined = F.array_join(F.transform(variation_values, lambda v: v["value"]), "-")
    return F.when(F.size(variation_values) > 0, joined).otherwise(F.lit(" "))


def prefixed(part: Column, prefix: str = ", ") -> Column:
    """``prefix || part``: NULL stays NULL."""
    return F.concat(F.lit(prefix), part)


def address_parts(source: Column, street, area, city, province, post_code, country) -> dict[str, Column]:
    """The printed address parts after channel blanking and ', ' prefixes."""
    blank_region = source == F.lit(SOURCE_NO_REGION)

    def region(c: Column) -> Column:
        return F.when(blank_region, F.lit("")).otherwise(c)

    return {
        "street": F.when(source == F.lit(SOURCE_NO_STREET), F.lit("")).otherwise(street),
        "area": region(prefixed(area)),
        "city": region(city),
        "province": region(prefixed(province)),
        "post_code": region(prefixed(post_code)),
        "country": region(country),
    }


def full_address(parts: dict[str, Column]) -> Column:
    """Join the parts with spaces; NULL parts are skipped, empty ones kept."""
    return F.concat_ws(
        " ",
        F.concat_ws(" ", parts["street"], parts["area"]),
        F.concat_ws(" ", parts["city"], parts["province"], parts["post_code"]),
        parts["country"],
    )


_SETTING_SCHEMA = T.StructType(
    [
        T.StructField(
            PICKUP_ADDRESS_KEY,
            T.StructType([T.StructField("address", T.StringType())]),
        )
    ]
)


def store_address(address: Column, setting: Column) -> Column:
    """The store's address, else the second ' - ' field of its default pickup address."""
    pickup = F.from_json(setting, _SETTING_SCHEMA)[PICKUP_ADDRESS_KEY]["address"]
    return F.coalesce(address, F.split_part(pickup, F.lit(" - "), F.lit(2)))


def first_logo(logo: Column) -> Column:
    """Thumbnail of the store's first logo, '' when there is none."""
    return F.coalesce(F.try_element_at(logo, F.lit(1))["thumbnail"], F.lit(""))


def brand_code(store_name: Column, keyword: str = "lumo", brand: str = "lumo", default: str = "nara") -> Column:
    """A brand code: ``brand`` when the lower-cased name contains ``keyword``, else ``default``."""
    return F.when(F.lower(store_name).contains(keyword), F.lit(brand)).otherwise(F.lit(default))


def short_store_code(store_name: Column) -> Column:
    """The store name's first three characters, printed as its logo text."""
    return F.left(store_name, F.lit(3))
