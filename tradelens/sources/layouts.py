"""Field layouts of the marketplace and retail exports.

Positions are 0-based field indexes in the delimited lines.  The header
tokens are the column names that mark a header line in each export.
"""

from __future__ import annotations

from tradelens.sources.delimited import Field, Layout

# Wide order export: 100 comma-separated fields, header token ORDERID; an empty number reads as 0.
ORDER_EXPORT = Layout(
    fields=(
        Field("sale_day", 0, "int", 0),
        Field("serial_no", 1, "bigint", 0),
        Field("kind", 2, "int", 0),
        Field("sale_type", 3, "string"),
        Field("channel_code", 4, "int", 0),
        Field("order_id", 5, "bigint", 0),
        Field("price", 6, "double", 0.0),
        Field("quantity", 7, "int", 0),
        Field("list_price", 25, "double", 0.0),
        Field("shipping_cost", 72, "double", 0.0),
        Field("delivery_id", 75, "bigint", 0),
        Field("item_id", 89, "bigint", 0),
        Field("vendor_item_id", 90, "bigint", 0),
    ),
    header_token="ORDERID",
    exact_width=100,
)

# Cancellation export: 32 fields, header token ORDERID; text kept as written after quote removal.
CANCEL_EXPORT = Layout(
    fields=(
        Field("cancel_type", 1, "string", ""),
        Field("order_id", 3, "bigint"),
        Field("duty", 15, "string", ""),
    ),
    header_token="ORDERID",
    exact_width=32,
)

# Vendor item export: header token VENDORID; lines need more than 3 fields; texts stand bare, so their quotes are their own.
VENDOR_EXPORT = Layout(
    fields=(
        Field("vendor_item_id", 0, "bigint"),
        Field("item_id", 1, "bigint"),
        Field("vendor_id", 2, "string", "", keep_quotes=True),
        Field("created_at", 14, "string", "", keep_quotes=True),
    ),
    header_token="VENDORID",
    more_than=3,
)

# Delivery export: header token DELIVERYSRL, no width check; a bad time used reads as null.
DELIVERY_EXPORT = Layout(
    fields=(
        Field("delivery_id", 0, "bigint"),
        Field("time_used", 10, "bigint", None, "null"),
    ),
    header_token="DELIVERYSRL",
)

# Price history export: header token SALEPRICE; the time column at position 0 is not kept.
PRICE_HISTORY_EXPORT = Layout(
    fields=(
        Field("vendor_item_id", 1, "bigint"),
        Field("price", 2, "double", None, "null"),
    ),
    header_token="SALEPRICE",
)

# Shop sales export: header token SALE_ID; fields are not trimmed; bad numbers read as null.
SALES_EXPORT = Layout(
    fields=(
        Field("sale_id", 0, "bigint", None, "null"),
        Field("sold_at", 3, "string"),
        Field("item_code", 4, "string"),
        Field("quantity", 5, "double", None, "null"),
        Field("price", 6, "double", None, "null"),
        Field("amount", 7, "double", None, "null"),
        Field("shop", 8, "string"),
    ),
    header_token="SALE_ID",
)

# Shop stock export: header token COM_NAME.
STOCK_EXPORT = Layout(
    fields=(
        Field("licence", 0, "string"),
        Field("item_code", 1, "int", None, "null"),
        Field("quantity", 2, "int", None, "null"),
        Field("day", 3, "int", None, "null"),
        Field("time", 4, "string"),
        Field("shop", 5, "string"),
    ),
    header_token="COM_NAME",
)

# Retailer order export: 21 columns in this order, UTF-8, header token 卷烟编码; bad numbers read as null.
RETAILER_COLUMNS = (
    "period", "org_code", "org_name", "product_code", "product_name", "wholesale_price", "customer_code",
    "customer_name", "address", "business_type", "retailer_status", "pay_kind", "footfall", "market_type",
    "needed", "approved", "ordered", "price_type", "tar_content", "amount", "minute",
)
RETAILER_NUMBERS = ("wholesale_price", "needed", "approved", "ordered", "amount")
RETAILER_EXPORT = Layout(
    fields=tuple(
        Field(name, i, "double" if name in RETAILER_NUMBERS else "string", None, "null")
        for i, name in enumerate(RETAILER_COLUMNS)
    ),
    header_token="卷烟编码",
)

# Page export: 27 tab-separated quoted fields, no header; '?' marks a missing number.
PAGE_EXPORT_FIELDS = 27
PAGE_FIRST_FEATURE = 4
PAGE_FEATURES = 22
PAGE_MISSING = "?"
