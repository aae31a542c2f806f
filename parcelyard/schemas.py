"""Explicit table schemas and header mappings for input and output files.

Schema inference is never used, because it turns ZIP ``01026`` into ``1026`` and order ``123`` into
``123.0``. Header mappings go from internal column name to file header, in the file's column order.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def columns_ddl(types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in types.items())


def string_columns_ddl(names: Iterable[str]) -> str:
    return columns_ddl(dict.fromkeys(names, "string"))


def exclude_headers(headers: Mapping[str, str], *names: str) -> dict[str, str]:
    return {name: header for name, header in headers.items() if name not in names}


# Merchant order sheet.
SHEET_HEADERS = {
    "order_id": "订单号",
    "order_time": "订单时间",
    "ship_by": "最晚发货时间",
    "store": "店铺",
    "product_name": "名称",
    "sku": "型号",
    "quantity": "数量",
    "recipient": "姓名",
    "phone": "电话",
    "address1": "地址1",
    "address2": "地址2",
    "city": "城市",
    "state": "州",
    "zip": "邮编",
    "broker": "承运中介",
    "note": "备注",
}
OPTIONAL_SHEET_COLUMNS = ("ship_by", "phone", "broker", "note")
SHEET_COLUMNS = tuple(SHEET_HEADERS)

# Pick list: the order sheet columns plus the carrier and an empty tracking number column.
PICK_LIST_HEADERS = {
    **SHEET_HEADERS,
    "merchant": "merchant_name",
    "carrier": "承运物流",
    "tracking_no": "快递单号",
    "lane": "lane",
    "pick_seq": "pick_seq",
}

# The special broker's order upload file and the tracking file it returns.
SPECIAL_UPLOAD_HEADERS = {
    "name": "Name",
    "address": "Address",
    "address2": "Address2",
    "city": "City",
    "postal_code": "ZIP/Postal code",
    "abbreviation": "Abbreviation",
    "weight": "weight",
    "phone_num1": "phone num1",
    "order_num": "order num",
    "item_sku": "Item-sku",
    "item_sku2": "Item-sku2",
}
SPECIAL_TRACKING_HEADERS = {
    "order_id": "订单编号",
    "item_label": "产品SKU",
    "tracking_number": "快递单号",
}

# The label broker's upload file and the tracking file it exports.
LABEL_UPLOAD_HEADERS = {
    "email": "Email",
    "recipient": "Name",
    "address1": "Address",
    "address2": "Address Line 2",
    "city": "City",
    "state": "State",
    "zip": "Zipcode",
    "country": "Country",
    "order_id": "Order ID",
    "rubber_stamp": "Rubberstamp1",
    "item_label": "Order Items",
    "pounds": "Pounds",
    "length": "Length",
    "width": "Width",
    "height": "Height",
    "carrier": "Shipping",
    "merchant": "merchant_name",
}
LABEL_EXPORT_COLUMNS = (
    ("recipient", "string", "Recipient"),
    ("company", "string", "Company"),
    ("email", "string", "Email"),
    ("tracking_number", "string", "Tracking Number"),
    ("cost", "decimal(10,2)", "Cost"),
    ("status", "string", "Status"),
    ("error_message", "string", "Error Message"),
    ("ship_date", "date", "Ship Date"),
    ("label_created_at", "timestamp_ntz", "Label Created Date"),
    ("estimated_delivery_at", "timestamp_ntz", "Estimated Delivery Time"),
    ("weight_oz", "decimal(10,2)", "Weight (oz)"),
    ("postal_zone", "int", "Zone"),
    ("package_length", "decimal(10,3)", "Package Length"),
    ("package_width", "decimal(10,3)", "Package Width"),
    ("package_height", "decimal(10,3)", "Package Height"),
    ("tracking_status", "string", "Tracking Status"),
    ("tracking_info", "string", "Tracking Info"),
    ("tracking_at", "timestamp_ntz", "Tracking Date"),
    ("address1", "string", "Address Line 1"),
    ("address2", "string", "Address Line 2"),
    ("city", "string", "City"),
    ("state", "string", "State"),
    ("zip", "string", "Zipcode"),
    ("country", "string", "Country"),
    ("carrier", "string", "Carrier"),
    ("service", "string", "Service"),
    ("order_id", "string", "Order ID"),
    ("rubber_stamp", "string", "Rubber Stamp 1"),
)
LABEL_EXPORT_HEADERS = {name: header for name, _, header in LABEL_EXPORT_COLUMNS}
LABEL_EXPORT_TYPES = {name: data_type for name, data_type, _ in LABEL_EXPORT_COLUMNS}

# Product weight file.
CATALOG_HEADERS = {
    "sku": "sku",
    "weight": "weight",
    "length": "Length",
    "width": "Width",
    "height": "Height",
}

# ``extra`` holds the values of unrecognized columns, keyed by header.
SHEET_ROW_SCHEMA = f"has_broker_column boolean, {string_columns_ddl(SHEET_COLUMNS)}, extra map<string,string>"
ORDER_LINES_SCHEMA = f"row_id bigint, batch_date date, merchant string, received_at timestamp_ntz, {SHEET_ROW_SCHEMA}"
RESENT_LINES_SCHEMA = f"{ORDER_LINES_SCHEMA}, revision int"
REVISIONS_SCHEMA = "batch_date date, merchant string, revision int"

_PARSED_COLUMN_TYPES = {
    "order_time": "timestamp_ntz",
    "ship_by": "timestamp_ntz",
    "quantity": "int",
}
CLEAN_LINES_SCHEMA = (
    "row_id bigint, batch_date date, merchant string, "
    f"{columns_ddl(dict.fromkeys(SHEET_COLUMNS, 'string') | _PARSED_COLUMN_TYPES)}, extra map<string,string>"
)

LABEL_TRACKING_SCHEMA = (
    "feed_row_id bigint, batch_date date, merchant string, file_name string, "
    f"received_at timestamp_ntz, {columns_ddl(LABEL_EXPORT_TYPES)}"
)
SPECIAL_TRACKING_SCHEMA = (
    f"{string_columns_ddl(SPECIAL_TRACKING_HEADERS)}, "
    "batch_date date, merchant string, received_at timestamp_ntz"
)
MANIFESTS_SCHEMA = "file_name string, batch_date date, merchant string"
SKU_CATALOG_SCHEMA = (
    "sku string, weight decimal(10,3), "
    "length decimal(10,3), width decimal(10,3), height decimal(10,3)"
)
ZIP_LIST_SCHEMA = "zipcode string"
RULE_LISTS_SCHEMA = "list_name string, entry string"
SKU_ALIASES_SCHEMA = "spelling string, sku string"
STORE_ALIASES_SCHEMA = "spelling string, short_name string, any_case boolean"
