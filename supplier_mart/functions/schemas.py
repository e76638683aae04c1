"""Column lists, renames and casts of the five sources, kept as data.

The landing (bronze) layer copies each source's columns in source order.
The conforming step renames and casts them into the typed columns the
silver fact is built from.  Each conform spec is a list of
``(source column, target name, target type or None)``; ``None`` keeps the
value unchanged.
"""

from __future__ import annotations

# Source columns of each raw table, in landing order.
LINEITEM_COLUMNS = [
    "l_orderkey", "l_partkey", "l_suppkey", "l_linenumber", "l_quantity",
    "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_linestatus",
    "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct",
    "l_shipmode", "l_comment",
]
ORDERS_COLUMNS = [
    "o_orderkey", "o_custkey", "o_orderstatus", "o_totalprice", "o_orderdate",
    "o_orderpriority", "o_clerk", "o_shippriority", "o_comment",
]
SUPPLIER_COLUMNS = [
    "s_suppkey", "s_name", "s_address", "s_nationkey", "s_phone", "s_acctbal",
    "s_comment",
]
NATION_COLUMNS = ["n_nationkey", "n_name", "n_regionkey", "n_comment"]
REGION_COLUMNS = ["r_regionkey", "r_name", "r_comment"]

SOURCE_COLUMNS = {
    "lineitem": LINEITEM_COLUMNS,
    "orders": ORDERS_COLUMNS,
    "supplier": SUPPLIER_COLUMNS,
    "nation": NATION_COLUMNS,
    "region": REGION_COLUMNS,
}

# Spark DDL types of the line-item source, used when parsing text files.
LINEITEM_TYPES = {
    "l_orderkey": "bigint", "l_partkey": "bigint", "l_suppkey": "bigint",
    "l_linenumber": "int", "l_quantity": "double", "l_extendedprice": "double",
    "l_discount": "double", "l_tax": "double", "l_returnflag": "string",
    "l_linestatus": "string", "l_shipdate": "date", "l_commitdate": "date",
    "l_receiptdate": "date", "l_shipinstruct": "string", "l_shipmode": "string",
    "l_comment": "string",
}

MONEY = "decimal(18,2)"
RATE = "decimal(10,6)"

CONFORM = {
    "lineitem": [
        ("l_orderkey", "order_key", "bigint"),
        ("l_suppkey", "supplier_key", "bigint"),
        ("l_shipdate", "ship_date", "date"),
        ("l_commitdate", "commit_date", "date"),
        ("l_receiptdate", "receipt_date", "date"),
        ("l_quantity", "quantity", MONEY),
        ("l_extendedprice", "extended_price", MONEY),
        ("l_discount", "discount_rate", RATE),
        ("l_tax", "tax_rate", RATE),
        ("l_returnflag", "return_flag", None),
        ("l_linestatus", "line_status", None),
        ("l_shipinstruct", "ship_instruct", None),
        ("l_shipmode", "ship_mode", None),
    ],
    "orders": [
        ("o_orderkey", "order_key", "bigint"),
        ("o_custkey", "customer_key", "bigint"),
        ("o_orderstatus", "order_status", None),
        ("o_totalprice", "order_total_price", MONEY),
        ("o_orderdate", "order_date", "date"),
        ("o_orderpriority", "order_priority", None),
        ("o_clerk", "clerk", None),
        ("o_shippriority", "ship_priority", "int"),
    ],
    "supplier": [
        ("s_suppkey", "supplier_key", "bigint"),
        ("s_name", "supplier_name", None),
        ("s_nationkey", "nation_key", "bigint"),
        ("s_phone", "supplier_phone", None),
        ("s_acctbal", "supplier_account_balance", MONEY),
    ],
    "nation": [
        ("n_nationkey", "nation_key", "bigint"),
        ("n_name", "nation_name", None),
        ("n_regionkey", "region_key", "bigint"),
    ],
    "region": [
        ("r_regionkey", "region_key", "bigint"),
        ("r_name", "region_name", None),
    ],
}

# Output columns of the silver fact, in order.
SILVER_COLUMNS = [
    "supplier_key", "order_key", "ship_date", "nation_key", "region_key",
    "supplier_name", "nation_name", "region_name", "customer_key",
    "order_status", "order_total_price", "order_date", "order_priority",
    "clerk", "ship_priority", "quantity", "gross_revenue", "net_revenue",
    "discount", "tax", "return_flag", "line_status", "ship_instruct",
    "ship_mode", "commit_date", "receipt_date", "on_time_flag", "late_flag",
    "ship_delay_days",
]

# The gold grain and its output columns, in order.
GRAIN = ["supplier_key", "order_key", "ship_date", "nation_key", "region_key"]
GOLD_COLUMNS = GRAIN + [
    "total_line_items", "total_orders", "total_quantity", "gross_revenue",
    "net_revenue", "average_discount", "average_tax", "on_time_shipments",
    "late_shipments", "average_ship_delay_days", "maximum_ship_delay_days",
]

# The line-item grain used by the profiling operators.
SOURCE_GRAIN = ["l_suppkey", "l_orderkey", "l_shipdate"]
