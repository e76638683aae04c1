"""The line-level rows that silver and the metric preview must hold, worked out row by row.

The reference SQL of the reports reads them as DuckDB tables ``silver_lines``,
``silver_lines_with_files``, ``silver_lines_after_feeds`` and ``preview_lines``.
"""

from __future__ import annotations

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa

MONEY, RATE, NET = pa.decimal128(18, 2), pa.decimal128(10, 6), pa.decimal128(30, 8)
KEYS = {"supplier_key": pa.int64(), "order_key": pa.int64(), "ship_date": pa.date32(),
        "nation_key": pa.int64(), "region_key": pa.int64()}
FLAGS = {"on_time_flag": pa.int32(), "late_flag": pa.int32()}
SILVER = pa.schema(KEYS | {
    "supplier_name": pa.string(), "nation_name": pa.string(), "region_name": pa.string(),
    "customer_key": pa.int64(), "order_status": pa.string(), "order_total_price": MONEY,
    "order_date": pa.date32(), "order_priority": pa.string(), "clerk": pa.string(),
    "ship_priority": pa.int32(), "quantity": MONEY, "gross_revenue": MONEY, "net_revenue": NET,
    "discount": RATE, "tax": RATE, "return_flag": pa.string(), "line_status": pa.string(),
    "ship_instruct": pa.string(), "ship_mode": pa.string(), "commit_date": pa.date32(),
    "receipt_date": pa.date32()} | FLAGS | {"ship_delay_days": pa.int32()})
PREVIEW = pa.schema(KEYS | {"quantity": MONEY, "gross_revenue": MONEY, "net_revenue": NET,
                            "discount": RATE, "tax": RATE} | FLAGS | {"signed_delay": pa.int32()})


def fixed(x: float | None, places: int) -> Decimal | None:
    return None if x is None else Decimal(repr(x)).quantize(Decimal(1).scaleb(-places),
                                                            ROUND_HALF_UP)


def by_key(con, table: str, key: str) -> dict:
    found = defaultdict(list)
    for row in con.sql(f"SELECT * FROM {table}").to_arrow_table().to_pylist():
        if row[key] is not None:
            found[row[key]].append(row)
    return found


def measured(line: dict) -> dict:
    """What silver and the preview have in common for one line."""
    price, discount = fixed(line["l_extendedprice"], 2), fixed(line["l_discount"], 6)
    due, came = line["l_commitdate"], line["l_receiptdate"]
    both = due is not None and came is not None
    return {
        "supplier_key": line["l_suppkey"], "order_key": line["l_orderkey"],
        "ship_date": line["l_shipdate"], "quantity": fixed(line["l_quantity"], 2),
        "gross_revenue": price, "discount": discount, "tax": fixed(line["l_tax"], 6),
        "net_revenue": None if price is None or discount is None else price * (1 - discount),
        "on_time_flag": int(both and came <= due), "late_flag": int(both and came > due),
        "signed_delay": (came - due).days if both else None}


def add_expected_lines(con) -> None:
    """Add the tables to a DuckDB connection.

    It has the sources, ``file_lines``, and the ``merged_lines`` and
    ``changed_orders`` that the feeds leave.
    """
    suppliers = by_key(con, "src_supplier", "s_suppkey")
    nations, regions = by_key(con, "src_nation", "n_nationkey"), by_key(con, "src_region", "r_regionkey")

    def rows(table: str, orders_table: str = "src_orders"):
        orders = by_key(con, orders_table, "o_orderkey")
        silver, preview = [], []
        for line in con.sql(f"SELECT * FROM {table}").to_arrow_table().to_pylist():
            own = measured(line)
            for s in suppliers.get(line["l_suppkey"], ()):
                for n in nations.get(s["s_nationkey"], ()):
                    for r in regions.get(n["n_regionkey"], ()):
                        placed = own | {"nation_key": n["n_nationkey"], "region_key": r["r_regionkey"]}
                        preview.append(placed)
                        silver += [placed | {
                            "supplier_name": s["s_name"], "nation_name": n["n_name"],
                            "region_name": r["r_name"], "customer_key": o["o_custkey"],
                            "order_status": o["o_orderstatus"],
                            "order_total_price": fixed(o["o_totalprice"], 2),
                            "order_date": o["o_orderdate"], "order_priority": o["o_orderpriority"],
                            "clerk": o["o_clerk"], "ship_priority": o["o_shippriority"],
                            "return_flag": line["l_returnflag"], "line_status": line["l_linestatus"],
                            "ship_instruct": line["l_shipinstruct"], "ship_mode": line["l_shipmode"],
                            "commit_date": line["l_commitdate"], "receipt_date": line["l_receiptdate"],
                            "ship_delay_days": max(0, own["signed_delay"] or 0),
                        } for o in orders.get(line["l_orderkey"], ())]
        return silver, preview

    silver, preview = rows("src_lineitem")
    added, _ = rows("file_lines")
    updated, _ = rows("merged_lines", "changed_orders")
    for name, found, schema in (("silver_lines", silver, SILVER), ("preview_lines", preview, PREVIEW),
                                ("silver_lines_with_files", silver + added, SILVER),
                                ("silver_lines_after_feeds", updated, SILVER)):
        table = pa.Table.from_pylist(
            [{c: row[c] for c in schema.names} for row in found], schema=schema)
        con.register(f"{name}_arrow", table)
        con.sql(f"CREATE TABLE {name} AS SELECT * FROM {name}_arrow")
