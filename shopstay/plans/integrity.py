"""Key checks over the loaded tables: primary-key violations and foreign-key orphans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopstay.operators.quality import key_violations, orphans

# Primary key of each table checked by key_violations_report.
PRIMARY_KEYS = (
    ("shoppers", "customer_id"),
    ("products", "product_id"),
    ("shop_orders", "order_id"),
    ("order_lines", "order_item_id"),
    ("bookings", "id"),
)

# (relation name, child table, child column, parent table, parent column).
FOREIGN_KEYS = (
    ("shop_orders.customer_id", "shop_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines.order_id", "order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines.product_id", "order_lines", "product_id", "products", "product_id"),
)


def key_violations_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Null or repeated primary-key values of every table, one row per (table, key value)."""
    parts = [key_violations(tables[name], key, name) for name, key in PRIMARY_KEYS]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Non-null references without a parent row, per relation and referenced value."""
    parts = [
        orphans(tables[child], fk, tables[parent], pk, relation)
        for relation, child, fk, parent, pk in FOREIGN_KEYS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
