"""Reference SQL: an independent DuckDB statement of what each report returns.

``<name>.sql`` holds one SELECT over the tables registered as views under their
own names (``shoppers``, ``shop_orders``, ...). Tests compare each Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
