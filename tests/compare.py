"""Order-insensitive comparison of Spark rows with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

from pyspark.sql import Row

TABLES = ("categories", "users", "products", "bids", "bid_commands", "product_images", "product_questions",
          "feedbacks", "auction_orders", "order_events", "mail_queue", "watchlists")


def norm(v):
    if isinstance(v, Row):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, Decimal):
        return ("num", str(v.normalize()) if v == v.to_integral_value() or True else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        d = Decimal(repr(round(v, 9)))
        return ("num", str(d.normalize()))
    if isinstance(v, int):
        return ("num", str(Decimal(v).normalize()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    return v


def duck(location: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{location}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_rows, duck_rows, limit: int = 5) -> str:
    a = Counter(norm(tuple(r)) for r in spark_rows)
    b = Counter(norm(tuple(r)) for r in duck_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nsql-only {sum((b - a).values())}: {only_b}"
