"""Order-free comparison of Spark and DuckDB results."""

import datetime as dt
import decimal
import math


def norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows_of(records):
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


def diff(spark_rows, duck_rows, limit=5):
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if a == b:
        return None
    sa, sb = set(a), set(b)
    return {
        "spark_count": len(a), "duck_count": len(b),
        "only_spark": sorted(sa - sb, key=repr)[:limit],
        "only_duck": sorted(sb - sa, key=repr)[:limit],
    }
