"""Row-set comparison of a Spark DataFrame with DuckDB reference SQL."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter

TABLES = ["train_questions", "valid_questions", "stop_words", "runs", "stage_logs", "stage_calls", "process_logs"]


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        if f == 0:
            return 0.0
        return float(f"{f:.9g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def duck_rows(tables_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(spark_df, tables_dir: str, sql: str, limit: int = 5):
    """Return (ok, message): multiset equality of normalized rows, by column name."""
    cols, drows = duck_rows(tables_dir, sql)
    scols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in scols]:
        return False, f"columns differ: spark {scols} vs sql {cols}"
    srows = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    drows = [tuple(norm(x) for x in r) for r in drows]
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return True, f"{len(srows)} rows equal"
    only_s = list((a - b).elements())[:limit]
    only_d = list((b - a).elements())[:limit]
    return False, (f"spark {len(srows)} rows, sql {len(drows)} rows; only in spark: {str(only_s)[:800]}; "
                   f"only in sql: {str(only_d)[:800]}")
