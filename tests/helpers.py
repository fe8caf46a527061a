"""Comparison helpers shared by the tests."""

import datetime as dt
import decimal


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if v != v else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def spark_rows(df):
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, sorted((tuple(norm(x) for x in row) for row in rel.fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql):
    columns, expected = duck_rows(con, sql)
    assert list(columns) == list(spark_df.columns), (columns, spark_df.columns)
    actual = spark_rows(spark_df)
    assert len(actual) == len(expected), (len(actual), len(expected))
    diff = [(a, b) for a, b in zip(actual, expected) if a != b]
    assert not diff, diff[:5]
