import math

from pyspark.sql import DataFrame


def rows_of(df: DataFrame) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def _key(row):
    return tuple((v is None, repr(v)) for v in row)


def assert_same_rows(actual, expected, tol=None):
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for x, y in zip(a, e):
        if tol is None:
            assert x == y, f"{x!r} != {y!r}"
        else:
            assert len(x) == len(y)
            for u, v in zip(x, y):
                if isinstance(u, float) or isinstance(v, float):
                    assert math.isclose(u, v, rel_tol=tol, abs_tol=tol), f"{x!r} != {y!r}"
                else:
                    assert u == v, f"{x!r} != {y!r}"


def lines(df: DataFrame) -> list[dict]:
    return [r.asDict() for r in df.select("line_no", "line").collect()]
