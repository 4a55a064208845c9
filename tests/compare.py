"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import pandas as pd


def _cell(value):
    if value is None or value is pd.NaT:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else value
    if isinstance(value, pd.Timestamp):
        if pd.isna(value):
            return None
        value = value.to_pydatetime()
    if isinstance(value, datetime):
        if value.tzinfo is not None:
            value = value.astimezone(timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, date):
        return value
    if hasattr(value, "item"):
        return value.item()
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    return value


def rows(frame: pd.DataFrame) -> list[tuple]:
    out = [tuple(_cell(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple(
        (v is None, round(v, 6) if isinstance(v, float) else str(v)) for v in r))


def spark_rows(df) -> list[tuple]:
    return rows(pd.DataFrame(df.collect(), columns=df.columns, dtype=object))


def same_rows(left: list[tuple], right: list[tuple], rel: float = 1e-9) -> str | None:
    """None when equal (floats within ``rel``), else a description of the first difference."""
    if len(left) != len(right):
        return f"{len(left)} rows vs {len(right)} rows"
    for a, b in zip(left, right):
        if len(a) != len(b):
            return f"row widths differ: {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return f"{a} vs {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return f"{a} vs {b}"
            elif x != y:
                return f"{a} vs {b}"
    return None
