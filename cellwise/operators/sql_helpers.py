"""Helpers that write exact decimal arithmetic in reference SQL (DuckDB dialect).

DuckDB divides decimals in floating point; these helpers express half-up
rounded quotients with integers instead, so reference results match the
decimal arithmetic of the Spark operators digit for digit.
"""


def half_up_ratio(num: str, den: str, scale: int, out_type: str) -> str:
    """round(num / den, scale) half up, for integer-valued ``num`` and ``den``."""
    n, d = f"CAST(({num}) AS HUGEINT)", f"CAST(({den}) AS HUGEINT)"
    unit = "1" if scale == 0 else "0." + "0" * (scale - 1) + "1"
    return (f"CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL ELSE "
            f"CAST(CAST(sign({n}) * sign({d}) * ((2 * abs({n}) * {10 ** scale} + abs({d})) "
            f"// (2 * abs({d}))) AS DECIMAL(38,0)) * {unit} AS {out_type}) END")


def mean_of_cents(column: str, scale: int, out_type: str) -> str:
    """avg(column) for a two-place decimal column, half up to ``scale`` places."""
    return half_up_ratio(f"sum({column} * 100)", f"count({column}) * 100", scale, out_type)


def pct_of_counts(part: str, whole: str, out_type: str = "DECIMAL(27,2)") -> str:
    """round(part * 100.0 / nullif(whole, 0), 2) for integer counts."""
    return half_up_ratio(f"({part}) * 100", whole, 2, out_type)
