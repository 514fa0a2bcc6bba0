"""SQL statements of the correlation results, shared by the jobs that report them."""

from __future__ import annotations

def correlation_sql(pairs_sql: str) -> str:
    """DuckDB statement of ``correlation`` over a query returning (x, y) rows."""
    return f"""
WITH p AS (SELECT CAST(x AS DOUBLE) AS x, CAST(y AS DOUBLE) AS y FROM ({pairs_sql})
           WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)),
r AS (SELECT x, y, rank() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
             rank() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM p),
s AS (SELECT COUNT(*) AS rows,
             CASE WHEN COUNT(*) < 2 OR stddev_pop(x) = 0 OR stddev_pop(y) = 0 THEN NULL
                  ELSE covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS r,
             CASE WHEN COUNT(*) < 2 OR stddev_pop(rx) = 0 OR stddev_pop(ry) = 0 THEN NULL
                  ELSE covar_pop(rx, ry) / (stddev_pop(rx) * stddev_pop(ry)) END AS rs,
             CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
             CASE WHEN var_pop(x) = 0 THEN NULL ELSE regr_intercept(y, x) END AS intercept
      FROM r)
SELECT rows, round(r, 6) AS pearson, round(rs, 6) AS spearman, round(slope, 8) AS slope, round(intercept, 4) AS intercept,
       round(r * r, 6) AS r_squared
FROM s
"""
