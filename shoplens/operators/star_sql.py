r"""Reference SQL for the star schema, in standard SQL over the store tables.

Each constant computes the table of the same name. The reference SQL of reports and
analyses reads the fact tables by name, so it runs wherever they are published.
"""

from __future__ import annotations


def _clean(col: str) -> str:
    r"""A marketing column with the missing markers NULL, \N and the empty string as null."""
    return f"CASE WHEN {col} IN ('NULL', '\\N', '') THEN NULL ELSE {col} END"


DIM_PRODUCT = """
SELECT product_id, product_name, created_at AS product_created_at FROM products
"""

DIM_USER = """
SELECT user_id, MIN(created_at) AS first_observed_session_at
FROM website_sessions GROUP BY user_id
"""

DIM_DATE = """
WITH bounds AS (
  SELECT CAST(MIN(t) AS DATE) AS lo, CAST(MAX(t) AS DATE) AS hi FROM (
    SELECT created_at AS t FROM website_sessions
    UNION ALL SELECT created_at FROM shop_orders
    UNION ALL SELECT created_at FROM order_item_refunds
    UNION ALL SELECT created_at FROM website_pageviews)),
days AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS calendar_date
  FROM bounds WHERE lo IS NOT NULL)
SELECT calendar_date,
       CAST(year(calendar_date) AS INTEGER) AS calendar_year,
       CAST(month(calendar_date) AS INTEGER) AS month_number,
       CAST(quarter(calendar_date) AS INTEGER) AS quarter_number,
       strftime(calendar_date, '%Y-%m') AS year_month,
       CAST(year(calendar_date) * 100 + month(calendar_date) AS INTEGER) AS year_month_sort
FROM days
"""

FACT_PAGEVIEWS = """
SELECT website_pageview_id, website_session_id, created_at,
       CAST(created_at AS DATE) AS pageview_date, pageview_url
FROM (SELECT DISTINCT * FROM website_pageviews)
"""

NORMALIZE_MISSING = f"""
SELECT website_session_id, created_at, user_id, is_repeat_session,
       {_clean('utm_source')} AS utm_source,
       {_clean('utm_campaign')} AS utm_campaign,
       {_clean('utm_content')} AS utm_content,
       device_type,
       {_clean('http_referer')} AS http_referer
FROM website_sessions
"""

def pct(num: str, den: str) -> str:
    """100 * num / den as a double, null on a zero denominator."""
    return f"(100.0::DOUBLE * CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def ratio(num: str, den: str) -> str:
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0))"


def growth(cur: str, prev: str) -> str:
    return (f"(100.0::DOUBLE * (CAST({cur} AS DOUBLE) - CAST({prev} AS DOUBLE))"
            f" / NULLIF(CAST({prev} AS DOUBLE), 0))")


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(22,2))"
