r"""Reference SQL for the report tables, over the store tables through the star."""

from __future__ import annotations

from shoplens.operators.star_sql import _clean, growth, money, pct, ratio

SUMMARY_KPIS = f"""
SELECT o.orders, o.gross AS gross_revenue_usd, o.refunds AS refunds_usd,
       {pct('o.refunds', 'o.gross')} AS refund_pct_of_gross,
       o.net AS net_revenue_usd, {ratio('o.gross', 'o.orders')} AS average_order_value_usd,
       s.sessions, {ratio('s.converted', 's.sessions')} AS conversion_rate,
       {ratio('s.bounced', 's.viewed')} AS bounce_rate,
       {ratio('s.revenue', 's.sessions')} AS revenue_per_session_usd
FROM (SELECT COUNT(*) AS orders, {money('SUM(gross_revenue_usd)')} AS gross,
             {money('SUM(refund_amount_usd)')} AS refunds,
             {money('SUM(net_revenue_usd)')} AS net FROM fact_orders) o,
     (SELECT COUNT(*) AS sessions, SUM(is_converted) AS converted, SUM(is_bounce) AS bounced,
             COUNT(*) FILTER (WHERE pageview_count > 0) AS viewed,
             SUM(gross_revenue_usd) AS revenue FROM fact_sessions) s
"""


def _sales_by(grain: str) -> str:
    return f"""
SELECT period_start, orders, gross_revenue_usd, net_revenue_usd, aov AS average_order_value_usd,
       {pct('gross_revenue_usd - cogs', 'gross_revenue_usd')} AS gross_margin_pct,
       {growth('gross_revenue_usd', 'LAG(gross_revenue_usd) OVER w')} AS revenue_growth_pct,
       {growth('orders', 'LAG(orders) OVER w')} AS orders_growth_pct,
       {growth('aov', 'LAG(aov) OVER w')} AS aov_growth_pct
FROM (SELECT *, {ratio('gross_revenue_usd', 'orders')} AS aov
      FROM (SELECT CAST(date_trunc('{grain}', order_date) AS DATE) AS period_start,
                   COUNT(*) AS orders, {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd,
                   {money('SUM(net_revenue_usd)')} AS net_revenue_usd, SUM(cogs_usd) AS cogs
            FROM fact_orders GROUP BY 1))
WINDOW w AS (ORDER BY period_start)
"""


SALES_BY_MONTH = _sales_by("month")
SALES_BY_YEAR = _sales_by("year")

TRAFFIC_BY_MONTH = f"""
SELECT CAST(date_trunc('month', session_date) AS DATE) AS session_month, device_type,
       COUNT(*) AS sessions, CAST(SUM(is_converted) AS BIGINT) AS converted_sessions,
       {pct('SUM(is_converted)', 'COUNT(*)')} AS conversion_pct,
       {ratio('SUM(gross_revenue_usd)', 'COUNT(*)')} AS revenue_per_session_usd
FROM fact_sessions GROUP BY 1, 2
"""

# Pooled over the full years 2022 and 2023; ties go to the earlier year.
SEASONALITY = f"""
SELECT month_number, orders, gross_revenue_usd,
       CASE WHEN y2022 >= y2023 THEN 2022 ELSE 2023 END AS best_year,
       {money('GREATEST(y2022, y2023)')} AS best_year_revenue_usd
FROM (SELECT CAST(month(order_date) AS INTEGER) AS month_number, COUNT(*) AS orders,
             {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd,
             COALESCE(SUM(gross_revenue_usd) FILTER (WHERE year(order_date) = 2022), 0) AS y2022,
             COALESCE(SUM(gross_revenue_usd) FILTER (WHERE year(order_date) = 2023), 0) AS y2023
      FROM fact_orders WHERE year(order_date) IN (2022, 2023) GROUP BY 1)
"""

DEVICE_PERFORMANCE = f"""
SELECT device_type, COUNT(*) AS sessions,
       {pct('COUNT(*)', '(SELECT COUNT(*) FROM fact_sessions)')} AS session_share_pct,
       {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd,
       {ratio('SUM(gross_revenue_usd)', 'COUNT(*)')} AS revenue_per_session_usd,
       {pct('SUM(is_converted)', 'COUNT(*)')} AS conversion_pct
FROM fact_sessions GROUP BY device_type
"""

PRODUCT_SCORECARD = f"""
SELECT a.product_id, p.product_name, a.items_sold, a.gross_revenue_usd,
       {pct('a.gross_revenue_usd', '(SELECT SUM(gross_revenue_usd) FROM fact_order_items)')}
         AS revenue_share_pct,
       CAST(RANK() OVER (ORDER BY a.gross_revenue_usd DESC) AS INTEGER) AS revenue_rank,
       {pct('a.gross_revenue_usd - a.cogs', 'a.gross_revenue_usd')} AS gross_margin_pct,
       {pct('a.addons', 'a.items_sold')} AS addon_share_pct
FROM (SELECT product_id, COUNT(*) AS items_sold,
             {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd, SUM(cogs_usd) AS cogs,
             COUNT(*) FILTER (WHERE NOT is_primary_item) AS addons
      FROM fact_order_items GROUP BY product_id) a
LEFT JOIN products p ON p.product_id = a.product_id
"""

PRODUCT_TREND = f"""
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       COUNT(*) AS items_sold, {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd
FROM fact_order_items GROUP BY 1, 2
"""

ITEM_TYPE_MIX = f"""
SELECT product_id, CASE WHEN is_primary_item THEN 'Primary' ELSE 'Add-on' END AS item_type,
       COUNT(*) AS units, {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd
FROM fact_order_items GROUP BY 1, 2
"""

BASKET_SIZE = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, COUNT(*) AS orders,
       {pct('COUNT(*) FILTER (WHERE items_purchased > 1)', 'COUNT(*)')} AS multi_item_order_pct,
       {ratio('SUM(items_purchased)', 'COUNT(*)')} AS items_per_order
FROM fact_orders GROUP BY 1
"""


def _scorecard(*keys: str) -> str:
    cols = ", ".join(keys)
    return f"""
SELECT {cols}, COUNT(*) AS sessions,
       {pct('COUNT(*)', '(SELECT COUNT(*) FROM fact_sessions)')} AS session_share_pct,
       CAST(SUM(is_converted) AS BIGINT) AS converted_sessions,
       {pct('SUM(is_converted)', 'COUNT(*)')} AS conversion_pct,
       {pct('SUM(is_bounce)', 'COUNT(*) FILTER (WHERE pageview_count > 0)')} AS bounce_pct,
       {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd,
       {ratio('SUM(gross_revenue_usd)', 'COUNT(*)')} AS revenue_per_session_usd
FROM (SELECT *, COALESCE(utm_source, 'No UTM') AS traffic_source,
             COALESCE(utm_campaign, 'No UTM') AS campaign,
             CASE WHEN is_repeat_session THEN 'Repeat' ELSE 'New' END AS visitor_type
      FROM fact_sessions)
GROUP BY {cols}
"""


MARKETING_SCORECARD = _scorecard("traffic_source")
CAMPAIGN_SCORECARD = _scorecard("traffic_source", "campaign")
VISITOR_TYPE_SCORECARD = _scorecard("visitor_type")

LANDING_PAGE_DEVICE_MIX = f"""
SELECT landing_page, device_type, sessions, page_sessions,
       {pct('sessions', 'page_sessions')} AS device_share_pct,
       {pct('page_converted', 'page_sessions')} AS page_conversion_pct
FROM (SELECT *, SUM(sessions) OVER (PARTITION BY landing_page) AS page_sessions,
             SUM(converted) OVER (PARTITION BY landing_page) AS page_converted
      FROM (SELECT landing_page, device_type, COUNT(*) AS sessions, SUM(is_converted) AS converted
            FROM fact_sessions WHERE pageview_count > 0 GROUP BY 1, 2))
"""

UNTAGGED_TRAFFIC_SPLIT = f"""
WITH untagged AS (
  SELECT {_clean('http_referer')} AS http_referer FROM website_sessions
  WHERE {_clean('utm_source')} IS NULL)
SELECT http_referer, COUNT(*) AS sessions,
       {pct('COUNT(*)', '(SELECT COUNT(*) FROM untagged)')} AS share_pct
FROM untagged GROUP BY http_referer
"""

REFUND_SCORECARD = f"""
SELECT a.product_id, p.product_name, a.items_sold, a.refunded_items,
       {pct('a.refunded_items', 'a.items_sold')} AS refund_rate_pct, a.refund_amount_usd,
       {pct('a.refund_amount_usd', '(SELECT SUM(refund_amount_usd) FROM fact_order_items)')}
         AS refund_value_share_pct
FROM (SELECT product_id, COUNT(*) AS items_sold, CAST(SUM(is_refunded) AS BIGINT) AS refunded_items,
             {money('SUM(refund_amount_usd)')} AS refund_amount_usd
      FROM fact_order_items GROUP BY product_id) a
LEFT JOIN products p ON p.product_id = a.product_id
"""

REFUND_RATE_BY_SALE_MONTH = f"""
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       COUNT(*) AS items_sold, CAST(SUM(is_refunded) AS BIGINT) AS refunded_items,
       {pct('SUM(is_refunded)', 'COUNT(*)')} AS refund_rate_pct
FROM fact_order_items GROUP BY 1, 2
"""

REFUNDS_BY_REFUND_MONTH = f"""
SELECT CAST(date_trunc('month', refund_date) AS DATE) AS refund_month, product_id,
       COUNT(*) AS refund_events, {money('SUM(refund_amount_usd)')} AS refunds_usd
FROM fact_refunds GROUP BY 1, 2
"""

CHANNEL_DEVICE_YEARLY_CONVERSION = f"""
SELECT CAST(year(session_date) AS INTEGER) AS session_year,
       COALESCE(utm_source, 'No UTM') AS traffic_source,
       COALESCE(utm_campaign, 'No UTM') AS campaign, device_type,
       COUNT(*) AS sessions, CAST(SUM(is_converted) AS BIGINT) AS converted_sessions,
       {pct('SUM(is_converted)', 'COUNT(*)')} AS conversion_pct
FROM fact_sessions GROUP BY 1, 2, 3, 4
"""

PRODUCT_MARGIN_BY_YEAR = f"""
SELECT a.product_id, p.product_name, a.order_year, a.items_sold, a.gross_revenue_usd,
       a.cogs_usd, {pct('a.gross_revenue_usd - a.cogs_usd', 'a.gross_revenue_usd')}
         AS gross_margin_pct
FROM (SELECT product_id, CAST(date_trunc('year', order_date) AS DATE) AS order_year,
             COUNT(*) AS items_sold, {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd,
             {money('SUM(cogs_usd)')} AS cogs_usd
      FROM fact_order_items GROUP BY 1, 2) a
LEFT JOIN products p ON p.product_id = a.product_id
"""

REFUND_SPIKE_MONTHS = f"""
SELECT product_id, order_month, items_sold, refunded_items, refund_rate_pct, baseline_rate_pct,
       {ratio('refund_rate_pct', 'baseline_rate_pct')} AS rate_ratio,
       COALESCE({ratio('refund_rate_pct', 'baseline_rate_pct')} >= 2.0, FALSE) AS is_spike
FROM (SELECT *, {pct('refunded_items', 'items_sold')} AS refund_rate_pct,
             {pct('SUM(refunded_items) OVER p - refunded_items',
                  'SUM(items_sold) OVER p - items_sold')} AS baseline_rate_pct
      FROM (SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
                   COUNT(*) AS items_sold, CAST(SUM(is_refunded) AS BIGINT) AS refunded_items
            FROM fact_order_items GROUP BY 1, 2)
      WINDOW p AS (PARTITION BY product_id))
"""

CHANNEL_MIX_BY_MONTH = f"""
SELECT session_month, traffic_source, sessions,
       {pct('sessions', 'SUM(sessions) OVER m')} AS session_share_pct,
       gross_revenue_usd,
       {pct('gross_revenue_usd', 'SUM(gross_revenue_usd) OVER m')} AS revenue_share_pct
FROM (SELECT CAST(date_trunc('month', session_date) AS DATE) AS session_month,
             COALESCE(utm_source, 'No UTM') AS traffic_source, COUNT(*) AS sessions,
             {money('SUM(gross_revenue_usd)')} AS gross_revenue_usd
      FROM fact_sessions GROUP BY 1, 2)
WINDOW m AS (PARTITION BY session_month)
"""
