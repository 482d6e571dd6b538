"""Reference SQL for the measures, labels and the example slice."""

from __future__ import annotations

from shoplens.operators.star_sql import money, ratio

ORDER_MEASURES = f"""
SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, device_type,
       COUNT(*) AS total_orders, {money('SUM(gross_revenue_usd)')} AS gross_revenue,
       {money('SUM(net_revenue_usd)')} AS net_revenue,
       {ratio('SUM(gross_revenue_usd)', 'COUNT(*)')} AS average_order_value
FROM fact_orders GROUP BY 1, 2
"""

SESSION_MEASURES = f"""
SELECT CAST(date_trunc('month', session_date) AS DATE) AS session_month, utm_source,
       COUNT(*) AS total_sessions, CAST(SUM(is_converted) AS BIGINT) AS converted_sessions,
       {ratio('SUM(is_converted)', 'COUNT(*)')} AS conversion_rate,
       {ratio('SUM(is_bounce)', 'COUNT(*) FILTER (WHERE pageview_count > 0)')} AS bounce_rate
FROM fact_sessions GROUP BY 1, 2
"""

PRODUCT_REVENUE = f"""
SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month,
       {money('SUM(gross_revenue_usd)')} AS product_gross_revenue
FROM fact_order_items GROUP BY 1, 2
"""

REFUND_MEASURES = f"""
SELECT CAST(date_trunc('month', refund_date) AS DATE) AS refund_month, product_id,
       {money('SUM(refund_amount_usd)')} AS refunds_by_refund_date
FROM fact_refunds GROUP BY 1, 2
"""

LABEL_ITEMS = """
SELECT order_item_id, CASE WHEN is_primary_item THEN 'Primary' ELSE 'Add-on' END AS item_type
FROM fact_order_items
"""

LABEL_SESSIONS = """
SELECT website_session_id,
       CASE WHEN is_repeat_session THEN 'Repeat' ELSE 'New' END AS visitor_type,
       COALESCE(utm_source, 'No UTM') AS traffic_source,
       COALESCE(utm_campaign, 'No UTM') AS campaign
FROM fact_sessions
"""

# Calendar year 2023 and product 1, each applied only to the facts it reaches.
SLICE_STAR = """
SELECT 'fact_orders' AS fact_name, COUNT(*) AS row_count,
       CAST(COALESCE(SUM(gross_revenue_usd), 0) AS DECIMAL(22,2)) AS amount_usd
FROM fact_orders WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
UNION ALL
SELECT 'fact_order_items', COUNT(*), CAST(COALESCE(SUM(gross_revenue_usd), 0) AS DECIMAL(22,2))
FROM fact_order_items
WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND product_id = 1
UNION ALL
SELECT 'fact_refunds', COUNT(*), CAST(COALESCE(SUM(refund_amount_usd), 0) AS DECIMAL(22,2))
FROM fact_refunds
WHERE refund_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND product_id = 1
UNION ALL
SELECT 'fact_sessions', COUNT(*), CAST(COALESCE(SUM(gross_revenue_usd), 0) AS DECIMAL(22,2))
FROM fact_sessions WHERE session_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
UNION ALL
SELECT 'fact_pageviews', COUNT(*), CAST(NULL AS DECIMAL(22,2)) FROM fact_pageviews
"""
