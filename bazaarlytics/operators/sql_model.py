"""DuckDB restatements of the star-schema tables, used as CTE prefixes by the report SQL.

They are written in the plain row-at-a-time form (exact-row DISTINCT, joins at line
grain) so that they check the pre-aggregated Spark plans rather than mirror them.
"""

from __future__ import annotations

DATE_RANGE_SQL = """
SELECT min(order_purchase_timestamp) AS start_date,
       max(order_purchase_timestamp) AS end_date,
       CAST(CAST(max(order_purchase_timestamp) AS DATE) - CAST(min(order_purchase_timestamp) AS DATE) AS INTEGER)
           AS count_days
FROM purchase_orders
"""

DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS datekey,
       CAST(d AS DATE) AS fulldate,
       CAST(year(d) AS INTEGER) AS year,
       CAST(month(d) AS INTEGER) AS month,
       monthname(d) AS monthname,
       CAST(day(d) AS INTEGER) AS day,
       dayname(d) AS dayname,
       CAST(weekofyear(d) AS INTEGER) AS weekofyear,
       CAST(quarter(d) AS INTEGER) AS quarter,
       isodow(d) IN (6, 7) AS isweekend,
       strftime(d, '%Y-%m') AS yearmonth
FROM (
    SELECT unnest(generate_series(CAST(min(order_purchase_timestamp) AS DATE),
                                  CAST(max(order_purchase_timestamp) AS DATE),
                                  INTERVAL 1 DAY)) AS d
    FROM purchase_orders
)
"""

PAYMENT_SUMMARY_SQL = """
SELECT order_id,
       CAST(count(DISTINCT payment_type) AS BIGINT) AS count_type,
       string_agg(DISTINCT payment_type, ',' ORDER BY payment_type) AS payment_type,
       max(payment_installments) AS installment,
       CAST(sum(payment_value) AS DECIMAL(22,2)) AS total_payment
FROM order_payments
GROUP BY order_id
"""

ITEM_SUMMARY_SQL = """
SELECT order_id, product_id, seller_id,
       CAST(count(*) AS BIGINT) AS qty_sold,
       CAST(sum(price + freight_value) AS DECIMAL(22,2)) AS actual_price
FROM (SELECT DISTINCT * FROM order_lines)
GROUP BY order_id, product_id, seller_id
"""

VALID_ORDERS_SQL = """
SELECT order_id, customer_id, order_status,
       order_purchase_timestamp AS purchase_date,
       order_delivered_customer_date AS delivered_date,
       order_estimated_delivery_date AS estimated_date
FROM (SELECT DISTINCT * FROM purchase_orders)
WHERE order_status IS NOT NULL AND order_status NOT IN ('canceled', 'unavailable')
"""

ORDER_FACT_SQL = f"""
SELECT i.order_id, i.product_id, i.seller_id, v.customer_id, b.customer_unique_id, v.order_status,
       p.count_type, p.payment_type, p.installment, i.qty_sold, i.actual_price, p.total_payment,
       CAST(v.purchase_date AS DATE) AS purchase_date,
       CAST(v.delivered_date AS DATE) AS delivered_date,
       CAST(v.estimated_date AS DATE) AS estimated_date
FROM ({ITEM_SUMMARY_SQL}) i
JOIN ({VALID_ORDERS_SQL}) v ON v.order_id = i.order_id
LEFT JOIN ({PAYMENT_SUMMARY_SQL}) p ON p.order_id = i.order_id
LEFT JOIN buyer_accounts b ON b.customer_id = v.customer_id
"""

ORDER_FACT_ALLOCATED_SQL = f"""
WITH f AS ({ORDER_FACT_SQL}),
c AS (
    SELECT order_id, product_id, seller_id,
           CAST(total_payment * 100 AS HUGEINT) AS p,
           CAST(actual_price * 100 AS HUGEINT) AS a,
           sum(CAST(actual_price * 100 AS HUGEINT)) OVER (PARTITION BY order_id) AS s,
           count(*) OVER (PARTITION BY order_id) AS n,
           row_number() OVER (PARTITION BY order_id ORDER BY product_id, seller_id) AS rn
    FROM f
),
fl AS (
    SELECT *, CASE WHEN s > 0 THEN (p * a) // s ELSE p // n END AS fl FROM c
)
SELECT order_id, product_id, seller_id,
       CAST(CASE WHEN p IS NULL THEN NULL
                 ELSE fl + CASE WHEN rn = 1 THEN p - sum(fl) OVER (PARTITION BY order_id) ELSE 0 END
            END / 100.0 AS DECIMAL(22,2)) AS allocated_payment
FROM fl
"""


def with_fact(body: str, calendar: bool = False) -> str:
    """Prefix a report body with the fact (and optionally the calendar) as CTEs."""
    ctes = [f"fact AS ({ORDER_FACT_SQL})"]
    if calendar:
        ctes.append(f"calendar AS ({DATE_DIMENSION_SQL})")
    return "WITH " + ",\n".join(ctes) + "\n" + body
