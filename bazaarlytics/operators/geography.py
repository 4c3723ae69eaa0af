"""Geography reports: orders by buyer state and city (also with folded city spellings), top states,
and active sellers and GMV by seller location.

A person's orders are counted at every distinct address the person has in the buyer
register, so a person with two addresses counts at both.  The person's order count is
aggregated first (one row per person), then joined to the distinct addresses, which
keeps the join at person grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlytics.functions.ratios import money
from bazaarlytics.functions.text import fold
from bazaarlytics.operators.sql_model import with_fact

PERSON = "customer_unique_id"


def person_orders(orders: DataFrame) -> DataFrame:
    return orders.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(F.count(F.lit(1)).alias("_orders"))


def customer_geography(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """Orders per (state, city), each person's orders counted at each of their addresses."""
    addresses = buyers.select(PERSON, "customer_city", "customer_state").distinct()
    j = person_orders(orders).join(addresses, PERSON, "inner")
    return by_orders(j.groupBy("customer_state", "customer_city").agg(F.sum("_orders").alias("total_order")))


def by_orders(by_city: DataFrame) -> DataFrame:
    """Orders per state and city, most orders first."""
    return by_city.orderBy(F.desc("total_order"), "customer_state", "customer_city")


def top_states(orders: DataFrame, buyers: DataFrame, n: int = 5) -> DataFrame:
    return states_of_cities(customer_geography(orders, buyers), n)


def states_of_cities(by_city: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` states with most orders, from the orders per state and city."""
    return by_city.groupBy("customer_state").agg(F.sum("total_order").alias("total_order")).orderBy(
        F.desc("total_order"), "customer_state"
    ).limit(n)


def customer_geography_folded(orders: DataFrame, buyers: DataFrame) -> DataFrame:
    """As ``customer_geography`` with city names folded, so spelling variants count as one city.

    The folding is a JVM-side expression (trim, accent translation, lower-case), so it
    is evaluated in the scan stage of the buyer register.
    """
    addresses = buyers.select(PERSON, fold(F.col("customer_city")).alias("city_key"), "customer_state").distinct()
    j = person_orders(orders).join(addresses, PERSON, "inner")
    return j.groupBy("customer_state", "city_key").agg(F.sum("_orders").alias("total_order")).orderBy(
        F.desc("total_order"), "customer_state", "city_key"
    )


def seller_geography(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Distinct active registered sellers and GMV per seller (state, city); unmatched lines in one NULL group.

    GMV is reduced to one row per seller id before it meets the register, so the
    line-grain fact is never joined on the skewed seller key.
    """
    per = fact.groupBy("seller_id").agg(F.sum("total_payment").alias("_gmv"))
    reg = sellers.select(F.col("seller_id").alias("_reg"), "seller_city", "seller_state")
    j = per.join(reg, per["seller_id"] == reg["_reg"], "left")
    g = j.groupBy("seller_state", "seller_city").agg(
        F.count_distinct("_reg").alias("total_seller"), F.sum("_gmv").alias("_gmv")
    )
    return g.select("seller_state", "seller_city", "total_seller", money("_gmv").alias("total_gmv")).orderBy(
        F.desc("total_seller"), F.asc_nulls_first("seller_state"), F.asc_nulls_first("seller_city")
    )


# ---------------------------------------------------------------------------------------
# DuckDB restatements.

_PERSON_ORDERS = """
po AS (SELECT customer_unique_id, count(DISTINCT order_id) AS o FROM fact
       WHERE customer_unique_id IS NOT NULL GROUP BY 1)"""

CUSTOMER_GEOGRAPHY_SQL = with_fact(
    "," + _PERSON_ORDERS + """,
a AS (SELECT DISTINCT customer_unique_id, customer_city, customer_state FROM buyer_accounts)
SELECT a.customer_state, a.customer_city, CAST(sum(po.o) AS BIGINT) AS total_order
FROM po JOIN a USING (customer_unique_id) GROUP BY 1, 2"""
)

TOP_STATES_SQL = with_fact(
    "," + _PERSON_ORDERS + """,
a AS (SELECT DISTINCT customer_unique_id, customer_city, customer_state FROM buyer_accounts)
SELECT a.customer_state, CAST(sum(po.o) AS BIGINT) AS total_order
FROM po JOIN a USING (customer_unique_id) GROUP BY 1
ORDER BY total_order DESC, customer_state LIMIT 5"""
)

CUSTOMER_GEOGRAPHY_FOLDED_SQL = with_fact(
    "," + _PERSON_ORDERS + """,
a AS (SELECT DISTINCT customer_unique_id, lower(strip_accents(regexp_replace(customer_city, '^\\s+|\\s+$', '', 'g'))) AS city_key, customer_state
      FROM buyer_accounts)
SELECT a.customer_state, a.city_key, CAST(sum(po.o) AS BIGINT) AS total_order
FROM po JOIN a USING (customer_unique_id) GROUP BY 1, 2"""
)

SELLER_GEOGRAPHY_SQL = with_fact(
    """
SELECT s.seller_state, s.seller_city, CAST(count(DISTINCT s.seller_id) AS BIGINT) AS total_seller,
       CAST(sum(f.total_payment) AS DOUBLE) AS total_gmv
FROM fact f LEFT JOIN seller_accounts s ON s.seller_id = f.seller_id
GROUP BY 1, 2"""
)
