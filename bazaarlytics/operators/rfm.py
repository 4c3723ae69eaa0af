"""RFM segmentation: recency, frequency and monetary value per person, quintile scores, named segments.

The quintiles are exact equal-count tiles over all persons with a deterministic
tie-break on the person id (``exact_ntiles``); persons are compared with the cut points
between tiles, not ranked.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bazaarlytics.functions import sqltext as q
from bazaarlytics.functions.ranking import exact_ntiles
from bazaarlytics.functions.ratios import pct, rounded_ratio
from bazaarlytics.operators.model import AMOUNT
from bazaarlytics.operators.retention import PERSON, up_to
from bazaarlytics.operators.sql_model import with_fact

TILES = 5


def rfm_values(orders: DataFrame, as_of: date | None = None) -> DataFrame:
    """Days from the last purchase to the report day (the latest purchase day by default), number of orders, GMV."""
    orders, today = up_to(orders, as_of)
    per = orders.groupBy(PERSON).agg(
        F.max("purchase_date").alias("_last"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("gmv").cast(AMOUNT).alias("monetary"),
    )
    return per.select(
        PERSON,
        F.datediff(today, F.col("_last")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def rfm_scores(values: DataFrame) -> DataFrame:
    """Quintile scores 1-5: recent, frequent and high-spending persons score 5.

    Recency is negated, so that ascending order puts the most recent last.  ``values`` is
    read several times to find the cut points, so pass a written table.
    """
    metrics = {"r_score": -F.col("recency_days"), "f_score": F.col("frequency"), "m_score": F.col("monetary")}
    return exact_ntiles(values, metrics, PERSON, TILES)


def segment_label(r: F.Column, f: F.Column) -> F.Column:
    """Named segment of a recency and frequency score; the monetary score plays no part."""
    return (
        F.when((r == 5) & (f == 1), "new customer")
        .when((r == 5) & f.between(2, 3), "potential loyalist")
        .when((r == 5) & f.between(4, 5), "champions")
        .when((r == 4) & (f == 1), "promising")
        .when((r == 4) & f.between(2, 3), "potential loyalist")
        .when((r == 4) & f.between(4, 5), "loyal customer")
        .when((r == 3) & f.between(1, 2), "about to sleep")
        .when((r == 3) & (f == 3), "need attention")
        .when((r == 3) & f.between(4, 5), "loyal customer")
        .when((r <= 2) & f.between(1, 2), "lost")
        .when((r <= 2) & f.between(3, 4), "hibernating")
        .when((r <= 2) & (f == 5), "cannot lose them")
    )


def rfm_segments(scores: DataFrame) -> DataFrame:
    return scores.select(
        "*",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).alias("total_score"),
        segment_label(F.col("r_score"), F.col("f_score")).alias("segmentation"),
    )


def rfm_summary(segments: DataFrame) -> DataFrame:
    """Size, share and mean frequency and spend per RFM segment."""
    g = segments.groupBy("segmentation").agg(
        F.count(PERSON).alias("total_customer"),
        F.sum("frequency").alias("_fs"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("monetary").alias("_ms"),
        F.count("monetary").alias("_mn"),
    )
    return g.select(
        "segmentation",
        "total_customer",
        pct(F.col("total_customer"), F.sum("total_customer").over(Window.partitionBy())).alias("segmentation_rate"),
        rounded_ratio("_fs", "_rows").alias("avg_frequency"),
        rounded_ratio("_ms", "_mn").alias("avg_monetary"),
    ).orderBy(F.desc("total_customer"), "segmentation")


# ---------------------------------------------------------------------------------------
# DuckDB restatements, using the engine's own NTILE over the full ordering.

_RFM_BODY = """
anchor AS (SELECT max(purchase_date) AS d FROM fact),
v AS (SELECT customer_unique_id, CAST(anchor.d - max(purchase_date) AS INTEGER) AS recency_days,
             CAST(count(DISTINCT order_id) AS BIGINT) AS frequency,
             CAST(sum(total_payment) AS DECIMAL(22,2)) AS monetary
      FROM fact, anchor GROUP BY customer_unique_id, anchor.d),
s AS (SELECT v.*,
             CAST(ntile(5) OVER (ORDER BY recency_days DESC, customer_unique_id ASC NULLS FIRST) AS INTEGER) AS r_score,
             CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_unique_id ASC NULLS FIRST) AS INTEGER) AS f_score,
             CAST(ntile(5) OVER (ORDER BY monetary ASC NULLS FIRST, customer_unique_id ASC NULLS FIRST) AS INTEGER)
                 AS m_score
      FROM v),
g AS (SELECT s.*, r_score + f_score + m_score AS total_score,
             CASE WHEN r_score = 5 AND f_score = 1 THEN 'new customer'
                  WHEN r_score = 5 AND f_score IN (2, 3) THEN 'potential loyalist'
                  WHEN r_score = 5 AND f_score IN (4, 5) THEN 'champions'
                  WHEN r_score = 4 AND f_score = 1 THEN 'promising'
                  WHEN r_score = 4 AND f_score IN (2, 3) THEN 'potential loyalist'
                  WHEN r_score = 4 AND f_score IN (4, 5) THEN 'loyal customer'
                  WHEN r_score = 3 AND f_score IN (1, 2) THEN 'about to sleep'
                  WHEN r_score = 3 AND f_score = 3 THEN 'need attention'
                  WHEN r_score = 3 AND f_score IN (4, 5) THEN 'loyal customer'
                  WHEN r_score <= 2 AND f_score IN (1, 2) THEN 'lost'
                  WHEN r_score <= 2 AND f_score IN (3, 4) THEN 'hibernating'
                  WHEN r_score <= 2 AND f_score = 5 THEN 'cannot lose them'
                  ELSE 'other' END AS segmentation
      FROM s)"""

RFM_VALUES_SQL = with_fact("," + _RFM_BODY + "\nSELECT * FROM v")
RFM_SCORES_SQL = with_fact("," + _RFM_BODY + "\nSELECT * FROM s")
RFM_SEGMENTS_SQL = with_fact("," + _RFM_BODY + "\nSELECT * FROM g")
RFM_SUMMARY_SQL = with_fact(
    "," + _RFM_BODY + f""",
t AS (SELECT segmentation, CAST(count(customer_unique_id) AS BIGINT) AS total_customer, sum(frequency) AS fs,
             count(*) AS n, sum(monetary) AS ms, count(monetary) AS mn
      FROM g GROUP BY segmentation)
SELECT segmentation, total_customer, {q.pct('total_customer', 'sum(total_customer) OVER ()')} AS segmentation_rate,
       {q.r2('fs', 'n')} AS avg_frequency, {q.r2('ms', 'mn', num_scale=2)} AS avg_monetary
FROM t"""
)
