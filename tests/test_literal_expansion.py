"""The expanded literal fact against DuckDB's real-join expansion of the same lines.

Run on the smallest scale: the expansion grows with the square of the invoices per
date and per time of day (about 2.2e8 rows for the odd tables).
"""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import duck, normalize
from starmart import queries as Q
from starmart.reference_sql import compose

GROUPED = """
SELECT dateId, timeId, adressId, CAST(count(*) AS BIGINT) AS n,
       CAST(sum(Quantity) AS BIGINT) AS units, CAST(sum(Total) AS DECIMAL(38,2)) AS revenue
FROM fact_literal GROUP BY dateId, timeId, adressId
"""


def test_expanded_literal_fact_matches_real_joins(spark, sf001):
    fact = Q.fact_sales_literal(spark, sf001)
    got = fact.groupBy("dateId", "timeId", "adressId").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Quantity").cast("bigint").alias("units"),
        F.sum("Total").cast("decimal(38,2)").alias("revenue")).collect()
    con = duck(sf001)
    want = con.execute(compose(GROUPED)).fetchall()
    assert normalize([tuple(r) for r in got]) == normalize(want)
    ids = fact.agg(F.min("salesId"), F.max("salesId"), F.count(F.lit(1)),
                   F.count_distinct("salesId")).first()
    assert ids[0] == 1 and ids[1] == ids[2] == ids[3]
