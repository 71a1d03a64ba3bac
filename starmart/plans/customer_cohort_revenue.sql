-- Customers and revenue per first-purchase year and calendar year.
WITH cy AS (
  SELECT f.customerId, d.year, sum(f.Total) AS revenue
  FROM fact_rows f JOIN dim_date d ON f.dateId = d.dateId GROUP BY 1, 2
), c AS (SELECT customerId, year, revenue, min(year) OVER (PARTITION BY customerId) AS cohort_year FROM cy)
SELECT CAST(cohort_year AS BIGINT) AS cohort_year, CAST(year AS BIGINT) AS year,
       CAST(count(*) AS BIGINT) AS customers, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
FROM c GROUP BY 1, 2
