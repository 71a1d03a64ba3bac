-- Days since the last purchase against each customer's own median gap between purchase days.
WITH days AS (
  SELECT DISTINCT customerId, date FROM fact_rows JOIN dim_date USING (dateId) WHERE date <= DATE '2025-12-31'
), gaps AS (
  SELECT customerId, date, date - lag(date) OVER (PARTITION BY customerId ORDER BY date) AS gap FROM days
), usual AS (
  SELECT customerId, count(*) AS purchase_days, max(date) AS last_purchase,
         DATE '2025-12-31' - max(date) AS days_since, CAST(median(gap) AS DOUBLE) AS usual_gap
  FROM gaps GROUP BY customerId HAVING count(*) > 1
)
SELECT *, days_since / usual_gap AS risk, days_since > 3 * usual_gap AS at_risk FROM usual
