-- Sale rows, units and revenue per hour of the day.
SELECT tm.hour, CAST(count(*) AS BIGINT) AS sales_rows, CAST(sum(f.Quantity) AS BIGINT) AS units,
       CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue
FROM fact_rows f JOIN dim_time tm ON f.timeId = tm.timeId
GROUP BY tm.hour
