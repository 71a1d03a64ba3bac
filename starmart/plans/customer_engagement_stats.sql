-- Sale rows and spending per buying customer.
WITH spent AS (
  SELECT customerId, count(*) AS n, sum(Total) AS revenue FROM fact_rows GROUP BY customerId
)
SELECT customerId AS Customer_ID, customer_nationality AS Nationality,
       CAST(sum(n) AS BIGINT) AS Total_Purchases, CAST(sum(revenue) AS DECIMAL(38,2)) AS Total_Spending
FROM spent NATURAL JOIN (SELECT customerId, customer_nationality FROM dim_customers)
GROUP BY ALL
