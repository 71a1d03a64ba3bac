-- Customers, buying customers and revenue per support rep recorded on customers.
WITH pc AS (SELECT customerId, sum(Total) AS revenue FROM fact_rows GROUP BY customerId)
SELECT c.SupportRepId,
       coalesce(c.SupportRepId IN (SELECT EmployeeId FROM stg_employee), false) AS rep_known,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(pc.customerId) AS BIGINT) AS customers_with_sales,
       CAST(sum(pc.revenue) AS DECIMAL(38,2)) AS revenue
FROM stg_store_customer c LEFT JOIN pc ON c.CustomerId = pc.customerId
GROUP BY c.SupportRepId
