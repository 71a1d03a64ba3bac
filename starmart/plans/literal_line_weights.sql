-- Per kept line: literal date, time and address rows it matches, and its weight.
WITH dc AS (SELECT CAST(InvoiceDate AS DATE) AS dt, count(*) AS d FROM stg_invoice WHERE InvoiceDate IS NOT NULL GROUP BY 1),
tc AS (SELECT hour(InvoiceDate) AS h, minute(InvoiceDate) AS m, second(InvoiceDate) AS s, count(*) AS t
       FROM stg_invoice WHERE InvoiceDate IS NOT NULL GROUP BY 1, 2, 3),
ac AS (SELECT street, count(*) AS a FROM dim_addresses GROUP BY street),
iw AS (
  SELECT i.InvoiceId, CAST(coalesce(dc.d, 0) AS BIGINT) AS d, CAST(coalesce(tc.t, 0) AS BIGINT) AS t,
         CAST(coalesce(ac.a, 0) AS BIGINT) AS a
  FROM stg_invoice i
  LEFT JOIN dc ON CAST(i.InvoiceDate AS DATE) = dc.dt
  LEFT JOIN tc ON hour(i.InvoiceDate) = tc.h AND minute(i.InvoiceDate) = tc.m AND second(i.InvoiceDate) = tc.s
  LEFT JOIN ac ON i.BillingAddress = ac.street
)
SELECT f.InvoiceLineId, f.InvoiceId, iw.d, iw.t, iw.a,
       CAST(greatest(1, iw.d) * greatest(1, iw.t) * greatest(1, iw.a) AS DECIMAL(38,0)) AS w
FROM fact_rows f JOIN iw ON f.InvoiceId = iw.InvoiceId
