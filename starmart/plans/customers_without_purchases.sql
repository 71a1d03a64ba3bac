-- Staged customers without any sale in the fact.
SELECT CustomerId, Country, SupportRepId FROM stg_store_customer
WHERE CustomerId NOT IN (SELECT customerId FROM fact_rows)
