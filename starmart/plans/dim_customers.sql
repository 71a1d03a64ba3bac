-- The dim_customers table.
SELECT * FROM dim_customers
