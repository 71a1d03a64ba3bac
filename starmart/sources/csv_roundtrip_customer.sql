-- The staged customers, as the round trip must return them.
SELECT * FROM stg_store_customer
