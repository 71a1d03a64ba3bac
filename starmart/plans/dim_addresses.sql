-- The dim_addresses table.
SELECT * FROM dim_addresses
