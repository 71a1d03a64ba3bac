-- Rows read, staged and rejected per source.
SELECT 'employee' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(LastName, 'NULL')) > 20, false) OR coalesce(length(NULLIF(FirstName, 'NULL')) > 20, false) OR coalesce(length(NULLIF(Title, 'NULL')) > 30, false) OR coalesce(length(NULLIF(Address, 'NULL')) > 70, false) OR coalesce(length(NULLIF(City, 'NULL')) > 40, false) OR coalesce(length(NULLIF(State, 'NULL')) > 40, false) OR coalesce(length(NULLIF(Country, 'NULL')) > 40, false) OR coalesce(length(NULLIF(PostalCode, 'NULL')) > 10, false) OR coalesce(length(NULLIF(Phone, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Fax, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Email, 'NULL')) > 60, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(LastName, 'NULL')) > 20, false) OR coalesce(length(NULLIF(FirstName, 'NULL')) > 20, false) OR coalesce(length(NULLIF(Title, 'NULL')) > 30, false) OR coalesce(length(NULLIF(Address, 'NULL')) > 70, false) OR coalesce(length(NULLIF(City, 'NULL')) > 40, false) OR coalesce(length(NULLIF(State, 'NULL')) > 40, false) OR coalesce(length(NULLIF(Country, 'NULL')) > 40, false) OR coalesce(length(NULLIF(PostalCode, 'NULL')) > 10, false) OR coalesce(length(NULLIF(Phone, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Fax, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Email, 'NULL')) > 60, false)) AS BIGINT) AS rows_rejected
FROM employee
UNION ALL
SELECT 'store_customer' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(FirstName, 'NULL')) > 40, false) OR coalesce(length(NULLIF(LastName, 'NULL')) > 20, false) OR coalesce(length(NULLIF(Company, 'NULL')) > 80, false) OR coalesce(length(NULLIF(Address, 'NULL')) > 70, false) OR coalesce(length(NULLIF(City, 'NULL')) > 40, false) OR coalesce(length(NULLIF(State, 'NULL')) > 40, false) OR coalesce(length(NULLIF(Country, 'NULL')) > 40, false) OR coalesce(length(NULLIF(PostalCode, 'NULL')) > 10, false) OR coalesce(length(NULLIF(Phone, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Fax, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Email, 'NULL')) > 60, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(FirstName, 'NULL')) > 40, false) OR coalesce(length(NULLIF(LastName, 'NULL')) > 20, false) OR coalesce(length(NULLIF(Company, 'NULL')) > 80, false) OR coalesce(length(NULLIF(Address, 'NULL')) > 70, false) OR coalesce(length(NULLIF(City, 'NULL')) > 40, false) OR coalesce(length(NULLIF(State, 'NULL')) > 40, false) OR coalesce(length(NULLIF(Country, 'NULL')) > 40, false) OR coalesce(length(NULLIF(PostalCode, 'NULL')) > 10, false) OR coalesce(length(NULLIF(Phone, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Fax, 'NULL')) > 24, false) OR coalesce(length(NULLIF(Email, 'NULL')) > 60, false)) AS BIGINT) AS rows_rejected
FROM store_customer
UNION ALL
SELECT 'invoice' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(BillingAddress, 'NULL')) > 70, false) OR coalesce(length(NULLIF(BillingCity, 'NULL')) > 40, false) OR coalesce(length(NULLIF(BillingState, 'NULL')) > 40, false) OR coalesce(length(NULLIF(BillingCountry, 'NULL')) > 40, false) OR coalesce(length(NULLIF(BillingPostalCode, 'NULL')) > 10, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(BillingAddress, 'NULL')) > 70, false) OR coalesce(length(NULLIF(BillingCity, 'NULL')) > 40, false) OR coalesce(length(NULLIF(BillingState, 'NULL')) > 40, false) OR coalesce(length(NULLIF(BillingCountry, 'NULL')) > 40, false) OR coalesce(length(NULLIF(BillingPostalCode, 'NULL')) > 10, false)) AS BIGINT) AS rows_rejected
FROM invoice
UNION ALL
SELECT 'invoice_line' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (false)) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE false) AS BIGINT) AS rows_rejected
FROM invoice_line
UNION ALL
SELECT 'track' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 200, false) OR coalesce(length(NULLIF(Composer, 'NULL')) > 220, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(Name, 'NULL')) > 200, false) OR coalesce(length(NULLIF(Composer, 'NULL')) > 220, false)) AS BIGINT) AS rows_rejected
FROM track
UNION ALL
SELECT 'media_type' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(Name, 'NULL')) > 120, false)) AS BIGINT) AS rows_rejected
FROM media_type
UNION ALL
SELECT 'genre' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(Name, 'NULL')) > 120, false)) AS BIGINT) AS rows_rejected
FROM genre
UNION ALL
SELECT 'playlist' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(Name, 'NULL')) > 120, false)) AS BIGINT) AS rows_rejected
FROM playlist
UNION ALL
SELECT 'playlist_track' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (false)) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE false) AS BIGINT) AS rows_rejected
FROM playlist_track
UNION ALL
SELECT 'album' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(Title, 'NULL')) > 160, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(Title, 'NULL')) > 160, false)) AS BIGINT) AS rows_rejected
FROM album
UNION ALL
SELECT 'artist' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(Name, 'NULL')) > 120, false)) AS BIGINT) AS rows_rejected
FROM artist
UNION ALL
SELECT 'album_revision' AS source_table, CAST(count(*) AS BIGINT) AS rows_read,
       CAST(count(*) FILTER (WHERE NOT (coalesce(length(NULLIF(Title, 'NULL')) > 160, false))) AS BIGINT) AS rows_staged,
       CAST(count(*) FILTER (WHERE coalesce(length(NULLIF(Title, 'NULL')) > 160, false)) AS BIGINT) AS rows_rejected
FROM album_revision
