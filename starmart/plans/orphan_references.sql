-- References that point at no row of their target.
SELECT 'track' AS source_table, 'AlbumId' AS column_name, CAST(AlbumId AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_track WHERE AlbumId IS NOT NULL AND AlbumId NOT IN (SELECT AlbumId FROM stg_album WHERE AlbumId IS NOT NULL) GROUP BY AlbumId
UNION ALL
SELECT 'track' AS source_table, 'GenreId' AS column_name, CAST(GenreId AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_track WHERE GenreId IS NOT NULL AND GenreId NOT IN (SELECT GenreId FROM stg_genre WHERE GenreId IS NOT NULL) GROUP BY GenreId
UNION ALL
SELECT 'track' AS source_table, 'MediaTypeId' AS column_name, CAST(MediaTypeId AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_track WHERE MediaTypeId IS NOT NULL AND MediaTypeId NOT IN (SELECT MediaTypeId FROM stg_media_type WHERE MediaTypeId IS NOT NULL) GROUP BY MediaTypeId
UNION ALL
SELECT 'album' AS source_table, 'ArtistId' AS column_name, CAST(ArtistId AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_album WHERE ArtistId IS NOT NULL AND ArtistId NOT IN (SELECT ArtistId FROM stg_artist WHERE ArtistId IS NOT NULL) GROUP BY ArtistId
UNION ALL
SELECT 'store_customer' AS source_table, 'SupportRepId' AS column_name, CAST(SupportRepId AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_store_customer WHERE SupportRepId IS NOT NULL AND SupportRepId NOT IN (SELECT EmployeeId FROM stg_employee WHERE EmployeeId IS NOT NULL) GROUP BY SupportRepId
UNION ALL
SELECT 'employee' AS source_table, 'ReportsTo' AS column_name, CAST(ReportsTo AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_employee WHERE ReportsTo IS NOT NULL AND ReportsTo NOT IN (SELECT EmployeeId FROM stg_employee WHERE EmployeeId IS NOT NULL) GROUP BY ReportsTo
UNION ALL
SELECT 'invoice' AS source_table, 'CustomerId' AS column_name, CAST(CustomerId AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_invoice WHERE CustomerId IS NOT NULL AND CustomerId NOT IN (SELECT CustomerId FROM stg_store_customer WHERE CustomerId IS NOT NULL) GROUP BY CustomerId
UNION ALL
SELECT 'playlist_track' AS source_table, 'TrackId' AS column_name, CAST(TrackId AS BIGINT) AS missing_value, CAST(count(*) AS BIGINT) AS rows FROM stg_playlist_track WHERE TrackId IS NOT NULL AND TrackId NOT IN (SELECT TrackId FROM stg_track WHERE TrackId IS NOT NULL) GROUP BY TrackId
