-- Source keys carrying more than one distinct row.
SELECT 'album' AS source_table, CAST(AlbumId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_album GROUP BY ALL) GROUP BY AlbumId HAVING count(*) > 1
UNION ALL
SELECT 'artist' AS source_table, CAST(ArtistId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_artist GROUP BY ALL) GROUP BY ArtistId HAVING count(*) > 1
UNION ALL
SELECT 'track' AS source_table, CAST(TrackId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_track GROUP BY ALL) GROUP BY TrackId HAVING count(*) > 1
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_store_customer GROUP BY ALL) GROUP BY CustomerId HAVING count(*) > 1
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_employee GROUP BY ALL) GROUP BY EmployeeId HAVING count(*) > 1
UNION ALL
SELECT 'genre' AS source_table, CAST(GenreId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_genre GROUP BY ALL) GROUP BY GenreId HAVING count(*) > 1
UNION ALL
SELECT 'media_type' AS source_table, CAST(MediaTypeId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_media_type GROUP BY ALL) GROUP BY MediaTypeId HAVING count(*) > 1
UNION ALL
SELECT 'playlist' AS source_table, CAST(PlaylistId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_playlist GROUP BY ALL) GROUP BY PlaylistId HAVING count(*) > 1
UNION ALL
SELECT 'album_revision' AS source_table, CAST(AlbumId AS BIGINT) AS key_value, CAST(count(*) AS BIGINT) AS versions, CAST(sum(c) AS BIGINT) AS copies FROM (SELECT *, count(*) AS c FROM stg_album_revision GROUP BY ALL) GROUP BY AlbumId HAVING count(*) > 1
