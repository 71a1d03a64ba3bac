-- Track dimension rebuilt against the refreshed album dimension.
WITH inc AS (SELECT DISTINCT AlbumId, Title AS album_title, ArtistId AS artistId FROM stg_album_revision),
ok AS (SELECT * FROM inc WHERE AlbumId IN (SELECT AlbumId FROM inc GROUP BY AlbumId HAVING count(*) = 1)),
albums AS (SELECT DISTINCT * FROM (SELECT * FROM ok
           UNION ALL SELECT * FROM dim_albums WHERE AlbumId NOT IN (SELECT AlbumId FROM ok)))
SELECT DISTINCT t.TrackId AS trackId, t.Name AS track_name, t.Composer AS track_author, t.AlbumId AS albumId,
       a.album_title AS playlistName
FROM stg_track t LEFT JOIN albums a ON t.AlbumId = a.AlbumId
