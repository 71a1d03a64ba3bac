-- One catalog row per track with album, artist, genre and media type names.
WITH pa AS (SELECT AlbumId, min(Title) AS album_title, min(ArtistId) AS ArtistId FROM stg_album GROUP BY AlbumId)
SELECT t.TrackId, t.Name AS track_name, t.Composer, t.Milliseconds, t.UnitPrice, pa.album_title,
       (SELECT ar.Name FROM stg_artist ar WHERE ar.ArtistId = pa.ArtistId) AS artist_name,
       (SELECT g.Name FROM stg_genre g WHERE g.GenreId = t.GenreId) AS genre_name,
       (SELECT m.Name FROM stg_media_type m WHERE m.MediaTypeId = t.MediaTypeId) AS media_type
FROM stg_track t LEFT JOIN pa ON t.AlbumId = pa.AlbumId
