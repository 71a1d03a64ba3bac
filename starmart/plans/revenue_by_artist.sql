-- Units and revenue per artist of each sold track's album.
WITH aa AS (SELECT DISTINCT AlbumId, ArtistId FROM stg_album WHERE ArtistId IS NOT NULL)
SELECT aa.ArtistId AS artistId,
       (SELECT ar.Name FROM stg_artist ar WHERE ar.ArtistId = aa.ArtistId) AS artist_name,
       CAST(sum(f.Quantity) AS BIGINT) AS units, CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue
FROM fact_rows f JOIN stg_track t ON f.dim_tracks_trackId = t.TrackId
LEFT JOIN aa ON t.AlbumId = aa.AlbumId
GROUP BY aa.ArtistId
