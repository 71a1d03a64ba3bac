-- Units, revenue and sale rows per album of the sold tracks.
SELECT t.AlbumId, (SELECT min(a.Title) FROM stg_album a WHERE a.AlbumId = t.AlbumId) AS album_title,
       CAST(sum(f.Quantity) AS BIGINT) AS units, CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS sales_rows
FROM fact_rows f JOIN stg_track t ON f.dim_tracks_trackId = t.TrackId
GROUP BY t.AlbumId
