-- Units, revenue and sale rows per media type of the sold tracks.
SELECT t.MediaTypeId, (SELECT m.Name FROM stg_media_type m WHERE m.MediaTypeId = t.MediaTypeId) AS media_type,
       CAST(sum(f.Quantity) AS BIGINT) AS units, CAST(sum(f.Total) AS DECIMAL(38,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS sales_rows
FROM fact_rows f JOIN stg_track t ON f.dim_tracks_trackId = t.TrackId
GROUP BY t.MediaTypeId
