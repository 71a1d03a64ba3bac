-- The five tracks with the highest revenue within each genre.
WITH rev AS (
  SELECT dim_tracks_trackId AS trackId, sum(Total) AS revenue FROM fact_rows GROUP BY 1
), ranked AS (
  SELECT tg.dim_genre_genreId AS genreId, rev.trackId, rev.revenue,
         ROW_NUMBER() OVER (PARTITION BY tg.dim_genre_genreId
                            ORDER BY rev.revenue DESC NULLS LAST, rev.trackId) AS rank
  FROM rev JOIN dim_track_genre tg ON rev.trackId = tg.dim_track_trackId
)
SELECT r.genreId, g.genre_name, CAST(r.rank AS BIGINT) AS rank, r.trackId, t.Name AS track_name,
       CAST(r.revenue AS DECIMAL(38,2)) AS revenue
FROM ranked r LEFT JOIN dim_genres g ON r.genreId = g.genreId
LEFT JOIN stg_track t ON r.trackId = t.TrackId
WHERE r.rank <= 5
