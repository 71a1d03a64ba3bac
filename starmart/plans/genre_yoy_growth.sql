-- Year-over-year revenue growth per genre.
WITH gy AS (
  SELECT g.genre_name AS Genre, d.year AS Year, CAST(sum(f.Total) AS DECIMAL(38,2)) AS Total_Revenue
  FROM fact_rows f JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  JOIN dim_track_genre tg ON t.trackId = tg.dim_track_trackId
  JOIN dim_genres g ON tg.dim_genre_genreId = g.genreId
  JOIN dim_date d ON f.dateId = d.dateId
  GROUP BY 1, 2
)
SELECT a.Genre, a.Year, a.Total_Revenue AS revenue, b.Total_Revenue AS prev_revenue,
       CASE WHEN b.Total_Revenue <> 0
            THEN CAST(a.Total_Revenue AS DOUBLE) / CAST(b.Total_Revenue AS DOUBLE) - 1 END AS growth
FROM gy a LEFT JOIN gy b ON a.Genre = b.Genre AND b.Year = a.Year - 1
