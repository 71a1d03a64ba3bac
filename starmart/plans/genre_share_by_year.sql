-- Each genre's share of its year's revenue.
WITH gy AS (
  SELECT g.genre_name AS Genre, d.year AS Year, CAST(sum(f.Total) AS DECIMAL(38,2)) AS Total_Revenue
  FROM fact_rows f JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  JOIN dim_track_genre tg ON t.trackId = tg.dim_track_trackId
  JOIN dim_genres g ON tg.dim_genre_genreId = g.genreId
  JOIN dim_date d ON f.dateId = d.dateId
  GROUP BY 1, 2
)
SELECT Genre, Year, Total_Revenue,
       CASE WHEN Total_Revenue IS NOT NULL AND sum(Total_Revenue) OVER (PARTITION BY Year) <> 0
            THEN CAST(Total_Revenue AS DOUBLE) / CAST(sum(Total_Revenue) OVER (PARTITION BY Year) AS DOUBLE)
       END AS share
FROM gy
