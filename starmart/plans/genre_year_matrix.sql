-- Revenue per genre, one column per year 2021 to 2025.
WITH gy AS (
  SELECT g.genre_name AS Genre, d.year AS Year, CAST(sum(f.Total) AS DECIMAL(38,2)) AS rev
  FROM fact_rows f
  JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
  JOIN dim_track_genre tg ON t.trackId = tg.dim_track_trackId
  JOIN dim_genres g ON tg.dim_genre_genreId = g.genreId
  JOIN dim_date d ON f.dateId = d.dateId
  GROUP BY g.genre_name, d.year
)
SELECT Genre,
       max(CASE WHEN Year = 2021 THEN rev END) AS "2021",
       max(CASE WHEN Year = 2022 THEN rev END) AS "2022",
       max(CASE WHEN Year = 2023 THEN rev END) AS "2023",
       max(CASE WHEN Year = 2024 THEN rev END) AS "2024",
       max(CASE WHEN Year = 2025 THEN rev END) AS "2025"
FROM gy WHERE Year BETWEEN 2021 AND 2025
GROUP BY Genre
