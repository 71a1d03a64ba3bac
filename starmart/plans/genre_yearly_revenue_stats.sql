-- Revenue per genre name and calendar year: sums per track and year, once for each listing.
WITH years AS (
  SELECT dateId, year FROM dim_date
), sold AS (
  SELECT dim_tracks_trackId AS id, year, sum(Total) AS revenue FROM fact_rows NATURAL JOIN years GROUP BY id, year
), shares AS (
  SELECT trackId AS id, count(*) AS times FROM dim_tracks GROUP BY id
)
SELECT genre_name AS Genre, year AS Year,
       CAST(sum(revenue * times) AS DECIMAL(38,2)) AS Total_Revenue
FROM sold NATURAL JOIN shares JOIN dim_track_genre ON dim_track_trackId = id JOIN dim_genres ON genreId = dim_genre_genreId
GROUP BY ALL
