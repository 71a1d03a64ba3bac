-- Units and revenue per genre name and track name: sums per track, once for each of its listings.
WITH sold AS (
  SELECT dim_tracks_trackId AS id, sum(Quantity) AS units, sum(Total) AS revenue FROM fact_rows GROUP BY id
), listed AS (
  SELECT trackId AS id, track_name, count(*) AS times FROM dim_tracks GROUP BY id, track_name
), labelled AS (
  SELECT b.dim_track_trackId AS id, genre_name FROM dim_track_genre b, dim_genres WHERE genreId = b.dim_genre_genreId
)
SELECT genre_name AS Genre, track_name AS Track, CAST(sum(units * times) AS BIGINT) AS Total_Sales,
       CAST(sum(revenue * times) AS DECIMAL(38,2)) AS Total_Revenue
FROM labelled NATURAL JOIN listed NATURAL JOIN sold
GROUP BY ALL
