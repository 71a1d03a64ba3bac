-- Units sold per genre.
SELECT g.genre_name AS Genre, CAST(sum(f.Quantity) AS BIGINT) AS Total_Sales
FROM fact_rows f
JOIN dim_tracks t ON f.dim_tracks_trackId = t.trackId
JOIN dim_track_genre tg ON t.trackId = tg.dim_track_trackId
JOIN dim_genres g ON tg.dim_genre_genreId = g.genreId
GROUP BY g.genre_name
