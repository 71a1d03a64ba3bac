-- Each sale's total shared evenly among the names in its track's credit, per name and quarter.
WITH names AS (
  SELECT TrackId, list_distinct(list_filter(list_transform(
           string_split_regex(Composer, '[,&/]'), lambda n: trim(n, ' ')), lambda n: n <> '')) AS composers
  FROM stg_track WHERE Composer IS NOT NULL
), shares AS (
  SELECT unnest(composers) AS composer, year, quarter, TrackId, Total,
         CAST(sign(Total) AS HUGEINT) * ((2 * CAST(abs(Total) * 1000000 AS HUGEINT) + len(composers)) // (2 * len(composers))) AS micros
  FROM fact_rows JOIN dim_date USING (dateId) JOIN names ON TrackId = dim_tracks_trackId
)
SELECT composer, year, quarter, count(DISTINCT TrackId) AS tracks, count(*) AS sales_rows,
       CAST(CAST(sum(micros) AS DECIMAL(32,0)) * 0.000001 AS DECIMAL(38,6)) AS amount
FROM shares GROUP BY composer, year, quarter
