-- The conformed star over the staged sources (continues the staged WITH list).
, dim_albums AS (
  SELECT DISTINCT AlbumId, Title AS album_title, ArtistId AS artistId FROM stg_album
)
, dim_artist AS (
  SELECT DISTINCT ArtistId AS artistId, Name AS artist_name FROM stg_artist
)
, dim_customers AS (
  SELECT DISTINCT CustomerId AS customerId, CAST(NULL AS BIGINT) AS customer_age,
         CAST(NULL AS VARCHAR) AS customer_gender, Country AS customer_nationality
  FROM stg_store_customer
)
, dim_employees AS (
  SELECT DISTINCT EmployeeId AS employeeId,
         CAST(year(DATE '2024-12-31') - year(BirthDate) AS BIGINT) AS employee_age,
         Country AS employee_nationality, CAST(NULL AS VARCHAR) AS employee_gender
  FROM stg_employee
)
, dim_track_genre AS (
  SELECT DISTINCT TrackId AS dim_track_trackId, GenreId AS dim_genre_genreId
  FROM stg_track WHERE GenreId IN (SELECT GenreId FROM stg_genre)
)
, dim_tracks AS (
  SELECT DISTINCT t.TrackId AS trackId, t.Name AS track_name, t.Composer AS track_author,
         t.AlbumId AS albumId, a.album_title AS playlistName
  FROM stg_track t LEFT JOIN dim_albums a ON t.AlbumId = a.AlbumId
)
, dim_genres AS (
  SELECT DISTINCT GenreId AS genreId, Name AS genre_name FROM stg_genre
)
, dim_addresses AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY Address, EmployeeId) AS BIGINT) AS adressId,
         split_part(Address, ' ', 1) AS street, PostalCode AS postal_code, City AS city,
         State AS state
  FROM stg_employee WHERE Address IS NOT NULL
)
, dim_time AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY hour, minute, second) AS BIGINT) AS timeId,
         hour, minute, second
  FROM (SELECT DISTINCT CAST(hour(InvoiceDate) AS BIGINT) AS hour,
               CAST(minute(InvoiceDate) AS BIGINT) AS minute,
               CAST(second(InvoiceDate) AS BIGINT) AS second
        FROM stg_invoice WHERE InvoiceDate IS NOT NULL)
)
, dim_date AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY date) AS BIGINT) AS dateId, date,
         CAST(day(date) AS BIGINT) AS day, CAST(month(date) AS BIGINT) AS month,
         CAST(year(date) AS BIGINT) AS year,
         CAST(ceil(year(date) / 100) AS BIGINT) AS century,
         CAST(floor(year(date) / 10) AS BIGINT) AS decade,
         CAST(quarter(date) AS BIGINT) AS quarter
  FROM (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS date
        FROM stg_invoice WHERE InvoiceDate IS NOT NULL)
)
, fact_rows AS (
  SELECT l.InvoiceId, l.InvoiceLineId, l.Quantity, l.UnitPrice,
         CAST(l.Quantity * l.UnitPrice AS DECIMAL(31,2)) AS Total,
         d.dateId, tm.timeId, c.CustomerId AS customerId, e.EmployeeId AS employeeId,
         ad.adressId, l.TrackId AS dim_tracks_trackId
  FROM stg_invoice_line l
  JOIN stg_invoice i ON l.InvoiceId = i.InvoiceId
  JOIN stg_store_customer c ON i.CustomerId = c.CustomerId
  LEFT JOIN stg_employee e ON c.SupportRepId = e.EmployeeId
  LEFT JOIN (SELECT street, min(adressId) AS adressId FROM dim_addresses GROUP BY street) ad
         ON i.BillingAddress = ad.street
  LEFT JOIN dim_date d ON CAST(i.InvoiceDate AS DATE) = d.date
  LEFT JOIN dim_time tm ON hour(i.InvoiceDate) = tm.hour AND minute(i.InvoiceDate) = tm.minute
                       AND second(i.InvoiceDate) = tm.second
  WHERE l.TrackId IN (SELECT TrackId FROM stg_track)
)
, fact_sales AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY InvoiceId NULLS LAST, InvoiceLineId NULLS LAST,
              dim_tracks_trackId NULLS LAST, Quantity NULLS LAST, UnitPrice NULLS LAST) AS BIGINT)
           AS salesId,
         Quantity, UnitPrice, Total, dateId, timeId, customerId, employeeId, adressId,
         dim_tracks_trackId
  FROM fact_rows
)
, dim_date_literal AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY CAST(InvoiceDate AS DATE) NULLS LAST, InvoiceId) AS BIGINT)
           AS dateId,
         CAST(InvoiceDate AS DATE) AS date,
         CAST(day(InvoiceDate) AS BIGINT) AS day, CAST(month(InvoiceDate) AS BIGINT) AS month,
         CAST(year(InvoiceDate) AS BIGINT) AS year,
         CAST(ceil(year(InvoiceDate) / 100) AS BIGINT) AS century,
         CAST(floor(year(InvoiceDate) / 10) AS BIGINT) AS decade,
         CAST(quarter(InvoiceDate) AS BIGINT) AS quarter
  FROM stg_invoice
)
, dim_time_literal AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY InvoiceDate NULLS LAST, InvoiceId) AS BIGINT) AS timeId,
         CAST(hour(InvoiceDate) AS BIGINT) AS hour, CAST(minute(InvoiceDate) AS BIGINT) AS minute,
         CAST(second(InvoiceDate) AS BIGINT) AS second,
         CAST(InvoiceDate AS DATE) AS purchase_date
  FROM stg_invoice
)
, fact_literal AS (
  SELECT l.InvoiceId, l.InvoiceLineId, l.Quantity, l.UnitPrice,
         CAST(l.Quantity * l.UnitPrice AS DECIMAL(31,2)) AS Total,
         dl.dateId, tl.timeId, c.CustomerId AS customerId, e.EmployeeId AS employeeId,
         a.adressId, l.TrackId AS dim_tracks_trackId
  FROM stg_invoice_line l
  JOIN stg_invoice i ON l.InvoiceId = i.InvoiceId
  JOIN stg_store_customer c ON i.CustomerId = c.CustomerId
  LEFT JOIN stg_employee e ON c.SupportRepId = e.EmployeeId
  LEFT JOIN dim_addresses a ON i.BillingAddress = a.street
  LEFT JOIN dim_date_literal dl ON CAST(i.InvoiceDate AS DATE) = dl.date
  LEFT JOIN dim_time_literal tl ON hour(i.InvoiceDate) = tl.hour
        AND minute(i.InvoiceDate) = tl.minute AND second(i.InvoiceDate) = tl.second
  WHERE l.TrackId IN (SELECT TrackId FROM stg_track)
)
