-- Staged sources: the text NULL becomes null; rows with an over-long text value are left out.
WITH
stg_employee AS (
  SELECT EmployeeId,
         NULLIF(LastName, 'NULL') AS LastName,
         NULLIF(FirstName, 'NULL') AS FirstName,
         NULLIF(Title, 'NULL') AS Title,
         ReportsTo,
         BirthDate,
         HireDate,
         NULLIF(Address, 'NULL') AS Address,
         NULLIF(City, 'NULL') AS City,
         NULLIF(State, 'NULL') AS State,
         NULLIF(Country, 'NULL') AS Country,
         NULLIF(PostalCode, 'NULL') AS PostalCode,
         NULLIF(Phone, 'NULL') AS Phone,
         NULLIF(Fax, 'NULL') AS Fax,
         NULLIF(Email, 'NULL') AS Email
  FROM employee
  WHERE NOT (coalesce(length(NULLIF(LastName, 'NULL')) > 20, false)
     OR coalesce(length(NULLIF(FirstName, 'NULL')) > 20, false)
     OR coalesce(length(NULLIF(Title, 'NULL')) > 30, false)
     OR coalesce(length(NULLIF(Address, 'NULL')) > 70, false)
     OR coalesce(length(NULLIF(City, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(State, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(Country, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(PostalCode, 'NULL')) > 10, false)
     OR coalesce(length(NULLIF(Phone, 'NULL')) > 24, false)
     OR coalesce(length(NULLIF(Fax, 'NULL')) > 24, false)
     OR coalesce(length(NULLIF(Email, 'NULL')) > 60, false))
),
stg_store_customer AS (
  SELECT CustomerId,
         NULLIF(FirstName, 'NULL') AS FirstName,
         NULLIF(LastName, 'NULL') AS LastName,
         NULLIF(Company, 'NULL') AS Company,
         NULLIF(Address, 'NULL') AS Address,
         NULLIF(City, 'NULL') AS City,
         NULLIF(State, 'NULL') AS State,
         NULLIF(Country, 'NULL') AS Country,
         NULLIF(PostalCode, 'NULL') AS PostalCode,
         NULLIF(Phone, 'NULL') AS Phone,
         NULLIF(Fax, 'NULL') AS Fax,
         NULLIF(Email, 'NULL') AS Email,
         SupportRepId
  FROM store_customer
  WHERE NOT (coalesce(length(NULLIF(FirstName, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(LastName, 'NULL')) > 20, false)
     OR coalesce(length(NULLIF(Company, 'NULL')) > 80, false)
     OR coalesce(length(NULLIF(Address, 'NULL')) > 70, false)
     OR coalesce(length(NULLIF(City, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(State, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(Country, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(PostalCode, 'NULL')) > 10, false)
     OR coalesce(length(NULLIF(Phone, 'NULL')) > 24, false)
     OR coalesce(length(NULLIF(Fax, 'NULL')) > 24, false)
     OR coalesce(length(NULLIF(Email, 'NULL')) > 60, false))
),
stg_invoice AS (
  SELECT InvoiceId,
         CustomerId,
         InvoiceDate,
         NULLIF(BillingAddress, 'NULL') AS BillingAddress,
         NULLIF(BillingCity, 'NULL') AS BillingCity,
         NULLIF(BillingState, 'NULL') AS BillingState,
         NULLIF(BillingCountry, 'NULL') AS BillingCountry,
         NULLIF(BillingPostalCode, 'NULL') AS BillingPostalCode,
         Total
  FROM invoice
  WHERE NOT (coalesce(length(NULLIF(BillingAddress, 'NULL')) > 70, false)
     OR coalesce(length(NULLIF(BillingCity, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(BillingState, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(BillingCountry, 'NULL')) > 40, false)
     OR coalesce(length(NULLIF(BillingPostalCode, 'NULL')) > 10, false))
),
stg_invoice_line AS (
  SELECT InvoiceLineId,
         InvoiceId,
         TrackId,
         UnitPrice,
         Quantity
  FROM invoice_line
),
stg_track AS (
  SELECT TrackId,
         NULLIF(Name, 'NULL') AS Name,
         AlbumId,
         MediaTypeId,
         GenreId,
         NULLIF(Composer, 'NULL') AS Composer,
         Milliseconds,
         Bytes,
         UnitPrice
  FROM track
  WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 200, false)
     OR coalesce(length(NULLIF(Composer, 'NULL')) > 220, false))
),
stg_media_type AS (
  SELECT MediaTypeId,
         NULLIF(Name, 'NULL') AS Name
  FROM media_type
  WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))
),
stg_genre AS (
  SELECT GenreId,
         NULLIF(Name, 'NULL') AS Name
  FROM genre
  WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))
),
stg_playlist AS (
  SELECT PlaylistId,
         NULLIF(Name, 'NULL') AS Name
  FROM playlist
  WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))
),
stg_playlist_track AS (
  SELECT PlaylistId,
         TrackId
  FROM playlist_track
),
stg_album AS (
  SELECT AlbumId,
         NULLIF(Title, 'NULL') AS Title,
         ArtistId
  FROM album
  WHERE NOT (coalesce(length(NULLIF(Title, 'NULL')) > 160, false))
),
stg_artist AS (
  SELECT ArtistId,
         NULLIF(Name, 'NULL') AS Name
  FROM artist
  WHERE NOT (coalesce(length(NULLIF(Name, 'NULL')) > 120, false))
),
stg_album_revision AS (
  SELECT AlbumId,
         NULLIF(Title, 'NULL') AS Title,
         ArtistId
  FROM album_revision
  WHERE NOT (coalesce(length(NULLIF(Title, 'NULL')) > 160, false))
)
