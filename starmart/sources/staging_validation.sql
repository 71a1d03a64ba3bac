-- One row per over-long text value of the raw sources.
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'LastName' AS column_name, CAST(20 AS BIGINT) AS max_length, CAST(length(LastName) AS BIGINT) AS actual_length FROM employee WHERE LastName <> 'NULL' AND length(LastName) > 20
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'FirstName' AS column_name, CAST(20 AS BIGINT) AS max_length, CAST(length(FirstName) AS BIGINT) AS actual_length FROM employee WHERE FirstName <> 'NULL' AND length(FirstName) > 20
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'Title' AS column_name, CAST(30 AS BIGINT) AS max_length, CAST(length(Title) AS BIGINT) AS actual_length FROM employee WHERE Title <> 'NULL' AND length(Title) > 30
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'Address' AS column_name, CAST(70 AS BIGINT) AS max_length, CAST(length(Address) AS BIGINT) AS actual_length FROM employee WHERE Address <> 'NULL' AND length(Address) > 70
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'City' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(City) AS BIGINT) AS actual_length FROM employee WHERE City <> 'NULL' AND length(City) > 40
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'State' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(State) AS BIGINT) AS actual_length FROM employee WHERE State <> 'NULL' AND length(State) > 40
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'Country' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(Country) AS BIGINT) AS actual_length FROM employee WHERE Country <> 'NULL' AND length(Country) > 40
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'PostalCode' AS column_name, CAST(10 AS BIGINT) AS max_length, CAST(length(PostalCode) AS BIGINT) AS actual_length FROM employee WHERE PostalCode <> 'NULL' AND length(PostalCode) > 10
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'Phone' AS column_name, CAST(24 AS BIGINT) AS max_length, CAST(length(Phone) AS BIGINT) AS actual_length FROM employee WHERE Phone <> 'NULL' AND length(Phone) > 24
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'Fax' AS column_name, CAST(24 AS BIGINT) AS max_length, CAST(length(Fax) AS BIGINT) AS actual_length FROM employee WHERE Fax <> 'NULL' AND length(Fax) > 24
UNION ALL
SELECT 'employee' AS source_table, CAST(EmployeeId AS BIGINT) AS row_id, 'Email' AS column_name, CAST(60 AS BIGINT) AS max_length, CAST(length(Email) AS BIGINT) AS actual_length FROM employee WHERE Email <> 'NULL' AND length(Email) > 60
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'FirstName' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(FirstName) AS BIGINT) AS actual_length FROM store_customer WHERE FirstName <> 'NULL' AND length(FirstName) > 40
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'LastName' AS column_name, CAST(20 AS BIGINT) AS max_length, CAST(length(LastName) AS BIGINT) AS actual_length FROM store_customer WHERE LastName <> 'NULL' AND length(LastName) > 20
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'Company' AS column_name, CAST(80 AS BIGINT) AS max_length, CAST(length(Company) AS BIGINT) AS actual_length FROM store_customer WHERE Company <> 'NULL' AND length(Company) > 80
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'Address' AS column_name, CAST(70 AS BIGINT) AS max_length, CAST(length(Address) AS BIGINT) AS actual_length FROM store_customer WHERE Address <> 'NULL' AND length(Address) > 70
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'City' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(City) AS BIGINT) AS actual_length FROM store_customer WHERE City <> 'NULL' AND length(City) > 40
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'State' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(State) AS BIGINT) AS actual_length FROM store_customer WHERE State <> 'NULL' AND length(State) > 40
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'Country' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(Country) AS BIGINT) AS actual_length FROM store_customer WHERE Country <> 'NULL' AND length(Country) > 40
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'PostalCode' AS column_name, CAST(10 AS BIGINT) AS max_length, CAST(length(PostalCode) AS BIGINT) AS actual_length FROM store_customer WHERE PostalCode <> 'NULL' AND length(PostalCode) > 10
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'Phone' AS column_name, CAST(24 AS BIGINT) AS max_length, CAST(length(Phone) AS BIGINT) AS actual_length FROM store_customer WHERE Phone <> 'NULL' AND length(Phone) > 24
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'Fax' AS column_name, CAST(24 AS BIGINT) AS max_length, CAST(length(Fax) AS BIGINT) AS actual_length FROM store_customer WHERE Fax <> 'NULL' AND length(Fax) > 24
UNION ALL
SELECT 'store_customer' AS source_table, CAST(CustomerId AS BIGINT) AS row_id, 'Email' AS column_name, CAST(60 AS BIGINT) AS max_length, CAST(length(Email) AS BIGINT) AS actual_length FROM store_customer WHERE Email <> 'NULL' AND length(Email) > 60
UNION ALL
SELECT 'invoice' AS source_table, CAST(InvoiceId AS BIGINT) AS row_id, 'BillingAddress' AS column_name, CAST(70 AS BIGINT) AS max_length, CAST(length(BillingAddress) AS BIGINT) AS actual_length FROM invoice WHERE BillingAddress <> 'NULL' AND length(BillingAddress) > 70
UNION ALL
SELECT 'invoice' AS source_table, CAST(InvoiceId AS BIGINT) AS row_id, 'BillingCity' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(BillingCity) AS BIGINT) AS actual_length FROM invoice WHERE BillingCity <> 'NULL' AND length(BillingCity) > 40
UNION ALL
SELECT 'invoice' AS source_table, CAST(InvoiceId AS BIGINT) AS row_id, 'BillingState' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(BillingState) AS BIGINT) AS actual_length FROM invoice WHERE BillingState <> 'NULL' AND length(BillingState) > 40
UNION ALL
SELECT 'invoice' AS source_table, CAST(InvoiceId AS BIGINT) AS row_id, 'BillingCountry' AS column_name, CAST(40 AS BIGINT) AS max_length, CAST(length(BillingCountry) AS BIGINT) AS actual_length FROM invoice WHERE BillingCountry <> 'NULL' AND length(BillingCountry) > 40
UNION ALL
SELECT 'invoice' AS source_table, CAST(InvoiceId AS BIGINT) AS row_id, 'BillingPostalCode' AS column_name, CAST(10 AS BIGINT) AS max_length, CAST(length(BillingPostalCode) AS BIGINT) AS actual_length FROM invoice WHERE BillingPostalCode <> 'NULL' AND length(BillingPostalCode) > 10
UNION ALL
SELECT 'track' AS source_table, CAST(TrackId AS BIGINT) AS row_id, 'Name' AS column_name, CAST(200 AS BIGINT) AS max_length, CAST(length(Name) AS BIGINT) AS actual_length FROM track WHERE Name <> 'NULL' AND length(Name) > 200
UNION ALL
SELECT 'track' AS source_table, CAST(TrackId AS BIGINT) AS row_id, 'Composer' AS column_name, CAST(220 AS BIGINT) AS max_length, CAST(length(Composer) AS BIGINT) AS actual_length FROM track WHERE Composer <> 'NULL' AND length(Composer) > 220
UNION ALL
SELECT 'media_type' AS source_table, CAST(MediaTypeId AS BIGINT) AS row_id, 'Name' AS column_name, CAST(120 AS BIGINT) AS max_length, CAST(length(Name) AS BIGINT) AS actual_length FROM media_type WHERE Name <> 'NULL' AND length(Name) > 120
UNION ALL
SELECT 'genre' AS source_table, CAST(GenreId AS BIGINT) AS row_id, 'Name' AS column_name, CAST(120 AS BIGINT) AS max_length, CAST(length(Name) AS BIGINT) AS actual_length FROM genre WHERE Name <> 'NULL' AND length(Name) > 120
UNION ALL
SELECT 'playlist' AS source_table, CAST(PlaylistId AS BIGINT) AS row_id, 'Name' AS column_name, CAST(120 AS BIGINT) AS max_length, CAST(length(Name) AS BIGINT) AS actual_length FROM playlist WHERE Name <> 'NULL' AND length(Name) > 120
UNION ALL
SELECT 'album' AS source_table, CAST(AlbumId AS BIGINT) AS row_id, 'Title' AS column_name, CAST(160 AS BIGINT) AS max_length, CAST(length(Title) AS BIGINT) AS actual_length FROM album WHERE Title <> 'NULL' AND length(Title) > 160
UNION ALL
SELECT 'artist' AS source_table, CAST(ArtistId AS BIGINT) AS row_id, 'Name' AS column_name, CAST(120 AS BIGINT) AS max_length, CAST(length(Name) AS BIGINT) AS actual_length FROM artist WHERE Name <> 'NULL' AND length(Name) > 120
UNION ALL
SELECT 'album_revision' AS source_table, CAST(AlbumId AS BIGINT) AS row_id, 'Title' AS column_name, CAST(160 AS BIGINT) AS max_length, CAST(length(Title) AS BIGINT) AS actual_length FROM album_revision WHERE Title <> 'NULL' AND length(Title) > 160
