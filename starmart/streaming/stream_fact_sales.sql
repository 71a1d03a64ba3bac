-- The conformed fact rows with the line id in place of the sales id.
SELECT InvoiceLineId, Quantity, UnitPrice, Total, dateId, timeId, customerId, employeeId, adressId,
       dim_tracks_trackId
FROM fact_rows
