-- The five properties with the smallest parcel id.
SELECT * FROM properties ORDER BY parcelid LIMIT 5
