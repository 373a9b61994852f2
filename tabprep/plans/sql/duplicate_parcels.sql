-- Parcels appearing more than once in the (parcel, logerror) acquisition.
WITH g AS (
  SELECT parcelid, logerror, max(transactiondate) AS transactiondate
  FROM predictions GROUP BY parcelid, logerror
)
SELECT parcelid, count(*) AS num_rows
FROM properties
JOIN (SELECT * FROM g WHERE transactiondate >= DATE '2017-01-01' AND transactiondate < DATE '2018-01-01') s USING (parcelid)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY parcelid HAVING count(*) > 1
