-- For every sale, the count and mean logerror of the other sales of its city that were loaded before its day.
WITH sales AS (
  SELECT DISTINCT ON (predictions.id) predictions.id, predictions.parcelid, transactiondate, loaded_at,
         CASE WHEN isnan(logerror) THEN NULL ELSE logerror END AS logerror,
         CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END AS regionidcity
  FROM predictions LEFT JOIN properties ON properties.parcelid = predictions.parcelid
)
SELECT s.id, s.parcelid, s.transactiondate, s.regionidcity, count(k.logerror) AS num_known, avg(k.logerror) AS mean_known_logerror
FROM sales s
LEFT JOIN sales k ON k.regionidcity = s.regionidcity AND k.id <> s.id AND k.loaded_at < CAST(s.transactiondate AS TIMESTAMP)
GROUP BY s.id, s.parcelid, s.transactiondate, s.regionidcity
