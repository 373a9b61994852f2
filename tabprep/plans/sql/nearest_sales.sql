-- For every home of known place, the five nearest other homes sold in 2017, by comparing it with each of them.
WITH located AS (
  SELECT parcelid, radians(latitude / 1e6) AS lat, radians(longitude / 1e6) AS lon FROM properties
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
),
last_sale AS (
  SELECT parcelid, arg_max(logerror, (transactiondate, id)) AS logerror, max(transactiondate) AS transactiondate
  FROM predictions WHERE year(transactiondate) = 2017 GROUP BY parcelid
),
sold AS (SELECT * FROM located JOIN last_sale USING (parcelid)),
nearest AS (
  SELECT h.parcelid, min({
           'km': 2 * 6371 * asin(least(1, sqrt(sin((s.lat - h.lat) / 2) ** 2 + cos(s.lat) * cos(h.lat) * sin((s.lon - h.lon) / 2) ** 2))),
           'id': s.parcelid}, 5) AS found
  FROM located h JOIN sold s ON s.parcelid <> h.parcelid
  GROUP BY h.parcelid
),
ranked AS (SELECT parcelid, unnest(found) AS f, generate_subscripts(found, 1) AS rank FROM nearest)
SELECT r.parcelid, CAST(rank AS INTEGER) AS rank, f.id AS sold_parcelid, f.km AS distance_km, logerror, transactiondate
FROM ranked r JOIN last_sale ON last_sale.parcelid = f.id
