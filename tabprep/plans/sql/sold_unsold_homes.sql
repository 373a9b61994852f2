-- Kolmogorov-Smirnov statistic of each measure between single-unit homes sold in 2017 and all others.
WITH homes AS (
  SELECT *, parcelid IN (SELECT parcelid FROM predictions WHERE year(transactiondate) = 2017) AS sold
  FROM properties
  WHERE propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276)
),
measures AS (
  UNPIVOT (SELECT sold, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, latitude, longitude, lotsizesquarefeet, roomcnt, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount FROM homes)
  ON bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, latitude, longitude, lotsizesquarefeet, roomcnt, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, landtaxvaluedollarcnt, taxamount INTO NAME column_name VALUE x
),
shares AS (
  SELECT column_name,
         count(*) FILTER (WHERE sold) OVER w AS a, count(*) FILTER (WHERE NOT sold) OVER w AS b,
         count(*) FILTER (WHERE sold) OVER (PARTITION BY column_name) AS n_sold,
         count(*) FILTER (WHERE NOT sold) OVER (PARTITION BY column_name) AS n_unsold
  FROM measures WHERE NOT isnan(x)
  WINDOW w AS (PARTITION BY column_name ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
tests AS (SELECT column_name, n_sold, n_unsold, max(abs(a / n_sold - b / n_unsold)) AS ks FROM shares GROUP BY ALL)
SELECT column_name, n_sold, n_unsold, ks, coalesce(ks > sqrt(-ln(0.025) / 2 * (n_sold + n_unsold) / (n_sold * n_unsold)), false) AS differs
FROM tests
