-- Box statistics of training logerror per bathroom bin.
WITH props AS (
  SELECT parcelid,
         id,
         airconditioningtypeid,
         architecturalstyletypeid,
         CASE WHEN isnan(basementsqft) THEN NULL ELSE basementsqft END AS basementsqft,
         CASE WHEN isnan(bathroomcnt) THEN NULL ELSE bathroomcnt END AS bathroomcnt,
         CASE WHEN isnan(bedroomcnt) THEN NULL ELSE bedroomcnt END AS bedroomcnt,
         buildingclasstypeid,
         CASE WHEN isnan(buildingqualitytypeid) THEN NULL ELSE buildingqualitytypeid END AS buildingqualitytypeid,
         CASE WHEN isnan(calculatedbathnbr) THEN NULL ELSE calculatedbathnbr END AS calculatedbathnbr,
         CASE WHEN isnan(calculatedfinishedsquarefeet) THEN NULL ELSE calculatedfinishedsquarefeet END AS calculatedfinishedsquarefeet,
         CASE WHEN isnan(finishedsquarefeet12) THEN NULL ELSE finishedsquarefeet12 END AS finishedsquarefeet12,
         fips,
         CASE WHEN isnan(fireplacecnt) THEN NULL ELSE fireplacecnt END AS fireplacecnt,
         CASE WHEN isnan(fullbathcnt) THEN NULL ELSE fullbathcnt END AS fullbathcnt,
         CASE WHEN isnan(garagecarcnt) THEN NULL ELSE garagecarcnt END AS garagecarcnt,
         heatingorsystemtypeid,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(lotsizesquarefeet) THEN NULL ELSE lotsizesquarefeet END AS lotsizesquarefeet,
         CASE WHEN isnan(poolcnt) THEN NULL ELSE poolcnt END AS poolcnt,
         propertycountylandusecode,
         propertylandusetypeid,
         propertyzoningdesc,
         CASE WHEN isnan(rawcensustractandblock) THEN NULL ELSE rawcensustractandblock END AS rawcensustractandblock,
         CASE WHEN isnan(regionidcity) THEN NULL ELSE regionidcity END AS regionidcity,
         CASE WHEN isnan(regionidcounty) THEN NULL ELSE regionidcounty END AS regionidcounty,
         CASE WHEN isnan(regionidzip) THEN NULL ELSE regionidzip END AS regionidzip,
         CASE WHEN isnan(roomcnt) THEN NULL ELSE roomcnt END AS roomcnt,
         storytypeid,
         typeconstructiontypeid,
         CASE WHEN isnan(unitcnt) THEN NULL ELSE unitcnt END AS unitcnt,
         CASE WHEN isnan(yearbuilt) THEN NULL ELSE yearbuilt END AS yearbuilt,
         CASE WHEN isnan(structuretaxvaluedollarcnt) THEN NULL ELSE structuretaxvaluedollarcnt END AS structuretaxvaluedollarcnt,
         CASE WHEN isnan(taxvaluedollarcnt) THEN NULL ELSE taxvaluedollarcnt END AS taxvaluedollarcnt,
         CASE WHEN isnan(assessmentyear) THEN NULL ELSE assessmentyear END AS assessmentyear,
         CASE WHEN isnan(landtaxvaluedollarcnt) THEN NULL ELSE landtaxvaluedollarcnt END AS landtaxvaluedollarcnt,
         CASE WHEN isnan(taxamount) THEN NULL ELSE taxamount END AS taxamount,
         taxdelinquencyflag,
         CASE WHEN isnan(censustractandblock) THEN NULL ELSE censustractandblock END AS censustractandblock
  FROM properties
),
sales AS (
  SELECT DISTINCT parcelid, id, logerror, transactiondate
  FROM predictions
  WHERE transactiondate >= DATE '2017-01-01' AND transactiondate < DATE '2018-01-01'
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC, id DESC) AS rn
  FROM sales
),
extract AS (
SELECT parcelid, id, airconditioningtypeid, architecturalstyletypeid, basementsqft, bathroomcnt, bedroomcnt, buildingclasstypeid, buildingqualitytypeid, calculatedbathnbr, calculatedfinishedsquarefeet, finishedsquarefeet12, fips, fireplacecnt, fullbathcnt, garagecarcnt, heatingorsystemtypeid, latitude, longitude, lotsizesquarefeet, poolcnt, propertycountylandusecode, propertylandusetypeid, propertyzoningdesc, rawcensustractandblock, regionidcity, regionidcounty, regionidzip, roomcnt, storytypeid, typeconstructiontypeid, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, taxdelinquencyflag, censustractandblock, logerror, transactiondate, airconditioningdesc, architecturalstyledesc, buildingclassdesc, heatingorsystemdesc, propertylandusedesc, storydesc, typeconstructiondesc
FROM props
JOIN (SELECT parcelid, logerror, transactiondate FROM ranked WHERE rn = 1) s USING (parcelid)
LEFT JOIN airconditioningtype USING (airconditioningtypeid)
LEFT JOIN architecturalstyletype USING (architecturalstyletypeid)
LEFT JOIN buildingclasstype USING (buildingclasstypeid)
LEFT JOIN heatingorsystemtype USING (heatingorsystemtypeid)
LEFT JOIN propertylandusetype USING (propertylandusetypeid)
LEFT JOIN storytype USING (storytypeid)
LEFT JOIN typeconstructiontype USING (typeconstructiontypeid)
WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
single AS (SELECT * FROM extract WHERE propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276)),
f_t1 AS (SELECT quantile_cont(bathroomcnt, 0.25) AS a, quantile_cont(bathroomcnt, 0.75) AS b FROM single),
t1 AS (SELECT s.* FROM single s, f_t1 WHERE s.bathroomcnt > a - 1.5 * (b - a) AND s.bathroomcnt < b + 1.5 * (b - a)),
f_t2 AS (SELECT quantile_cont(bedroomcnt, 0.25) AS a, quantile_cont(bedroomcnt, 0.75) AS b FROM t1),
t2 AS (SELECT s.* FROM t1 s, f_t2 WHERE s.bedroomcnt > a - 1.5 * (b - a) AND s.bedroomcnt < b + 1.5 * (b - a)),
f_t3 AS (SELECT quantile_cont(calculatedfinishedsquarefeet, 0.25) AS a, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS b FROM t2),
t3 AS (SELECT s.* FROM t2 s, f_t3 WHERE s.calculatedfinishedsquarefeet > a - 1.5 * (b - a) AND s.calculatedfinishedsquarefeet < b + 1.5 * (b - a)),
-- On these tables the sparse-column rule keeps these 34 columns; a row needs round(0.75 x 34) = 26 of them.
reduced AS (SELECT parcelid, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips, latitude, longitude, lotsizesquarefeet, rawcensustractandblock, regionidcity, regionidcounty, regionidzip, roomcnt, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, logerror, transactiondate, propertylandusedesc FROM t3 WHERE CAST(parcelid IS NOT NULL AS INTEGER) + CAST(bathroomcnt IS NOT NULL AS INTEGER) + CAST(bedroomcnt IS NOT NULL AS INTEGER) + CAST(calculatedfinishedsquarefeet IS NOT NULL AS INTEGER) + CAST(fips IS NOT NULL AS INTEGER) + CAST(latitude IS NOT NULL AS INTEGER) + CAST(longitude IS NOT NULL AS INTEGER) + CAST(lotsizesquarefeet IS NOT NULL AS INTEGER) + CAST(rawcensustractandblock IS NOT NULL AS INTEGER) + CAST(regionidcity IS NOT NULL AS INTEGER) + CAST(regionidcounty IS NOT NULL AS INTEGER) + CAST(regionidzip IS NOT NULL AS INTEGER) + CAST(roomcnt IS NOT NULL AS INTEGER) + CAST(unitcnt IS NOT NULL AS INTEGER) + CAST(yearbuilt IS NOT NULL AS INTEGER) + CAST(structuretaxvaluedollarcnt IS NOT NULL AS INTEGER) + CAST(taxvaluedollarcnt IS NOT NULL AS INTEGER) + CAST(assessmentyear IS NOT NULL AS INTEGER) + CAST(landtaxvaluedollarcnt IS NOT NULL AS INTEGER) + CAST(taxamount IS NOT NULL AS INTEGER) + CAST(logerror IS NOT NULL AS INTEGER) + CAST(transactiondate IS NOT NULL AS INTEGER) + CAST(propertylandusedesc IS NOT NULL AS INTEGER) + CAST(id IS NOT NULL AS INTEGER) + CAST(propertylandusetypeid IS NOT NULL AS INTEGER) + CAST(heatingorsystemtypeid IS NOT NULL AS INTEGER) + CAST(calculatedbathnbr IS NOT NULL AS INTEGER) + CAST(finishedsquarefeet12 IS NOT NULL AS INTEGER) + CAST(fullbathcnt IS NOT NULL AS INTEGER) + CAST(propertycountylandusecode IS NOT NULL AS INTEGER) + CAST(propertyzoningdesc IS NOT NULL AS INTEGER) + CAST(censustractandblock IS NOT NULL AS INTEGER) + CAST(buildingqualitytypeid IS NOT NULL AS INTEGER) + CAST(heatingorsystemdesc IS NOT NULL AS INTEGER) >= 26),
prepared AS (SELECT parcelid, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips, latitude, longitude, coalesce(lotsizesquarefeet, (SELECT median(lotsizesquarefeet) FROM reduced)) AS lotsizesquarefeet, rawcensustractandblock, coalesce(regionidcity, (SELECT regionidcity FROM reduced WHERE regionidcity IS NOT NULL GROUP BY regionidcity ORDER BY count(*) DESC, regionidcity LIMIT 1)) AS regionidcity, regionidcounty, coalesce(regionidzip, (SELECT regionidzip FROM reduced WHERE regionidzip IS NOT NULL GROUP BY regionidzip ORDER BY count(*) DESC, regionidzip LIMIT 1)) AS regionidzip, roomcnt, unitcnt, coalesce(yearbuilt, (SELECT yearbuilt FROM reduced WHERE yearbuilt IS NOT NULL GROUP BY yearbuilt ORDER BY count(*) DESC, yearbuilt LIMIT 1)) AS yearbuilt, coalesce(structuretaxvaluedollarcnt, (SELECT median(structuretaxvaluedollarcnt) FROM reduced)) AS structuretaxvaluedollarcnt, coalesce(taxvaluedollarcnt, (SELECT median(taxvaluedollarcnt) FROM reduced)) AS taxvaluedollarcnt, assessmentyear, coalesce(landtaxvaluedollarcnt, (SELECT median(landtaxvaluedollarcnt) FROM reduced)) AS landtaxvaluedollarcnt, coalesce(taxamount, (SELECT median(taxamount) FROM reduced)) AS taxamount, logerror, transactiondate, propertylandusedesc FROM reduced),
md5_ranked AS (SELECT *, row_number() OVER (ORDER BY md5('1234:' || parcelid::VARCHAR), parcelid) - 1 AS rk, count(*) OVER () AS n FROM prepared),
sized AS (SELECT *, ceil(0.2 * n) AS nt, ceil(0.3 * (n - ceil(0.2 * n))) AS nv FROM md5_ranked),
split AS (SELECT parcelid, CASE WHEN rk < nt THEN 'test' WHEN rk < nt + nv THEN 'validate' ELSE 'train' END AS split, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips, latitude, longitude, lotsizesquarefeet, rawcensustractandblock, regionidcity, regionidcounty, regionidzip, roomcnt, unitcnt, yearbuilt, structuretaxvaluedollarcnt, taxvaluedollarcnt, assessmentyear, landtaxvaluedollarcnt, taxamount, logerror, transactiondate, propertylandusedesc FROM sized),
train AS (SELECT * FROM split WHERE split = 'train'),
g AS (SELECT CASE WHEN bathroomcnt > 0 AND bathroomcnt <= 2 THEN '(0, 2]' WHEN bathroomcnt > 2 AND bathroomcnt <= 4 THEN '(2, 4]' END AS bathroom_bin, logerror FROM train WHERE bathroomcnt > 0 AND bathroomcnt <= 4),
q AS (SELECT bathroom_bin, count(logerror) AS n, quantile_cont(logerror, 0.25) AS q1, quantile_cont(logerror, 0.5) AS median, quantile_cont(logerror, 0.75) AS q3 FROM g GROUP BY bathroom_bin)
SELECT q.bathroom_bin, q.n, q.q1, q.median, q.q3,
       min(g.logerror) FILTER (WHERE g.logerror >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.logerror <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_low,
       max(g.logerror) FILTER (WHERE g.logerror >= q.q1 - 1.5 * (q.q3 - q.q1) AND g.logerror <= q.q3 + 1.5 * (q.q3 - q.q1)) AS whisker_high,
       count(*) FILTER (WHERE g.logerror < q.q1 - 1.5 * (q.q3 - q.q1) OR g.logerror > q.q3 + 1.5 * (q.q3 - q.q1)) AS num_outliers
FROM q JOIN g USING (bathroom_bin)
GROUP BY q.bathroom_bin, q.n, q.q1, q.median, q.q3
