-- Quartiles and 1.5-IQR fences of every numeric property column.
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
q AS (
  SELECT 'parcelid' AS column_name, count(parcelid) AS num_values, quantile_cont(parcelid, 0.25) AS q1, quantile_cont(parcelid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'id' AS column_name, count(id) AS num_values, quantile_cont(id, 0.25) AS q1, quantile_cont(id, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'airconditioningtypeid' AS column_name, count(airconditioningtypeid) AS num_values, quantile_cont(airconditioningtypeid, 0.25) AS q1, quantile_cont(airconditioningtypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'architecturalstyletypeid' AS column_name, count(architecturalstyletypeid) AS num_values, quantile_cont(architecturalstyletypeid, 0.25) AS q1, quantile_cont(architecturalstyletypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'basementsqft' AS column_name, count(basementsqft) AS num_values, quantile_cont(basementsqft, 0.25) AS q1, quantile_cont(basementsqft, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'bathroomcnt' AS column_name, count(bathroomcnt) AS num_values, quantile_cont(bathroomcnt, 0.25) AS q1, quantile_cont(bathroomcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'bedroomcnt' AS column_name, count(bedroomcnt) AS num_values, quantile_cont(bedroomcnt, 0.25) AS q1, quantile_cont(bedroomcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'buildingclasstypeid' AS column_name, count(buildingclasstypeid) AS num_values, quantile_cont(buildingclasstypeid, 0.25) AS q1, quantile_cont(buildingclasstypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'buildingqualitytypeid' AS column_name, count(buildingqualitytypeid) AS num_values, quantile_cont(buildingqualitytypeid, 0.25) AS q1, quantile_cont(buildingqualitytypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'calculatedbathnbr' AS column_name, count(calculatedbathnbr) AS num_values, quantile_cont(calculatedbathnbr, 0.25) AS q1, quantile_cont(calculatedbathnbr, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'calculatedfinishedsquarefeet' AS column_name, count(calculatedfinishedsquarefeet) AS num_values, quantile_cont(calculatedfinishedsquarefeet, 0.25) AS q1, quantile_cont(calculatedfinishedsquarefeet, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'finishedsquarefeet12' AS column_name, count(finishedsquarefeet12) AS num_values, quantile_cont(finishedsquarefeet12, 0.25) AS q1, quantile_cont(finishedsquarefeet12, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'fips' AS column_name, count(fips) AS num_values, quantile_cont(fips, 0.25) AS q1, quantile_cont(fips, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'fireplacecnt' AS column_name, count(fireplacecnt) AS num_values, quantile_cont(fireplacecnt, 0.25) AS q1, quantile_cont(fireplacecnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'fullbathcnt' AS column_name, count(fullbathcnt) AS num_values, quantile_cont(fullbathcnt, 0.25) AS q1, quantile_cont(fullbathcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'garagecarcnt' AS column_name, count(garagecarcnt) AS num_values, quantile_cont(garagecarcnt, 0.25) AS q1, quantile_cont(garagecarcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'heatingorsystemtypeid' AS column_name, count(heatingorsystemtypeid) AS num_values, quantile_cont(heatingorsystemtypeid, 0.25) AS q1, quantile_cont(heatingorsystemtypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'latitude' AS column_name, count(latitude) AS num_values, quantile_cont(latitude, 0.25) AS q1, quantile_cont(latitude, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'longitude' AS column_name, count(longitude) AS num_values, quantile_cont(longitude, 0.25) AS q1, quantile_cont(longitude, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'lotsizesquarefeet' AS column_name, count(lotsizesquarefeet) AS num_values, quantile_cont(lotsizesquarefeet, 0.25) AS q1, quantile_cont(lotsizesquarefeet, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'poolcnt' AS column_name, count(poolcnt) AS num_values, quantile_cont(poolcnt, 0.25) AS q1, quantile_cont(poolcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'propertylandusetypeid' AS column_name, count(propertylandusetypeid) AS num_values, quantile_cont(propertylandusetypeid, 0.25) AS q1, quantile_cont(propertylandusetypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'rawcensustractandblock' AS column_name, count(rawcensustractandblock) AS num_values, quantile_cont(rawcensustractandblock, 0.25) AS q1, quantile_cont(rawcensustractandblock, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'regionidcity' AS column_name, count(regionidcity) AS num_values, quantile_cont(regionidcity, 0.25) AS q1, quantile_cont(regionidcity, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'regionidcounty' AS column_name, count(regionidcounty) AS num_values, quantile_cont(regionidcounty, 0.25) AS q1, quantile_cont(regionidcounty, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'regionidzip' AS column_name, count(regionidzip) AS num_values, quantile_cont(regionidzip, 0.25) AS q1, quantile_cont(regionidzip, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'roomcnt' AS column_name, count(roomcnt) AS num_values, quantile_cont(roomcnt, 0.25) AS q1, quantile_cont(roomcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'storytypeid' AS column_name, count(storytypeid) AS num_values, quantile_cont(storytypeid, 0.25) AS q1, quantile_cont(storytypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'typeconstructiontypeid' AS column_name, count(typeconstructiontypeid) AS num_values, quantile_cont(typeconstructiontypeid, 0.25) AS q1, quantile_cont(typeconstructiontypeid, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'unitcnt' AS column_name, count(unitcnt) AS num_values, quantile_cont(unitcnt, 0.25) AS q1, quantile_cont(unitcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'yearbuilt' AS column_name, count(yearbuilt) AS num_values, quantile_cont(yearbuilt, 0.25) AS q1, quantile_cont(yearbuilt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'structuretaxvaluedollarcnt' AS column_name, count(structuretaxvaluedollarcnt) AS num_values, quantile_cont(structuretaxvaluedollarcnt, 0.25) AS q1, quantile_cont(structuretaxvaluedollarcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'taxvaluedollarcnt' AS column_name, count(taxvaluedollarcnt) AS num_values, quantile_cont(taxvaluedollarcnt, 0.25) AS q1, quantile_cont(taxvaluedollarcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'assessmentyear' AS column_name, count(assessmentyear) AS num_values, quantile_cont(assessmentyear, 0.25) AS q1, quantile_cont(assessmentyear, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'landtaxvaluedollarcnt' AS column_name, count(landtaxvaluedollarcnt) AS num_values, quantile_cont(landtaxvaluedollarcnt, 0.25) AS q1, quantile_cont(landtaxvaluedollarcnt, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'taxamount' AS column_name, count(taxamount) AS num_values, quantile_cont(taxamount, 0.25) AS q1, quantile_cont(taxamount, 0.75) AS q3 FROM props
  UNION ALL
  SELECT 'censustractandblock' AS column_name, count(censustractandblock) AS num_values, quantile_cont(censustractandblock, 0.25) AS q1, quantile_cont(censustractandblock, 0.75) AS q3 FROM props
)
SELECT column_name, num_values, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q
