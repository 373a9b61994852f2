-- Mean fill for five value columns, constants for unit count and code texts.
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
m AS (SELECT avg(lotsizesquarefeet) AS m_lotsizesquarefeet, avg(structuretaxvaluedollarcnt) AS m_structuretaxvaluedollarcnt, avg(taxvaluedollarcnt) AS m_taxvaluedollarcnt, avg(landtaxvaluedollarcnt) AS m_landtaxvaluedollarcnt, avg(taxamount) AS m_taxamount FROM props)
SELECT parcelid, coalesce(lotsizesquarefeet, m_lotsizesquarefeet) AS lotsizesquarefeet, coalesce(structuretaxvaluedollarcnt, m_structuretaxvaluedollarcnt) AS structuretaxvaluedollarcnt, coalesce(taxvaluedollarcnt, m_taxvaluedollarcnt) AS taxvaluedollarcnt, coalesce(landtaxvaluedollarcnt, m_landtaxvaluedollarcnt) AS landtaxvaluedollarcnt, coalesce(taxamount, m_taxamount) AS taxamount, coalesce(unitcnt, 0.0) AS unitcnt, coalesce(propertycountylandusecode, 'missing_value') AS propertycountylandusecode, coalesce(propertyzoningdesc, 'missing_value') AS propertyzoningdesc FROM props, m
