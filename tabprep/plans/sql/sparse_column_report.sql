-- Non-missing count of each property column against round-half-even(0.5 x rows).
WITH c AS (
  SELECT 'parcelid' AS column_name, count(*) FILTER (WHERE NOT (parcelid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'id' AS column_name, count(*) FILTER (WHERE NOT (id IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'airconditioningtypeid' AS column_name, count(*) FILTER (WHERE NOT (airconditioningtypeid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'architecturalstyletypeid' AS column_name, count(*) FILTER (WHERE NOT (architecturalstyletypeid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'basementsqft' AS column_name, count(*) FILTER (WHERE NOT (basementsqft IS NULL OR isnan(basementsqft))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'bathroomcnt' AS column_name, count(*) FILTER (WHERE NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'bedroomcnt' AS column_name, count(*) FILTER (WHERE NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'buildingclasstypeid' AS column_name, count(*) FILTER (WHERE NOT (buildingclasstypeid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'buildingqualitytypeid' AS column_name, count(*) FILTER (WHERE NOT (buildingqualitytypeid IS NULL OR isnan(buildingqualitytypeid))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'calculatedbathnbr' AS column_name, count(*) FILTER (WHERE NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'calculatedfinishedsquarefeet' AS column_name, count(*) FILTER (WHERE NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'finishedsquarefeet12' AS column_name, count(*) FILTER (WHERE NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'fips' AS column_name, count(*) FILTER (WHERE NOT (fips IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'fireplacecnt' AS column_name, count(*) FILTER (WHERE NOT (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'fullbathcnt' AS column_name, count(*) FILTER (WHERE NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'garagecarcnt' AS column_name, count(*) FILTER (WHERE NOT (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'heatingorsystemtypeid' AS column_name, count(*) FILTER (WHERE NOT (heatingorsystemtypeid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'latitude' AS column_name, count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'longitude' AS column_name, count(*) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'lotsizesquarefeet' AS column_name, count(*) FILTER (WHERE NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'poolcnt' AS column_name, count(*) FILTER (WHERE NOT (poolcnt IS NULL OR isnan(poolcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'propertycountylandusecode' AS column_name, count(*) FILTER (WHERE NOT (propertycountylandusecode IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'propertylandusetypeid' AS column_name, count(*) FILTER (WHERE NOT (propertylandusetypeid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'propertyzoningdesc' AS column_name, count(*) FILTER (WHERE NOT (propertyzoningdesc IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'rawcensustractandblock' AS column_name, count(*) FILTER (WHERE NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'regionidcity' AS column_name, count(*) FILTER (WHERE NOT (regionidcity IS NULL OR isnan(regionidcity))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'regionidcounty' AS column_name, count(*) FILTER (WHERE NOT (regionidcounty IS NULL OR isnan(regionidcounty))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'regionidzip' AS column_name, count(*) FILTER (WHERE NOT (regionidzip IS NULL OR isnan(regionidzip))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'roomcnt' AS column_name, count(*) FILTER (WHERE NOT (roomcnt IS NULL OR isnan(roomcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'storytypeid' AS column_name, count(*) FILTER (WHERE NOT (storytypeid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'typeconstructiontypeid' AS column_name, count(*) FILTER (WHERE NOT (typeconstructiontypeid IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'unitcnt' AS column_name, count(*) FILTER (WHERE NOT (unitcnt IS NULL OR isnan(unitcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'yearbuilt' AS column_name, count(*) FILTER (WHERE NOT (yearbuilt IS NULL OR isnan(yearbuilt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'structuretaxvaluedollarcnt' AS column_name, count(*) FILTER (WHERE NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'taxvaluedollarcnt' AS column_name, count(*) FILTER (WHERE NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'assessmentyear' AS column_name, count(*) FILTER (WHERE NOT (assessmentyear IS NULL OR isnan(assessmentyear))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'landtaxvaluedollarcnt' AS column_name, count(*) FILTER (WHERE NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'taxamount' AS column_name, count(*) FILTER (WHERE NOT (taxamount IS NULL OR isnan(taxamount))) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'taxdelinquencyflag' AS column_name, count(*) FILTER (WHERE NOT (taxdelinquencyflag IS NULL)) AS non_null, count(*) AS n FROM properties
  UNION ALL
  SELECT 'censustractandblock' AS column_name, count(*) FILTER (WHERE NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS non_null, count(*) AS n FROM properties
)
SELECT column_name, non_null, round_even(0.5 * n, 0)::BIGINT AS threshold, non_null >= round_even(0.5 * n, 0) AS kept FROM c
