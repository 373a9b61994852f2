-- Position, name, type and non-missing count of each property column.
SELECT 1::INTEGER AS position, 'parcelid' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (parcelid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 2::INTEGER AS position, 'id' AS column_name, 'bigint' AS data_type, count(*) FILTER (WHERE NOT (id IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 3::INTEGER AS position, 'airconditioningtypeid' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (airconditioningtypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 4::INTEGER AS position, 'architecturalstyletypeid' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (architecturalstyletypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 5::INTEGER AS position, 'basementsqft' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (basementsqft IS NULL OR isnan(basementsqft))) AS non_null FROM properties
UNION ALL
SELECT 6::INTEGER AS position, 'bathroomcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (bathroomcnt IS NULL OR isnan(bathroomcnt))) AS non_null FROM properties
UNION ALL
SELECT 7::INTEGER AS position, 'bedroomcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (bedroomcnt IS NULL OR isnan(bedroomcnt))) AS non_null FROM properties
UNION ALL
SELECT 8::INTEGER AS position, 'buildingclasstypeid' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (buildingclasstypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 9::INTEGER AS position, 'buildingqualitytypeid' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (buildingqualitytypeid IS NULL OR isnan(buildingqualitytypeid))) AS non_null FROM properties
UNION ALL
SELECT 10::INTEGER AS position, 'calculatedbathnbr' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (calculatedbathnbr IS NULL OR isnan(calculatedbathnbr))) AS non_null FROM properties
UNION ALL
SELECT 11::INTEGER AS position, 'calculatedfinishedsquarefeet' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (calculatedfinishedsquarefeet IS NULL OR isnan(calculatedfinishedsquarefeet))) AS non_null FROM properties
UNION ALL
SELECT 12::INTEGER AS position, 'finishedsquarefeet12' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (finishedsquarefeet12 IS NULL OR isnan(finishedsquarefeet12))) AS non_null FROM properties
UNION ALL
SELECT 13::INTEGER AS position, 'fips' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (fips IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 14::INTEGER AS position, 'fireplacecnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (fireplacecnt IS NULL OR isnan(fireplacecnt))) AS non_null FROM properties
UNION ALL
SELECT 15::INTEGER AS position, 'fullbathcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (fullbathcnt IS NULL OR isnan(fullbathcnt))) AS non_null FROM properties
UNION ALL
SELECT 16::INTEGER AS position, 'garagecarcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (garagecarcnt IS NULL OR isnan(garagecarcnt))) AS non_null FROM properties
UNION ALL
SELECT 17::INTEGER AS position, 'heatingorsystemtypeid' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (heatingorsystemtypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 18::INTEGER AS position, 'latitude' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (latitude IS NULL OR isnan(latitude))) AS non_null FROM properties
UNION ALL
SELECT 19::INTEGER AS position, 'longitude' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (longitude IS NULL OR isnan(longitude))) AS non_null FROM properties
UNION ALL
SELECT 20::INTEGER AS position, 'lotsizesquarefeet' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (lotsizesquarefeet IS NULL OR isnan(lotsizesquarefeet))) AS non_null FROM properties
UNION ALL
SELECT 21::INTEGER AS position, 'poolcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (poolcnt IS NULL OR isnan(poolcnt))) AS non_null FROM properties
UNION ALL
SELECT 22::INTEGER AS position, 'propertycountylandusecode' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT (propertycountylandusecode IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 23::INTEGER AS position, 'propertylandusetypeid' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (propertylandusetypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 24::INTEGER AS position, 'propertyzoningdesc' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT (propertyzoningdesc IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 25::INTEGER AS position, 'rawcensustractandblock' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (rawcensustractandblock IS NULL OR isnan(rawcensustractandblock))) AS non_null FROM properties
UNION ALL
SELECT 26::INTEGER AS position, 'regionidcity' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (regionidcity IS NULL OR isnan(regionidcity))) AS non_null FROM properties
UNION ALL
SELECT 27::INTEGER AS position, 'regionidcounty' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (regionidcounty IS NULL OR isnan(regionidcounty))) AS non_null FROM properties
UNION ALL
SELECT 28::INTEGER AS position, 'regionidzip' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (regionidzip IS NULL OR isnan(regionidzip))) AS non_null FROM properties
UNION ALL
SELECT 29::INTEGER AS position, 'roomcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (roomcnt IS NULL OR isnan(roomcnt))) AS non_null FROM properties
UNION ALL
SELECT 30::INTEGER AS position, 'storytypeid' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (storytypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 31::INTEGER AS position, 'typeconstructiontypeid' AS column_name, 'int' AS data_type, count(*) FILTER (WHERE NOT (typeconstructiontypeid IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 32::INTEGER AS position, 'unitcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (unitcnt IS NULL OR isnan(unitcnt))) AS non_null FROM properties
UNION ALL
SELECT 33::INTEGER AS position, 'yearbuilt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (yearbuilt IS NULL OR isnan(yearbuilt))) AS non_null FROM properties
UNION ALL
SELECT 34::INTEGER AS position, 'structuretaxvaluedollarcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (structuretaxvaluedollarcnt IS NULL OR isnan(structuretaxvaluedollarcnt))) AS non_null FROM properties
UNION ALL
SELECT 35::INTEGER AS position, 'taxvaluedollarcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (taxvaluedollarcnt IS NULL OR isnan(taxvaluedollarcnt))) AS non_null FROM properties
UNION ALL
SELECT 36::INTEGER AS position, 'assessmentyear' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (assessmentyear IS NULL OR isnan(assessmentyear))) AS non_null FROM properties
UNION ALL
SELECT 37::INTEGER AS position, 'landtaxvaluedollarcnt' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (landtaxvaluedollarcnt IS NULL OR isnan(landtaxvaluedollarcnt))) AS non_null FROM properties
UNION ALL
SELECT 38::INTEGER AS position, 'taxamount' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (taxamount IS NULL OR isnan(taxamount))) AS non_null FROM properties
UNION ALL
SELECT 39::INTEGER AS position, 'taxdelinquencyflag' AS column_name, 'string' AS data_type, count(*) FILTER (WHERE NOT (taxdelinquencyflag IS NULL)) AS non_null FROM properties
UNION ALL
SELECT 40::INTEGER AS position, 'censustractandblock' AS column_name, 'double' AS data_type, count(*) FILTER (WHERE NOT (censustractandblock IS NULL OR isnan(censustractandblock))) AS non_null FROM properties
