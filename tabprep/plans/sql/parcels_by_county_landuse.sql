-- Properties per county and land-use code.
SELECT fips, propertylandusetypeid, count(*) AS num_parcels
FROM properties WHERE fips IS NOT NULL AND propertylandusetypeid IS NOT NULL
GROUP BY fips, propertylandusetypeid
