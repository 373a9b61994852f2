-- For every link that the sales extract joins on, how many rows find a partner.
SELECT 'predictions' AS from_table, 'parcelid' AS column_name, 'properties' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE parcelid IS NULL) AS num_missing,
       count(*) FILTER (WHERE parcelid IN (SELECT parcelid FROM properties)) AS num_matched,
       count(*) FILTER (WHERE parcelid NOT IN (SELECT parcelid FROM properties)) AS num_unmatched,
       count(DISTINCT parcelid) FILTER (WHERE parcelid NOT IN (SELECT parcelid FROM properties)) AS num_unmatched_values
FROM predictions
UNION ALL
SELECT 'unique_properties' AS from_table, 'parcelid' AS column_name, 'properties' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE parcelid IS NULL) AS num_missing,
       count(*) FILTER (WHERE parcelid IN (SELECT parcelid FROM properties)) AS num_matched,
       count(*) FILTER (WHERE parcelid NOT IN (SELECT parcelid FROM properties)) AS num_unmatched,
       count(DISTINCT parcelid) FILTER (WHERE parcelid NOT IN (SELECT parcelid FROM properties)) AS num_unmatched_values
FROM unique_properties
UNION ALL
SELECT 'properties' AS from_table, 'airconditioningtypeid' AS column_name, 'airconditioningtype' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE airconditioningtypeid IS NULL) AS num_missing,
       count(*) FILTER (WHERE airconditioningtypeid IN (SELECT airconditioningtypeid FROM airconditioningtype)) AS num_matched,
       count(*) FILTER (WHERE airconditioningtypeid NOT IN (SELECT airconditioningtypeid FROM airconditioningtype)) AS num_unmatched,
       count(DISTINCT airconditioningtypeid) FILTER (WHERE airconditioningtypeid NOT IN (SELECT airconditioningtypeid FROM airconditioningtype)) AS num_unmatched_values
FROM properties
UNION ALL
SELECT 'properties' AS from_table, 'architecturalstyletypeid' AS column_name, 'architecturalstyletype' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE architecturalstyletypeid IS NULL) AS num_missing,
       count(*) FILTER (WHERE architecturalstyletypeid IN (SELECT architecturalstyletypeid FROM architecturalstyletype)) AS num_matched,
       count(*) FILTER (WHERE architecturalstyletypeid NOT IN (SELECT architecturalstyletypeid FROM architecturalstyletype)) AS num_unmatched,
       count(DISTINCT architecturalstyletypeid) FILTER (WHERE architecturalstyletypeid NOT IN (SELECT architecturalstyletypeid FROM architecturalstyletype)) AS num_unmatched_values
FROM properties
UNION ALL
SELECT 'properties' AS from_table, 'buildingclasstypeid' AS column_name, 'buildingclasstype' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE buildingclasstypeid IS NULL) AS num_missing,
       count(*) FILTER (WHERE buildingclasstypeid IN (SELECT buildingclasstypeid FROM buildingclasstype)) AS num_matched,
       count(*) FILTER (WHERE buildingclasstypeid NOT IN (SELECT buildingclasstypeid FROM buildingclasstype)) AS num_unmatched,
       count(DISTINCT buildingclasstypeid) FILTER (WHERE buildingclasstypeid NOT IN (SELECT buildingclasstypeid FROM buildingclasstype)) AS num_unmatched_values
FROM properties
UNION ALL
SELECT 'properties' AS from_table, 'heatingorsystemtypeid' AS column_name, 'heatingorsystemtype' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE heatingorsystemtypeid IS NULL) AS num_missing,
       count(*) FILTER (WHERE heatingorsystemtypeid IN (SELECT heatingorsystemtypeid FROM heatingorsystemtype)) AS num_matched,
       count(*) FILTER (WHERE heatingorsystemtypeid NOT IN (SELECT heatingorsystemtypeid FROM heatingorsystemtype)) AS num_unmatched,
       count(DISTINCT heatingorsystemtypeid) FILTER (WHERE heatingorsystemtypeid NOT IN (SELECT heatingorsystemtypeid FROM heatingorsystemtype)) AS num_unmatched_values
FROM properties
UNION ALL
SELECT 'properties' AS from_table, 'propertylandusetypeid' AS column_name, 'propertylandusetype' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE propertylandusetypeid IS NULL) AS num_missing,
       count(*) FILTER (WHERE propertylandusetypeid IN (SELECT propertylandusetypeid FROM propertylandusetype)) AS num_matched,
       count(*) FILTER (WHERE propertylandusetypeid NOT IN (SELECT propertylandusetypeid FROM propertylandusetype)) AS num_unmatched,
       count(DISTINCT propertylandusetypeid) FILTER (WHERE propertylandusetypeid NOT IN (SELECT propertylandusetypeid FROM propertylandusetype)) AS num_unmatched_values
FROM properties
UNION ALL
SELECT 'properties' AS from_table, 'storytypeid' AS column_name, 'storytype' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE storytypeid IS NULL) AS num_missing,
       count(*) FILTER (WHERE storytypeid IN (SELECT storytypeid FROM storytype)) AS num_matched,
       count(*) FILTER (WHERE storytypeid NOT IN (SELECT storytypeid FROM storytype)) AS num_unmatched,
       count(DISTINCT storytypeid) FILTER (WHERE storytypeid NOT IN (SELECT storytypeid FROM storytype)) AS num_unmatched_values
FROM properties
UNION ALL
SELECT 'properties' AS from_table, 'typeconstructiontypeid' AS column_name, 'typeconstructiontype' AS to_table, count(*) AS num_rows,
       count(*) FILTER (WHERE typeconstructiontypeid IS NULL) AS num_missing,
       count(*) FILTER (WHERE typeconstructiontypeid IN (SELECT typeconstructiontypeid FROM typeconstructiontype)) AS num_matched,
       count(*) FILTER (WHERE typeconstructiontypeid NOT IN (SELECT typeconstructiontypeid FROM typeconstructiontype)) AS num_unmatched,
       count(DISTINCT typeconstructiontypeid) FILTER (WHERE typeconstructiontypeid NOT IN (SELECT typeconstructiontypeid FROM typeconstructiontype)) AS num_unmatched_values
FROM properties
