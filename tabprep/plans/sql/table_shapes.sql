-- Row and column counts of every source table.
SELECT 'properties' AS table_name, count(*) AS num_rows, 40 AS num_columns FROM properties
UNION ALL SELECT 'predictions', count(*), 5 FROM predictions
UNION ALL SELECT 'unique_properties', count(*), 1 FROM unique_properties
UNION ALL SELECT 'airconditioningtype', count(*), 2 FROM airconditioningtype
UNION ALL SELECT 'architecturalstyletype', count(*), 2 FROM architecturalstyletype
UNION ALL SELECT 'buildingclasstype', count(*), 2 FROM buildingclasstype
UNION ALL SELECT 'heatingorsystemtype', count(*), 2 FROM heatingorsystemtype
UNION ALL SELECT 'propertylandusetype', count(*), 2 FROM propertylandusetype
UNION ALL SELECT 'storytype', count(*), 2 FROM storytype
UNION ALL SELECT 'typeconstructiontype', count(*), 2 FROM typeconstructiontype
UNION ALL SELECT 'mall_customers', count(*), 5 FROM mall_customers
UNION ALL SELECT 'flowers', count(*), 6 FROM flowers
