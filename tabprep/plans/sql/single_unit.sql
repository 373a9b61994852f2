-- Properties with a single-unit land-use code.
SELECT * FROM properties WHERE propertylandusetypeid IN (261, 262, 263, 264, 266, 268, 273, 276)
