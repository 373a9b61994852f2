"""Declared schemas of the source tables.

Every job reads its sources with these schemas instead of trusting whatever
the files carry, so a drifted upstream type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_D = DoubleType()
_I = IntegerType()
_L = LongType()
_S = StringType()

# Assessor attributes of one parcel, in stored column order.
PROPERTIES = _schema(
    ("parcelid", _L),
    ("id", _L),
    ("airconditioningtypeid", _I),
    ("architecturalstyletypeid", _I),
    ("basementsqft", _D),
    ("bathroomcnt", _D),
    ("bedroomcnt", _D),
    ("buildingclasstypeid", _I),
    ("buildingqualitytypeid", _D),
    ("calculatedbathnbr", _D),
    ("calculatedfinishedsquarefeet", _D),
    ("finishedsquarefeet12", _D),
    ("fips", _I),
    ("fireplacecnt", _D),
    ("fullbathcnt", _D),
    ("garagecarcnt", _D),
    ("heatingorsystemtypeid", _I),
    ("latitude", _D),
    ("longitude", _D),
    ("lotsizesquarefeet", _D),
    ("poolcnt", _D),
    ("propertycountylandusecode", _S),
    ("propertylandusetypeid", _I),
    ("propertyzoningdesc", _S),
    ("rawcensustractandblock", _D),
    ("regionidcity", _D),
    ("regionidcounty", _D),
    ("regionidzip", _D),
    ("roomcnt", _D),
    ("storytypeid", _I),
    ("typeconstructiontypeid", _I),
    ("unitcnt", _D),
    ("yearbuilt", _D),
    ("structuretaxvaluedollarcnt", _D),
    ("taxvaluedollarcnt", _D),
    ("assessmentyear", _D),
    ("landtaxvaluedollarcnt", _D),
    ("taxamount", _D),
    ("taxdelinquencyflag", _S),
    ("censustractandblock", _D),
)

# One recorded sale with the error of an automated value estimate.
PREDICTIONS = _schema(
    ("id", _L),
    ("parcelid", _L),
    ("logerror", _D),
    ("transactiondate", DateType()),
    ("loaded_at", TimestampNTZType()),
)

UNIQUE_PROPERTIES = _schema(("parcelid", _L))

MALL_CUSTOMERS = _schema(
    ("customer_id", _L),
    ("gender", _S),
    ("age", _I),
    ("annual_income", _I),
    ("spending_score", _I),
)

FLOWERS = _schema(
    ("flower_id", _L),
    ("sepal_length", _D),
    ("sepal_width", _D),
    ("petal_length", _D),
    ("petal_width", _D),
    ("species", _S),
)

# The seven code tables: name -> (code column, description column).
CODE_TABLES: dict[str, tuple[str, str]] = {
    "airconditioningtype": ("airconditioningtypeid", "airconditioningdesc"),
    "architecturalstyletype": ("architecturalstyletypeid", "architecturalstyledesc"),
    "buildingclasstype": ("buildingclasstypeid", "buildingclassdesc"),
    "heatingorsystemtype": ("heatingorsystemtypeid", "heatingorsystemdesc"),
    "propertylandusetype": ("propertylandusetypeid", "propertylandusedesc"),
    "storytype": ("storytypeid", "storydesc"),
    "typeconstructiontype": ("typeconstructiontypeid", "typeconstructiondesc"),
}

SCHEMAS: dict[str, StructType] = {
    "properties": PROPERTIES,
    "predictions": PREDICTIONS,
    "unique_properties": UNIQUE_PROPERTIES,
    "mall_customers": MALL_CUSTOMERS,
    "flowers": FLOWERS,
    **{name: _schema((code, _I), (desc, _S)) for name, (code, desc) in CODE_TABLES.items()},
}

# Tables in the order reports list them.
SOURCE_TABLES: tuple[str, ...] = (
    "properties",
    "predictions",
    "unique_properties",
    *CODE_TABLES,
    "mall_customers",
    "flowers",
)
