"""Jobs against reference SQL run by DuckDB, on regular and odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

import os

import pytest

from tabprep.plans import comparable_sales, customers, flowers, properties, property_sales, sales_models

CASES = {
    "last_sales_extract": property_sales.acquire_last_sales,
    "pair_max_extract": property_sales.acquire_pair_max_sales,
    "key_max_extract": property_sales.acquire_key_max_sales,
    "duplicate_parcels": property_sales.duplicate_parcel_check,
    "properties_with_lookups": property_sales.properties_with_descriptions,
    "last_sale_per_parcel": property_sales.last_sale_per_parcel,
    "sales_in_year": property_sales.sales_in_2017,
    "nulls_by_column": properties.nulls_by_column_properties,
    "nulls_by_row": properties.nulls_by_row_properties,
    "row_null_counts": properties.row_null_counts,
    "column_info": properties.column_info_properties,
    "describe": properties.describe_properties,
    "iqr_fences": properties.iqr_fences_properties,
    "sparse_column_report": properties.sparse_column_report,
    "impute_median": properties.impute_median_properties,
    "impute_mean_constant": properties.impute_mean_constant,
    "impute_mode": properties.impute_mode_properties,
    "tax_value_quartiles_by_city": properties.tax_value_quartiles_by_city,
    "trim_outliers": properties.trim_outliers_properties,
    "parcels_by_county_landuse": properties.parcels_by_county_landuse,
    "landuse_code_counts": properties.landuse_code_counts,
    "first_rows": properties.first_rows_properties,
    "single_unit": properties.filter_single_unit,
    "table_shapes": properties.table_shapes,
    "customers_keyed": customers.load_customers_keyed,
    "split_customers": customers.split_customers,
    "prepared_sales": property_sales.prepared_sales,
    "split_prepared_sales": property_sales.split_prepared_sales,
    "preparation_steps": property_sales.shapes_by_preparation_step,
    "join_coverage": property_sales.join_coverage_sales,
    "sold_unsold_homes": sales_models.compare_sold_unsold_homes,
    "city_logerror_before_sale": sales_models.city_logerror_before_sale,
    "nearest_sales": comparable_sales.nearest_sales,
    "split_sizes": property_sales.split_sizes_prepared,
    "remaining_nulls": property_sales.remaining_nulls_prepared,
    "logerror_box_by_fips": property_sales.logerror_box_by_fips,
    "logerror_box_by_bathroom_bin": property_sales.logerror_box_by_bathroom_bin,
    "logerror_box_by_bedroom_bin": property_sales.logerror_box_by_bedroom_bin,
    "taxamount_logerror_grid": property_sales.taxamount_logerror_counts,
    "train_histograms": property_sales.train_column_histograms,
    "mean_logerror_by_county": property_sales.mean_logerror_by_county,
    "data_prep_customers": customers.data_prep_customers,
    "trim_customer_outliers": customers.trim_customer_outliers,
    "customer_outlier_distances": customers.customer_outlier_distances,
    "outlier_summary_customers": customers.outlier_summary_customers,
    "binned_counts_customers": customers.binned_counts_customers,
    "prepare_customers": customers.prepare_customers,
    "logerror_by_month": property_sales.logerror_by_month,
    "petal_grid_by_species": flowers.petal_grid_by_species,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_database_query_returns_the_extract(spark, base_dir):
    # The SQL the JDBC read sends, run by DuckDB over the same tables.
    from tabprep.sources.database import LAST_SALES_QUERY

    from oracle import duck_rows, same_rows

    _, rows = duck_rows(base_dir, LAST_SALES_QUERY)
    rows = [tuple(None if isinstance(v, float) and v != v else v for v in r) for r in rows]
    assert not same_rows(property_sales.acquire_last_sales(spark, base_dir).collect(), rows)
