import pytest

from tallyhouse import model
from tallyhouse.definitions import load_definition
from tallyhouse.plans import dimensions
from tallyhouse.sources.warehouse import Warehouse, branch
from tests.support import assert_same_rows, records, run_sql

UPSERTS = {
    "updated_customers": (model.CUSTOMER, dimensions.dim_customer_upsert),
    "updated_products": (model.PRODUCT, dimensions.dim_product_upsert),
    "updated_retailers": (model.RETAILER, dimensions.dim_retailer_upsert),
    "updated_addresses": (model.ADDRESS, dimensions.dim_address_upsert),
    "updated_payments": (model.PAYMENT, dimensions.dim_payment_upsert),
}


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", UPSERTS)
def test_upsert_preserves_existing_keys_and_assigns_higher_new_keys(
    spark, request, tmp_path, tables, name
):
    location = request.getfixturevalue(tables)
    dimension, upsert = UPSERTS[name]
    existing_keys = {
        row[dimension.key] for row in run_sql(location, f"FROM {dimension.table}")
    }
    members = records(upsert(spark, location, str(tmp_path)))
    assert (
        len({member[dimension.key] for member in members})
        == len(members)
        > len(existing_keys)
    )
    for member in members:
        if member[dimension.key] > max(existing_keys):
            member[dimension.key] = None
    assert_same_rows(members, run_sql(location, load_definition(name)))


def test_dimension_upsert_is_idempotent(spark, awkward):
    warehouse = branch(spark, awkward)
    first = dimensions.upsert_dimension(warehouse, model.CUSTOMER)
    second = dimensions.upsert_dimension(warehouse, model.CUSTOMER)
    assert_same_rows(
        second.filter("action = 'unchanged'").drop("action"), first.drop("action")
    )
