from tallyhouse.model import LANDING, LANDING_UNKEYED
from tallyhouse.plans import landing
from tests.support import by_key, make_source_rows, make_source_row, order, source


def test_upserts_full_documents_and_quarantines_unkeyed_rows(spark, warehouse):
    initial_rows = make_source_rows(
        order(order_id="A"),
        order(order_id="T.1"),
        order(order_id="TX1"),
        order(order_id=7),
        None,
    )
    assert (
        landing.replace_documents(
            warehouse, source(spark, initial_rows + initial_rows)
        ).written
        == 3
    )
    updates_df = source(spark, [make_source_row(9, '{"order_id": "A"}')])
    assert (
        landing.replace_documents(
            warehouse, updates_df, prefix="T.", reset=True
        ).written
        == 1
    )

    landing_df = warehouse.table(LANDING)
    assert by_key(landing_df, "mongo_id", "payload") == {
        "doc-0": '{"order_id": "A"}',
        "doc-2": order(order_id="TX1"),
    }
    assert set(by_key(warehouse.table(LANDING_UNKEYED), "doc_seq", "payload")) == {3, 4}
