"""Back out loaded batches from the star schema. Bronze and silver rows are retained as an audit trail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.amounts import net_amount
from tallyhouse.model import CUSTOMER, FACTS, PRODUCT, RETAILER, SILVER, Dimension
from tallyhouse.operators.execution import map_concurrently
from tallyhouse.operators.joins import semi_join
from tallyhouse.operators.merge import latest, union_by_name, update_where
from tallyhouse.plans import daily_sales, star
from tallyhouse.sources import progress
from tallyhouse.sources.members import join_dimensions
from tallyhouse.sources.warehouse import Transaction, Warehouse, branch, in_batches

_TYPE1_DIMENSIONS = (CUSTOMER, PRODUCT, RETAILER)


def back_out_batches(warehouse: Warehouse, batch_ids: Sequence[str]) -> None:
    """Back out loaded batches, updating facts and dimensions atomically. The operation is idempotent.

    Each affected fact reverts to its order's latest row in a remaining batch, or is deleted. A dimension
    member whose latest row is backed out takes the attributes of its latest remaining row. Members are
    never deleted or rekeyed. The backout is recorded, so later backouts and repairs respect it.
    """
    with warehouse.transaction() as tx:
        active_ids = progress.active_batches(tx)
        backout_ids = [batch_id for batch_id in active_ids if batch_id in batch_ids]
        if not backout_ids:
            return
        tx.notes[progress.WITHDRAWN] = (
            tx.notes.get(progress.WITHDRAWN, []) + backout_ids
        )
        remaining_df = tx.table(
            SILVER, [batch_id for batch_id in active_ids if batch_id not in backout_ids]
        )
        fallback_df = latest(
            semi_join(remaining_df, tx.table(FACTS, backout_ids), ["order_id"]),
            ["order_id"],
            "silver_id",
        )
        reverted_facts = star.load_dimensions_and_build_facts(
            tx, tx.stage(fallback_df), "silver_id", overwrite=False
        )
        tx.replace(
            FACTS,
            union_by_name(
                [
                    tx.table(FACTS).filter(~in_batches(backout_ids).eqNullSafe(True)),
                    reverted_facts,
                ]
            ),
        )
        silver_df = tx.table(SILVER, active_ids).withColumn(
            "leaving", in_batches(backout_ids)
        )
        map_concurrently(
            tx.spark,
            lambda dimension: _revert_members(tx, dimension, silver_df),
            _TYPE1_DIMENSIONS,
        )
        daily_sales.follow_rewrite(tx)


def failed_batches(warehouse: Warehouse) -> list[str]:
    """Return the IDs of batches that were loaded into the star schema and then marked as failed."""
    return progress.batch_ids(
        warehouse.snapshot(), f"{progress.LOADED} AND status = 'failed'"
    )


def batch_backout(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Back out failed batches and report each fact as kept, reverted or deleted, with its current values."""
    warehouse = branch(spark, location, output)
    batch_ids = failed_batches(warehouse)
    is_affected = in_batches(batch_ids).alias("hit")
    before_df = warehouse.table(FACTS).select(
        "order_id", net_amount().alias("net_before"), is_affected
    )
    back_out_batches(warehouse, batch_ids)

    snapshot = warehouse.snapshot()
    after_df = join_dimensions(
        snapshot.table(FACTS), snapshot, *_TYPE1_DIMENSIONS, how="left"
    ).withColumn("stays", F.lit(True))
    action = (
        F.when(F.isnull("stays"), "deleted")
        .when(F.col("hit"), "reverted")
        .otherwise("kept")
    )
    return before_df.join(after_df, "order_id", "left").select(
        "order_id",
        action.alias("action"),
        "net_before",
        net_amount().alias("net_after"),
        "batch_id",
        "silver_id",
        "date_key",
        "customer_id",
        "customer_name",
        "membership",
        "product_id",
        "quantity_in_stock",
        "retailer_id",
        "rating",
    )


def _revert_members(
    tx: Transaction, dimension: Dimension, silver_df: DataFrame
) -> None:
    attributes = F.struct(
        *(
            F.col(source_col).alias(name)
            for name, source_col in dimension.attributes.items()
        )
    )
    history_df = silver_df.groupBy(*dimension.natural_key).agg(
        F.max_by("leaving", "silver_id").alias("overwritten"),
        F.max_by(attributes, F.when(~F.col("leaving"), F.col("silver_id"))).alias(
            "earlier"
        ),
    )
    dimension_df = tx.table(dimension.table).join(
        history_df.filter("overwritten"), list(dimension.natural_key), "left"
    )
    previous_values = {name: F.col("earlier")[name] for name in dimension.attributes}
    tx.replace(
        dimension.table,
        update_where(dimension_df, F.isnotnull("earlier"), previous_values),
    )
