"""Jobs that take the feed through all layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow import feed
from ledgerflow.operators import cleanse
from ledgerflow.operators import model as mdl
from ledgerflow.operators.publish import Warehouse
from ledgerflow.plans.bronze import bronze_incremental_append
from ledgerflow.plans.gold import published_model, run_gold
from ledgerflow.plans.silver import raw_of, run_silver
from ledgerflow.plans.streams import gold_from_latest
from ledgerflow.workspace import new_run_dir, read_table, scratch_dir, stage, warehouse_dir

LAYERS = "retail_layers"


@dataclass
class Delivery:
    """What became of the delivered files: their scored ``records`` with file and place, whether
    these were ``published`` as Gold, and the report of the gate that decided it."""

    records: DataFrame
    published: bool
    gate: list[tuple[str, int, bool]]


def deliver(spark: SparkSession, tables_dir: str, root: str | None = None) -> Delivery:
    """Load, validate and score all delivered files; publish Silver and, if its gate passes, Gold.

    A refusal by the Gold gate leaves the published Gold table as it was.  Loaded
    records stay below ``root``; give that of an earlier run to load only what has
    been delivered since.
    """
    records = bronze_incremental_append(spark, tables_dir, root or new_run_dir(spark, "delivered"))
    warehouse, model = Warehouse(spark, warehouse_dir(spark)), published_model(spark, tables_dir)
    with scratch_dir(spark, "delivered") as work:
        silver = run_silver(spark, records, warehouse, f"{work}/silver")
        gold = run_gold(spark, silver.clean, warehouse, f"{work}/gold", model=model)
    warehouse.drop_refused()
    origin = ("source_file", "record_number")
    scored = mdl.assign(cleanse.clean_of(records, origin), model, "cluster_id").select(*origin, *feed.GOLD_NAMES)
    return Delivery(scored, gold.published, gold.gate)


def delivered_files_to_gold(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The scored records of all delivered files; ``deliver`` also tells which gate check refused them."""
    return deliver(spark, tables_dir, root).records


def published_data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the four tables of all layers and list their columns as the catalog declares them."""
    raw, warehouse = raw_of(spark, tables_dir), Warehouse(spark, warehouse_dir(spark))
    texts = {r["column_name"]: r["description"] for r in read_table(spark, tables_dir, "feed_columns").collect()}
    with scratch_dir(spark, "layers") as work:
        validated = stage(cleanse.validate(raw), f"{work}/validated")
        warehouse.publish_all(
            [
                (raw.select(*feed.FEED_NAMES), LAYERS, "bronze", "Feed records as received", texts),
                (cleanse.route_clean(validated), LAYERS, "clean", "Validated, typed and defaulted purchases", feed.CLEAN_DESCRIPTIONS),
                (cleanse.route_rejected(validated), LAYERS, "rejected", "Records that failed validation, with every reason", feed.REJECTED_DESCRIPTIONS),
                (gold_from_latest(spark, tables_dir, f"{work}/upsert"), LAYERS, "gold", "Newest version of each purchase with its segment", feed.GOLD_DESCRIPTIONS),
            ]
        )
    rows = [
        (table, place, c.name, c.dataType, c.description)
        for table in ("bronze", "clean", "rejected", "gold")
        for place, c in enumerate(spark.catalog.listColumns(f"{LAYERS}.{table}"), 1)
    ]
    return spark.createDataFrame(rows, "table_name string, ordinal long, column_name string, data_type string, description string")
