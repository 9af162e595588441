"""What connections cost compared with the same service at the same speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.functions.classify import to_mbps
from shelfnet.operators.joins import null_safe_join
from shelfnet.operators.order_stats import median_of_blocks, value_blocks
from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import CATEGORY1, library_rows, library_rows_sql
from shelfnet.session import written
from shelfnet.sources.tables import read_table

CONNECTION_KEY = ["funding_year", "application_number", "form_471_line_item_number"]
PRICE_COLUMNS = ["spin_number", "form_471_function_name", "form_471_product_name", "download_speed", "form_471_download_speed_unit_name",
                 "monthly_recurring_unit_eligible_costs"]
PEERS = ["funding_year", "form_471_function_name", "form_471_product_name", "download_mbps"]


def priced_connections(rows: DataFrame) -> DataFrame:
    """One connection per line item of library rows, from its newest row, with a monthly cost and a speed above zero."""
    first = latest_rows(rows.withColumn("_first", -F.col("ros_entity_number")), CONNECTION_KEY, ["last_modified", "_first"])
    connections = first.select(
        *CONNECTION_KEY, "billed_entity_number", "spin_number",
        F.trim("form_471_function_name").alias("form_471_function_name"), F.trim("form_471_product_name").alias("form_471_product_name"),
        to_mbps("download_speed", "form_471_download_speed_unit_name").alias("download_mbps"), "monthly_cost",
    )
    return connections.filter("download_mbps > 0 AND monthly_cost > 0")


def compared_with_peers(connections: DataFrame) -> DataFrame:
    """Add peers, peer_median, ratio and cheaper_share.

    Ranks come from blocks of equal costs (``value_blocks``), so a group of
    peers that holds most connections is spread over many tasks.
    """
    blocks = written(connections.sparkSession, value_blocks(connections, PEERS, "monthly_cost"), "cost-blocks")
    medians = median_of_blocks(blocks, PEERS, "monthly_cost").withColumnRenamed("median", "peer_median")
    ranked = null_safe_join(connections, blocks.drop("c"), [*PEERS, "monthly_cost"])
    return null_safe_join(ranked, medians, PEERS).select(
        *connections.columns, F.col("n").alias("peers"), "peer_median",
        (F.col("monthly_cost") / F.col("peer_median")).alias("ratio"), (F.col("start") / F.col("n")).alias("cheaper_share"),
    )


def peer_price_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Each library connection's monthly cost beside what others pay for the same service at the same speed that year."""
    rows = library_rows(read_table(spark, folder, "commitments"), PRICE_COLUMNS).filter(F.col("chosen_category_of_service") == CATEGORY1)
    return compared_with_peers(written(spark, priced_connections(rows), "priced-connections"))


PEER_PRICE_COMPARISON_SQL = f"""
WITH c AS (
  SELECT {', '.join(CONNECTION_KEY)}, billed_entity_number, spin_number, trim(form_471_function_name) AS form_471_function_name,
         trim(form_471_product_name) AS form_471_product_name,
         CASE form_471_download_speed_unit_name WHEN 'Gbps' THEN download_speed * 1000 WHEN 'Mbps' THEN download_speed END AS download_mbps,
         monthly_cost
  FROM {library_rows_sql(PRICE_COLUMNS)} AS r WHERE chosen_category_of_service = '{CATEGORY1}'
  QUALIFY row_number() OVER (PARTITION BY {', '.join(CONNECTION_KEY)} ORDER BY last_modified DESC, ros_entity_number) = 1),
k AS (SELECT * FROM c WHERE download_mbps > 0 AND monthly_cost > 0)
SELECT *, count(*) OVER p AS peers, median(monthly_cost) OVER p AS peer_median, monthly_cost / median(monthly_cost) OVER p AS ratio,
       (rank() OVER (PARTITION BY {', '.join(PEERS)} ORDER BY monthly_cost) - 1) / count(*) OVER p AS cheaper_share
FROM k WINDOW p AS (PARTITION BY {', '.join(PEERS)})"""
