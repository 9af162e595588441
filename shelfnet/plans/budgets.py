"""Category-2 budgets: use of the five-year budget, and estimates from floor area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.plans.base import CATEGORY2, _sql_parse, current_funded, current_sql
from shelfnet.sources.ingest import BUDGET_AMOUNTS, library_budgets
from shelfnet.sources.tables import read_table

BUDGET_CYCLE = "FY2021-2025"
CYCLE_YEARS = (2021, 2025)


def c2_budget_use(spark: SparkSession, folder: str, cycle: str = BUDGET_CYCLE,
                  years: tuple[int, int] = CYCLE_YEARS) -> DataFrame:
    """Library applicants' category-2 budget against their category-2 commitments in the cycle."""
    budgets = library_budgets(read_table(spark, folder, "c2_budgets")).filter(F.trim("c2_budget_cycle") == cycle)
    rows = current_funded(
        read_table(spark, folder, "commitments"),
        ["billed_entity_number", "chosen_category_of_service", "post_discount_extended_eligible_line_item_costs"],
    ).filter((F.col("chosen_category_of_service") == CATEGORY2) & F.col("funding_year").between(*years))
    # The line-item cost repeats on every recipient row: one value per line item.
    per_item = rows.groupBy("billed_entity_number", "funding_year", "form_471_line_item_number").agg(
        F.min(F.struct("ros_entity_number", "post_discount")).alias("_r")
    )
    committed = per_item.groupBy("billed_entity_number").agg(F.sum("_r.post_discount").alias("committed"))
    joined = budgets.join(committed, "billed_entity_number", "left").withColumn(
        "committed", F.coalesce("committed", F.lit(0.0))
    )
    budget = F.col("c2_budget")
    return joined.select(
        "billed_entity_number", "c2_budget", "funded_c2_budget_amount", "committed",
        (budget - F.col("committed")).alias("remaining"),
        F.when(budget != 0, F.col("committed") / budget).alias("used_share"),
    )


C2_BUDGET_USE_SQL = f"""
WITH b AS (SELECT billed_entity_number, {', '.join(f"{_sql_parse(c)} AS {c}" for c in BUDGET_AMOUNTS)}
           FROM c2_budgets WHERE starts_with(trim(applicant_type), 'Library') AND trim(c2_budget_cycle) = '{BUDGET_CYCLE}'),
c AS (SELECT * FROM {current_sql(["billed_entity_number", "chosen_category_of_service",
                                   "post_discount_extended_eligible_line_item_costs"])} AS _c
      WHERE chosen_category_of_service = '{CATEGORY2}' AND funding_year BETWEEN {CYCLE_YEARS[0]} AND {CYCLE_YEARS[1]}),
i AS (SELECT *, row_number() OVER (PARTITION BY billed_entity_number, funding_year, form_471_line_item_number
                                   ORDER BY ros_entity_number) AS _rn FROM c),
s AS (SELECT billed_entity_number, sum(post_discount) AS committed FROM i WHERE _rn = 1 GROUP BY ALL)
SELECT b.billed_entity_number, c2_budget, funded_c2_budget_amount, coalesce(committed, 0) AS committed,
       c2_budget - coalesce(committed, 0) AS remaining,
       CASE WHEN c2_budget <> 0 THEN coalesce(committed, 0) / c2_budget END AS used_share
FROM b LEFT JOIN s USING (billed_entity_number)"""
