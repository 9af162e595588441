"""Reconciling commitments with funding-request totals and disbursements.

Per funding request (FRN) the line items of current, funded, category-1
rows of Library, Library System and Consortium applicants are summed, one
value per line item (the cost repeats on every recipient row; the newest row
is taken, of equally new ones the largest cost). The sum is null as soon as one line item's
cost is unknown. Disbursements contribute the current, funded version of
each FRN with the latest ``last_modified``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfnet.functions.parse import parse_number, upper_trim
from shelfnet.operators.rows import latest_rows
from shelfnet.plans.base import (
    CATEGORY1,
    CATEGORY2,
    FUNDED,
    LIBRARY_RULE_SQL,
    LINE_ITEM_GROUP,
    RULE_COLUMNS,
    _sql_parse,
    allocated_rows,
    current_funded,
    current_sql,
    library_org,
    library_rule,
)
from shelfnet.session import written
from shelfnet.sources.tables import read_table

CURRENT_VERSION = "Current"


def current_disbursements(disbursements: DataFrame) -> DataFrame:
    """One current, funded row per FRN, amounts parsed: the newest, of equally new ones that with the largest amounts."""
    kept = disbursements.filter(
        (F.trim("form_version") == CURRENT_VERSION) & (F.col("form_471_frn_status_name") == FUNDED)
    )
    amounts = ["funding_commitment_request", "total_authorized_disbursement"]
    typed = kept.select("funding_request_number", "funding_year", *[parse_number(c).alias(c) for c in amounts], "last_modified")
    return latest_rows(typed, ["funding_request_number"], ["last_modified", *amounts])


def frn_commitments(commitments: DataFrame) -> DataFrame:
    """Per FRN: funding_year, org_state and the null-poisoning sum of its line-item costs."""
    rows = current_funded(
        commitments,
        ["funding_request_number", "chosen_category_of_service", "organization_entity_type_name", "org_state",
         "post_discount_extended_eligible_line_item_costs"],
    ).filter((F.col("chosen_category_of_service") == CATEGORY1) & library_org())
    per_item = rows.groupBy("funding_request_number", "form_471_line_item_number").agg(
        F.max(F.struct("last_modified", "post_discount", "funding_year", "org_state")).alias("_r")
    )
    return per_item.groupBy("funding_request_number").agg(
        F.min("_r.funding_year").alias("funding_year"),
        F.min(upper_trim("_r.org_state")).alias("org_state"),
        F.when(F.count("_r.post_discount") == F.count(F.lit(1)), F.sum("_r.post_discount")).alias("frn_commitment"),
    )


def reconciliation(commitments: DataFrame, disbursements: DataFrame) -> DataFrame:
    """FRN sums left-joined to the current disbursement rows."""
    disb = current_disbursements(disbursements).select(
        "funding_request_number", "funding_commitment_request", "total_authorized_disbursement"
    )
    joined = frn_commitments(commitments).join(disb, "funding_request_number", "left")
    request = F.col("funding_commitment_request")
    return joined.withColumn("difference", F.col("frn_commitment") - request).withColumn(
        "disbursed_share", F.when(request != 0, F.col("total_authorized_disbursement") / request)
    )


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "commitments"), read_table(spark, folder, "disbursements")


def reconcile_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """Per FRN: summed line-item commitment against the requested commitment and the disbursement."""
    return reconciliation(*_tables(spark, folder)).select(
        "funding_request_number", "funding_year", "frn_commitment", "funding_commitment_request",
        "total_authorized_disbursement", "difference", "disbursed_share",
    )


def write_reconciliation(spark: SparkSession, folder: str, out: str) -> None:
    """Persist the reconciliation table, partitioned by funding year."""
    reconcile_disbursements(spark, folder).write.mode("overwrite").partitionBy("funding_year").parquet(out)


def reconciliation_audit(spark: SparkSession, folder: str) -> DataFrame:
    """FRNs whose line items miss the request by over a dollar, or paid above 101 % of the request."""
    rec = reconciliation(*_tables(spark, folder))
    off = F.coalesce(F.abs("difference") > 1, F.lit(False))
    over = F.coalesce(F.col("disbursed_share") > 1.01, F.lit(False))
    return rec.filter(off | over).select(
        "funding_request_number", "funding_year", "difference", "disbursed_share",
        off.alias("off_by_dollar"), over.alias("over_disbursed"),
    )


def corrected_frn_commitments(spark: SparkSession, folder: str) -> DataFrame:
    """Per FRN the corrected commitment: the request where line items disagree with it by over a dollar."""
    rec = reconciliation(*_tables(spark, folder))
    used = F.coalesce(F.abs(F.col("frn_commitment") - F.col("funding_commitment_request")) > 1, F.lit(False))
    return rec.select(
        "funding_request_number", "funding_year", "frn_commitment",
        F.when(used, F.col("funding_commitment_request")).otherwise(F.col("frn_commitment")).alias("corrected"),
        used.alias("used_request"),
    )


def disbursement_rate_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Share of committed library money disbursed, per applicant state and funding year."""
    rec = reconciliation(*_tables(spark, folder))
    out = rec.groupBy(F.col("org_state").alias("state"), "funding_year").agg(
        F.count(F.lit(1)).alias("frns"),
        F.sum("funding_commitment_request").alias("committed"),
        F.sum("total_authorized_disbursement").alias("disbursed"),
    )
    return out.withColumn("rate", F.when(F.col("committed") != 0, F.col("disbursed") / F.col("committed")))


# ---------------------------------------------------------------- DuckDB statements

CURRENT_DISBURSEMENTS_SQL = f"""(
  SELECT funding_request_number, funding_year,
         {_sql_parse("funding_commitment_request")} AS funding_commitment_request,
         {_sql_parse("total_authorized_disbursement")} AS total_authorized_disbursement, last_modified
  FROM (SELECT *, row_number() OVER (PARTITION BY funding_request_number
          ORDER BY last_modified DESC, {_sql_parse("funding_commitment_request")} DESC NULLS LAST,
                   {_sql_parse("total_authorized_disbursement")} DESC NULLS LAST, funding_year DESC) AS _rn
        FROM disbursements
        WHERE trim(form_version) = '{CURRENT_VERSION}' AND form_471_frn_status_name = '{FUNDED}') AS _d
  WHERE _rn = 1)"""

FRN_COMMITMENTS_SQL = f"""(
  SELECT funding_request_number, min(funding_year) AS funding_year, min(upper(trim(org_state))) AS org_state,
         CASE WHEN count(post_discount) = count(*) THEN sum(post_discount) END AS frn_commitment
  FROM (SELECT *, row_number() OVER (PARTITION BY funding_request_number, form_471_line_item_number
                                     ORDER BY last_modified DESC, post_discount DESC NULLS LAST, funding_year DESC,
                                              org_state DESC NULLS LAST) AS _rn
        FROM {current_sql(["funding_request_number", "chosen_category_of_service", "organization_entity_type_name",
                           "org_state", "post_discount_extended_eligible_line_item_costs"])} AS _c
        WHERE chosen_category_of_service = '{CATEGORY1}'
          AND organization_entity_type_name IN ('Library', 'Library System', 'Consortium')) AS _f
  WHERE _rn = 1
  GROUP BY funding_request_number)"""

RECONCILIATION_SQL = f"""(
  SELECT f.*, d.funding_commitment_request, d.total_authorized_disbursement,
         frn_commitment - d.funding_commitment_request AS difference,
         CASE WHEN d.funding_commitment_request <> 0
              THEN d.total_authorized_disbursement / d.funding_commitment_request END AS disbursed_share
  FROM {FRN_COMMITMENTS_SQL} AS f LEFT JOIN {CURRENT_DISBURSEMENTS_SQL} AS d USING (funding_request_number))"""

RECONCILE_DISBURSEMENTS_SQL = f"""
SELECT funding_request_number, funding_year, frn_commitment, funding_commitment_request,
       total_authorized_disbursement, difference, disbursed_share
FROM {RECONCILIATION_SQL} AS r"""

RECONCILIATION_AUDIT_SQL = f"""
SELECT funding_request_number, funding_year, difference, disbursed_share,
       coalesce(abs(difference) > 1, false) AS off_by_dollar, coalesce(disbursed_share > 1.01, false) AS over_disbursed
FROM {RECONCILIATION_SQL} AS r
WHERE coalesce(abs(difference) > 1, false) OR coalesce(disbursed_share > 1.01, false)"""

CORRECTED_FRN_COMMITMENTS_SQL = f"""
SELECT funding_request_number, funding_year, frn_commitment,
       CASE WHEN abs(frn_commitment - funding_commitment_request) > 1 THEN funding_commitment_request
            ELSE frn_commitment END AS corrected,
       coalesce(abs(frn_commitment - funding_commitment_request) > 1, false) AS used_request
FROM {RECONCILIATION_SQL} AS r"""

DISBURSEMENT_RATE_BY_STATE_YEAR_SQL = f"""
SELECT org_state AS state, funding_year, count(*) AS frns, sum(funding_commitment_request) AS committed,
       sum(total_authorized_disbursement) AS disbursed,
       CASE WHEN sum(funding_commitment_request) <> 0
            THEN sum(total_authorized_disbursement) / sum(funding_commitment_request) END AS rate
FROM {RECONCILIATION_SQL} AS r GROUP BY ALL"""


# ---------------------------------------------------------------- payments by recipient


def newest_payments(disbursements: DataFrame) -> DataFrame:
    """The payment of every funding request, from its newest current, funded row."""
    return current_disbursements(disbursements).select("funding_request_number", F.col("total_authorized_disbursement").alias("payment"))


def divided_payments(estimates: DataFrame, payments: DataFrame) -> DataFrame:
    """Per library recipient and year: its commitment, and its part of the money paid out.

    ``estimates`` holds the estimated commitment of every recipient of a
    funding request, with ``library`` marking those to report. A payment is
    divided among all recipients by their estimates.
    """
    requests = estimates.groupBy("funding_request_number").agg(F.sum("estimate").alias("_total")).join(
        payments, "funding_request_number", "left"
    )
    part = F.when(F.col("_total") != 0, F.col("payment") * F.col("estimate") / F.col("_total"))
    key = ["ros_entity_number", "funding_year"]
    per_request = estimates.filter("library").join(requests, "funding_request_number").groupBy(
        *key, "funding_request_number"
    ).agg(F.sum("estimate").alias("_estimate"), F.sum(part).alias("_part"), F.first("payment").alias("payment"))
    out = per_request.groupBy(*key).agg(
        F.coalesce(F.sum("_estimate"), F.lit(0.0)).alias("committed"),
        F.sum("_part").alias("received"),
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.coalesce("payment", F.lit(0.0)) == 0).alias("unpaid_requests"),
    )
    return out.withColumn("received_share", F.when(F.col("committed") != 0, F.col("received") / F.col("committed")))


def recipient_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the money paid out reached each library, written as a table per recipient and year."""
    commitments, disbursements = _tables(spark, folder)
    rows = allocated_rows(commitments, ["funding_request_number"]).select(
        "ros_entity_number", "funding_year", "funding_request_number", "estimate",
        (library_org() & library_rule()).alias("library"),
    )
    estimates = written(spark, rows, "request-estimates")
    return written(spark, divided_payments(estimates, newest_payments(disbursements)), "recipient-payments")


RECIPIENT_DISBURSEMENTS_SQL = f"""
WITH a AS (SELECT *, CASE WHEN chosen_category_of_service = '{CATEGORY1}' THEN post_discount / count_ros
                          WHEN chosen_category_of_service = '{CATEGORY2}' THEN original_allocation * dis_pct END AS estimate
           FROM (SELECT *, count(*) OVER (PARTITION BY {', '.join(LINE_ITEM_GROUP)}) AS count_ros
                 FROM {current_sql((*RULE_COLUMNS, "funding_request_number"))} AS c)),
p AS (SELECT * FROM (
        SELECT funding_request_number, {_sql_parse("total_authorized_disbursement")} AS payment,
               row_number() OVER (PARTITION BY funding_request_number ORDER BY last_modified DESC,
                 {_sql_parse("funding_commitment_request")} DESC NULLS LAST,
                 {_sql_parse("total_authorized_disbursement")} DESC NULLS LAST) AS _rn
        FROM disbursements WHERE trim(form_version) = '{CURRENT_VERSION}' AND form_471_frn_status_name = '{FUNDED}')
      WHERE _rn = 1),
s AS (SELECT a.*, payment, sum(estimate) OVER (PARTITION BY funding_request_number) AS total
      FROM a LEFT JOIN p USING (funding_request_number)),
r AS (SELECT ros_entity_number, funding_year, coalesce(sum(estimate), 0) AS committed,
             sum(CASE WHEN total <> 0 THEN payment * estimate / total END) AS received,
             count(DISTINCT funding_request_number) AS requests,
             count(DISTINCT CASE WHEN coalesce(payment, 0) = 0 THEN funding_request_number END) AS unpaid_requests
      FROM s WHERE {LIBRARY_RULE_SQL} GROUP BY ALL)
SELECT *, CASE WHEN committed <> 0 THEN received / committed END AS received_share FROM r"""
