"""Shared building blocks of the commitment and survey jobs.

* current commitment rows: one row per (funding_year, application_number,
  form_471_line_item_number, ros_entity_number), the version with the latest
  ``last_modified``; exact copies count once;
* the cost allocation: ``count_ros`` recipients share a line item, counted
  per (funding_year, billed_entity_number, line item) over the current funded
  rows *before* the library filter; category 1 gives each recipient the
  post-discount cost divided by ``count_ros``, category 2 the recipient's
  ``original_allocation`` times the discount;
* the library rule that keeps library recipients;
* the merged match table (hand matches win over earlier automatic ones);
* the latest survey row of every outlet and entity.

Each ``*_SQL`` fragment states the same rows for DuckDB over the raw tables;
the tests compare the jobs with it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfnet.functions.parse import lower_trim, parse_number, upper_trim
from shelfnet.operators.rows import latest_rows
from shelfnet.sources.schemas import COMMITMENTS

COMMITMENT_KEY = ("funding_year", "application_number", "form_471_line_item_number", "ros_entity_number")
LINE_ITEM_GROUP = ("funding_year", "billed_entity_number", "form_471_line_item_number")
OUTLET_KEY = ("FSCSKEY", "FSCS_SEQ")
MATCH_KEY = ("ros_entity_number", "ros_physical_state")

# Applicant organisation types whose rows are kept for library work.
LIBRARY_ORG_TYPES = ("Library", "Library System", "Consortium")
# Recipient type of non-instructional facilities, lower-cased.
NIF_TYPE = "non-instructional facility (nif)"
FUNDED = "Funded"
CATEGORY1, CATEGORY2 = "Category1", "Category2"
FUNDING_YEARS = tuple(range(2016, 2024))

# Raw text column -> parsed double column.
PARSED_COLUMNS = {
    "ros_latitude": "latitude",
    "ros_longitude": "longitude",
    "download_speed": "download_speed",
    "upload_speed": "upload_speed",
    "monthly_recurring_unit_eligible_costs": "monthly_cost",
    "monthly_quantity": "monthly_quantity",
    "months_of_service": "months_of_service",
    "total_eligible_one_time_costs": "total_eligible_one_time_costs",
    "pre_discount_extended_eligible_line_item_costs": "pre_discount",
    "post_discount_extended_eligible_line_item_costs": "post_discount",
    "dis_pct": "dis_pct",
    "original_allocation": "original_allocation",
    "qty_allocation": "qty_allocation",
}

# Raw columns the allocation and the library rule need.
RULE_COLUMNS = (
    "ros_entity_name",
    "ros_entity_type",
    "ros_subtype",
    "ros_physical_state",
    "billed_entity_number",
    "organization_entity_type_name",
    "form_471_frn_status_name",
    "chosen_category_of_service",
    "post_discount_extended_eligible_line_item_costs",
    "dis_pct",
    "original_allocation",
)


def raw_columns(extra: Iterable[str] = ()) -> list[str]:
    """Key, last_modified and ``extra`` raw columns in extract order."""
    wanted = set(COMMITMENT_KEY) | {"last_modified"} | set(extra)
    return [f.name for f in COMMITMENTS.fields if f.name in wanted]


def typed_commitments(df: DataFrame) -> DataFrame:
    """Parse the raw number columns present in ``df`` and upper-case the state."""
    out = df
    for raw, parsed in PARSED_COLUMNS.items():
        if raw in df.columns:
            out = out.withColumn(raw, parse_number(raw))
            if parsed != raw:
                out = out.withColumnRenamed(raw, parsed)
    if "ros_physical_state" in df.columns:
        out = out.withColumn("ros_physical_state", upper_trim("ros_physical_state"))
    return out


def current_commitments(commitments: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Current version of every recipient line item, typed.

    Only the key, ``last_modified`` and ``columns`` travel through the
    shuffle. Of the rows sharing the key the one with the latest
    ``last_modified`` is kept (ties broken by the column values).
    """
    cols = raw_columns(columns)
    latest = latest_rows(commitments.select(*cols), COMMITMENT_KEY, version_order(cols))
    return typed_commitments(latest)


# Columns that decide between two versions with the same last_modified, in
# order, before the remaining columns. Status and applicant come first so
# that a narrow and a wide projection of the extract agree on the current
# row's status and applicant.
TIE_BREAK = ("form_471_frn_status_name", "billed_entity_number")


def version_order(columns: Iterable[str]) -> list[str]:
    present = set(columns)
    return ["last_modified", *[c for c in TIE_BREAK if c in present]]


def current_funded(commitments: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Current rows whose funding request status is 'Funded'."""
    cols = set(columns) | {"form_471_frn_status_name"}
    return current_commitments(commitments, cols).filter(F.col("form_471_frn_status_name") == FUNDED)


def library_rule(df: DataFrame | None = None) -> Column:
    """True for library recipients.

    With type, subtype, organisation type and name lower-cased and trimmed:
    the type contains 'libr'; or it is a non-instructional facility whose
    applicant type contains 'libr'; or a non-instructional facility of a
    consortium whose name contains 'libr'; and in every case the subtype is
    null or does not contain 'public school'. Nulls never pass.
    """
    t = lower_trim("ros_entity_type")
    sub = lower_trim("ros_subtype")
    org = lower_trim("organization_entity_type_name")
    name = lower_trim("ros_entity_name")
    nif = t == NIF_TYPE
    arm = t.contains("libr") | (nif & org.contains("libr")) | (nif & (org == "consortium") & name.contains("libr"))
    subtype_ok = sub.isNull() | ~sub.contains("public school")
    return F.coalesce(arm & subtype_ok, F.lit(False))


def library_org() -> Column:
    """Applicant organisation type is Library, Library System or Consortium."""
    return F.coalesce(F.col("organization_entity_type_name").isin(*LIBRARY_ORG_TYPES), F.lit(False))


def with_recipient_count(df: DataFrame, name: str = "count_ros", counted: DataFrame | None = None) -> DataFrame:
    """Attach the number of rows sharing (year, applicant, line item).

    The count is an aggregation joined back on the group key rather than a
    window, so a line item shared by a very large number of recipients is
    combined map-side and its join is split by adaptive skew handling.
    ``counted`` may be a narrow projection of the same rows to count from,
    so that the wide rows are not de-duplicated a second time.
    """
    source = df if counted is None else counted
    counts = source.groupBy(*LINE_ITEM_GROUP).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, list(LINE_ITEM_GROUP), "inner")


def allocated_estimate() -> Column:
    """Category 1: post-discount cost / count_ros; category 2: allocation x discount."""
    category = F.col("chosen_category_of_service")
    return (
        F.when(category == CATEGORY1, F.col("post_discount") / F.col("count_ros"))
        .when(category == CATEGORY2, F.col("original_allocation") * F.col("dis_pct"))
    )


def allocated_rows(commitments: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Current funded rows of all recipients with count_ros and estimate."""
    cols = set(RULE_COLUMNS) | set(columns)
    narrow = current_funded(commitments, ["billed_entity_number"])
    rows = with_recipient_count(current_funded(commitments, cols), counted=narrow)
    return rows.withColumn("estimate", allocated_estimate())


def library_estimates(commitments: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Library recipient rows with their estimated commitment.

    Allocation first (count over all recipients of the line item), then the
    organisation-type filter and the library rule.
    """
    return allocated_rows(commitments, columns).filter(library_org() & library_rule())


def library_rows(commitments: DataFrame, columns: Iterable[str] = ()) -> DataFrame:
    """Current funded rows of library recipients (no allocation needed)."""
    cols = set(RULE_COLUMNS) | set(columns)
    return current_funded(commitments, cols).filter(library_org() & library_rule())


def latest_per_recipient(rows: DataFrame) -> DataFrame:
    """One row per recipient: its latest funding year.

    Ties are broken by the largest ``last_modified``, then the smallest line
    item number. Year and time are negated so that one minimum over a struct
    orders all three; being an aggregation, a recipient with very many rows
    combines map-side.
    """
    ordered = rows.withColumn("_year_desc", -F.col("funding_year")).withColumn(
        "_time_desc", -F.unix_micros("last_modified")
    )
    best = latest_rows(
        ordered, ["ros_entity_number"], ["_year_desc", "_time_desc", "form_471_line_item_number"], smallest=True
    )
    return best.drop("_year_desc", "_time_desc")


# ---------------------------------------------------------------- matches


def merged_matches(hand: DataFrame, prior: DataFrame) -> DataFrame:
    """One match per (recipient, state): hand matches first, then earlier ones.

    Within a priority the smallest FSCSKEY, then FSCS_SEQ wins. States are
    compared trimmed and upper-cased.
    """
    both = (
        hand.withColumn("priority", F.lit(1)).withColumn("source", F.lit("hand"))
        .unionByName(prior.withColumn("priority", F.lit(2)).withColumn("source", F.lit("prior")))
        .withColumn("ros_physical_state", upper_trim("ros_physical_state"))
    )
    best = latest_rows(both, MATCH_KEY, ["priority", "FSCSKEY", "FSCS_SEQ"], smallest=True)
    return best.select(*MATCH_KEY, "FSCSKEY", "FSCS_SEQ", "source")


def all_match_pairs(hand: DataFrame, prior: DataFrame) -> DataFrame:
    """Distinct (recipient, state, outlet) rows of both match tables."""
    return (
        hand.unionByName(prior)
        .withColumn("ros_physical_state", upper_trim("ros_physical_state"))
        .select(*MATCH_KEY, *OUTLET_KEY)
        .distinct()
    )


# ---------------------------------------------------------------- survey


def latest_outlets(outlets: DataFrame) -> DataFrame:
    """Latest survey row of every outlet (the key makes it unique)."""
    return latest_rows(outlets, OUTLET_KEY, ["PLS_YEAR"])


def latest_entities(entities: DataFrame) -> DataFrame:
    """Latest survey row of every administrative entity."""
    return latest_rows(entities, ["FSCSKEY"], ["PLS_YEAR"])


# ---------------------------------------------------------------- oracle SQL


def _sql_list(values: Iterable[str]) -> str:
    return ", ".join(f"'{v}'" for v in values)


def _sql_parse(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST(trim({column}) AS DOUBLE) END"
    )


def current_sql(columns: Iterable[str] = (), funded: bool = True) -> str:
    """DuckDB text of the current (optionally funded) typed commitment rows.

    Mirrors ``current_commitments``: latest last_modified per key, ties by
    the other columns in extract order, nulls lowest.
    """
    cols = raw_columns(set(columns) | ({"form_471_frn_status_name"} if funded else set()))
    first = version_order(cols)
    rest = [c for c in first[1:]] + [c for c in cols if c not in COMMITMENT_KEY and c not in first]
    order = ", ".join(["last_modified DESC"] + [f"{c} DESC NULLS LAST" for c in rest])
    select = []
    for c in cols:
        if c in PARSED_COLUMNS:
            select.append(f"{_sql_parse(c)} AS {PARSED_COLUMNS[c]}")
        elif c == "ros_physical_state":
            select.append("upper(trim(ros_physical_state)) AS ros_physical_state")
        else:
            select.append(c)
    inner = (
        f"SELECT {', '.join(cols)}, row_number() OVER (PARTITION BY {', '.join(COMMITMENT_KEY)} "
        f"ORDER BY {order}) AS _rn FROM commitments"
    )
    typed = f"SELECT {', '.join(select)} FROM ({inner}) AS _v WHERE _rn = 1"
    if funded:
        return f"(SELECT * FROM ({typed}) AS _t WHERE form_471_frn_status_name = '{FUNDED}')"
    return f"({typed})"


LIBRARY_RULE_SQL = f"""(
  (lower(trim(ros_entity_type)) LIKE '%libr%'
   OR (lower(trim(ros_entity_type)) = '{NIF_TYPE}' AND lower(trim(organization_entity_type_name)) LIKE '%libr%')
   OR (lower(trim(ros_entity_type)) = '{NIF_TYPE}' AND lower(trim(organization_entity_type_name)) = 'consortium'
       AND lower(trim(ros_entity_name)) LIKE '%libr%'))
  AND (ros_subtype IS NULL OR lower(trim(ros_subtype)) NOT LIKE '%public school%')
  AND organization_entity_type_name IN ({_sql_list(LIBRARY_ORG_TYPES)}))"""


def library_estimates_sql(columns: Iterable[str] = ()) -> str:
    """DuckDB text of ``library_estimates`` with ``columns`` carried."""
    cols = tuple(RULE_COLUMNS) + tuple(c for c in columns if c not in RULE_COLUMNS)
    return f"""(SELECT *,
   CASE WHEN chosen_category_of_service = '{CATEGORY1}' THEN post_discount / count_ros
        WHEN chosen_category_of_service = '{CATEGORY2}' THEN original_allocation * dis_pct END AS estimate
 FROM (SELECT *, count(*) OVER (PARTITION BY {', '.join(LINE_ITEM_GROUP)}) AS count_ros
       FROM {current_sql(cols)} AS _c) AS _a
 WHERE {LIBRARY_RULE_SQL})"""


def library_rows_sql(columns: Iterable[str] = ()) -> str:
    cols = tuple(RULE_COLUMNS) + tuple(c for c in columns if c not in RULE_COLUMNS)
    return f"(SELECT * FROM {current_sql(cols)} AS _c WHERE {LIBRARY_RULE_SQL})"


MERGED_MATCHES_SQL = """(SELECT ros_entity_number, ros_physical_state, FSCSKEY, FSCS_SEQ, source FROM (
   SELECT *, row_number() OVER (PARTITION BY ros_entity_number, ros_physical_state
                                ORDER BY priority, FSCSKEY, FSCS_SEQ) AS _rn
   FROM (SELECT ros_entity_number, upper(trim(ros_physical_state)) AS ros_physical_state, FSCSKEY, FSCS_SEQ,
                1 AS priority, 'hand' AS source FROM hand_matches
         UNION ALL
         SELECT ros_entity_number, upper(trim(ros_physical_state)), FSCSKEY, FSCS_SEQ, 2, 'prior' FROM prior_matches))
 WHERE _rn = 1)"""

def order_rest_sql(table: str, keys: Iterable[str], order: Iterable[str] = ()) -> str:
    """ORDER BY text matching ``latest_rows``: ``order`` columns, then the others, all descending, nulls lowest."""
    from shelfnet.sources.schemas import SCHEMAS

    skip = set(keys) | set(order)
    cols = list(order) + [f.name for f in SCHEMAS[table].fields if f.name not in skip]
    return ", ".join(f"{c} DESC NULLS LAST" for c in cols)


LATEST_OUTLETS_SQL = f"""(SELECT * EXCLUDE (_rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY FSCSKEY, FSCS_SEQ
          ORDER BY {order_rest_sql("pls_outlets", OUTLET_KEY, ["PLS_YEAR"])}) AS _rn FROM pls_outlets)
 WHERE _rn = 1)"""

LATEST_ENTITIES_SQL = f"""(SELECT * EXCLUDE (_rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY FSCSKEY
          ORDER BY {order_rest_sql("pls_entities", ["FSCSKEY"], ["PLS_YEAR"])}) AS _rn FROM pls_entities)
 WHERE _rn = 1)"""
