"""Declared schemas of the landed tables.

Every reader passes one of these, so no schema is inferred and a column that
is absent from some yearly file reads as null instead of failing the scan.
Money, speeds, discounts and coordinates of the funding extract arrive as
text and are validated and parsed later (see ``shelfnet.functions.parse``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COMMITMENTS = _struct(
    ("ros_entity_number", L),
    ("ros_entity_name", S),
    ("ros_entity_type", S),
    ("ros_subtype", S),
    ("ros_physical_address", S),
    ("ros_physical_city", S),
    ("ros_physical_state", S),
    ("ros_physical_zipcode", S),
    ("ros_latitude", S),
    ("ros_longitude", S),
    ("ros_urban_rural_status", S),
    ("ros_square_footage", D),
    ("billed_entity_number", L),
    ("organization_name", S),
    ("organization_entity_type_name", S),
    ("org_state", S),
    ("funding_year", I),
    ("application_number", L),
    ("funding_request_number", L),
    ("form_471_line_item_number", S),
    ("form_471_frn_status_name", S),
    ("chosen_category_of_service", S),
    ("form_471_service_type_name", S),
    ("form_471_function_name", S),
    ("form_471_product_name", S),
    ("form_471_frn_fiber_type_name", S),
    ("download_speed", S),
    ("form_471_download_speed_unit_name", S),
    ("upload_speed", S),
    ("form_471_upload_speed_unit_name", S),
    ("monthly_recurring_unit_eligible_costs", S),
    ("monthly_quantity", S),
    ("months_of_service", S),
    ("total_eligible_one_time_costs", S),
    ("pre_discount_extended_eligible_line_item_costs", S),
    ("post_discount_extended_eligible_line_item_costs", S),
    ("dis_pct", S),
    ("original_allocation", S),
    ("qty_allocation", S),
    ("spin_name", S),
    ("spin_number", L),
    ("last_modified", TS),
)

DISBURSEMENTS = _struct(
    ("funding_request_number", L),
    ("funding_year", I),
    ("form_471_frn_status_name", S),
    ("form_version", S),
    ("funding_commitment_request", S),
    ("total_authorized_disbursement", S),
    ("last_modified", TS),
)

LINE_PURPOSES = _struct(
    ("application_number", L),
    ("form_471_line_item_number", S),
    ("funding_year", I),
    ("form_471_purpose_name", S),
    ("form_version", S),
    ("connection_directly_school", S),
    ("connection_supports_service", S),
    ("connection_used_by", S),
)

PLS_OUTLETS = _struct(
    ("FSCSKEY", S),
    ("FSCS_SEQ", I),
    ("LIBID", S),
    ("LIBNAME", S),
    ("ADDRESS", S),
    ("CITY", S),
    ("STABR", S),
    ("ZIP", S),
    ("ZIP4", S),
    ("CNTY", S),
    ("PHONE", S),
    ("C_OUT_TY", S),
    ("C_FSCS", S),
    ("LATITUDE", D),
    ("LONGITUD", D),
    ("LOCALE", I),
    ("CDCODE", D),
    ("CENTRACT", S),
    ("GEOSCORE", D),
    ("SQ_FEET", D),
    ("STATSTRU", I),
    ("PLS_YEAR", I),
)

PLS_ENTITIES = _struct(
    ("FSCSKEY", S),
    ("LIBID", S),
    ("LIBNAME", S),
    ("ADDRESS", S),
    ("CITY", S),
    ("STABR", S),
    ("ZIP", S),
    ("PHONE", S),
    ("C_ADMIN", S),
    ("LOCALE_ADD", I),
    ("CDCODE", D),
    ("POPU_LSA", L),
    ("PLS_YEAR", I),
)

MATCHES = _struct(
    ("ros_entity_number", L),
    ("ros_physical_state", S),
    ("FSCSKEY", S),
    ("FSCS_SEQ", I),
)

C2_BUDGETS = _struct(
    ("billed_entity_number", L),
    ("billed_entity_name", S),
    ("applicant_type", S),
    ("state", S),
    ("c2_budget_cycle", S),
    ("c2_budget", S),
    ("funded_c2_budget_amount", S),
    ("pending_c2_budget_amount", S),
    ("available_c2_budget_amount", S),
)

STATE_POPULATION = _struct(
    ("STABR", S),
    ("year", I),
    ("value", L),
)

RECIPIENT_DISTRICTS = _struct(
    ("ros_entity_number", L),
    ("funding_year", I),
    ("ros_congressional_district", S),
)

MATCH_EXCLUSIONS = T.StructType([
    T.StructField("ros_entity_number", T.LongType()),
    T.StructField("reason", T.StringType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "commitments": COMMITMENTS,
    "disbursements": DISBURSEMENTS,
    "line_purposes": LINE_PURPOSES,
    "pls_outlets": PLS_OUTLETS,
    "pls_entities": PLS_ENTITIES,
    "prior_matches": MATCHES,
    "hand_matches": MATCHES,
    "c2_budgets": C2_BUDGETS,
    "state_population": STATE_POPULATION,
    "recipient_districts": RECIPIENT_DISTRICTS,
    "match_exclusions": MATCH_EXCLUSIONS,
}
