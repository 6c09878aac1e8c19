"""Declared schemas of the raw tables and the 77-feature scoring record."""

from __future__ import annotations

from pyspark.sql import types as T

# Claim-activity, total and net-amount features of the policy view, in table order.
POLICY_FEATURES: tuple[str, ...] = (
    "outpatient_benefit", "outpatient_benefit_group", "dx_health_services",
    "flag_wellness", "flag_maternity", "flag_claim_month_1", "flag_claim_month_2",
    "flag_claim_month_3", "claims_month_0", "claims_month_1", "claims_month_2",
    "claims_month_7", "claims_month_8", "provider_clinic_share",
    "amount_usd_benefit", "amount_usd_benefit_net", "amount_usd_coinsurance",
    "amount_usd_deductible", "amount_usd_member_share", "amount_usd_billed",
    "amt_net_outpatient", "amt_net_dx_symptoms", "amt_net_dx_injury", "amt_net_dx_other",
    "amt_net_spec_orthopedics", "amt_net_flag_resp_risk", "amt_net_flag_wellness",
    "amt_net_flag_recurrent", "amt_net_flag_maternity", "amt_net_flag_prevention",
    "amt_net_group_outpatient", "amt_net_group_extra_hospital", "amt_net_group_hospital",
    "amt_net_group_other", "amt_net_claim_month_0", "amt_net_claim_month_1",
    "amt_net_claim_month_2", "amt_net_claim_month_4", "amt_net_claim_month_5",
    "amt_net_claim_month_8", "amt_net_provider_other", "amt_net_risk_mild",
    "amt_net_risk_severe", "amt_net_weekday_0", "amt_net_weekday_1", "amt_net_weekday_2",
    "amt_net_weekday_3", "amt_net_weekday_4", "amt_net_weekday_5", "amt_net_month_1",
    "amt_net_month_2", "amt_net_month_3", "amt_net_month_4", "amt_net_month_5",
    "amt_net_month_6", "amt_net_month_8", "amt_net_month_9", "amt_net_month_10",
    "amt_net_provider_clinic", "amt_net_provider_pharmacy", "amt_net_provider_abroad",
    "amt_net_provider_misc",
)

# Demographic and location features of the person view (strings), in table order.
PERSON_STRING_FEATURES: tuple[str, ...] = (
    "marital_status", "education", "sex", "zone_group", "district",
    "socioeconomic_level", "geo_code",
)

# Credit-bureau and income features of the person view (doubles), in table order.
PERSON_NUMERIC_FEATURES: tuple[str, ...] = (
    "credit_line_max", "credit_line_max_12m", "credit_line_max_24m", "loan_balance",
    "cards_6m", "card_balance_6m", "card_balance_12m", "avg_income",
)

PERSON_FEATURES: tuple[str, ...] = PERSON_STRING_FEATURES + PERSON_NUMERIC_FEATURES

# Feature order used wherever a position matters: policy view, then person view.
ALL_FEATURES: tuple[str, ...] = POLICY_FEATURES + PERSON_FEATURES
NUMERIC_FEATURES: tuple[str, ...] = POLICY_FEATURES + PERSON_NUMERIC_FEATURES
STRING_FEATURES: tuple[str, ...] = PERSON_STRING_FEATURES

assert len(POLICY_FEATURES) == 62 and len(PERSON_FEATURES) == 15


def _fields(spec: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in spec])


STR, DATE, TS, DBL, LONG = T.StringType(), T.DateType(), T.TimestampNTZType(), T.DoubleType(), T.LongType()

PRODUCTS = _fields([
    ("product_code", STR), ("family", STR), ("line", STR), ("plan_name", STR), ("launched", DATE),
])

POLICY_SNAPSHOTS = _fields([
    ("period", DATE), ("customer_id", STR), ("policy_id", STR), ("start_date", DATE),
    ("product_code", STR), ("member_type", STR), ("loaded_at", TS),
])

POLICY_FEATURE_TABLE = _fields(
    [("policy_id", STR), ("customer_id", STR), ("feature_date", DATE), ("computed_at", TS)]
    + [(n, DBL) for n in POLICY_FEATURES]
)

PERSON_FEATURE_TABLE = _fields(
    [("customer_id", STR), ("feature_date", DATE), ("ingested_at", TS)]
    + [(n, STR) for n in PERSON_STRING_FEATURES]
    + [(n, DBL) for n in PERSON_NUMERIC_FEATURES]
)

SCORING_REQUESTS = _fields([
    ("message_id", LONG), ("request_id", STR), ("client", STR), ("sent_at", TS),
    ("received_at", TS), ("payload", STR),
])

PRIOR_SCORES = _fields([
    ("event_date", DATE), ("scored_at", TS), ("customer_id", STR), ("policy_id", STR),
    ("model_version", STR), ("target", STR), ("score", DBL),
])

TABLES: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "policy_snapshots": POLICY_SNAPSHOTS,
    "policy_features": POLICY_FEATURE_TABLE,
    "person_features": PERSON_FEATURE_TABLE,
    "scoring_requests": SCORING_REQUESTS,
    "prior_scores": PRIOR_SCORES,
}

# Scoring record as sent by clients: every field read as raw JSON text, so numbers
# sent as strings and codes sent as numbers survive until the typed cast.
