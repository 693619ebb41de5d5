"""Column names and declared schemas of the underwriting tables."""

ROW_ID = "row_no"
SEED = 42
MISSING_TOKEN = "Missing"

N_CLASSES = 10
RISK_CLASSES = tuple(range(1, N_CLASSES + 1))
RAW_TARGET = "risk_score"
RISK_TARGET = "target_risk_class"
SCORE_FIELD = "risk_class_score"

# The risk archive's feature columns, named by position, and the date and categorical subsets.
RISK_FEATURES = ("col", *(f"col_{number}" for number in range(1, 52)))
RISK_DATES = ("col_16", "col_34")
RISK_CATEGORIES = tuple(
    f"col_{number}"
    for number in (2, 4, 5, 7, 8, 9, 22, 23, 24, 26, 28, 30, 31, 32, 33, 35, 39, 44)
)
COVERAGE_FEATURE = "col_44"

CHURN_LABEL = "churn_status"
POLICY_KEY = ("customer_id", "last_expiration_date")
CUSTOMER_FIELD = "Customer_ID"

# Policy field names as they appear in JSON requests; tables use the same names in lower case.
POLICY_NUMBER_FIELDS = (
    "Years_With_Company",
    "Total_Premium_Paid",
    "Renewal_Count",
    "Avg_Claim_Amount",
    "Claim_Count",
)
POLICY_DATE_FIELDS = (
    "First_Policy_Date_Gre",
    "Last_Renewal_Date_Gre",
    "Last_Expiration_Date",
)
POLICY_NUMBERS = tuple(name.lower() for name in POLICY_NUMBER_FIELDS)
POLICY_DATES = tuple(name.lower() for name in POLICY_DATE_FIELDS)
DAY_COUNTS = (
    "days_since_first_policy",
    "days_since_last_renewal",
    "days_to_expiration",
)
CHURN_FEATURES = POLICY_NUMBERS + DAY_COUNTS

# Fallback reference date for day counts when there is no expiration date.
AS_OF = "2026-04-01"

# The data columns of the raw underwriting export, in file order.
EXPORT_COLUMNS = tuple("""
    sum_insured premium agency form_version building_age province town floor_area occupancy construction
    roof floors units premium_copy building_value contents_value stock_value machinery_value issue_date
    station_km hydrant_m extinguishers staff power_kw heating wiring alarm prior_claims sprinkler prior_loss
    ownership deductible_pct channel legacy_flag payment_plan neighbour storage inspected_at plot_ref
    term_days discount_pct surcharge_pct holder_type instalments quake_zone flood_zone fuel_litres coverage
    exits old_flood_zone shifts guarded basements humidity_pct rate_per_mille years_insured surveyor_note
    risk_score
    """.split())

SCHEMAS = {
    "risk_export": ", ".join(
        [f"{ROW_ID} bigint", *(f"{name} string" for name in EXPORT_COLUMNS)]
    ),
    "case_requests": "request_id bigint, case_id bigint, kind string, sent_at timestamp_ntz, body string",
    "scorer_messages": "message_id bigint, case_id bigint, kind string, sent_at timestamp_ntz, body string",
    "voter_scores": (
        "case_id bigint, model_no int, split string, true_class int, probs array<double>, "
        "scored_at timestamp_ntz"
    ),
    "churn_scores": "row_no bigint, customer_id bigint, p_churn double, top_reasons string, churn_status int",
    "chat_examples": "example_id bigint, messages array<struct<role: string, content: string>>",
    "advisor_replies": (
        "reply_id bigint, case_id bigint, model string, finished_at timestamp_ntz, finish_reason string, "
        "token_count int, seconds double, reply string"
    ),
}
