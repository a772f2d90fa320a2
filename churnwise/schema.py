"""The subscriber column contract, stated as plain values.

These lists are the layout of a postpaid subscriber extract and of the silver
and gold tables built from it. Jobs normally read the same contract from the
``column_rules`` table (see :mod:`churnwise.contract`); the constants here are
the default and let SQL checks name the columns statically.
"""

from __future__ import annotations

# Usage and revenue columns delivered as decimal-comma text, parsed to double
# in silver, in silver order.
DECIMAL_COMMA_COLUMNS: tuple[str, ...] = (
    "rev_Mean", "mou_Mean", "totmrc_Mean", "da_Mean", "ovrmou_Mean", "ovrrev_Mean",
    "vceovr_Mean", "datovr_Mean", "roam_Mean", "change_mou", "change_rev",
    "drop_vce_Mean", "drop_dat_Mean", "blck_vce_Mean", "blck_dat_Mean",
    "unan_vce_Mean", "unan_dat_Mean", "plcd_vce_Mean", "plcd_dat_Mean",
    "recv_vce_Mean", "recv_sms_Mean", "comp_vce_Mean", "comp_dat_Mean",
    "custcare_Mean", "ccrndmou_Mean", "cc_mou_Mean", "inonemin_Mean",
    "threeway_Mean", "mou_cvce_Mean", "mou_cdat_Mean", "mou_rvce_Mean",
    "owylis_vce_Mean", "mouowylisv_Mean", "iwylis_vce_Mean", "mouiwylisv_Mean",
    "peak_vce_Mean", "peak_dat_Mean", "mou_peav_Mean", "mou_pead_Mean",
    "opk_vce_Mean", "opk_dat_Mean", "mou_opkv_Mean", "mou_opkd_Mean",
    "drop_blk_Mean", "attempt_Mean", "complete_Mean", "callfwdv_Mean",
    "callwait_Mean", "totrev", "adjrev", "adjmou", "totmou", "avgrev", "avgmou",
    "avgqty", "hnd_price",
)

# Columns kept as delivered, in silver order, with their types.
KEPT_COLUMNS: tuple[tuple[str, str], ...] = (
    ("churn", "int"), ("months", "int"), ("uniqsubs", "int"), ("actvsubs", "int"),
    ("new_cell", "string"), ("crclscod", "string"), ("asl_flag", "string"),
    ("totcalls", "int"), ("adjqty", "int"), ("avg3mou", "int"), ("avg3qty", "int"),
    ("avg3rev", "int"), ("avg6mou", "int"), ("avg6qty", "int"), ("avg6rev", "int"),
    ("prizm_social_one", "string"), ("area", "string"), ("dualband", "string"),
    ("refurb_new", "string"), ("phones", "int"), ("models", "int"),
    ("hnd_webcap", "string"), ("truck", "int"), ("rv", "int"), ("ownrent", "string"),
    ("lor", "int"), ("dwlltype", "string"), ("marital", "string"), ("adults", "int"),
    ("infobase", "string"), ("income", "int"), ("numbcars", "int"),
    ("HHstatin", "string"), ("dwllsize", "string"), ("forgntvl", "int"),
    ("ethnic", "string"), ("kid0_2", "string"), ("kid3_5", "string"),
    ("kid6_10", "string"), ("kid11_15", "string"), ("kid16_17", "string"),
    ("creditcd", "string"), ("eqpdays", "int"), ("Customer_ID", "bigint"),
)

# Columns allowed to stay null in silver; gold fills them with these constants.
# "Unkown" is spelled as the published gold table spells it.
FILL_VALUES: tuple[tuple[str, str], ...] = (
    ("numbcars", "0"),
    ("ownrent", "Unkown"),
    ("dwlltype", "Unknown"),
    ("infobase", "Missing"),
    ("HHstatin", "Missing"),
    ("dwllsize", "Missing"),
    ("lor", "5.0"),
    ("income", "6.0"),
    ("adults", "2"),
    ("prizm_social_one", "S"),
)

# Missing-value flags added to gold, in gold order: flag column, source column.
MISSING_FLAGS: tuple[tuple[str, str], ...] = (
    ("missing_income", "income"),
    ("missing_adults", "adults"),
)

LABEL_COLUMN = "churn"
KEY_COLUMN = "Customer_ID"
SOURCE_FILE_COLUMN = "source_file"
ARRIVAL_COLUMN = "file_modified_at"

# Account that collects subscriber lines the billing system could not resolve.
PLACEHOLDER_ACCOUNT = 3000000000

# The data-quality rule on bronze.
CHURN_RULE_NAME = "null_check_churn"
CHURN_RULE_TEXT = "churn IS NOT NULL"

# Names, comments and quality properties of the refresh tables.
BRONZE_TABLE = "customer_care_churn_bronze"
SILVER_TABLE = "customer_care_churn_silver"
AUDIT_TABLE = "customer_care_churn_metrics"
GOLD_TABLE = "customer_care_churn_gold"
TABLE_COMMENTS: dict[str, str] = {
    BRONZE_TABLE: "Raw data ingested from the source GCS bucket",
    SILVER_TABLE: "Silver data from customer_care_churn_bronze table",
    AUDIT_TABLE: "Audit metrics for customer_care_churn_silver table",
    GOLD_TABLE: "Golden data from customer_care_churn_silver table. Null values fully filled",
}
TABLE_QUALITY: dict[str, str | None] = {
    BRONZE_TABLE: "bronze",
    SILVER_TABLE: "silver",
    AUDIT_TABLE: None,
    GOLD_TABLE: "gold",
}

# CSV landing format of the deliveries.
CSV_OPTIONS: dict[str, str] = {"header": "true", "sep": ";", "escape": '"', "quote": '"'}

ENVIRONMENTS = ("dev", "acc", "prd")
