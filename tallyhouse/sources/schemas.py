"""Source schemas, declared as ordered mappings from column name to Spark type."""

from collections.abc import Mapping

Schema = Mapping[str, str]

AMOUNT_TYPE = "decimal(18,2)"


def declare_columns(spark_type: str, names: str) -> dict[str, str]:
    """Map each whitespace-separated column name to the given Spark type."""
    return dict.fromkeys(names.split(), spark_type)


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {spark_type}" for name, spark_type in schema.items())


LEDGER_KEYS = declare_columns(
    "bigint",
    """company_sk account_sk cost_centre_sk project_sk segment_sk counterparty_sk follow_up_sk
    activity_sk function_sk voucher_type_sk kind_sk vat_code_sk vat_system_sk supplier_sk
    customer_sk""",
)
POSTING_AMOUNTS = declare_columns(
    AMOUNT_TYPE,
    "actual amount_t0 amount_t1 amount_t2 amount_proj_orig amount_proj_current",
)
BUDGET_AMOUNTS = declare_columns(AMOUNT_TYPE, "budget_t0 budget_t1 budget_t2")

# Primary key of each dimension. These are the only columns that must be non-null and unique.
DIMENSION_KEYS = {
    "accounts": "account_sk",
    "cost_centres": "cost_centre_sk",
    "projects": "project_sk",
    "code_lists": "code_sk",
    "suppliers": "supplier_sk",
    "project_details": "project_sk",
    "maintenance_rules": "rule_sk",
}

# For each source that grows over time, a column that range-partitions it with little skew.
JDBC_PARTITION_COLUMNS = {
    "postings": "voucher_no",
    "budget_lines": "cost_centre_sk",
    "opening_balances": "cost_centre_sk",
    "order_list": "posting_date",
    "floor_areas": "cost_centre_sk",
    "cost_centres": "cost_centre_sk",
    "projects": "project_sk",
    "project_details": "project_sk",
    "suppliers": "supplier_sk",
    "employments": "employee_no",
    "work_schedules": "employee_no",
    "fte_facts": "employee_no",
}

SOURCE_SCHEMAS: Mapping[str, Schema] = {
    "postings": {
        **declare_columns("bigint", "voucher_no sequence_no"),
        "time_sk": "string",
        "posting_ts": "timestamp_ntz",
        "posting_period": "bigint",
        "transaction_date": "date",
        "created": "timestamp_ntz",
        **LEDGER_KEYS,
        **POSTING_AMOUNTS,
        **declare_columns("string", "voucher_text flat_code web_url"),
    },
    "budget_lines": {
        **declare_columns("bigint", "voucher_no sequence_no time_sk"),
        "posting_ts": "timestamp_ntz",
        "transaction_date": "date",
        "created": "timestamp_ntz",
        **LEDGER_KEYS,
        **BUDGET_AMOUNTS,
        **declare_columns(AMOUNT_TYPE, "budget budget_proj_orig budget_proj_current"),
        **declare_columns("string", "budget_version voucher_text flat_code"),
    },
    "opening_balances": {
        **declare_columns("bigint", "account_sk company_sk cost_centre_sk"),
        "time_sk": "string",
        "posting_ts": "timestamp_ntz",
        "opening_balance": AMOUNT_TYPE,
    },
    "order_list": {
        "case_no": "string",
        "line_no": "bigint",
        "frozen_on": "date",
        "time_sk": "string",
        "posting_date": "date",
        **declare_columns(
            "bigint", "account_sk cost_centre_sk project_sk segment_sk supplier_sk"
        ),
        **declare_columns("double", "company_sk follow_up_sk function_sk"),
        **declare_columns("string", "follow_up_text description order_status"),
        **declare_columns(AMOUNT_TYPE, "amount_orig match_dw match_erp"),
    },
    "floor_areas": {
        **declare_columns("bigint", "cost_centre_sk segment_sk"),
        "time_sk": "string",
        "area_m2": "decimal(18,2)",
    },
    "accounts": {
        **declare_columns("bigint", "account_sk account_no account2_no"),
        **declare_columns(
            "string", "account_name account_type pnl_group owner_account"
        ),
        **declare_columns(
            "bigint", "level1_id level2_id level3_id level4_id level5_id"
        ),
        **declare_columns(
            "string", "level1_name level2_name level3_name level4_name level5_name"
        ),
        **declare_columns(
            "string", "balance1_name balance2_name balance3_name balance4_name"
        ),
        **declare_columns("bigint", "flag_mgmt flag_ext flag_cc flag_au"),
    },
    "cost_centres": {
        "cost_centre_sk": "bigint",
        **declare_columns("string", "cost_centre_no label adm_op_id property_no"),
        **declare_columns("bigint", "flag_mgmt flag_ext"),
    },
    "projects": {
        "project_sk": "bigint",
        **declare_columns(
            "string", "project_no project_name unit_code project_status main_project_no"
        ),
        **declare_columns("bigint", "start_period end_period"),
        "approved_amount": AMOUNT_TYPE,
        "final_inspection": "date",
        **declare_columns("bigint", "flag_mgmt flag_ext"),
    },
    "project_details": {
        **declare_columns("bigint", "project_sk phase_order contractor_sk"),
        **declare_columns("string", "manager project_type phase"),
        **declare_columns("date", "planned_start planned_end"),
    },
    "suppliers": {
        "supplier_sk": "bigint",
        **declare_columns("string", "supplier_no supplier_name"),
    },
    "maintenance_rules": {
        **declare_columns("bigint", "rule_sk line_no account_from account_to"),
        **declare_columns("string", "report line_name unit_code follow_up_code"),
    },
    "code_lists": {
        "code_sk": "bigint",
        **declare_columns("string", "list_name code name group_code group_name"),
        **declare_columns("bigint", "flag_mgmt flag_ext flag_cc flag_au flag_ops"),
        **declare_columns("bigint", "row_index is_subtotal is_current vat_percent"),
        **declare_columns("timestamp_ntz", "created modified"),
    },
    "employments": {
        "employee_no": "bigint",
        **declare_columns("date", "hire_date leave_date"),
    },
    "work_schedules": {
        "employee_no": "bigint",
        **declare_columns("date", "valid_from valid_to"),
        "employment_rate": "decimal(5,2)",
    },
    "fte_facts": {
        **declare_columns("bigint", "employee_sk employee_no"),
        "fte_date": "date",
        "cost_centre_no": "string",
        "fte": "decimal(7,4)",
        **declare_columns("date", "contract_from contract_to"),
        **declare_columns("string", "employment_form source_system"),
    },
}
