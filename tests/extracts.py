"""Builders for small source tables used in tests. All data is synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallyhouse.model.ledger import LEDGER_AMOUNTS
from tallyhouse.sources.schemas import SOURCE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(7,4)": pa.decimal128(7, 4),
    "decimal(5,2)": pa.decimal128(5, 2),
}
_STRING_PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


def _parse_value(value, dtype):
    if value is not None and dtype.startswith("decimal"):
        return Decimal(str(value))
    return (
        _STRING_PARSERS[dtype](value)
        if dtype in _STRING_PARSERS and isinstance(value, str)
        else value
    )


def make_arrow_table(name, rows):
    """Build a source table from dicts. Omitted columns are null; dates may be ISO strings."""
    assert all(row.keys() <= SOURCE_SCHEMAS[name].keys() for row in rows)
    return pa.table(
        {
            column: pa.array(
                [_parse_value(row.get(column), dtype) for row in rows],
                _ARROW_TYPES[dtype],
            )
            for column, dtype in SOURCE_SCHEMAS[name].items()
        }
    )


def write_extracts(output_dir, **tables):
    """Write the given tables, plus an empty table for every other source, and return the path."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)


def make_posting(day, actual, **columns):
    """Build a posting row for ``day``, given as yyyy-MM-dd."""
    return {"time_sk": day.replace("-", ""), "actual": actual, **columns}


def codes(list_name, first_key, *code_values):
    """Build code list rows with sequential surrogate keys starting at ``first_key``."""
    return [
        {"code_sk": key, "list_name": list_name, "code": code}
        for key, code in enumerate(code_values, first_key)
    ]


_INVALID_DATE_KEYS = [
    *[
        "",
        "-1",
        "19000101",
        "20230229",
        "20231301",
        "2023-04-05",
        "20191231",
        "20270101",
    ],
    *[
        " 2023011",
        "+2023011",
        "202301011",
        "20230101 ",
        "20230101\n",
        "00000101",
        "２０２３０１０１",
    ],
]
_CODES = {
    "company": ["10", "20"],
    "segment": ["1", "10", "2", "2", "", "Ä", "a"],
    "counterparty": [
        *["100", " 6009 ", "+999", "06010", "EXT", "", "9999\t", "12.0", "-7"],
        *["9223372036854775807", "9223372036854775808"],
    ],
    "follow_up": ["907", "907", "900", "907 ", "917"],
    "activity": ["4410", "04410", "1110", "1115", "7510", "7120", "2000"],
    "function": ["NYP", "nyp", "NYPX"],
    "voucher_type": ["LF", "am", "AT", "Ye", "YEM", "YE "],
    "kind": ["1"],
    "vat_code": ["V25", "V6", "V0"],
    "vat_system": ["A"],
    "customer": ["1", "1", "", " "],
    "property": ["P1", "p1", "P1", "P2", "P3", "P3 "],
}
_REPORT_LAYOUT = [
    *[
        ("Revenue", 1, 0),
        ("Operations", 2, 0),
        ("Maintenance", 3, None),
        ("MAINTENANCE", 8, 0),
    ],
    *[
        ("Gross", 4, 1),
        ("Beside gross", 4, 0),
        ("Depreciation", 5, 0),
        ("Administration", 6, 2),
    ],
    *[
        ("Result", 7, 1),
        ("Finance", 8, 0),
        ("Unplaced", None, 0),
        ("Loose total", None, 1),
    ],
    (None, 9, 1),
]


class _EdgeCaseGenerator:
    """Generates random rows from small pools of edge-case values to cover many combinations."""

    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, pool, null_rate=0.06):
        """Sample a value or None. The first value is the hot key and gets about a third of rows."""
        draw = self.random.random()
        return (
            None
            if draw < null_rate
            else pool[0] if draw < 0.35 else self.random.choice(pool)
        )

    def rows(self, count, **pools):
        return [
            {name: self.pick(pool) for name, pool in pools.items()}
            for _ in range(count)
        ]

    def facts(self, table, count, pools):
        rows = self.rows(
            count,
            **{name: pools[name] for name in SOURCE_SCHEMAS[table] if name in pools},
        )
        return rows + self.random.choices(rows, k=count // 8)

    def members(self, key, count, **pools):
        return [
            {key: surrogate_key, **row}
            for surrogate_key, row in enumerate(self.rows(count, **pools), 1)
        ]

    def days(self, count):
        month_starts = [
            date(year, month, 1)
            for year in range(2020, 2028)
            for month in (1, 3, 5, 9, 10)
        ]
        offsets = [-2, -1, -1, 0, 0, 1, 10, 14, 15]
        choice = self.random.choice
        return [choice(month_starts) + timedelta(choice(offsets)) for _ in range(count)]


def _generate_code_lists(generator):
    flag_pools = dict.fromkeys(
        ("flag_mgmt", "flag_ext", "flag_cc", "flag_au", "flag_ops"), [1, 1, 1, 2]
    )
    pools = {
        "name": ["One", "one", "Två"],
        "group_code": ["1", "2", "3", "917", " 1", ""],
        "group_name": ["North", "north", "South"],
        "is_current": [1, 1, 0, 2],
        "vat_percent": [25, 6, 0, -50],
    }
    rows = [
        {
            "list_name": list_name,
            "code": code,
            **generator.rows(1, **pools, **flag_pools)[0],
        }
        for list_name, code_values in _CODES.items()
        for code in [*code_values, None]
    ]
    rows += [
        {
            "list_name": "statement_line",
            "name": name,
            "row_index": row_index,
            "is_subtotal": is_subtotal,
        }
        for name, row_index, is_subtotal in _REPORT_LAYOUT
    ]
    return [{"code_sk": key, **row} for key, row in enumerate(rows, 100)]


def _generate_dimensions(generator):
    flag_values = [1, 1, 1, 2, 0]
    return {
        "code_lists": _generate_code_lists(generator),
        "accounts": generator.members(
            "account_sk",
            30,
            account_no=[
                4921,
                3011,
                3541,
                3871,
                4210,
                4513,
                4798,
                6399,
                7699,
                7700,
                7998,
                1110,
            ],
            account2_no=[4513, 3010],
            account_name=["Rent", "Repairs"],
            account_type=["result", "RESULT", "balance", "Balance", "result "],
            pnl_group=[
                "maintenance",
                " Revenue",
                "?",
                *(name for name, _, _ in _REPORT_LAYOUT),
            ],
            level1_name=[
                "UTGIFTER/KOSTNADER FÖR PERSONAL",
                "Utgifter/kostnader for personal",
                "Övriga externa rörelseutgifter/kostnader",
            ],
            owner_account=["30", "40"],
            **{f"level{level}_id": [0, 5, 10] for level in range(1, 6)},
            **{f"balance{level}_name": ["Assets", "assets"] for level in range(1, 5)},
            **dict.fromkeys(
                ("flag_mgmt", "flag_ext", "flag_cc", "flag_au"), flag_values
            ),
        ),
        "cost_centres": generator.members(
            "cost_centre_sk",
            10,
            cost_centre_no=["2990", "2998", "2998", "2100", "1100", " 2998"],
            label=["1100 Finance", "Head office", ""],
            adm_op_id=["10", "20", "010"],
            property_no=["p1", "P2", "P3", "P9"],
            flag_mgmt=flag_values,
            flag_ext=flag_values,
        ),
        "projects": generator.members(
            "project_sk",
            16,
            project_no=list("AaBCDEFGH"),
            main_project_no=[*"abcdefgh", "?", None, None],
            unit_code=["NY", "ny", "OM", "UH", "FV"],
            approved_amount=[500, 0, -20, 10**9],
            final_inspection=["2020-02-29", "2020-09-15", "2025-09-16"],
            flag_mgmt=flag_values,
            flag_ext=flag_values,
        ),
    }


def generate_edge_case_tables(seed):
    """Generate all sources with nulls, duplicates, hot keys, unmatched keys and boundary values."""
    generator = _EdgeCaseGenerator(seed)
    tables = _generate_dimensions(generator)
    days = generator.days(40)
    amounts = [
        100,
        -100,
        0,
        "0.50",
        "-0.49",
        "33.33",
        "1234567.50",
        "-2500.10",
        "999999999999.99",
    ]
    case_numbers = [
        "WO-1",
        "wo-1",
        "WO-2",
        "WO-3",
        "Å-4",
        "å-4",
        "",
        "WO-1 ",
        *map(str, range(20)),
    ]
    timestamps = [
        *["2025-06-11", "2025-06-10 23:59:59.999999", "2025-07-01", "2025-08-31 23:00"],
        *["2025-09-20", "2020-01-11", "2024-03-31 02:30:00.75", "2018-11-04 00:30"],
    ]
    pools = {
        **dict.fromkeys([*LEDGER_AMOUNTS, "area_m2"], amounts),
        # Key 100 exists, but only in the company code list.
        **{
            f"{name}_sk": [
                r["code_sk"] for r in tables["code_lists"] if r["list_name"] == name
            ]
            + [-1, 100]
            for name in _CODES
        },
        "account_sk": range(1, 33),
        "cost_centre_sk": range(1, 12),
        "project_sk": range(1, 18),
        "supplier_sk": range(-2, 40),
        "voucher_no": [7, -3, 2**63 - 1, -(2**63), *range(0, 6_000_000, 9_000)],
        "sequence_no": [1, 2, 3, 0, -1, 64, 65],
        "time_sk": [f"{day:%Y%m%d}" for day in days * 3] + _INVALID_DATE_KEYS,
        "posting_ts": [*timestamps, "0001-01-01", "9999-12-31 23:59:59"],
        "posting_period": [202413, 202001],
        "created": timestamps,
        "voucher_text": [
            *case_numbers,
            "två\nrader",
            "🏠 hyra",
            "it's ${odd}",
            "x " * 2000,
        ],
        "flat_code": ["A1", "a1", ""],
        "case_no": case_numbers,
        "line_no": [1, 2],
        "frozen_on": ["2025-08-31", "2025-07-31", "2025-01-31", "2020-02-29"],
        "order_status": ["done", "Done", "cancelled", "Öppen"],
        "budget_version": ["V1", "v1", "V2", "v2 ", ""],
        "employee_no": range(25),
        "employment_rate": [100, 50, "75.55", 0, -10, "999.99"],
        "fte": [1, "0.3333", 0],
        "fte_date": days,
        "cost_centre_no": ["2990", "2998", "unknown"],
        **dict.fromkeys(("hire_date", "valid_from"), [*days, date.min]),
        **dict.fromkeys(("leave_date", "valid_to"), [date.max, *days]),
    }
    int_date_keys = [int(f"{day:%Y%m%d}") for day in days] + [
        -1,
        0,
        202301,
        20230231,
        19000101,
    ]
    edge_case_floats = [100.5, float("nan"), float("inf"), 2.0**63, -0.0, 1e30]
    float_key_pools = {
        key: [*map(float, pools[key]), *edge_case_floats]
        for key in ("company_sk", "follow_up_sk", "function_sk")
    }
    return tables | {
        "postings": generator.facts("postings", 2500, pools),
        "budget_lines": generator.facts(
            "budget_lines", 800, pools | {"time_sk": int_date_keys}
        ),
        "opening_balances": generator.facts("opening_balances", 200, pools),
        "order_list": generator.facts("order_list", 150, pools | float_key_pools),
        "floor_areas": generator.facts("floor_areas", 400, pools),
        "employments": generator.facts("employments", 60, pools),
        "work_schedules": generator.facts("work_schedules", 150, pools),
        "fte_facts": generator.facts("fte_facts", 400, pools),
        "suppliers": generator.members(
            "supplier_sk", 30, supplier_no=["S1", "s1", "", " S2", "S3"]
        ),
        "project_details": generator.members(
            "project_sk",
            18,
            manager=["Vacant", "vacant", "Kim"],
            phase=["Design", "Build"],
            phase_order=[1, 2, -1],
            contractor_sk=[-2, 1, 99],
            planned_end=["2020-02-29", "2025-09-14", "2025-09-15", date.max],
        )[2:],
        "maintenance_rules": [
            rule | {"report": ("segment", "development")[i % 2], "line_no": i % 5}
            for i, rule in enumerate(
                generator.members(
                    "rule_sk",
                    16,
                    line_name=["Repairs", "Tenant's choice"],
                    account_from=[None, 0, 4513, 7000],
                    account_to=[None, 4513, 4921],
                    unit_code=[None, "ny", "OM", "NY ", ""],
                    follow_up_code=[None, "907", "900"],
                )
            )
        ],
    }
