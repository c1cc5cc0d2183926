"""Declared schemas of the operational extracts and typed scans of them.

Schemas are declared, never inferred, so an empty or all-null extract keeps its types.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_ADDRESS = (
    "array<struct<address_id: bigint, kind: string, street: string, number: string, "
    "complement: string, district: string, city: string, state: string, postcode: string, "
    "is_primary: boolean>>"
)

SCHEMAS_DDL: dict[str, str] = {
    "quotes": (
        "id bigint, rv bigint, load_id string, quote_number int, branch_id smallint, "
        "customer_id bigint, type_id smallint, stage_id smallint, channel_id smallint, "
        "partner_id bigint, seller_id bigint, designer_id bigint, supervisor_id bigint, "
        "parent_quote_id bigint, notes string, created_at timestamp_ntz, created_by string, "
        "closed_at timestamp_ntz, closed_by string, loss_reason_id smallint, "
        "cancelled_at timestamp_ntz, cancelled_by string, gross_total decimal(14,2), "
        "discount_total decimal(14,2), discount_pct decimal(5,2), net_total decimal(14,2), "
        "seller_rate decimal(5,2), seller_commission decimal(14,2), partner_rate decimal(5,2), "
        "partner_commission decimal(14,2), designer_rate decimal(5,2), "
        "designer_commission decimal(14,2), payment_method_id smallint, plan_id smallint, "
        "delivery_due date, special_order boolean, warranty boolean, updated_at timestamp_ntz"
    ),
    "quote_lines": (
        "id bigint, quote_id bigint, room_id smallint, catalog_item_id bigint, "
        "description string, quantity decimal(12,3), unit_price decimal(14,2), "
        "line_total decimal(14,2), line_cost decimal(14,2), line_no smallint, "
        "created_at timestamp_ntz, created_by string, cancelled_at timestamp_ntz, "
        "pays_commission boolean, rv bigint"
    ),
    "stage_trail": (
        "id bigint, quote_id bigint, stage_id smallint, entered_at timestamp_ntz, "
        "left_at timestamp_ntz, user_name string, rv bigint"
    ),
    "quote_steps": (
        "id bigint, quote_id bigint, step_type_id smallint, created_at timestamp_ntz, "
        "created_by string, due_on date, finished_at timestamp_ntz, finished_by string, "
        "cancelled_at timestamp_ntz, cancelled_by string, is_manual boolean, "
        "finished_manually boolean"
    ),
    "follow_ups": (
        "id bigint, quote_id bigint, user_id bigint, contacted_at timestamp_ntz, "
        "contact_type string, note string, next_contact_on date"
    ),
    "quote_audit": (
        "id bigint, quote_id bigint, field string, old_value string, new_value string, "
        "changed_by string, changed_at timestamp_ntz"
    ),
    "receivables": (
        "id bigint, quote_id bigint, issued_on date, total decimal(14,2), "
        "installment_count smallint, payment_method_id smallint, plan_id smallint, "
        "user_name string, cancelled_on date, cancel_reason string, rv bigint"
    ),
    "installments": (
        "id bigint, receivable_id bigint, number smallint, due_on date, amount decimal(14,2), "
        "is_paid boolean, document string, cancelled_on date, rv bigint"
    ),
    "payments": (
        "id bigint, installment_id bigint, paid_on date, amount decimal(14,2), "
        "interest decimal(14,2), discount decimal(14,2), payment_method_id smallint, "
        "user_name string"
    ),
    "commissions": (
        "id bigint, quote_id bigint, kind string, user_id bigint, partner_id bigint, "
        "rate decimal(5,2), base decimal(14,2), amount decimal(14,2), accrual_month string, "
        "calculated_on date, paid_on date, is_paid boolean"
    ),
    "site_surveys": (
        "id bigint, quote_id bigint, surveyor_id bigint, scheduled_at timestamp_ntz, "
        "done_at timestamp_ntz, is_repeat boolean, note string, rv bigint"
    ),
    "installations": (
        "id bigint, quote_id bigint, installer_id bigint, planned_on date, started_on date, "
        "finished_on date, has_problem boolean, problem_note string, approved boolean, "
        "approved_on date, rv bigint"
    ),
    "customer_accounts": (
        "id bigint, person_type string, name string, trade_name string, tax_id string, "
        "email string, phone string, birth_date date, channel_id smallint, "
        "referrer_customer_id bigint, referrer_partner_id bigint, branch_id smallint, "
        "created_at timestamp_ntz, created_by string, active boolean, "
        f"addresses {_ADDRESS}, rv bigint"
    ),
    "registry": (
        "kind string, id bigint, code string, name string, group_name string, "
        "parent_id bigint, sort_order smallint, rate decimal(5,2), limit_days smallint, "
        "ref_price decimal(14,2), ref_cost decimal(14,2), started_on date, ended_on date, "
        "flag boolean, active boolean"
    ),
}

TABLE_NAMES = tuple(SCHEMAS_DDL)


def column_names(name: str) -> list[str]:
    """Column names of an extract in declared order (no Spark session needed)."""
    names, depth, token = [], 0, ""
    for ch in SCHEMAS_DDL[name] + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            names.append(token.strip().split(" ")[0])
            token = ""
        else:
            token += ch
    return names


def schema_of(name: str) -> StructType:
    """Declared StructType of an extract."""
    return StructType.fromDDL(SCHEMAS_DDL[name])


def table_path(base: str, name: str) -> str:
    """Location of an extract under a data folder (``<base>/<name>.parquet``)."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Typed scan of one extract under its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(base, name))


@dataclass
class Tables:
    """Lazy typed scans of the extracts in one data folder, read on first use."""

    #: Whether every key has one row only, its current one.
    current_only = False

    spark: SparkSession
    base: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS_DDL:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)
