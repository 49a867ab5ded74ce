"""Expected schemas of the input tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_BIGINT = LongType()
_BOOLEAN = BooleanType()
_DATE = DateType()
_DOUBLE = DoubleType()
_INT = IntegerType()
_LOCAL_TIME = TimestampNTZType()
_STRING = StringType()

# Partition column used when loading the occupancy fact table: each row's month, truncated to its first day.
CALENDAR_MONTH = "calendar_month"


class SchemaError(ValueError):
    """Raised when an expected column is missing or has the wrong data type."""


def struct_of(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def require_columns(
    source_name: str, actual_columns: list[str], schema: StructType
) -> None:
    """Raise :class:`SchemaError` if any column in ``schema`` is missing from ``actual_columns``."""
    missing = [name for name in schema.names if name not in actual_columns]
    if missing:
        raise SchemaError(f"{source_name} lacks the columns: {', '.join(missing)}")


SCHEMAS = {
    "bom_eom_occ_cap": struct_of(
        month=_DATE,
        location_uuid=_STRING,
        account_uuid=_STRING,
        reservable_uuid=_STRING,
        capacity=_INT,
        desk_occ=_INT,
        non_hotdesk_capacity=_INT,
        non_hotdesk_occ=_INT,
        bom_or_eom=_STRING,
    ),
    "snapshot_desks": struct_of(
        month=_DATE, location_uuid=_STRING, reservable_uuid=_STRING, capacity=_INT
    ),
    "snapshot_occupied_desks": struct_of(
        month=_DATE,
        location_uuid=_STRING,
        reservable_uuid=_STRING,
        account_uuid=_STRING,
        organization_uuid=_STRING,
        real_capacity=_INT,
    ),
    "monthly_churn": struct_of(month=_DATE, location_uuid=_STRING, real_capacity=_INT),
    "desk_transactions": struct_of(
        transaction_id=_BIGINT,
        date_reserved_local=_LOCAL_TIME,
        account_uuid=_STRING,
        account_name=_STRING,
        location_uuid=_STRING,
        action_type=_STRING,
        transfer_type=_STRING,
        desks_changed=_INT,
        loaded_at=_LOCAL_TIME,
    ),
    "dim_location": struct_of(
        location_uuid=_STRING, region=_STRING, is_joint_venture=_BOOLEAN
    ),
    "dim_account": struct_of(account_uuid=_STRING, organization_uuid=_STRING),
    "occupancy_targets": struct_of(
        month_start_date=_DATE, region_name=_STRING, members_target_amt=_DOUBLE
    ),
    "desk_sales_goals": struct_of(
        id=_BIGINT,
        select_grouping=_STRING,
        user_selection=_STRING,
        month=_DATE,
        goal=_DOUBLE,
    ),
    "override_sheet": struct_of(
        row_no=_BIGINT,
        uuid=_STRING,
        name=_STRING,
        parent_domain=_STRING,
        decided_by=_STRING,
    ),
    "organization_overrides": struct_of(
        company_uuid=_STRING,
        organization_uuid=_STRING,
        parent_domain=_STRING,
        decided_by=_STRING,
    ),
    "company_payloads": struct_of(domain=_STRING, payload=_STRING),
    "override_reviews": struct_of(
        review_id=_BIGINT, row_no=_BIGINT, reviewed_by=_STRING, verdict=_STRING
    ),
}
