"""Schemas of the input tables."""

from collections.abc import Iterable, Mapping, Sequence

Schema = Mapping[str, str]

_SERIES_DAY_SCHEMA = {"date": "date", "store_nbr": "bigint", "family": "string"}

TABLE_SCHEMAS: dict[str, Schema] = {
    "sales_history": {
        "id": "bigint",
        **_SERIES_DAY_SCHEMA,
        "sales": "double",
        "onpromotion": "int",
    },
    "sales_horizon": {"id": "bigint", **_SERIES_DAY_SCHEMA, "onpromotion": "int"},
    "stores": {
        "store_nbr": "bigint",
        "city": "string",
        "state": "string",
        "type": "string",
        "cluster": "int",
    },
    "store_transactions": {
        "date": "date",
        "store_nbr": "bigint",
        "transactions": "int",
    },
    "oil_prices": {"date": "date", "dcoilwtico": "double"},
    "holidays_events": {
        "date": "date",
        "type": "string",
        "locale": "string",
        "locale_name": "string",
        "description": "string",
        "transferred": "boolean",
    },
    "past_forecasts": {
        "forecaster": "string",
        **_SERIES_DAY_SCHEMA,
        "sales": "double",
        "pred_sales": "double",
    },
    "sales_updates": {
        "update_id": "bigint",
        "received_at": "timestamp_ntz",
        **_SERIES_DAY_SCHEMA,
        "sales": "double",
        "onpromotion": "int",
        "withdrawn": "boolean",
    },
    "upload_lines": {"file_id": "bigint", "line_nbr": "int", "line_text": "string"},
}

# Tables included in each data delivery; the others come from feeds and planning tools.
DELIVERY_TABLES = (
    "sales_history",
    "sales_horizon",
    "stores",
    "store_transactions",
    "oil_prices",
    "holidays_events",
)


def as_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_columns(
    path: str, actual_columns: Sequence[str], wanted: Iterable[str]
) -> None:
    """Raise ValueError if the table at ``path`` is missing any column in ``wanted``."""
    if missing := [name for name in wanted if name not in actual_columns]:
        raise ValueError(
            f"{path} lacks the columns {missing}; it has {list(actual_columns)}."
        )
