"""Column expressions for trade documents: index route, document id, JSON body."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tradewind import schemas
from tradewind.functions import timestamps

JSON_OPTIONS = {"ignoreNullFields": "false"}


def index_route(sector: Column) -> Column:
    """Target index by sector: exact 'Finance' or 'Technology' go to the
    tech-and-finance index, everything else (a null sector included) to the other."""
    return F.when(
        sector.isin(*schemas.TECH_FINANCE_SECTORS), F.lit(schemas.TECH_FINANCE_INDEX)
    ).otherwise(F.lit(schemas.OTHER_INDEX))


def document_id(customer_id: Column, symbol: Column, ts_ntz: Column) -> Column:
    """``{customer}-{symbol}-{seconds}``, the seconds of the local time read as UTC.

    Trades of one customer and symbol within the same second share an id and
    so overwrite each other.  Null when any part is null.
    """
    return F.concat(
        customer_id, F.lit("-"), symbol, F.lit("-"), timestamps.id_epoch(ts_ntz).cast("string")
    )


def trade_document(df_cols: dict[str, Column] | None = None) -> Column:
    """Compact JSON document of a trade, keys in record order with wire names.

    Nulls are written as JSON null; the time is the document text form.
    """
    c = df_cols or {name: F.col(name) for name in schemas.TRADE_COLUMNS}
    fields = []
    for name, wire, _ in schemas.TRADE_WIRE_FIELDS:
        value = c[name]
        if name == "transaction_timestamp":
            value = timestamps.document_text(value)
        fields.append(value.alias(wire))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def service_document() -> Column:
    """:func:`trade_document` as an index service takes it: a price that isn't a finite number becomes null."""
    price = F.col("share_price")
    cols = {name: F.col(name) for name in schemas.TRADE_COLUMNS}
    return trade_document(cols | {"share_price": F.when(F.abs(price) < F.lit(float("inf")), price)})


def is_one_json_value(text: Column) -> Column:
    """Whether a text that starts with a JSON value holds nothing after it.

    JSON parsers stop at the end of the first value.  Inside a list, only a
    comma or ``]`` may follow it, and inside an object only a comma or ``}``;
    whatever passes both with one member is the value alone.
    """
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    keyed = F.size(F.json_object_keys(F.concat(F.lit('{"a":'), text, F.lit("}"))))
    return F.coalesce((listed == 1) & (keyed == 1), F.lit(False))


def trade_document_schema() -> str:
    """DDL of a parsed trade document (wire names, time as text)."""
    parts = []
    for _, wire, dtype in schemas.TRADE_WIRE_FIELDS:
        ddl = "string" if wire == "transactionTimestamp" else dtype.simpleString()
        parts.append(f"`{wire}` {ddl}")
    return ", ".join(parts)


# DDL of the share volume record exchanged as JSON.
SHARE_VOLUME_DDL = "symbol string, shares bigint, industry string"


def share_volume_json(symbol: Column, shares: Column, industry: Column) -> Column:
    """``{"symbol":..,"shares":..,"industry":..}`` with nulls written as JSON null."""
    return F.to_json(
        F.struct(symbol.alias("symbol"), shares.alias("shares"), industry.alias("industry")), JSON_OPTIONS
    )


def read_share_volume_json(text: Column) -> Column:
    """Struct ``(symbol, shares, industry)`` of a share volume JSON record."""
    return F.from_json(text, SHARE_VOLUME_DDL)


def document_id_json(doc_id: Column) -> Column:
    """A document id as JSON: a bare JSON string."""
    return F.to_json(F.array(doc_id)).substr(F.lit(2), F.length(F.to_json(F.array(doc_id))) - 2)


def read_document_id_json(text: Column) -> Column:
    """A document id from its JSON form (a bare JSON string)."""
    return F.get(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>"), 0)
