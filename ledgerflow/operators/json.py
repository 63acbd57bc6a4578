"""Shredding of JSON transaction lines into the shape of the XML record shredder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import clean

_S = T.StringType()


def _st(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TRANSACTION = _st(
    ("TransactionID", _S),
    ("Order", _st(
        ("OrderID", _S), ("OrderDate", _S),
        ("Customer", _st(
            ("CustomerID", _S),
            ("Name", _st(("FirstName", _S), ("LastName", _S), ("LastLastName", _S))),
            ("Email", _S))))),
    ("Items", _st(("Item", T.ArrayType(_st(
        ("SKU", _S), ("Description", _S), ("Quantity", _S),
        ("UnitPrice", _st(("value", _S), ("currency", _S)))))))),
    ("Payment", _st(("Method", _S), ("Amount", _S))),
)


def _trim_ws(c: Column) -> Column:
    """Trim any white space at both ends; '' stays '' and NULL stays NULL."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_json_object(doc: Column) -> Column:
    """True when the text is one complete JSON object (strict whole-text parse)."""
    return F.try_parse_json(doc).isNotNull() & F.ltrim(doc).startswith("{")


def split_valid_lines(lines: DataFrame, doc: str = "doc") -> tuple[DataFrame, DataFrame]:
    """(good, invalid) JSON lines; both keep the input columns."""
    flagged = lines.withColumn("_ok", F.coalesce(is_json_object(F.col(doc)), F.lit(False)))
    return (flagged.filter("_ok").drop("_ok"), flagged.filter(~F.col("_ok")).drop("_ok"))


def flatten_json_lines(lines: DataFrame) -> DataFrame:
    """One row per valid line (file_name, line_no, ingested_at, doc) in the flat XML shape.

    ``doc_no`` is the line number and ``record_pos`` is 0. Text is trimmed; a
    missing key or JSON null gives NULL and an empty string stays ''.
    """
    good, _ = split_valid_lines(lines)
    t = F.from_json(F.col("doc"), TRANSACTION)
    parsed = good.withColumn("t", t)
    r = F.col("t")
    item = F.get(r["Items"]["Item"], 0)
    name = r["Order"]["Customer"]["Name"]
    last = F.coalesce(_trim_ws(name["LastLastName"]), _trim_ws(name["LastName"]))
    return parsed.select(
        "file_name",
        F.col("line_no").cast("int").alias("doc_no"),
        F.lit(0).cast("int").alias("record_pos"),
        _trim_ws(r["TransactionID"]).alias("trans_id"),
        _trim_ws(r["Order"]["OrderID"]).alias("order_id"),
        _trim_ws(r["Order"]["OrderDate"]).alias("order_date"),
        _trim_ws(r["Order"]["Customer"]["CustomerID"]).alias("customer_id"),
        clean.name_concat(_trim_ws(name["FirstName"]), last).alias("full_name"),
        _trim_ws(r["Order"]["Customer"]["Email"]).alias("email"),
        _trim_ws(item["SKU"]).alias("sku"),
        _trim_ws(item["Description"]).alias("description"),
        clean.parse_quantity(_trim_ws(item["Quantity"])).alias("quantity"),
        clean.abs_measure(_trim_ws(item["UnitPrice"]["value"])).alias("unit_price"),
        _trim_ws(item["UnitPrice"]["currency"]).alias("currency"),
        _trim_ws(r["Payment"]["Method"]).alias("payment_method"),
        clean.parse_decimal(_trim_ws(r["Payment"]["Amount"])).alias("amount"),
        "ingested_at",
    )
