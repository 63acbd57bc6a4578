"""DataFrame operators over a column of XML transaction documents.

All of them run as narrow transformations (parse, generate, project) inside
each task: none shuffles, so they scale with the number of input partitions.
Each document is parsed exactly once into a struct column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions import clean
from ledgerflow.functions import xml as X

# Tags that hold one transaction record below a wrapper root.
RECORD_TAGS = ("Transaction", "Entry")
# Root tag of a document that is itself one record.
SINGLE_RECORD_ROOT = "Transaction"
# Root tag of a document that wraps several records.
WRAPPER_ROOT = "SalesData"


def _arr(t: T.DataType) -> T.ArrayType:
    return T.ArrayType(t, True)


_TEXT = _arr(T.StringType())

CUSTOMER = T.StructType([
    T.StructField("CustomerID", _TEXT),
    T.StructField("Name", _arr(T.StructType([
        T.StructField("FirstName", _TEXT),
        T.StructField("LastName", _TEXT),
        T.StructField("LastLastName", _TEXT),
    ]))),
    T.StructField("Email", _TEXT),
])
ORDER = T.StructType([
    T.StructField("OrderID", _TEXT),
    T.StructField("OrderDate", _TEXT),
    T.StructField("Customer", _arr(CUSTOMER)),
])
UNIT_PRICE = T.StructType([
    T.StructField(X.VALUE, T.StringType()),
    T.StructField("_currency", T.StringType()),
])
ITEM = T.StructType([
    T.StructField("SKU", _TEXT),
    T.StructField("Description", _TEXT),
    T.StructField("Quantity", _TEXT),
    T.StructField("UnitPrice", _arr(UNIT_PRICE)),
])
PAYMENT = T.StructType([
    T.StructField("Method", _TEXT),
    T.StructField("Amount", _TEXT),
])
# One transaction record; every element is an array so the first match wins.
RECORD = T.StructType([
    T.StructField("TransactionID", _TEXT),
    T.StructField("Order", _arr(ORDER)),
    T.StructField("Items", _arr(T.StructType([T.StructField("Item", _arr(ITEM))]))),
    T.StructField("Payment", _arr(PAYMENT)),
])


def document_type(record: T.StructType) -> T.StructType:
    """A whole document: the root's own record fields plus its record children."""
    return T.StructType(list(record.fields) + [T.StructField(tag, _arr(record)) for tag in RECORD_TAGS]
                        + [T.StructField(X.CORRUPT, T.StringType())])


DOCUMENT = document_type(RECORD)

# Tells whether a document is well-formed without building any of its fields.
WELL_FORMED = T.StructType([T.StructField(X.CORRUPT, T.StringType())])

# Output columns of the record shredder, in order.
FLAT_COLUMNS = ("file_name", "doc_no", "record_pos", "trans_id", "order_id", "order_date",
                "customer_id", "full_name", "email", "sku", "description", "quantity",
                "unit_price", "currency", "payment_method", "amount", "ingested_at")
# The business fields among them, by the element of a record that holds them.
FIELDS_OF = {"TransactionID": ("trans_id",),
             "Order": ("order_id", "order_date", "customer_id", "full_name", "email"),
             "Items": ("sku", "description", "quantity", "unit_price", "currency"),
             "Payment": ("payment_method", "amount")}
SHREDDED = tuple(name for names in FIELDS_OF.values() for name in names)
LINEAGE = tuple(name for name in FLAT_COLUMNS if name not in SHREDDED)


def parse_documents(df: DataFrame, src: str = "src", schema: T.StructType = DOCUMENT,
                    parsed: str = "doc", valid: str = "is_valid") -> DataFrame:
    """Parse each document once and flag whether it is exactly one well-formed element."""
    doc = F.from_xml(F.col(src), schema, X.FROM_XML_OPTIONS)
    out = df.withColumn(parsed, doc)
    return out.withColumn(valid, X.is_single_element(F.col(src), F.col(parsed)))


def flag_valid(df: DataFrame, src: str = "src") -> DataFrame:
    """``df`` with ``is_valid``: whether each document is exactly one well-formed element.

    Where the fields aren't needed, this takes a third of the time of :func:`parse_documents`.
    """
    return parse_documents(df, src, WELL_FORMED, "_doc").drop("_doc")


def split_valid(df: DataFrame, src: str = "src") -> tuple[DataFrame, DataFrame]:
    """(good, broken) documents; both keep the input columns."""
    parsed = flag_valid(df, src)
    cols = df.columns
    return (parsed.filter("is_valid").select(*cols),
            parsed.filter(~F.col("is_valid")).select(*cols))


def explode_records(df: DataFrame, src: str = "src", parsed: str = "doc",
                    record_tags: Sequence[str] = RECORD_TAGS,
                    single_roots: Sequence[str] = (SINGLE_RECORD_ROOT,),
                    wrapper_root: str = WRAPPER_ROOT,
                    only_valid: str | None = None, keep_broken: bool = False,
                    record: T.StructType = RECORD) -> DataFrame:
    """One row per transaction record, with ``record_pos`` and the record struct ``rec``.

    A document whose root is in ``single_roots`` is one record at position 0; below
    a ``wrapper_root`` each ``record_tags`` child is a record, numbered in
    document order. The parsed document stays available as the root for fields
    that fall back to it. With ``only_valid`` (a boolean column) other
    documents give no records, or one without position and fields if ``keep_broken``.
    ``record`` is the type that records were parsed with.
    """
    doc = F.col(parsed)
    root = X.root_tag(F.col(src))
    own = F.struct(*[doc.getField(f.name).alias(f.name) for f in record.fields])
    children = F.filter(X.root_children(F.col(src)), lambda tag: tag.isin(*record_tags))
    columns = df.columns
    # Records of one kind are parsed in document order, so their text needn't be gone through again. The parser
    # doesn't tell <entry> from <Entry>, but only the latter is a record.
    names = "|".join(record_tags)
    other_case = F.col(src).rlike(rf"<(?!(?:{names})[\s/>])(?i:{names})[\s/>]")
    kinds = sum(doc.getField(tag).isNotNull().cast("int") for tag in record_tags)
    one_kind = (kinds == 1) & doc.getField(X.CORRUPT).isNull() & ~other_case
    df = df.withColumn("_tags", F.when((root == wrapper_root) & ~F.coalesce(one_kind, F.lit(False)), children))
    tags = F.col("_tags")

    def nth_of_kind(tag: Column, i: Column) -> Column:
        seen = F.size(F.filter(F.slice(tags, F.lit(1), i), lambda y: y == tag))
        branches = F.when(tag == record_tags[0], F.get(doc.getField(record_tags[0]), seen))
        for other in record_tags[1:]:
            branches = branches.when(tag == other, F.get(doc.getField(other), seen))
        return branches

    wrapped = F.transform(tags, lambda tag, i: F.struct(i.alias("pos"),
                                                        nth_of_kind(tag, i).alias("rec")))
    single = F.array(F.struct(F.lit(0).alias("pos"), own.alias("rec")))
    empty = F.array().cast(T.ArrayType(T.StructType([
        T.StructField("pos", T.IntegerType()), T.StructField("rec", record)])))
    alike = F.coalesce(*[F.transform(doc.getField(tag), lambda rec, i: F.struct(i.alias("pos"), rec.alias("rec")))
                         for tag in record_tags])
    records = F.when(root.isin(*single_roots), single).when(
        root == wrapper_root, F.when(tags.isNull(), alike).otherwise(wrapped))
    if only_valid is not None:
        records = F.when(F.col(only_valid), records)
        if keep_broken:
            nothing = F.array(F.struct(F.lit(None).cast("int").alias("pos"), F.lit(None).cast(record).alias("rec")))
            records = F.when(~F.col(only_valid), nothing).otherwise(records)
    exploded = df.select("*", F.explode(F.coalesce(records, empty)).alias("_r"))
    return exploded.select(*columns, F.col("_r.pos").alias("record_pos"),
                           F.col("_r.rec").alias("rec"))


def shred_fields(rec: str = "rec", root: str = "doc", item: str | None = None) -> list[Column]:
    """The thirteen business fields of a record, each falling back to the document root.

    ``rec`` and ``root`` name struct columns. ``item`` names an Item struct
    column that replaces the record's first Item (one row per item).
    """
    def text(path: Sequence[str]) -> Column:
        return X.layout_fallback(rec, root, path)

    name = ("Order", "Customer", "Name")
    first_name = text(name + ("FirstName",))
    last_name = X.tag_alias([(rec, name + ("LastLastName",)), (rec, name + ("LastName",)),
                             (root, name + ("LastLastName",)), (root, name + ("LastName",))])
    if item is None:
        # Each item field falls back on its own: the record's first Item, else the root's.
        sku = text(("Items", "Item", "SKU"))
        desc = text(("Items", "Item", "Description"))
        qty = text(("Items", "Item", "Quantity"))
        price_path = ("Items", "Item", "UnitPrice")
        price = F.coalesce(X.element_value(rec, price_path), X.element_value(root, price_path))
        currency = F.coalesce(X.attribute(rec, price_path, "currency"),
                              X.attribute(root, price_path, "currency"))
    else:
        sku = X.path_text(item, ("SKU",))
        desc = X.path_text(item, ("Description",))
        qty = X.path_text(item, ("Quantity",))
        price = X.element_value(item, ("UnitPrice",))
        currency = X.attribute(item, ("UnitPrice",), "currency")
    return [
        text(("TransactionID",)).alias("trans_id"),
        X.layout_fallback(rec, root, ("Order", "OrderID"), root_first=True).alias("order_id"),
        X.layout_fallback(rec, root, ("Order", "OrderDate"), root_first=True).alias("order_date"),
        text(("Order", "Customer", "CustomerID")).alias("customer_id"),
        clean.name_concat(first_name, last_name).alias("full_name"),
        text(("Order", "Customer", "Email")).alias("email"),
        sku.alias("sku"),
        desc.alias("description"),
        clean.parse_quantity(qty).alias("quantity"),
        clean.abs_measure(price).alias("unit_price"),
        currency.alias("currency"),
        text(("Payment", "Method")).alias("payment_method"),
        clean.parse_decimal(text(("Payment", "Amount"))).alias("amount"),
    ]


def flatten_documents(docs: DataFrame, all_items: bool = False,
                      single_roots: Sequence[str] = (SINGLE_RECORD_ROOT,),
                      extra: Sequence[str] = (), keep_broken: bool = False,
                      fields: Sequence[str] | None = None) -> DataFrame:
    """Shred Bronze documents (file_name, doc_no, ingested_at, src) to one row per record.

    ``extra`` columns of the documents are kept. A document with a root in ``single_roots`` is one record.

    Broken documents give no rows. With ``keep_broken`` each gives one without ``record_pos``, its text in the
    additional column ``broken``, so that good and broken documents come from one parse. With ``all_items`` there is one row per Item
    (``item_pos``; NULL with NULL item fields for a record without items) and
    the transaction amount repeats on every item row.

    With ``fields`` only these business fields are returned beside the lineage, and only the elements that hold
    them are parsed. It doesn't go with ``all_items``.
    """
    if fields is not None and all_items:
        raise ValueError("fields can't be chosen for rows of items")
    wanted = FLAT_COLUMNS if fields is None else [c for c in FLAT_COLUMNS if c in fields or c in LINEAGE]
    record = T.StructType([f for f in RECORD.fields if set(FIELDS_OF[f.name]) & set(wanted)])
    parsed = parse_documents(docs.select("file_name", "doc_no", "ingested_at", "src", *extra), schema=document_type(record))
    # Validity gates the record generator rather than a filter, so the parse is
    # computed once and not inlined again into a pushed-down predicate.
    records = explode_records(parsed, single_roots=single_roots, only_valid="is_valid", keep_broken=keep_broken,
                              record=record)
    if keep_broken:
        records = records.withColumn("broken", F.when(F.col("record_pos").isNull(), F.col("src")))
        extra = (*extra, "broken")
    lineage = [F.col("file_name"), F.col("doc_no").cast("int").alias("doc_no"),
               F.col("record_pos").cast("int").alias("record_pos")]
    if not all_items:
        shredded = [c for name, c in zip(SHREDDED, shred_fields()) if name in wanted]
        return records.select(*lineage, *shredded, F.col("ingested_at"), *extra).select(*wanted, *extra)
    items = F.coalesce(X.path_node("rec", ("Items",)).getField("Item"),
                       X.path_node("doc", ("Items",)).getField("Item"))
    exploded = records.select("*", F.posexplode_outer(items).alias("item_pos", "item"))
    return exploded.select(*lineage, *shred_fields(item="item"),
                           F.col("ingested_at"),
                           F.col("item_pos").cast("int").alias("item_pos"), *extra)


def child_tags(docs: DataFrame, src: str = "src") -> DataFrame:
    """Direct children of each document root: ``child_pos`` (0-based) and ``tag``.

    Only for well-formed documents.
    """
    exploded = docs.select(*docs.columns, F.posexplode(X.root_children(F.col(src))).alias("_pos", "_tag"))
    return exploded.select(*docs.columns, F.col("_pos").cast("int").alias("child_pos"),
                           F.col("_tag").alias("tag"))


# Splits text just before every opening record tag.
RECORD_SPLIT_PATTERN = r"(?=<(?:Transaction|Entry)[\s/>])"
# A record element from its opening tag to the first closing tag of the same name.
RECORD_PIECE_PATTERN = r"^(<(Transaction|Entry)(\s[^<>]*)?>[\s\S]*?</\2\s*>)"


def salvage_pieces(text: Column) -> Column:
    """Pieces recoverable from a broken document, as an array of element texts.

    The text from the first '<' to the last '>' is kept; if that is one
    well-formed element it is the only piece. Otherwise each Transaction or
    Entry element that closes before another record opens and is well-formed
    by itself is a piece.
    """
    start = F.instr(text, "<")
    end = F.length(text) - F.instr(F.reverse(text), ">") + 1
    cut = F.when((start > 0) & (end >= start), F.substring(text, start, end - start + 1))
    whole_ok = F.coalesce(
        X.is_single_element(cut, F.from_xml(cut, DOCUMENT, X.FROM_XML_OPTIONS)), F.lit(False))
    # Each segment starts at an opening record tag and holds no other one, so a
    # piece cut from it cannot contain another record's opening tag.
    segments = F.split(cut, RECORD_SPLIT_PATTERN)
    candidates = F.filter(
        F.transform(segments, lambda seg: F.regexp_extract(seg, RECORD_PIECE_PATTERN, 1)),
        lambda p: p != "")
    record_schema = T.StructType(list(RECORD.fields) + [T.StructField(X.CORRUPT, T.StringType())])
    pieces = F.filter(candidates, lambda p: X.is_single_element(
        p, F.from_xml(p, record_schema, X.FROM_XML_OPTIONS)))
    return (F.when(whole_ok, F.array(cut))
            .otherwise(F.coalesce(pieces, F.array().cast("array<string>"))))


def salvage(broken: DataFrame, src: str = "src") -> DataFrame:
    """Broken documents with ``pieces`` (recovered element texts) and ``recovered`` (count)."""
    return (broken.withColumn("pieces", salvage_pieces(F.col(src)))
                  .withColumn("recovered", F.size("pieces").cast("int")))


def recovery_report(broken: DataFrame, src: str = "src") -> DataFrame:
    """One row per broken document: pieces recovered, and its text when none was."""
    s = salvage(broken, src)
    return s.select("file_name", F.col("doc_no").cast("int").alias("doc_no"), "recovered",
                    F.when(F.col("recovered") == 0, F.col(src)).alias("rejected_text"))


def recovered_pieces(broken: DataFrame, src: str = "src") -> DataFrame:
    """Side table of the recovered pieces: file_name, doc_no, piece_pos, src."""
    s = salvage(broken, src)
    return s.select("file_name", F.col("doc_no").cast("int").alias("doc_no"), "ingested_at",
                    F.posexplode("pieces").alias("piece_pos", "src"))
