"""Declared schemas of the input tables and of the published outputs."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE_SNAPSHOTS = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("itemcode", T.LongType()),
        T.StructField("itemprice", T.DecimalType(12, 2)),
        T.StructField("upload_date", T.DateType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

STORE_DIRECTORY = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("storename", T.StringType()),
        T.StructField("chainname", T.StringType()),
        T.StructField("subchainname", T.StringType()),
        T.StructField("storeid", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

PRODUCT_CATALOG = T.StructType(
    [
        T.StructField("itemcode", T.LongType()),
        T.StructField("itemname", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
    ]
)

CHAIN_LOGOS = T.StructType(
    [
        T.StructField("priority", T.IntegerType()),
        T.StructField("pattern", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

STORE_CSV_LINES = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

STORE_DOC_FILES = T.StructType(
    [
        T.StructField("doc_path", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

TABLES = {
    "price_snapshots": PRICE_SNAPSHOTS,
    "store_directory": STORE_DIRECTORY,
    "product_catalog": PRODUCT_CATALOG,
    "chain_logos": CHAIN_LOGOS,
    "store_csv_lines": STORE_CSV_LINES,
    "store_doc_files": STORE_DOC_FILES,
}

# Columns of the published store score table, in export order.
SCORE_COLUMNS = [
    "store_code",
    "store_name",
    "chainname",
    "subchainname",
    "storeid",
    "address",
    "city",
    "zipcode",
    "latitude",
    "longitude",
    "average_price_diff",
    "popular_item_count",
]

# One item of a store document's price list.
DOCUMENT_ITEM = T.StructType(
    [
        T.StructField("itemcode", T.LongType()),
        T.StructField("itemname", T.StringType()),
        T.StructField("manufacturer", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("average_price", T.DoubleType()),
        T.StructField("price_diff_pct", T.DoubleType()),
    ]
)

STORE_DOCUMENT = T.StructType(
    [
        T.StructField("store_code", T.StringType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("chainname", T.StringType()),
        T.StructField("subchainname", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("average_price_diff", T.DoubleType()),
        T.StructField("item_count", T.LongType()),
        T.StructField("prices", T.ArrayType(DOCUMENT_ITEM)),
    ]
)
