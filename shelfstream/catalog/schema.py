"""Catalog field definitions, from which the document schemas are derived."""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from shelfstream.operators.reshape import nested_schema

ITEM_TOPIC = "itemDetail"

# The 51 columns of the shop's CSV feed in file order. Columns without a type suffix are strings.
_FEED_COLUMNS = """
    _id  type  SKU  name  isPublished:int  IsFeatured:int  VisibilityInCatalog
    ShortDescription  Description  DateSalePriceStarts  DateSalePriceEnds  TaxStatus  TaxClass
    InStock:int  Stock  IsBackordersAllowed:int  IsSoldIndividually:int
    weightInLbs:double  lengthInInch:double  widthInInch:double  heightInInch:double
    isCustomerReviewsAllowed:int  PurchaseNote  SalePrice:double  RegularPrice:double
    Categories  Tags  ShippingClass  Images  DownloadLimit:int  DownloadExpiryDays
    Parent  GroupedProducts  Upsells  CrossSells  ExternalURL  ButtonText  Position:int
    attribute1Name  attribute1Values  attribute1visible:int  attribute1global:int
    attribute2Name  attribute2Values  attribute2visible:int  attribute2global:int
    wpcomIsMarkdown:int  download1Name  download1URL  download2Name  download2URL
"""
_TYPES = {"": StringType(), "int": IntegerType(), "double": DoubleType()}

FEED_SCHEMA = StructType(
    [
        StructField(name, _TYPES[type_name])
        for name, _, type_name in (
            column.partition(":") for column in _FEED_COLUMNS.split()
        )
    ]
)
FEED_FIELDS = FEED_SCHEMA.fieldNames()
NUMERIC_FIELDS = [field.name for field in FEED_SCHEMA if field.dataType != StringType()]
FLAG_FIELDS = [
    field.name
    for field in FEED_SCHEMA
    if field.dataType == IntegerType()
    and field.name not in ("DownloadLimit", "Position")
]

HEADER_KEYS = [name.replace("_", "").lower() for name in FEED_FIELDS]
"""The normalized header label that matches each feed field."""

# Feed fields excluded from published documents.
DROPPED_FIELDS = [
    "Stock",
    "Upsells",
    "CrossSells",
    "ExternalURL",
    "ButtonText",
    "Position",
]
KEPT_FIELDS = [name for name in FEED_FIELDS if name not in DROPPED_FIELDS]

DIMENSION_FIELDS = ["lengthInInch", "widthInInch", "heightInInch"]
MEASUREMENT_FIELDS = ["weightInLbs", *DIMENSION_FIELDS]
ATTRIBUTES = ["attribute1", "attribute2"]

DOCUMENT_GROUPS = {
    "dimension": MEASUREMENT_FIELDS,
    "options": {
        prefix: [name for name in FEED_FIELDS if name.startswith(prefix)]
        for prefix in ATTRIBUTES
    },
}
"""Maps each nested object in a document to the feed fields it contains."""

DOCUMENT_SCHEMA = nested_schema(FEED_SCHEMA, DOCUMENT_GROUPS)
"""Read schema for documents. Includes the dropped fields because other producers send them."""
