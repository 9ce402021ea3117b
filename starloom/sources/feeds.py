"""Definitions of the six feeds exported by the CRM and ERP systems."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starloom.storage.tables import TableSpec

# Load timestamp column, added to every raw row at ingestion.
LOADED_AT = "loaded_at"

_TEXT = StringType()
_INT = IntegerType()
_ID = LongType()
_DATE = DateType()


@dataclass(frozen=True, eq=False)
class Feed:
    """A source export delivered as CSV files under ``folder`` with names ending in ``suffix``."""

    name: str
    folder: str
    suffix: str
    schema: StructType
    comment: str

    @property
    def raw_schema(self) -> StructType:
        """The feed's schema with the load timestamp column appended."""
        return StructType([*self.schema, StructField(LOADED_AT, TimestampNTZType())])

    @property
    def bronze(self) -> TableSpec:
        """The spec of the bronze table, which stores every row ingested from the feed."""
        return TableSpec(f"{self.name}_raw", self.comment)

    def typed(self, bronze_df: DataFrame) -> DataFrame:
        """Cast bronze rows to ``raw_schema``, regardless of their stored types. Failed casts become null."""
        casts = (
            f"try_cast({field.name} AS {field.dataType.simpleString()})"
            for field in self.raw_schema
        )
        return bronze_df.selectExpr(*casts).toDF(*self.raw_schema.names)


def _columns(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CUSTOMERS = Feed(
    name="crm_cust_info",
    folder="crm",
    suffix="cust_info.csv",
    schema=_columns(
        cst_id=_ID,
        cst_key=_TEXT,
        cst_firstname=_TEXT,
        cst_lastname=_TEXT,
        cst_marital_status=_TEXT,
        cst_gndr=_TEXT,
        cst_create_date=_DATE,
    ),
    comment="Every saved state of a CRM customer, as delivered.",
)
PRODUCTS = Feed(
    name="crm_prd_info",
    folder="crm",
    suffix="prd_info.csv",
    schema=_columns(
        prd_id=_ID,
        prd_key=_TEXT,
        prd_nm=_TEXT,
        prd_cost=_INT,
        prd_line=_TEXT,
        prd_start_dt=_DATE,
    ),
    comment="Every CRM product version, as delivered.",
)
SALES = Feed(
    name="crm_sales_details",
    folder="crm",
    suffix="sales_details.csv",
    schema=_columns(
        sls_ord_num=_TEXT,
        sls_prd_key=_TEXT,
        sls_cust_id=_ID,
        sls_order_dt=_INT,
        sls_ship_dt=_INT,
        sls_due_dt=_INT,
        sls_sales=_INT,
        sls_quantity=_INT,
        sls_price=_INT,
    ),
    comment="Every CRM order line, as delivered.",
)
LOCATIONS = Feed(
    name="erp_loc_a101",
    folder="erp",
    suffix="LOC_A101.csv",
    schema=_columns(cid=_TEXT, cntry=_TEXT),
    comment="Every ERP record of a customer's country, as delivered.",
)
PERSONS = Feed(
    name="erp_cust_az12",
    folder="erp",
    suffix="CUST_AZ12.csv",
    schema=_columns(cid=_TEXT, bdate=_DATE, gen=_TEXT),
    comment="Every ERP record of a customer's birth date and gender, as delivered.",
)
CATEGORIES = Feed(
    name="erp_px_cat_g1v2",
    folder="erp",
    suffix="PX_CAT_G1V2.csv",
    schema=_columns(id=_TEXT, cat=_TEXT, subcat=_TEXT, maintenance=_TEXT),
    comment="Every ERP product category record, as delivered.",
)

FEEDS = (CUSTOMERS, PRODUCTS, SALES, LOCATIONS, PERSONS, CATEGORIES)
