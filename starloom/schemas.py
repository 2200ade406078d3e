"""Declared schemas of the bronze, silver and gold tables, and the code
vocabularies the cleansing rules decode.

Every column is nullable: the feeds declare no constraints, and the
quality checks test keys after loading instead.  Stored strings are meant
to hold at most ``MAX_TEXT_LENGTH`` characters.
"""

from __future__ import annotations

from pyspark.sql import types as T

MAX_TEXT_LENGTH = 50

# Table names, in load order.  CRM feeds first, then ERP feeds.
CUSTOMERS = "crm_cust_info"
PRODUCTS = "crm_prd_info"
SALES = "crm_sales_details"
DEMOGRAPHICS = "erp_cust_az12"
LOCATIONS = "erp_loc_a101"
CATEGORIES = "erp_px_cat_g1v2"
FEED_TABLES = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)


_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(), "double": T.DoubleType(),
    "boolean": T.BooleanType(),
}


def _struct(spec: str) -> T.StructType:
    """A nullable struct from ``"name type, name type, ..."`` (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


BRONZE = {
    CUSTOMERS: _struct("cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
                       "cst_marital_status string, cst_gndr string, cst_create_date date"),
    PRODUCTS: _struct("prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
                      "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"),
    SALES: _struct("sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
                   "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"),
    DEMOGRAPHICS: _struct("cid string, bdate date, gen string"),
    LOCATIONS: _struct("cid string, cntry string"),
    CATEGORIES: _struct("id string, cat string, subcat string, maintenance string"),
}

SILVER = {
    "silver_customers": _struct(
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date timestamp_ntz"),
    "silver_products": _struct(
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt date, prd_end_dt date, dwh_create_date timestamp_ntz"),
    "silver_sales": _struct(
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, sls_ship_dt date, "
        "sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date timestamp_ntz"),
    "silver_demographics": _struct("cid string, bdate date, gen string, dwh_create_date timestamp_ntz"),
    "silver_locations": _struct("cid string, cntry string, dwh_create_date timestamp_ntz"),
    "silver_categories": _struct(
        "id string, cat string, subcat string, maintenance string, dwh_create_date timestamp_ntz"),
}

# Which bronze table each silver table is cleaned from.
SILVER_SOURCE = {
    "silver_customers": CUSTOMERS,
    "silver_products": PRODUCTS,
    "silver_sales": SALES,
    "silver_demographics": DEMOGRAPHICS,
    "silver_locations": LOCATIONS,
    "silver_categories": CATEGORIES,
}

GOLD = {
    "dim_customers": _struct(
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, birthdate date, "
        "create_date date"),
    "dim_products": _struct(
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, cost int, "
        "product_line string, start_date date"),
    "fact_sales": _struct(
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount int, quantity int, price int"),
}

# Label for any code the vocabularies do not know.
UNKNOWN = "n/a"

# Code vocabularies: trimmed, upper-cased code -> label.  Anything else,
# NULL included, decodes to UNKNOWN.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"M": "Male", "F": "Female"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# Country aliases: trimmed, upper-cased code -> country name.  Other
# non-blank values pass through trimmed; NULL or blank becomes UNKNOWN.
COUNTRY_ALIASES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# Prefix some ERP demographic ids carry in front of the CRM customer number.
ERP_ID_PREFIX = "NAS"
