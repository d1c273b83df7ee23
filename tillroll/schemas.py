"""Column names and types of every layer, in the order each table stores them."""

from __future__ import annotations

# The eight columns every raw feed delivers, in source order.
SOURCE_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate",
                  "UnitPrice", "CustomerID", "Country"]

# Landing metadata carried by the landed feed.
LANDING_COLUMNS = ["SourceFile", "LoadedAt"]

RAW_COLUMNS = SOURCE_COLUMNS + LANDING_COLUMNS

SOURCE_TYPES = {
    "InvoiceNo": "string",
    "StockCode": "string",
    "Description": "string",
    "Quantity": "bigint",
    "InvoiceDate": "timestamp_ntz",
    "UnitPrice": "double",
    "CustomerID": "string",
    "Country": "string",
}

SILVER_ADDED = ["Revenue", "Year", "Month", "Day", "Weekday"]

DIM_PRODUCT_COLUMNS = ["ProductKey", "StockCode", "Description"]
DIM_CUSTOMER_COLUMNS = ["CustomerKey", "CustomerID", "Country"]
DIM_DATE_COLUMNS = ["DateKey", "Date", "Year", "Quarter", "MonthNumber", "MonthName", "YearMonth",
                    "Day", "Weekday", "WeekdayNumber", "IsWeekend"]
FACT_COLUMNS = ["InvoiceNo", "DateKey", "ProductKey", "CustomerKey", "Quantity", "UnitPrice", "Revenue"]

WIDE_COLUMNS = (FACT_COLUMNS + ["StockCode", "Description", "CustomerID", "Country"]
                + DIM_DATE_COLUMNS[1:])

GOLD_TABLES = {
    "dim_product": DIM_PRODUCT_COLUMNS,
    "dim_customer": DIM_CUSTOMER_COLUMNS,
    "dim_date": DIM_DATE_COLUMNS,
    "fact_sales": FACT_COLUMNS,
}

# Warehouse DDL: column types, text limits and the primary key of each table.
WAREHOUSE_TABLES = {
    "dim_product": {
        "columns": [("ProductKey", "INT"), ("StockCode", "VARCHAR(50)"), ("Description", "VARCHAR(255)")],
        "primary_key": "ProductKey",
    },
    "dim_customer": {
        "columns": [("CustomerKey", "INT"), ("CustomerID", "VARCHAR(50)"), ("Country", "VARCHAR(100)")],
        "primary_key": "CustomerKey",
    },
    "dim_date": {
        "columns": [("DateKey", "INT"), ("Date", "DATE"), ("Year", "INT"), ("Quarter", "INT"),
                    ("MonthNumber", "INT"), ("MonthName", "VARCHAR(20)"), ("YearMonth", "VARCHAR(10)"),
                    ("Day", "INT"), ("Weekday", "VARCHAR(20)"), ("WeekdayNumber", "INT"),
                    ("IsWeekend", "BOOLEAN")],
        "primary_key": "DateKey",
    },
    "fact_sales": {
        "columns": [("InvoiceNo", "VARCHAR(20)"), ("DateKey", "INT"), ("ProductKey", "INT"),
                    ("CustomerKey", "INT"), ("Quantity", "INT"), ("UnitPrice", "DOUBLE"),
                    ("Revenue", "DOUBLE")],
        "primary_key": None,
    },
}
