"""Table schemas and column lists shared by the jobs."""

from pyspark.sql import types as T

#: The eight columns of a raw invoice line, in export order.
RAW_COLUMNS = [
    "InvoiceNo",
    "StockCode",
    "Description",
    "Quantity",
    "InvoiceDate",
    "UnitPrice",
    "CustomerID",
    "Country",
]

#: Raw invoice lines as delivered: dates are still text, prices doubles.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNo", T.StringType()),
        T.StructField("StockCode", T.StringType()),
        T.StructField("Description", T.StringType()),
        T.StructField("Quantity", T.IntegerType()),
        T.StructField("InvoiceDate", T.StringType()),
        T.StructField("UnitPrice", T.DoubleType()),
        T.StructField("CustomerID", T.StringType()),
        T.StructField("Country", T.StringType()),
    ]
)

PRICE_TYPE = T.DecimalType(18, 4)
LINE_TOTAL_TYPE = T.DecimalType(28, 4)
MONETARY_TYPE = T.DecimalType(38, 4)
STORED_MONEY_TYPE = T.DecimalType(18, 2)
REPORT_MONEY_TYPE = T.DecimalType(38, 2)

#: Clean transaction lines (the ``transactions`` table).
CLEAN_COLUMNS = RAW_COLUMNS + ["TotalPrice"]

#: The RFM customer table.
RFM_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary"]

#: Scored customers as exported to CSV (12 columns).
SCORED_COLUMNS = RFM_COLUMNS + [
    "CLV_actual",
    "CLV_predicted_log",
    "CLV_predicted",
    "R_score",
    "F_score",
    "M_score",
    "RFM_Score",
    "Segment",
]

#: The stored ``customer_segments`` table (10 columns).
STORED_SEGMENT_COLUMNS = [
    "CustomerID",
    "Recency",
    "Frequency",
    "Monetary",
    "CLV_predicted",
    "R_score",
    "F_score",
    "M_score",
    "RFM_Score",
    "Segment",
]

#: Segment names, in rule order.
SEGMENTS = ["VIP", "Loyal", "Potential", "At-Risk", "Lost"]
