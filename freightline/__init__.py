"""Order and shipment analytics on Spark.

Turns landed order-line files into a checked star-schema warehouse, computes delivery KPIs
and regional late-delivery breakdowns, trains and evaluates late-delivery forests with
Spark ML, and exports scored tables for BI tools. Every operator is a function from
DataFrames to DataFrames; ``freightline.jobs`` binds them to a folder of tables.
"""

__version__ = "0.1.0"
