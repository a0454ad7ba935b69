"""salesmart: a Spark-native retail sales warehouse.

Raw sales feeds are cleaned, deduplicated and sampled, loaded into a star schema of retailers,
products, locations and sales, and summarised into product, region and daily marts.
"""

__version__ = "0.1.0"
