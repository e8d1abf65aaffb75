"""Retail demand and footfall analytics on Spark.

Sales lines, landed sales files, RFID tag scans and person-tracker frames are
cleaned, aggregated into series, profiled, forecast and turned into stocking
advice with DataFrame and Structured Streaming jobs that run over every
product, reader and camera at once.
"""

__version__ = "0.1.0"
