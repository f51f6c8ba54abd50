"""citylake: a PySpark lakehouse for city mobility, air quality, exchange rates, GDP and weather.

Landed Parquet tables (raw trips, API responses, CSV files) become cleaned Silver
tables, a Gold star schema and analytics, data-quality and report outputs, all
expressed as lazy DataFrame plans that Spark optimises and distributes.
"""

__version__ = "0.1.0"
