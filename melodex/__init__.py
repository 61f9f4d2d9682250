"""melodex: a Spark-native listening-analytics warehouse.

Raw JSON activity logs and song metadata are loaded into typed staging
tables, turned into a star schema (one fact table, four dimensions) and
queried, all with DataFrame and Spark SQL operations.
"""

__version__ = "0.1.0"
