"""starforge: a Spark-native medallion pipeline for an online shop's source tables.

Raw extracts go to landing CSV and append-only bronze tables, are deduplicated and
cleaned into keyed silver snapshots, and are modelled into a gold star schema (date
dimension, type-2 customer and product dimensions, an incrementally appended sales
fact) that a quality gate checks before it is published over JDBC. Dashboard metrics,
data-quality reports and operational analytics run as DataFrame jobs on the same
tables.
"""

__version__ = "0.1.0"
