"""courtline: per-player basketball performance analytics on Spark.

Conforms landed box-score feeds into a star schema with idempotent upserts and
integrity checks, computes rolling means, season summaries and hot/cold form
labels, and answers the fixed dashboard reports, all as DataFrame plans.
"""

__version__ = "0.1.0"
