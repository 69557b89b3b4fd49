"""pagewise: document-to-entity tables on Spark.

Files or recognised pages go in; page tables, per-person page groups,
merged near-duplicate names and registry links come out.  Every job is a
lazy DataFrame plan, so the same transforms serve batch runs, incremental
runs and streams.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
