"""vitalake: Spark DataFrame jobs for healthcare operational data.

Cleaning and auditing of visits, clients and app events; a day-partitioned
warehouse with rerunnable KPI upserts; reporting queries; streaming versions
of the cleaning and KPI jobs; and batch question answering over a Markdown
knowledge base.  Every job is a DataFrame transformation planned by Spark.
"""

__version__ = "0.1.0"
