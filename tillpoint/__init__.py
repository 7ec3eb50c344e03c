"""tillpoint: retail back-office analytics on Apache Spark.

A multi-company inventory and point-of-sale data model (companies, outlets,
staff, customers, products, invoices, purchase orders and a web request log)
processed as DataFrame, Spark SQL and Structured Streaming jobs: dashboard
KPIs, stock ledgers, sale totals, gap-free document numbering, master-data
changes replayed from the request log, and data-integrity checks.
"""

__version__ = "0.1.0"
