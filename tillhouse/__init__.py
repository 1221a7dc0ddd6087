"""tillhouse: a retail warehouse on Spark.

Landed sources (CSV and JSON extracts, API responses, HTML pages, copies of other
databases) are loaded into bronze tables, cleansed into silver tables with bad
values quarantined, and published as a gold star schema with reports and
data-quality checks on top. Every step is a DataFrame job.
"""

__version__ = "0.1.0"
