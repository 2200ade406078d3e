"""starloom: a Spark-native sales warehouse.

Raw CRM and ERP feeds are loaded into typed bronze tables, cleaned into
silver tables and combined into a star schema (two dimensions and a sales
fact) in gold, with data-quality checks and analytic reports on top.
Every step is a DataFrame transformation that Catalyst plans and executors
run; nothing passes whole through the driver.

Layout:
    functions/  column expressions: cleansing rules, date parsing, repairs
    operators/  reusable DataFrame operators: dedup, validity, keys, joins,
                ranking and quality checks
    sources/    raw tables, CSV ingest, layer tables and the load audit
    plans/      the sales warehouse built from the operators: silver, gold,
                checks, reports and the load jobs
    streaming/  continuous ingest of the sales feed
    jobs.py     one function per named job, taking (spark, source_dir)
"""

from starloom.session import LOAD_DATE, build_session

__all__ = ["LOAD_DATE", "build_session"]
