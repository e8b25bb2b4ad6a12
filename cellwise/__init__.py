"""cellwise: telecom operations analytics on Apache Spark.

The library lands eight raw operator tables (customers, plans, subscriptions,
bills, usage, support tickets, devices and cell towers) as bronze tables with
lineage columns, cleans them into silver tables under named data-quality
rules, and derives gold marts and reports from the silver tables.  Every
transformation is a plain function over Spark DataFrames, so Catalyst plans
it and the same code runs on a laptop or a large cluster.

Sub-packages:

* ``cellwise.sources``   -- source descriptors, file and JDBC readers
* ``cellwise.functions`` -- column expressions shared by the operators
* ``cellwise.operators`` -- quality rules, cleansers, marts, reports, profiles
* ``cellwise.plans``     -- table writing, merges and the refresh jobs
* ``cellwise.streaming`` -- Structured Streaming jobs over arriving files
* ``cellwise.jobs``      -- one runnable job per report or table, taking a
  folder of source tables
"""

__version__ = "0.1.0"
