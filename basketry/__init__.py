"""basketry: market-basket analytics as Spark DataFrame jobs.

Sales lines become baskets; baskets become item statistics, frequent itemsets,
association rules and per-basket suggestions; a live topic of basket messages
becomes windowed best-seller reports.  Every operator is a function from
DataFrames to DataFrames, so Catalyst plans, prunes and distributes the work.

Subpackages:

* ``sources``   - declared-schema readers and writers for the stores and the topic.
* ``functions`` - column expressions shared by the operators.
* ``operators`` - the analytic operators (items, baskets, pairs, trees, itemsets, rules, ...).
* ``plans``     - end-to-end jobs that read a data folder and compose the operators.
* ``streaming`` - Structured Streaming sources, windowed counts and exactly-once sinks.
"""

__version__ = "0.1.0"
