"""shelfwise: retail warehouse analytics as Spark DataFrame jobs.

The package turns raw till, returns-desk, stock and HR exports into sales
facts, targets, assortment and replenishment decisions, customer segments,
marketing and board reports.  Every operator is a pure function from
DataFrames (plus explicit parameters such as the run date) to a DataFrame;
nothing reads the clock or collects data to the driver.

Layout:

* ``sources``    declared schemas, readers and the conformed views every job shares
* ``functions``  column expressions (seller codes, exact rounding, text clean-up, rules)
* ``operators``  the business computations, grouped by subject
* ``plans``      refresh jobs that write tables, and named callables per report
* ``streaming``  Structured Streaming versions of the two sales facts
"""

__all__ = ["config", "functions", "operators", "plans", "sources", "streaming"]
