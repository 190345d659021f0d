"""Order and delivery analytics for a grocery-delivery service, written as Spark jobs.

The library reads six raw tables (orders, buyers, couriers, the catalogue and the two
action logs) and answers questions about them: basket sizes, revenue, products bought
together, cancellations, buyer segments, delivery times and data quality.  Every analysis
is a lazy ``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code runs on a laptop and on a cluster; ``orderscope.jobs`` wraps each one as a job
that reads a folder of tables and, where the analysis is a report, publishes its result.
"""

__all__ = ["jobs"]
