"""Cloud-cost analytics on PySpark.

A cost service is polled every five minutes for the cumulative daily cost of each cloud resource. This
package loads those snapshots through bronze, silver and gold tables into a star schema and reports on them.
"""

__version__ = "0.2.0"
