"""reviewkit: product-review analytics as composable Spark DataFrame functions.

The library cleans raw review exports (every field text, dates in mixed
formats), summarises them by product, customer, month and day, stores keyed
serving tables, and answers review lookups and top-N rankings over any period.
Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own expressions, so the same code runs on a laptop
and on a cluster.
"""

__version__ = "0.1.0"
