"""starlens: star-schema outcome analytics on Spark.

Measures are defined once and evaluated at any grain over a fact table and its
dimensions. The ``plans`` package applies the general operators to a hospital
encounter star: it curates a raw encounter feed, checks its keys, publishes it,
and answers the dashboard, workbook and analyst questions over it.
"""

__version__ = "0.1.0"
