"""Sales-order ETL and reporting on Spark.

Landed order rows are cleaned, split into a star schema (customer and
product dimensions with repeatable surrogate keys, and an order fact), key
checked, published as one snapshot, and reported on. Every step is a
DataFrame transformation that Spark plans and distributes.
"""

__version__ = "0.1.0"
