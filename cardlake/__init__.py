"""cardlake: card-catalog and price-history analytics on Apache Spark.

The package loads a nested card document and a nested price document into
four warehouse tables (``card``, ``card_types``, ``card_mana``,
``card_price``), keeps a price table current from a live quote feed, and
answers questions about card strength, rules-text length, prices and price
volatility.  Every operation is a lazy DataFrame transformation that runs on
the cluster; nothing is collected to the driver.

Layout
------
``sources``    readers for the raw documents, the quote feed and the warehouse
``functions``  Column -> Column helpers (cleaning, parsing, bucketing)
``operators``  reusable DataFrame -> DataFrame building blocks
``plans``      the warehouse load and the analyses built from the operators
``streaming``  Structured Streaming jobs over the quote feed and card sets
``jobs``       one function per published query, taking (spark, data_dir)
"""

__version__ = "0.1.0"
