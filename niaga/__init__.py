"""niaga: order, sales and fulfilment analytics for multi-channel sellers, on Spark.

The library turns a seller's raw exports (order headers and lines, status
logs, invoices, the stock ledger, pick exports, label print requests and the
item, store and channel catalogues) into reports and checks:

* ``niaga.sources`` reads the tables with declared schemas, decodes the label
  request payloads and writes report tables.
* ``niaga.functions`` holds column expressions: exact decimal proration,
  text cleaning, JSON flags and address building.
* ``niaga.operators`` holds DataFrame -> DataFrame building blocks
  (milestones, cost of goods, bundle expansion, picking, label fields,
  data-quality checks, analytics).
* ``niaga.plans`` assembles them into the end-to-end jobs: the line-level
  sales report and the two shipping-label datasets.
* ``niaga.streaming`` keeps milestone, overlay and hourly tables current from
  streams of status events, label requests and orders.

Every job is a function of DataFrames (or of a table root path) that returns
a DataFrame; nothing is collected to the driver.
"""

from niaga.session import build_session, checkpoint_root

__all__ = ["build_session", "checkpoint_root"]
