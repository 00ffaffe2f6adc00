"""Record synchronisation between a storefront and a CRM, as Spark jobs.

The library keeps storefront *buffer tables* (outboxes whose rows carry their
own sync state) and CRM *mirror tables* current:

* claim pending records in priority order under a row limit or an
  orders-plus-items budget, and deliver them as JSON;
* escalate records the CRM reports as failed, from ``retry`` to ``failed``;
* load storefront records by natural key;
* maintain mirror tables from JSON change feeds with stale-version rejection,
  shallow property merging and soft deletes, in batch or as a stream.

Every operator is a function from DataFrames to DataFrames built from Spark's
built-in expressions; reading and writing happen in :mod:`syncbridge.sources`.
"""

__version__ = "0.1.0"
