"""storeline: multi-store commerce sync and analytics on Spark.

The package keeps the entity tables of many online stores (orders, customers,
products, variants, inventory items, refunds) current from paginated API feeds,
and computes the sales dashboard of every store in one distributed pass.

Layout:

- ``sources``    reading stored tables, recorded API pages and the live API.
- ``functions``  column expressions shared by the jobs (dates, ids, ages).
- ``operators``  DataFrame -> DataFrame building blocks (versions, analytics,
                 audits, bookmarks, sinks).
- ``plans``      whole jobs composed from operators (loads, sync, dashboard, SQL).
- ``streaming``  Structured Streaming versions of the sync and the totals.

Every function takes the tenant, the time zone and the clock as arguments;
nothing collects entity rows to the driver.
"""

TENANT = "users_stores_id"
