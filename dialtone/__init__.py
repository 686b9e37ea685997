"""Spark jobs for a marketplace of phone numbers for sale.

The package turns stored crawl output (fetched pages, raw listing rows, crawl
logs and lookup documents) into a deduplicated serving catalog, keyed listing
stores, crawl frontiers and coverage reports.  Everything is expressed as
DataFrame transformations so that Catalyst plans the work and the cluster runs
it; Python runs inside tasks only to parse HTML.
"""

AS_OF_DEFAULT = "2027-01-01 00:00:00"
