"""starmart: a Spark-native film-ratings mart.

Loads delivered CSV files into typed staging tables, builds a star schema
(five dimensions and a rating fact with gap-free surrogate keys), refreshes
it with slowly changing dimension rules, audits keys and values, answers
ranked dashboard reports and follows a rating snapshot feed, in batch and as
a stream.  Everything is expressed as DataFrame operations so that Catalyst
plans it and the work spreads over the cluster.

Packages:

* ``sources``   -- reading the staging tables, parsing delivered CSV lines,
                   writing and swapping output tables.
* ``functions`` -- column expressions: money parsing, list splitting, text
                   normalisation, UTC calendar days.
* ``operators`` -- reusable DataFrame operators: gap-free keys, prefix sums,
                   top-k, latest-per-key, SCD refreshes, audits, sketches and
                   graph iterations.
* ``plans``     -- the film mart itself: dimensions, fact, dashboards,
                   analytics, audits, feed jobs and the batch mart build.
* ``streaming`` -- Structured Streaming jobs over the rating snapshot feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
