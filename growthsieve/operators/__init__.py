"""DataFrame-to-DataFrame transformations, independent of storage paths and output publishing.

Raw tables may be skewed on any key. Operators therefore first reduce their input to one row per key and day
with an aggregation, which Spark partially applies before the shuffle. A company's history is then bounded by
the number of dates, so it is safe to window over. Unbounded groups, such as sectors and watchlists,
are handled by ``skew``, ``ordering`` and ``tiles``.
"""
