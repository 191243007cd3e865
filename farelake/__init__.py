"""farelake: a Spark-native airfare analytics engine.

Raw fare responses are landed into a Parquet lake partitioned by pull date,
cleaned and deduplicated into a staging view, gated by data checks and
published as a fact table and a daily route summary. On top of that sit the
analytical questions: how a route's price moves, how far ahead to book,
which weekday is cheapest, and when two tickets through a hub beat the
through fare.

Every transformation is a plain ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so Catalyst plans and Tungsten executes it; I/O
lives in :mod:`farelake.sources` and composed jobs in :mod:`farelake.plans`.
"""

__version__ = "0.1.0"
