"""waitline: queue-wait analytics on Spark.

Polled security-checkpoint wait times are normalised from captured feed
payloads into one fact table of readings, gated by versioned opening hours,
and aggregated into a local weekday x 15-minute profile that answers "how
long is this line usually at this time?".  Around that sit data-quality
checks, replica reconciliation, history repair, opening-hours inference and
Structured Streaming versions of the recurring jobs.

Every operator is a plain function over DataFrames; jobs in
:mod:`waitline.plans` bind them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
