"""riskbeam: customer credit-risk scoring from payment transactions, on Spark.

The package turns raw payment events into per-customer behavioural features,
derives a proxy risk label by segmenting customers on recency, frequency and
monetary value (RFM), trains and compares classifiers, evaluates held-out
predictions and scores customers in batch or as a stream.

Layout
------
``functions``  column expressions (time parsing, score bands, payload coercion)
``sources``    declared-schema readers and table sinks
``operators``  DataFrame -> DataFrame building blocks (aggregates, RFM,
               segmentation, preprocessing, weight of evidence, metrics,
               sampling, model fitting, scoring)
``plans``      end-to-end jobs taking ``(spark, data_dir)``
``streaming``  Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
