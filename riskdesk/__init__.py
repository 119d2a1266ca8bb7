"""riskdesk: escalation-risk analytics for support tickets on Apache Spark.

The package turns a raw ticket export into validated, profiled, feature-engineered
training sets, trains and compares class-weighted tree models, and scores tickets
in batch or as a stream with a probability, a risk level and the reasons behind it.

Layout:
    functions/  Column expressions (labels, calendar, text, codes, statistics).
    operators/  DataFrame -> DataFrame operators (features, profiling, drift, ...).
    sources/    Readers and writers (Parquet, CSV, JDBC, stores, JSON requests).
    plans/      Multi-step jobs composed from operators (training stages, reports).
    streaming/  Structured Streaming jobs over scoring requests.
    jobs/       Table-level entry points taking (spark, base_dir).
"""

__version__ = "0.1.0"
