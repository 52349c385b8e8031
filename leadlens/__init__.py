"""leadlens: lead-scoring data preparation, modelling and drift monitoring on Spark.

The package turns the day-to-day work of a lead-conversion model into Spark jobs:
cleaning warehouse leads and landed CSV batches, fitting feature encoders,
scoring with published logistic models, evaluating classifiers, profiling
tables, testing batches for distribution drift and retraining when drift
appears, in batch and as Structured Streaming jobs.

Layout:
    sources/    reading the warehouse table, the landed-file store and CSV text
    functions/  column expressions: cleaning rules, presets, distribution tails
    operators/  DataFrame operators: features, scoring, metrics, drift, profiling
    plans/      end-to-end jobs, one function per named query
    streaming/  Structured Streaming jobs over landed files
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
