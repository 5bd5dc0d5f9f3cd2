"""spindle: EEG monitoring analytics on Spark.

Decodes keyed sample messages, EDF recordings and frame CSV archives into one
sample schema, cuts each subject's channels into sliding windows, scores every
window with a wavelet/surrogate/approximate-entropy indicator, and serves the
result table to alerting and dashboard reads. Batch and Structured Streaming jobs
share the same DataFrame functions.
"""

__version__ = "0.1.0"
