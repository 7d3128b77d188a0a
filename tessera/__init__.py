"""tessera: whole-slide image cohort analytics on Spark.

Every stage of a weakly supervised slide-classification workflow is a
DataFrame operator keyed by slide (or by run and fold): manifests and
patient-safe splits, tissue segmentation, tiling, patch embedding,
attention-based multiple-instance scoring and training, evaluation metrics,
attention percentiles and heat maps.
"""

__version__ = "0.1.0"
