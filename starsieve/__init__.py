"""Prepare, classify and evaluate labelled catalogues with Spark.

The library loads and combines labelled sources, validates raw candidate
records, fills missing values, encodes and bins features, makes reproducible
holdout splits, trains gradient-boosted trees, scores whole tables in batch or
as a stream, and reports precision, recall and F1.  Every step is a Spark
DataFrame plan or a Spark ML stage.
"""

from starsieve.spec import DEFAULT_SPEC, CatalogSpec

__all__ = ["CatalogSpec", "DEFAULT_SPEC"]
