"""Random forests for failure prediction: training, persistence, scoring, inspection and explainability.

Every forest, whether trained here or externally, is a table with the ``forest_trees`` schema: one row per tree.
"""
