"""riskfold: PySpark operators and jobs for binary-outcome tabular modelling.

The library profiles, cleans and encodes applicant tables, rolls history
tables up to one feature row per applicant, ranks features by weight of
evidence and information value, imputes gaps, removes outliers, and trains,
cross-validates and applies classifiers.  Every operator is a lazy
``DataFrame -> DataFrame`` transformation or a fit step that collects only
bounded metadata (vocabularies, edges, coefficients, trees).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
