"""Analytical DataFrame transformations, independent of storage paths and specific datasets.

Conventions shared by all operators:

* ``by`` is a list of grouping columns. A null key forms its own group.
* Null, NaN and infinite measures are skipped, and division by zero returns null.
* Counts and quantiles are exact unless the name or an argument says otherwise.
* Keys may be heavily skewed: facts are pre-aggregated before shuffles, and hot keys are split
  for joins and sorts.
* Operators that estimate a join's size or sort a large group run those Spark jobs eagerly.
"""
