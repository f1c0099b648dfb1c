"""Operations on DataFrames of points.

A points DataFrame has the columns `features array<double>` and `grp string`. Duplicate rows are
counted separately, and group labels are matched exactly. A point's *cost* is its squared distance
to its assigned center.
"""
