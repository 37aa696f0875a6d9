"""Exact similarity self-join of documents, using the Jaccard distance between their word shingle sets.

``join`` is the public API. ``shingles`` builds the sets, ``islands`` assigns the initial regions, ``regions``
splits those too large for one task, and ``voronoi`` implements the partitioning and the in-task recursive join.
"""
