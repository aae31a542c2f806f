"""DataFrame transformations: the shipping and tracking pipeline steps, and the generic
skew-tolerant join, ranking and search operators they rely on.
"""
