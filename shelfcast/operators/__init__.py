"""DataFrame-to-DataFrame transformations.

Operators expect NaN to be converted to null on read, as in :mod:`shelfcast.sources.tables`.
"""
