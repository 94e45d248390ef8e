"""DataFrame transformations. The jobs in :mod:`coldtrail.plans` compose them and write the results."""
