"""Brute-force reference models of every query, written in plain Python and sharing no code with the library.

Each model takes a :class:`tests.model.estate.DatasetModel` and yields the expected rows for the query of the same
name, as tuples in column order.
"""

import importlib


def get_reference_model(query):
    """Look up a query's reference model by module and function name, returning None if the function is missing."""
    module_name = query.__module__.rpartition(".")[2]
    return getattr(
        importlib.import_module(f"{__name__}.{module_name}"), query.__name__, None
    )
