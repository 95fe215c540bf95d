"""All jobs and analyses, exposed as functions that take a Spark session and an input table folder.

Queries that write data also accept an ``output`` folder, which defaults to a new folder under
``spark.checkpoint.dir``. If a query can be expressed in SQL, a matching constant next to it holds a
minimal DuckDB reference implementation that the tests compare it against.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

TOPICS = """
    acquisition archives station_files readings maps quality stations wind climate streams models
""".split()


def catalog() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
