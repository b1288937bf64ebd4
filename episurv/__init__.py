"""Pathogen surveillance analytics on Apache Spark.

``jobs`` run on a directory of input tables. They are composed from ``plans`` (the surveillance logic, as
DataFrame transformations), which build on the generic ``operators`` and ``functions``. ``sources`` reads and
writes files, and ``streaming`` incrementally updates stored tables as new files arrive.
"""

from episurv.settings import Settings

__all__ = ["Settings"]
