"""Operators that prepare a text corpus for training language models.

Input DataFrames need ``doc_id`` and ``text`` columns (for web pages: ``page_id``, ``url`` and ``html``). Other columns
may have any name: operators ignore them or pass them through, and overwrite only their documented output columns.
``jobs`` applies each operator to the tables in a data directory.
"""

from ridelake.session import pickle_module_by_value

pickle_module_by_value("ridelake")
