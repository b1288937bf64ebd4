"""Operators that prepare text corpora for language-model training. Nothing else in the library imports them.

Each module implements one operator and documents its algorithm; ``jobs`` runs them on a directory of tables.
Operators first select only the columns they need, so extra input columns never collide with their internal ones.
"""

from episurv.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
