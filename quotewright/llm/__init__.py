"""Text corpus preparation for language models: extraction, filtering, deduplication, mixing and tokenisation.

Operators read only the columns they require, so extra input columns never collide with internal ones.
"""

from quotewright.session import pickle_module_by_value

pickle_module_by_value(__name__)
