"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. Unless an operator documents otherwise:

* null text is treated as empty, and texts are never truncated;
* rows with a null id are ignored, because no result could reference them;
* other columns are ignored, whatever their names;
* an empty table gives an empty result.

Nothing else in the library depends on this package.
"""
