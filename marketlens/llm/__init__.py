"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Unless documented otherwise, all operators follow these conventions:

* Null text is treated as empty, and text is never truncated.
* IDs are integers and may be duplicated or null. A row with a null ID never takes precedence over one with an ID.
* Other input columns pass through, but are overwritten by output columns of the same name.
* Empty input produces an empty result with the usual schema.
"""
