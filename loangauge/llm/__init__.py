"""Text corpus preparation for language-model training: extraction, filtering, deduplication, mixing and archiving.

These conventions apply to every operator unless its docstring says otherwise:

- Null text is treated as an empty string. Texts are processed whole, using memory linear in the longest text.
- Ids are passed through and used as tiebreakers. They may be null or duplicated; rows are matched by content.
- An output column overwrites any input column of the same name. Other column names never cause conflicts.
- Empty input produces an empty result with the usual schema.
"""

from pyspark import cloudpickle

import loangauge

# Pickle this package by value so that executors can run Python tasks without having it installed.
cloudpickle.register_pickle_by_value(loangauge)
