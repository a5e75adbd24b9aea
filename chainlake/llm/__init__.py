"""Text corpus preparation for language-model training. Nothing else in chainlake imports this.

Operators take DataFrames and select their inputs by column name: ``doc_id`` and ``text``,
``vec_id`` and ``embedding``, or ``page_id``, ``url`` and ``html``. Other columns are never read.
When an operator returns its input rows, result columns overwrite input columns of the same name.
"""
