"""Text preprocessing for language model training.

``quality``, ``link_graph`` and ``licenses`` evaluate documents and pages. ``jaccard``, ``repeated_lines`` and
``decontamination`` detect duplicate content and benchmark overlap. ``snapshots`` renders chat logs.
``mixing``, ``sharding`` and ``token_files`` arrange the corpus for training. ``queries`` wraps each in a single call.

Operators read only the columns listed in their docstrings, so other columns may have any name.
Nothing else in the library depends on this package.
"""
