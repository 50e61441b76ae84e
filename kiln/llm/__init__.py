"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its general interface and one job that
applies it to a whole delivered table. ``corpus_pipeline`` at the top of the
repository chains five of them.
"""
