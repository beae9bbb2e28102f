"""Preparing text corpora for language-model training, one module per operator.

Every operator works on whole tables of documents, web pages or vectors and
splits hot keys, so no task or driver has to hold an unbounded group.
"""
