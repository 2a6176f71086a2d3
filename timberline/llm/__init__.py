"""Operators that prepare text for training language models.

Each module holds one operator; :mod:`timberline.llm.text` and
:mod:`timberline.llm.blocks` hold what several of them share. Nothing else in
the library imports this subpackage.
"""
