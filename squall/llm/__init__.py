"""Operators that prepare text corpora for training language models.

Each operator takes and returns DataFrames and has a module of its own;
:mod:`squall.llm.queries` applies them to the tables of a data folder. Nothing
else in the library imports this subpackage."""
