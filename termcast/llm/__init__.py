"""Operators that prepare a text corpus for training language models. The rest of termcast does not use them."""

from termcast.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
