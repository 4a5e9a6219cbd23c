"""The filter ahead of joins that text operators share with the sales mart."""

from ..operators.key_filter import with_possible_keys

__all__ = ["with_possible_keys"]
