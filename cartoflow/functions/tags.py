"""Tag expressions: tag values, category words and their matching rule.

A node's category is the first of its tag values, in tag order, that is
exactly one of the category words. Keys are ignored, so ``name=bar`` is a
bar; case, padding and compound values such as ``bar;cafe`` never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ten categories points of interest are sorted into.
DEFAULT_CATEGORIES = (
    "hospital", "pharmacy", "hotel", "hostel", "bar",
    "cafe", "pub", "nightclub", "restaurant", "parking",
)


def tag_values(tags: Column) -> Column:
    """Tag values as a list of strings, keys ignored, order kept."""
    return F.transform(tags, lambda t: t["value"].cast("string"))


def _vocab_array(vocab: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in vocab]).cast("array<string>")


def category_words(values: Column, vocab: Sequence[str] = DEFAULT_CATEGORIES) -> Column:
    """Distinct category words among ``values`` in order of first occurrence."""
    if not vocab:
        return F.array().cast("array<string>")
    words = _vocab_array(vocab)
    return F.array_distinct(F.filter(values, lambda v: F.array_contains(words, v)))


def first_category(values: Column, vocab: Sequence[str] = DEFAULT_CATEGORIES) -> Column:
    """The first value that is exactly a category word; null when none is."""
    if not vocab:
        return F.lit(None).cast("string")
    words = _vocab_array(vocab)
    return F.try_element_at(F.filter(values, lambda v: F.array_contains(words, v)), F.lit(1))
