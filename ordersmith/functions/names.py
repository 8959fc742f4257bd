"""Customer-name rule: first and last name are the first two pieces of the name
split on every single space (U+0020), empty pieces counting.

'Ann Lee' gives Ann / Lee, 'Dr. Jane Smith' gives Dr. / Jane, 'Ann  Lee' gives
Ann / '' and ' Ann Lee' gives '' / Ann. Tabs do not split. When the name key is
absent both parts are a single space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Value of both name parts when the payload has no customer_name key.
ABSENT_NAME_PART = " "


def has_name_space(name: Column) -> Column:
    """A name the rule can split: it holds at least one U+0020."""
    return F.contains(name, F.lit(" "))


def first_name(name: Column, name_present: Column) -> Column:
    return F.when(name_present, F.split_part(name, F.lit(" "), F.lit(1))).otherwise(
        F.lit(ABSENT_NAME_PART)
    )


def last_name(name: Column, name_present: Column) -> Column:
    return F.when(name_present, F.split_part(name, F.lit(" "), F.lit(2))).otherwise(
        F.lit(ABSENT_NAME_PART)
    )


def name_token_count(name: Column) -> Column:
    """Number of pieces of the name split on U+0020, empty pieces counting."""
    return (F.length(name) - F.length(F.replace(name, F.lit(" "), F.lit(""))) + 1).cast("int")
