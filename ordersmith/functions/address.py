"""Positional address rules.

With p the address split on every comma:

* three parts, 'B S, C, _ ST Z': building B and street S from p1 split at its
  first space, city p2 untrimmed, state and zip from p3 split at its first two
  spaces (the piece before the first space is dropped, the zip keeps the rest);
* two parts with a space in p1: building ' ', street = p1 up to its first
  space, city ' ', state = p1 between its first and second space, zip = the
  first n characters of the whole address, n = 7 when it is longer than 7
  characters and 7 minus its length otherwise;
* any other shape: all five fields NULL.

A three-part address whose p1 has no space or whose p3 has fewer than two
spaces cannot be split this way and is rejected instead. Lengths count code
points; nothing is trimmed or case-folded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersmith.schemas import ADDRESS_FIELDS

# Value of building and city in the two-part shape.
TWO_PART_BLANK = " "
# Zip length of the two-part shape.
TWO_PART_ZIP_CHARS = 7


def _count(s: Column, ch: str) -> Column:
    return F.length(s) - F.length(F.replace(s, F.lit(ch), F.lit("")))


def comma_parts(address: Column) -> Column:
    """Number of comma-separated parts, empty parts counting."""
    return _count(address, ",") + 1


def _after_first(s: Column, ch: str) -> Column:
    return F.substring(s, F.instr(s, ch) + 1, F.lit(1 << 30))


def _first_part(address: Column) -> Column:
    return F.substring_index(address, ",", 1)


def _third_part(address: Column) -> Column:
    return F.substring_index(address, ",", -1)


def is_three_part(address: Column) -> Column:
    return comma_parts(address) == 3


def is_two_part(address: Column) -> Column:
    return (comma_parts(address) == 2) & F.contains(_first_part(address), F.lit(" "))


def unsplittable_three_part(address: Column) -> Column:
    """Three parts, but p1 has no space or p3 fewer than two spaces."""
    return is_three_part(address) & (
        ~F.contains(_first_part(address), F.lit(" ")) | (_count(_third_part(address), " ") < 2)
    )


def address_fields(address: Column) -> list[Column]:
    """The five address fields, in table order, for a non-rejected address."""
    p1 = _first_part(address)
    p2 = F.split_part(address, F.lit(","), F.lit(2))
    p3_rest = _after_first(_third_part(address), " ")
    three = is_three_part(address)
    two = is_two_part(address)
    n = F.length(address)
    zip_chars = F.when(n > TWO_PART_ZIP_CHARS, F.lit(TWO_PART_ZIP_CHARS)).otherwise(
        F.lit(TWO_PART_ZIP_CHARS) - n
    )
    blank = F.lit(TWO_PART_BLANK)
    building = F.when(three, F.substring_index(p1, " ", 1)).when(two, blank)
    street = F.when(three, _after_first(p1, " ")).when(two, F.substring_index(p1, " ", 1))
    city = F.when(three, p2).when(two, blank)
    state = F.when(three, F.substring_index(p3_rest, " ", 1)).when(
        two, F.split_part(p1, F.lit(" "), F.lit(2))
    )
    zip_code = F.when(three, _after_first(p3_rest, " ")).when(
        two, F.substring(address, F.lit(1), zip_chars)
    )
    return [building, street, city, state, zip_code]


def address_struct(address: Column) -> Column:
    return F.struct(*[c.alias(n) for c, n in zip(address_fields(address), ADDRESS_FIELDS)])


def address_shape(address: Column) -> Column:
    """three_part, two_part or unparsed, for an accepted address."""
    return (
        F.when(is_three_part(address), F.lit("three_part"))
        .when(is_two_part(address), F.lit("two_part"))
        .otherwise(F.lit("unparsed"))
    )
