"""Helpers for spells: history records with a validity interval in their ``periode`` field.

A spell is active from its start date through its end date, inclusive, and is open-ended if it has no end date. It is
valid if it has a start date and does not end before it. Spells are sorted by start date, then array position. If
several are active on a date, the last in that order is the effective one.

A company's full history is stored in one row, so these functions operate on arrays and need no shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmlake.functions.nested import last_item
from firmlake.functions.values import day


def dated_items(items: Column, **fields: str) -> Column:
    """Convert all items to structs of ``starts``, ``pos``, ``ends`` and ``fields``, which are given as dotted paths.

    The fields are extracted from the array outside any lambda, so the scan can prune the other nested fields.
    """
    columns = [
        reduce(lambda parent, name: parent[name], path.split("."), items)
        for path in fields.values()
    ]
    zipped = F.arrays_zip(
        items["periode"].alias("periode"),
        *(c.alias(name) for name, c in zip(fields, columns)),
    )

    def to_spell(item: Column, position: Column) -> Column:
        period = item["periode"]
        return F.struct(
            day(period["gyldigFra"]).alias("starts"),
            position.alias("pos"),
            day(period["gyldigTil"]).alias("ends"),
            *(item[name].alias(name) for name in fields),
        )

    return F.transform(zipped, to_spell)


def is_sound(spell: Column) -> Column:
    """Return true if the spell has a start date and does not end before it, otherwise false or null."""
    start_date = spell["starts"]
    return start_date <= F.coalesce(spell["ends"], start_date)


def valid_spells(items: Column, **fields: str) -> Column:
    """Return the valid spells from ``dated_items``, sorted by start date and position."""
    return F.sort_array(F.filter(dated_items(items, **fields), is_sound))


def drop_null_values(history: Column) -> Column:
    """Drop spells whose ``value`` is null."""
    return F.filter(history, lambda spell: spell["value"].isNotNull())


def is_active_on(spell: Column, as_of: Column) -> Column:
    """Return true if the spell is active on the given date, otherwise false or null."""
    return as_of.between(spell["starts"], F.coalesce(spell["ends"], as_of))


def spells_active_on(history: Column | str, as_of: Column) -> Column:
    """Return the spells that are active on the given date."""
    return F.filter(history, lambda spell: is_active_on(spell, as_of))


def any_active_on(history: Column | str, as_of: Column) -> Column:
    """Return whether any spell is active on the given date. The result is never null."""
    return F.exists(history, lambda spell: is_active_on(spell, as_of)).eqNullSafe(True)


def spell_as_of(history: Column | str, as_of: Column) -> Column:
    """Return the effective spell on the given date, or null if none is active."""
    return last_item(spells_active_on(history, as_of))


def value_as_of(history: Column | str, as_of: Column) -> Column:
    """Return the ``value`` of the effective spell on the given date."""
    return spell_as_of(history, as_of)["value"]


def earliest_start(history: Column | str) -> Column:
    """Return the earliest start date of a sorted history."""
    return F.get(history, 0)["starts"]


def latest_end(history: Column) -> Column:
    """Return the latest end date, or null if any spell is open-ended."""
    end_dates = history["ends"]
    return F.when(F.forall(end_dates, F.isnotnull), F.array_max(end_dates))
