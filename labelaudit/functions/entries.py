"""Category entries: parsing the stored JSON text, writing it back, and the
pair-list text.

An entry is ``struct<category, category_sentiment_label,
category_sentiment_score, subcategory, subcategory_sentiment_label,
subcategory_sentiment_score>``.  Stored entries are JSON text in the
evaluation table; parsing follows these rules:

* text that is null, empty or not JSON -> ``empty``;
* JSON other than an array -> ``rejected``, except that ``{}`` is an empty list;
* a missing category/subcategory is '', a missing label ``Neutral``, a
  missing score 0.0; scores may be numbers or numeric text;
* walking the array in order, the first faulty entry decides: an element that is
  not an object or a null score -> ``rejected``; non-numeric score text or a null
  text field -> ``empty``;
* otherwise ``ok`` with the typed entries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from labelaudit import schemas
from labelaudit.functions.json_text import json_elements, json_fields, json_value
from labelaudit.functions.once import with_columns_once
from labelaudit.functions.text import decimal, non_empty

_TEXT_DEFAULTS = (("category", ""), ("category_sentiment_label", "Neutral"),
                  ("subcategory", ""), ("subcategory_sentiment_label", "Neutral"))
_SCORES = ("category_sentiment_score", "subcategory_sentiment_score")

OK, EMPTY, REJECTED = "ok", "empty", "rejected"


def empty_entries() -> Column:
    return F.array().cast(schemas.ENTRIES)


def _get(m: Column, key: str) -> Column:
    return F.try_element_at(m, F.lit(key))


def _has(m: Column, key: str) -> Column:
    return F.map_contains_key(m, F.lit(key))


def _score_fault(m: Column, key: str) -> Column:
    v = _get(m, key)
    return (F.when(~_has(m, key), F.lit(0))
            .when(v.isNull(), F.lit(2))
            .when(decimal(v).isNull(), F.lit(1))
            .otherwise(F.lit(0)))


def _entry_fault(m: Column) -> Column:
    """0 fine, 1 makes the list empty, 2 rejects it (checked in the order
    the fields are read: category score, subcategory score, text fields)."""
    text_null = F.lit(False)
    for key, _ in _TEXT_DEFAULTS:
        text_null = text_null | (_has(m, key) & _get(m, key).isNull())
    cat, sub = _score_fault(m, _SCORES[0]), _score_fault(m, _SCORES[1])
    return (F.when(m.isNull(), F.lit(2))
            .when(cat > 0, cat).when(sub > 0, sub)
            .when(text_null, F.lit(1)).otherwise(F.lit(0)))


def _typed_entry(m: Column) -> Column:
    def text(key, default):
        return F.when(_has(m, key), _get(m, key)).otherwise(F.lit(default))

    def score(key):
        return (F.when(_has(m, key), decimal(_get(m, key)))
                .otherwise(F.lit(0.0)))

    return F.struct(
        text("category", "").alias("category"),
        text("category_sentiment_label", "Neutral").alias("category_sentiment_label"),
        score("category_sentiment_score").alias("category_sentiment_score"),
        text("subcategory", "").alias("subcategory"),
        text("subcategory_sentiment_label", "Neutral").alias("subcategory_sentiment_label"),
        score("subcategory_sentiment_score").alias("subcategory_sentiment_score"))


def _listed(value: Column) -> Column:
    """The entries of a JSON value as maps (an element that is not an object
    gives null); null when the value is not a list of entries."""
    fields = json_fields(value)
    return (F.when(F.size(fields) == 0, F.array().cast("array<map<string,string>>"))
            .otherwise(F.transform(json_elements(value), json_fields)))


def _checked_elements(listed: Column) -> Column:
    """Per array element: its fault code ``f`` and typed entry ``e``."""
    return F.transform(listed, lambda m: F.struct(_entry_fault(m).alias("f"), _typed_entry(m).alias("e")))


def _from_checked(value: Column, checked: Column) -> Column:
    first_fault = F.aggregate(checked, F.lit(0),
                              lambda acc, x: F.when(acc > 0, acc).otherwise(x["f"]))
    status = (F.when(value.isNull(), F.lit(EMPTY))
              .when(checked.isNull() | (first_fault == 2), F.lit(REJECTED))
              .when(first_fault == 1, F.lit(EMPTY))
              .otherwise(F.lit(OK)))
    entries = (F.when(status == OK, F.transform(checked, lambda x: x["e"]))
               .otherwise(empty_entries()))
    return F.struct(status.alias("status"), entries.alias("entries"))


def with_parsed_entries(df, text: str | Column, out: str):
    """``df`` plus ``out``: ``struct<status string, entries array<entry>>`` from
    stored JSON ``text`` (a column or its name).  The JSON is parsed and each
    element checked once per row; status and entries are then read off that."""
    value, listed, checked = (f"_{part}_{out}" for part in ("value", "listed", "checked"))
    x = with_columns_once(df, {value: json_value(F.col(text) if isinstance(text, str) else text)})
    x = with_columns_once(x, {listed: _listed(F.col(value))})
    x = with_columns_once(x, {checked: _checked_elements(F.col(listed))})
    return x.withColumn(out, _from_checked(F.col(value), F.col(checked))).drop(value, listed, checked)


def entries_to_json(entries: Column) -> Column:
    """Stored JSON text of an entry array; nulls are written as null and an
    empty (or null) array as ``[]``."""
    return F.to_json(F.coalesce(entries, empty_entries()),
                     {"ignoreNullFields": "false"})


def pair_list(entries: Column, only_complete: bool = False) -> Column:
    """'category:subcategory' of each entry in order, joined by ', '."""
    items = entries
    if only_complete:
        items = F.filter(entries, lambda e: non_empty(e["category"])
                         & non_empty(e["subcategory"]))
    return F.array_join(
        F.transform(items, lambda e: F.concat(e["category"], F.lit(":"),
                                              e["subcategory"])), ", ")
