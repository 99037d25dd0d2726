"""Surrogates where forms run short, and for names that need care; all people and addresses are made up."""

from __future__ import annotations

import re

from linkrank.llm import personal


def test_addresses_of_which_all_short_forms_are_taken(spark):
    every = [".".join(f"{i:04d}") for i in range(10_000)]
    docs = spark.createDataFrame([(k, " ".join(every[k::10])) for k in range(10)], "doc_id long, text string")
    new = [x for r in personal.pseudonymise(docs, b"k").collect() for x in r.text.split()]
    assert len(new) == len(set(new)) == 10_000 and not set(new) & set(every)


def test_names_with_apostrophes_and_feminine_names(spark):
    docs = spark.createDataFrame([(1, "Mr O'Brien came. O'Brien's hat."), (2, "Госпожа Анна Иванова и господин")], "doc_id long, text string")
    irish, russian = (r.text for r in personal.pseudonymise(docs, b"k").orderBy("doc_id").collect())
    assert "Brien" not in irish and (m := re.fullmatch(r"Mr (\w+) came\. (\w+)'s hat\.", irish)) and m[1] == m[2]
    assert re.fullmatch(r"Госпожа \w+ \w+(ва|ская|енко) и господин", russian) and "Иванова" not in russian
