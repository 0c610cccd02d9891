"""Find licence notices in documents by voting of matched word runs on diagonals.

Every run of three words is hashed and joined to the places where notices hold
the same run. A copied notice puts all its matches at one offset between
document and notice, its diagonal; a missing or added word shifts the rest to
a neighbouring diagonal. The share of a notice's runs found on neighbouring
diagonals is its score. Licences that differ in a name or version only are told
apart by runs that a copy must hold. Only column expressions and joins are used.

Defined results: NULL texts have no words. Rows with equal ids are read as one
document. Word positions count from 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RUN = 3
# Diagonals at most this far apart belong to one copy of a notice.
DRIFT = 3
# Share of a notice's runs that a copy must hold.
ENOUGH = 0.8


@dataclass(frozen=True)
class Notice:
    """A licence's label, words that announce it, and whether all of them must stand together.

    ``needed`` are runs of the words without which a text announces another licence.
    """

    label: str
    words: str
    exact: bool = False
    needed: tuple[str, ...] = ()


PHRASES = (
    Notice("mit", "under the mit license", True),
    Notice("apache-2", "apache license version 2", True),
    Notice("cc-by-nc", "cc by nc", True),
)
NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee"),
    Notice("gpl-2", "gnu general public license version 2"),
    Notice("gpl-3", "gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license version"),
    Notice("agpl-3", "gnu affero general public license version 3"),
    Notice("mpl-2", "mozilla public license version 2 0"),
    Notice("epl-2", "eclipse public license version 2 0"),
    Notice("cc-by", "creative commons attribution 4 0 international license"),
    Notice("cc-by-sa", "creative commons attribution sharealike 4 0 international license"),
    Notice("cc-by-nc", "creative commons attribution noncommercial 4 0 international license"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
)


def _gnu_headers(label: str, name: str, version: str, any_version: bool = False) -> tuple[Notice, ...]:
    """The file header of a GNU licence: whole, its core alone, and for one version only."""
    core = f"gnu {name} public license as published by the free software foundation"
    named = " ".join(f"gnu {name} public".split()[:RUN])
    later, only = ((named,), (named,)) if any_version else ((named, f"either version {version}"), (named, f"foundation version {version}"))
    return (
        Notice(
            label,
            f"you can redistribute it and or modify it under the terms of the {core} either version {version} of the license"
            " or at your option any later version",
            needed=later,
        ),
        Notice(label, f"{core} either version {version}", needed=later),
        Notice(label, f"{core} version {version}", needed=only),
    )


HEADERS = (
    *_gnu_headers("gpl-2", "general", "2"),
    *_gnu_headers("gpl-3", "general", "3"),
    *_gnu_headers("lgpl", "lesser general", "3", any_version=True),
    *_gnu_headers("lgpl", "library general", "2", any_version=True),
    *_gnu_headers("agpl-3", "affero general", "3"),
    Notice(
        "mpl-2",
        "this source code form is subject to the terms of the mozilla public license v 2 0"
        " if a copy of the mpl was not distributed with this file you can obtain one at",
    ),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", needed=("license v 2",)),
    *(
        Notice(
            "epl-2",
            "this program and the accompanying materials are made available under the terms of the"
            f" eclipse public license {version} which is available at",
            needed=(" ".join(f"license {version}".split()[:RUN]),),
        )
        for version in ("2 0", "v 2 0", "v2 0")
    ),
)
OPENINGS = (
    Notice(
        "gpl-2",
        "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general"
        " public license is intended to guarantee your freedom to share and change free software",
        needed=("public license is",),
    ),
    Notice(
        "gpl-3",
        "the gnu general public license is a free copyleft license for software and other kinds of works the licenses for most"
        " software and other practical works are designed to take away your freedom to share and change the works",
        needed=("gnu general public",),
    ),
    Notice(
        "lgpl",
        "this license the lesser general public license applies to some specially designated software packages typically libraries"
        " of the free software foundation and other authors who decide to use it",
    ),
    Notice(
        "lgpl",
        "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu"
        " general public license supplemented by the additional permissions listed below",
    ),
    Notice(
        "agpl-3",
        "the gnu affero general public license is a free copyleft license for software and other kinds of works specifically"
        " designed to ensure cooperation with the community in the case of network server software",
        needed=("gnu affero general",),
    ),
    Notice(
        "mpl-2",
        "1 1 contributor means each individual or legal entity that creates contributes to the creation of or owns covered software"
        " 1 2 contributor version means the combination of the contributions of others if any used by a contributor",
    ),
    Notice(
        "epl-2",
        "eclipse public license v 2 0 the accompanying program is provided under the terms of this eclipse public license agreement"
        " any use reproduction or distribution of the program constitutes recipient s acceptance of this agreement",
        needed=("license v 2",),
    ),
)

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The join key under which every document meets one row, with its word count as position.
_WHOLE = 0


def words(text: Column) -> Column:
    """Lower-cased words of a text.

    Letters beyond ASCII are part of words in either case, so lower-casing
    them too changes no word's bounds.
    """
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), _BETWEEN_WORDS), "")


def _run_hashes(column: str) -> Column:
    """(at, run) for every run of words, and the word count under the key all documents share."""
    runs = F.transform(
        F.slice(column, 1, F.greatest(F.size(column) - (RUN - 1), F.lit(0))),
        lambda word, i: F.struct(i.alias("at"), F.xxhash64(word, *(F.get(column, i + n) for n in range(1, RUN))).alias("run")),
    )
    whole = F.struct(F.size(column).alias("at"), F.lit(_WHOLE).cast("long").alias("run"))
    return F.concat(runs, F.array(whole))


def _needed_places(notice: Notice) -> Column:
    """Places of the runs that a copy of the notice must hold."""
    split = notice.words.split()
    runs = [" ".join(split[i : i + RUN]) for i in range(len(split) - RUN + 1)]
    return F.array(*(F.lit(runs.index(run)) for run in notice.needed)).cast("array<int>")


def _rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A small table of constants."""
    structs = (F.struct(*(F.lit(value).alias(name) for name, value in row.items())) for row in rows)
    return spark.range(1).select(F.inline(F.array(*structs)))


def _notice_runs(spark: SparkSession, notices: tuple[Notice, ...]) -> DataFrame:
    """(run, notice, place) for every run of words of the notices."""
    texts = _rows(spark, [{"notice": i, "text": n.words} for i, n in enumerate(notices)])
    found = texts.withColumn("words", words(F.col("text"))).select("notice", F.explode(_run_hashes("words")).alias("found"))
    runs = found.where(F.col("found.run") != _WHOLE).select("found.run", "notice", F.col("found.at").alias("place"))
    return runs.union(_rows(spark, [{"run": _WHOLE, "notice": -1, "place": 0}]))


def find_notices(docs: DataFrame, notices: tuple[Notice, ...] = PHRASES + NOTICES + HEADERS + OPENINGS) -> DataFrame:
    """(doc_id, n_words, found) of every document.

    ``found`` lists the notices with label, first word, share of runs found and
    whether the notice is an exact phrase.
    """
    split = docs.select("doc_id", words(F.col("text")).alias("words"))
    runs = split.select("doc_id", F.explode_outer(_run_hashes("words")).alias("found")).select("doc_id", "found.at", "found.run")
    # The notices are constants of this module, a few hundred rows.
    matched = runs.join(F.broadcast(_notice_runs(docs.sparkSession, notices)), "run")
    diagonals = matched.groupBy("doc_id", "notice", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_set("place").alias("places"), F.sum("at").alias("words")
    )
    facts = _rows(docs.sparkSession, [
        {"notice": i, "label": n.label, "exact": n.exact, "runs": len(n.words.split()) - RUN + 1, "needed": _needed_places(n)}
        for i, n in enumerate(notices)
    ])
    # An exact phrase needs one diagonal, so copies side by side are not merged.
    in_order = Window.partitionBy("doc_id", "notice").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    copies = diagonals.join(F.broadcast(facts), "notice", "left").withColumn("apart", apart.cast("int"))
    copies = copies.withColumn("copy", F.sum(F.coalesce("apart", F.lit(0))).over(in_order))
    held = F.array_distinct(F.flatten(F.collect_list("places")))
    found = copies.groupBy("doc_id", "notice", "copy").agg(
        F.first("label").alias("label"),
        F.first("exact").alias("exact"),
        F.min(F.greatest("diagonal", F.lit(0))).alias("first_word"),
        (F.size(held) / F.first("runs")).alias("share"),
        (F.size(F.array_except(F.first("needed"), held)) == 0).alias("told"),
        F.sum("words").alias("words"),
    )
    enough = F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(ENOUGH)
    notice = F.when(enough & F.col("told"), F.struct("label", "exact", "first_word", "share"))
    return found.groupBy("doc_id").agg(
        F.sum(F.when(F.col("notice") < 0, F.col("words"))).alias("n_words"), F.collect_list(notice).alias("found")
    )
