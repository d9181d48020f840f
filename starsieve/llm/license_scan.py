"""Licence notices in texts, by diagonal voting, with DataFrame functions only.

Every pair of neighbouring words of every text is joined to the positions where
the notices have it.  Each match votes for a diagonal: the word at which the
notice would start.  A phrase occurs where its diagonal has all votes.  Longer
notices may have words added or left out, which shifts the rest by a few words,
so votes of neighbouring diagonals are merged.  Each merged span is then
verified: the share of the notice's own word pairs that it covers decides, and
the words that tell licences apart must be those of the notice's licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Phrases that count wherever their words stand together, and their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
# Wording of common licence notices, and their labels.
NOTICES = (
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("you may not use this file except in compliance with the license", "apache-2.0"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl-2.0"),
    ("licensed under the gnu general public license version 3", "gpl"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("you can redistribute it and or modify it under the terms of the gnu lesser general public license", "lgpl"),
    ("you can redistribute it and or modify it under the terms of the gnu affero general public license", "agpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    *((f"licensed under cc by {short} 4 0", f"cc-by-{short.replace(' ', '-')}") for short in ("nc", "sa", "nd", "nc sa", "nc nd")),
    *((f"licensed under a creative commons attribution {terms}4 0 international license", label) for terms, label in (
        ("", "cc-by"), ("noncommercial ", "cc-by-nc"), ("sharealike ", "cc-by-sa"), ("noderivatives ", "cc-by-nd"),
        ("noncommercial sharealike ", "cc-by-nc-sa"), ("noncommercial noderivatives ", "cc-by-nc-nd"))),
    ("has dedicated all copyright and related and neighboring rights to the public domain", "cc0"),
)
# Words that tell licences apart, and what each stands for.  A notice's span must hold what the notice's own wording
# holds, and nothing that no notice of its label has.
TELLING = {
    "mit": "mit", "apache": "apache", "mozilla": "mozilla", "general": "general", "lesser": "lesser", "affero": "affero",
    "noncommercial": "nc", "commercial": "nc", "nc": "nc", "sharealike": "sa", "alike": "sa", "sa": "sa",
    "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "nd": "nd",
}
LEAST_SHARE = 0.7
DRIFT = 2  # words by which neighbouring diagonals may differ
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _notice_pairs(df: DataFrame, phrases, notices) -> DataFrame:
    """A row per word pair of each phrase and notice, and per telling word; as small as the lists."""
    rows = []
    for number, (text, label) in enumerate([*phrases, *notices]):
        words = text.split()
        rows += [(f"{a} {b}", number, label, number < len(phrases), at, len(words) - 1) for at, (a, b) in enumerate(zip(words, words[1:]))]
    # A telling word is a phrase of one word; it has no number in the two lists.
    rows += [(word, -1, sign, True, 0, 1) for word, sign in TELLING.items()]
    return df.sparkSession.createDataFrame(rows, "known string, notice int, label string, exact boolean, at int, pairs int")


def _verified(span: Column, signs: Column, phrases, notices) -> Column:
    """Whether the telling words inside a notice's span are those of its licence."""
    own = [{TELLING[w] for w in text.split() if w in TELLING} for text, _ in notices]
    apt = [set().union(*(signs_ for signs_, (_, other) in zip(own, notices) if other == label)) for _, label in notices]
    table = lambda sets: F.array(*[F.array(*map(F.lit, sorted(x))).cast("array<string>") for x in sets])[span["notice"] - len(phrases)]
    inside = F.transform(F.filter(signs, lambda s: s["start"].between(span["start_word"], span["end_word"])), lambda s: s["label"])
    return (F.size(F.array_except(table(own), inside)) == 0) & (F.size(F.array_except(inside, table(apt))) == 0)


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases=PHRASES, notices=NOTICES,
                    least_share: float = LEAST_SHARE) -> DataFrame:
    """Per document: id, n_words, phrases (start, label) and notices (start, label, share found).

    Starts are word numbers from 0.  A null or empty text has no words and no
    notices.  Every row gets a row, whether its id is null or repeated.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), _SEPARATORS), "")
    # Rows are told apart by their number, as ids may repeat or be null.
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row")).alias("_id"), words.alias("words"))
    pairs = F.when(F.size("words") > 1, F.transform(F.sequence(F.lit(0), F.size("words") - 2), lambda i: F.struct(
        i.alias("pos"), F.concat_ws(" ", F.col("words")[i], F.col("words")[i + 1]).alias("pair"))))
    single = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("pos"), w.alias("pair"))), lambda s: s["pair"].isin(*TELLING))
    every = texts.select("_id", F.size("words").cast("long").alias("n_words"), F.coalesce(F.concat(pairs, single), single).alias("pairs")).select(
        "_id", "n_words", F.explode_outer("pairs").alias("_at")).select("_id", "n_words", "_at.pos", "_at.pair")
    # Spark hashes both sides of the join and compares the words of what meets.
    votes = every.join(F.broadcast(_notice_pairs(docs, phrases, notices)), F.col("pair") == F.col("known"), "left").where(
        # One row per text stays even without a match.
        "notice IS NOT NULL OR pos IS NULL OR pos = 0").select(
        "_id", "n_words", "notice", "label", "exact", "pairs", "pos", "at", (F.col("pos") - F.col("at")).alias("diagonal")).distinct()

    diagonals = votes.groupBy("_id", "n_words", "notice", "label", "exact", "pairs", "diagonal").agg(
        F.collect_set("at").alias("found"), F.min("pos").alias("first"), F.max("pos").alias("last"))
    along = Window.partitionBy("_id", "notice").orderBy("diagonal")
    jump = (F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT) | F.col("exact")
    merged = diagonals.withColumn("_jump", F.coalesce(jump, F.lit(True)).cast("int")).withColumn("run", F.sum("_jump").over(along)).groupBy(
        "_id", "n_words", "notice", "label", "exact", "pairs", "run").agg(
        F.min("diagonal").alias("start"), F.min("first").alias("start_word"), (F.max("last") + 1).alias("end_word"),
        # A place in the notice counts once, however often the span has its words.
        (F.size(F.array_distinct(F.flatten(F.collect_list("found")))) / F.col("pairs")).alias("share"))
    found = F.struct("start", "label", "share")
    spans = merged.groupBy("_id").agg(
        F.max("n_words").alias("n_words"),
        F.collect_list(F.when(F.expr("exact AND notice >= 0 AND share = 1"), found)).alias("phrases"),
        F.collect_list(F.when(F.expr("notice < 0"), F.struct("start", "label"))).alias("signs"),
        F.collect_list(F.when(~F.col("exact") & (F.col("share") >= least_share), F.struct(
            "start", "label", "share", "notice", "start_word", "end_word"))).alias("notices"))
    verified = F.filter("notices", lambda s: _verified(s, F.col("signs"), phrases, notices)) if notices else F.col("notices")
    return spans.select(F.col("_id.id").alias(id_col), "n_words", "phrases", F.transform(verified, lambda s: F.struct(
        s["start"].alias("start"), s["label"].alias("label"), s["share"].alias("share"))).alias("notices"))
