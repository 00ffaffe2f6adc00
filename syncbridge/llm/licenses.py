"""Finding license texts in documents by diagonal voting, with DataFrame functions alone.

Every run of three words in every document is hashed and joined to the hashes
of the known license wordings. A match says where the wording would have to
begin; this difference of positions is its diagonal. A wording that is quoted
gathers its votes on one diagonal, or, where words were added or left out, on
neighbouring ones. The words of the place that was voted for are then compared
with the wording, since sister licenses differ in a single word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

GRAM = 3
# How far apart the diagonals of one quotation may lie, in words.
DRIFT = 4
# Share of a wording's runs that must be found.
MIN_COVERAGE = 0.6
# Words that make another license of the same wording, with or without a space inside.
QUALIFIERS = r"\b(share ?alike|non ?commercial|no ?deriv|lesser|library general|affero)"

# Phrases that name a license by themselves; they count only when complete.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Wordings that are often quoted with small changes.
WORDINGS = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
    "with the license": "apache-2",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "licensed under the gnu lesser general public license": "lgpl",
    "under the terms of the gnu lesser general public license": "lgpl",
    "subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
}
# Words kept on both sides of a match: the longest wording fits in, wherever in it the match lies.
REACH = max(len(wording.split()) for wording in WORDINGS) + DRIFT

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_words(text: Column) -> Column:
    """Words in lower case: runs of ASCII letters and digits and of any other characters beyond ASCII."""
    # Two letters beyond ASCII have ASCII letters as their lower case; they must not turn into those.
    plain = F.replace(F.replace(text, F.lit("K"), F.lit("¤")), F.lit("İ"), F.lit("¤"))
    return F.filter(F.split(F.lower(plain), NOT_A_WORD), lambda word: word != "")


def _grams(words: Column) -> Column:
    """Place and hash of every run of :data:`GRAM` words, in order; none for fewer words."""
    starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM)).otherwise(F.expr("cast(array() as array<int>)"))
    return F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get(words, i + n) for n in range(GRAM)]).alias("hash")))


def _known_grams(words: Column) -> Column:
    """The runs that stand in some phrase or wording, each with the words around it."""
    known = {tuple(run) for text in (*PHRASES, *WORDINGS) for run in zip(*[text.split()[n:] for n in range(GRAM)])}
    hashes = [F.xxhash64(*map(F.lit, run)) for run in sorted(known)]
    return F.transform(F.filter(_grams(words), lambda gram: gram["hash"].isin(hashes)), lambda gram: F.struct(
        gram["at"].alias("at"), gram["hash"].alias("hash"),
        F.slice(words, F.greatest(gram["at"] - REACH, F.lit(0)) + 1, 2 * REACH).alias("around")))


def _qualifiers(words: Column) -> Column:
    found = F.regexp_extract_all(F.array_join(words, " "), F.lit(QUALIFIERS), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(found, lambda word: F.replace(word, F.lit(" "), F.lit("")))))


def wordings(spark: SparkSession) -> DataFrame:
    """The run hashes of all phrases and wordings: some hundred rows, whatever the size of the documents."""
    rows = [(text, label, exact) for known, exact in ((PHRASES, True), (WORDINGS, False)) for text, label in known.items()]
    known = spark.createDataFrame(rows, "wording string, label string, exact boolean")
    split = known.withColumn("wording_words", license_words(F.col("wording")))
    hashed = split.withColumn("grams", _grams(F.col("wording_words")))
    return hashed.select("wording", "wording_words", "label", "exact", F.size("grams").alias("n_grams"),
                         F.inline("grams").alias("in_wording", "hash"))


def license_report(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: word count, places of complete phrases, the labels found and how complete the best match is.

    ``n_base`` counts the places of the phrases, ``first_word`` and
    ``last_word`` are the smallest and largest (words from 0, null if there is
    none), ``base_labels`` and ``labels`` list labels sorted and joined by
    commas, ``score`` is the largest share of a wording that was found. A null
    or empty text has no words and no labels. Rows that repeat an id with the
    same text give one row.
    """
    hashed = docs.select(F.col(id_col).alias("id"), license_words(F.coalesce(F.col(text_col), F.lit(""))).alias("words"))
    # Each document has a row, also without a match.
    grams = (hashed.select("id", F.size("words").cast("bigint").alias("n_words"), _known_grams(F.col("words")).alias("grams"))
             .select("id", "n_words", F.inline_outer("grams").alias("at", "hash", "around")))
    start, size = F.col("at") - F.col("in_wording"), F.size("wording_words")
    # The words from where the wording begins to where it ends at most.
    begin = F.greatest(start, F.lit(0))
    quoted = F.slice("around", begin - F.greatest(F.col("at") - REACH, F.lit(0)) + 1, start + size + DRIFT - begin)
    voted = grams.join(F.broadcast(wordings(docs.sparkSession)), "hash", "left").withColumns({"start": start, "quoted": quoted})
    diagonals = voted.groupBy("id", "wording", "start").agg(
        F.max("n_words").alias("n_words"), F.first("label").alias("label"), F.first("exact").alias("exact"),
        F.first("n_grams").alias("n_grams"), F.first("wording_words").alias("wording_words"),
        F.first("quoted").alias("quoted"), F.count_distinct("in_wording").alias("votes"))
    near = Window.partitionBy("id", "wording").orderBy("start").rangeBetween(0, DRIFT)
    merged = diagonals.withColumns({
        "last_start": F.max("start").over(near),
        "share": F.when(F.col("exact"), F.col("votes")).otherwise(
            F.least(F.sum("votes").over(near), F.col("n_grams"))) / F.col("n_grams")})

    def same_license(last_start: Column) -> Column:
        """Whether the quoted words, up to the end on the last diagonal, are those of the wording and of no sister license."""
        words = F.slice("quoted", 1, last_start + size - F.greatest("start", F.lit(0)))
        common = F.size(F.array_intersect("wording_words", words))
        return (common >= MIN_COVERAGE * F.size(F.array_distinct("wording_words"))) & (_qualifiers(words) == _qualifiers(F.col("wording_words")))

    complete = F.col("exact") & (F.col("votes") == F.col("n_grams"))
    # A diagonal with enough votes of its own needn't answer for words that only its neighbours reach.
    alone = (F.col("votes") >= MIN_COVERAGE * F.col("n_grams")) & same_license(F.col("start"))
    quotes = F.when(~F.col("exact") & (F.col("share") >= MIN_COVERAGE), alone | same_license(F.col("last_start"))).otherwise(False)
    merged = merged.withColumn("found", complete | quotes)
    found = F.col("found")

    def labels(which: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return merged.groupBy("id").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(complete, 1)).alias("n_base"),
        F.min(F.when(complete, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(complete, F.col("start"))).cast("bigint").alias("last_word"),
        labels(complete).alias("base_labels"), labels(found).alias("labels"),
        F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
    ).withColumnRenamed("id", id_col)
