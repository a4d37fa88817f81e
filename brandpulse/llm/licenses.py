"""License notices in texts, found by ordered signature rules in native expressions.

A text is reduced to its words in lower case, one space apart, so a rule need not
care for punctuation or line breaks. Every rule has a keyword; its pattern runs
only on texts that hold the keyword, and most texts hold none. One pass over a text
finds the keywords it holds. Detections are then
resolved by their place: one that lies inside another of the same or a stronger
priority is dropped, so "apache license version 2.0" does not also count as
"apache license".
"""

from __future__ import annotations

import json
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from brandpulse.llm.common import documents

# Phrases whose places are counted, with their label.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Label, keyword, identifier, name. Identifiers and names are patterns over plain words;
# whatever a name matches holds its keyword.
LICENSES = [
    ("afl-3.0", "academic free", "afl 3 0", "academic free license(?: version| v)? ?3 0"),
    ("agpl-3.0", "affero", "agpl 3 0(?: only| or later)?", "gnu affero general public license(?: as published .{0,60}?)?,?(?: version| v)? ?3"),
    ("apache-1.1", "apache", "apache 1 1", "apache(?: software)? license(?: version| v)? ?1 1"),
    ("apache-2.0", "apache", "apache 2 0", "apache(?: software)? license(?: version| v)? ?2 0"),
    ("artistic-2.0", "artistic", "artistic 2 0", "artistic license(?: version| v)? ?2 0"),
    ("blueoak-1.0", "blue oak", "blueoak 1 0 0", "blue oak model license(?: version| v)? ?1 0 0"),
    ("bsd-2-clause", "bsd", "bsd 2 clause", "(?:simplified bsd|bsd 2 clause|2 clause bsd) license"),
    ("bsd-2-clause", "freebsd", "bsd 2 clause", "freebsd license"),
    ("bsd-3-clause", "bsd", "bsd 3 clause", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license"),
    ("bsd-4-clause", "bsd", "bsd 4 clause", "(?:original bsd|bsd 4 clause|4 clause bsd) license"),
    ("0bsd", "bsd", "0bsd", "(?:zero clause bsd|bsd zero clause) license"),
    ("bsl-1.0", "boost", "bsl 1 0", "boost software license(?: version| v)? ?1 0"),
    ("busl-1.1", "business source", "busl 1 1", "business source license(?: version| v)? ?1 1"),
    ("cc0-1.0", "cc0", "cc0 1 0", "cc0 1 0 universal"),
    ("cc-by-3.0", "creative commons", "cc by 3 0", "creative commons attribution 3 0"),
    ("cc-by-4.0", "creative commons", "cc by 4 0", "creative commons attribution 4 0"),
    ("cc-by-nc-4.0", "creative commons", "cc by nc 4 0", "creative commons attribution non ?commercial 4 0"),
    ("cc-by-nc-nd-4.0", "creative commons", "cc by nc nd 4 0", "creative commons attribution non ?commercial no ?deriv(?:ative)?s 4 0"),
    ("cc-by-nc-sa-4.0", "creative commons", "cc by nc sa 4 0", "creative commons attribution non ?commercial share ?alike 4 0"),
    ("cc-by-nd-4.0", "creative commons", "cc by nd 4 0", "creative commons attribution no ?deriv(?:ative)?s 4 0"),
    ("cc-by-sa-3.0", "creative commons", "cc by sa 3 0", "creative commons attribution share ?alike 3 0"),
    ("cc-by-sa-4.0", "creative commons", "cc by sa 4 0", "creative commons attribution share ?alike 4 0"),
    ("cddl-1.0", "common development", "cddl 1 0", "common development and distribution license(?: cddl)?(?: version| v)? ?1 0"),
    ("cecill-2.1", "cecill", "cecill 2 1", "cecill(?: free software)? license(?: agreement)?(?: version| v)? ?2 1"),
    ("cpl-1.0", "common public", "cpl 1 0", "common public license(?: version| v)? ?1 0"),
    ("epl-1.0", "eclipse", "epl 1 0", "eclipse public license(?: version| v)? ?1 0"),
    ("epl-2.0", "eclipse", "epl 2 0", "eclipse public license(?: version| v)? ?2 0"),
    ("eupl-1.2", "european union", "eupl 1 2", "european union public licen[cs]e(?: version| v)? ?1 2"),
    ("fdl-1.3", "free documentation", "gfdl 1 3(?: only| or later)?", "gnu free documentation license(?: version| v)? ?1 3"),
    ("gpl-2.0", "gnu general", "gpl 2 0(?: only| or later)?", "gnu general public license(?: as published .{0,60}?)?(?: version| v)? ?2"),
    ("gpl-3.0", "gnu general", "gpl 3 0(?: only| or later)?", "gnu general public license(?: as published .{0,60}?)?(?: version| v)? ?3"),
    ("isc", "isc", "isc", "isc license"),
    ("lgpl-2.1", "lesser general", "lgpl 2 1(?: only| or later)?", "gnu lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-3.0", "lesser general", "lgpl 3 0(?: only| or later)?", "gnu lesser general public license(?: version| v)? ?3"),
    ("mit", "mit", "mit", "(?:the )?mit license"),
    ("mit-0", "mit", "mit 0", "mit no attribution(?: license)?"),
    ("mpl-1.1", "mozilla", "mpl 1 1", "mozilla public license(?: version| v)? ?1 1"),
    ("mpl-2.0", "mozilla", "mpl 2 0", "mozilla public license(?: version| v)? ?2 0"),
    ("ms-pl", "microsoft", "ms pl", "microsoft public license"),
    ("ncsa", "illinois", "ncsa", "university of illinois ncsa open source license"),
    ("odbl-1.0", "open database", "odbl 1 0", "open (?:data commons open )?database license(?: version| v)? ?1 0"),
    ("ofl-1.1", "sil open font", "ofl 1 1", "sil open font license(?: version| v)? ?1 1"),
    ("osl-3.0", "open software", "osl 3 0", "open software license(?: version| v)? ?3 0"),
    ("postgresql", "postgresql", "postgresql", "postgresql license"),
    ("psf-2.0", "python software", "psf 2 0", "python software foundation license(?: version| v)? ?2"),
    ("unlicense", "unlicense", "unlicense", "(?:the )?unlicense"),
    ("upl-1.0", "universal permissive", "upl 1 0", "universal permissive license(?: version| v)? ?1 0"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl(?: license)?"),
    ("zlib", "zlib", "zlib", "zlib license"),
]

# Priority and form of the rules made for every license; 1 is the strongest.
NAME_FORMS = [
    (1, "(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(?:{name})"),
    (1, "(?:subject to|governed by|under) (?:the )?(?:terms (?:and conditions )?of )?(?:the )?(?:{name})"),
    (2, "{name}"),
]
# The same for forms that hold the identifier only.
IDENTIFIER_FORMS = [
    (1, "(?:licensed|released|distributed|published|available) under (?:the )?(?:terms of )?(?:the )?(?:{id})"),
    (1, "spdx license identifier {id}"),
    (2, "{id} license"),
]

# Priority, label, keyword, pattern: notices without a name of their own.
NOTICES = [
    (1, "mit", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    (1, "isc", "permission to use copy", "permission to use copy modify and or distribute this software for any purpose"),
    (1, "bsd", "redistribution and use", "redistribution and use in source and binary forms with or without modification are permitted"),
    (1, "apache-2.0", "apache org", "(?:https? )?(?:www )?apache org licenses license 2 0"),
    (1, "gpl", "gnu org", "(?:https? )?(?:www )?gnu org licenses gpl(?: [23] 0)?"),
    (1, "cc-by", "creativecommons org", "(?:https? )?creativecommons org licenses by [0-9] 0"),
    (1, "cc-by-sa", "creativecommons org", "(?:https? )?creativecommons org licenses by sa [0-9] 0"),
    (1, "cc0-1.0", "creativecommons org", "(?:https? )?creativecommons org publicdomain zero 1 0"),
    (3, "gpl", "gnu general", "gnu general public license"),
    (3, "lgpl", "lesser general", "gnu lesser general public license"),
    (3, "apache", "apache", "apache license"),
    (3, "bsd", "bsd", "bsd license"),
    (3, "cc-by", "cc by", "cc by"),
    (3, "mpl", "mozilla", "mozilla public license"),
    (3, "public-domain", "public domain", "(?:released|dedicated|placed) (?:in|in?to) the public domain"),
    (3, "proprietary", "all rights reserved", "all rights reserved"),
]
# How sure a detection of each priority is.
CERTAINTY = {1: 1.0, 2: 0.9, 3: 0.7}
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def signature_rules() -> list[dict]:
    """Every rule with its keyword, in order of priority."""
    named = [(priority, label, keyword, form.format(name=name))
             for label, keyword, _, name in LICENSES for priority, form in NAME_FORMS]
    # The keyword of an identifier is the part that it always has.
    named += [(priority, label, spdx.split("(")[0], form.format(id=spdx))
              for label, _, spdx, _ in LICENSES for priority, form in IDENTIFIER_FORMS]
    rules = sorted({*named, *NOTICES})
    # Places are told apart by whole words: the spaces around a match are not part of it.
    return [{"priority": p, "label": label, "keyword": f" {word}", "pattern": f"(?<= )(?:{pattern})(?= )"}
            for p, label, word, pattern in rules]


def plain_words(text: Column) -> Column:
    """The words of ``text``, A-Z in lower case, each between single spaces; a null text has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_replace(F.concat(F.lit(" "), lower, F.lit(" ")), _SEPARATORS, " ")


def _spaces(words: Column) -> Column:
    return (F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))).cast("long")


def _places(words: Column, rule: Column) -> Column:
    """Where ``rule`` matches: start and end, with what is needed to resolve overlaps."""
    found = F.regexp_extract_all(words, rule["pattern"], F.lit(0))
    # Text before each match; a walk over both gives the places.
    between = F.split(words, rule["pattern"], -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(
        "array<struct<start:int,back:int,priority:int,label:string>>").alias("out"))

    def step(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(
            begin.alias("start"), (-end).alias("back"), rule["priority"].alias("priority"),
            rule["label"].alias("label")))).alias("out"))

    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    return F.aggregate(pairs, start, step, lambda state: state["out"])


def _resolved(places: Column) -> Column:
    """``places`` without those inside another of the same or a stronger priority."""
    kind = "array<struct<start:int,end:int,priority:int,label:string>>"
    start = F.struct(*(F.lit(0).alias(f"reach{p}") for p in CERTAINTY), F.array().cast(kind).alias("out"))

    def step(state: Column, place: Column) -> Column:
        end = -place["back"]
        reach = F.when(place["priority"] == 1, state["reach1"]).when(
            place["priority"] == 2, F.greatest(state["reach1"], state["reach2"])).otherwise(
            F.greatest(*(state[f"reach{p}"] for p in CERTAINTY)))
        kept = F.concat(state["out"], F.array(F.struct(place["start"].alias("start"), end.alias("end"),
                                                       place["priority"].alias("priority"), place["label"].alias("label"))))
        return F.when(end <= reach, state).otherwise(F.struct(
            *(F.when(place["priority"] == p, F.greatest(state[f"reach{p}"], end)).otherwise(state[f"reach{p}"])
              .alias(f"reach{p}") for p in CERTAINTY), kept.alias("out")))

    return F.aggregate(F.array_sort(places), start, step, lambda state: state["out"])


def rules_by_stem(rules: list[dict]) -> dict[str, dict]:
    """``rules`` by the shortest keyword that theirs begins with, and a pattern that finds a match of any of them.

    No stem begins with another, so a word of a text begins at most one.
    """
    groups, stem = {}, None
    for rule in sorted(rules, key=lambda r: r["keyword"]):
        keyword = rule["keyword"][1:]
        if stem is None or not keyword.startswith(stem):
            stem = keyword
            groups[stem] = []
        groups[stem].append(rule)
    return {stem: {"pattern": "|".join(r["pattern"] for r in same), "rules": same} for stem, same in groups.items()}


def scan_licenses(docs: DataFrame, rules: list[dict] | None = None) -> DataFrame:
    """``docs`` with ``words`` (the plain text scanned) and ``detections``.

    A detection has ``start`` and ``end`` (characters of ``words``), ``priority``
    and ``label``; they come by place. A null text has none. Columns of these
    names in the input are replaced, all others stay.
    """
    groups = rules_by_stem(signature_rules() if rules is None else rules)
    rule = "struct<priority:int,label:string,keyword:string,pattern:string>"
    table = F.from_json(F.lit(json.dumps(groups)), f"map<string,struct<pattern:string,rules:array<{rule}>>>")
    words = F.col("words")
    # Alternatives by their first letter: few are tried at each word.
    stems = "|".join(f"{letter}(?:{'|'.join(stem[1:] for stem in same)})"
                     for letter, same in groupby(groups, key=lambda stem: stem[:1]))
    held = F.array_distinct(F.regexp_extract_all(words, F.lit(f" (?=({stems}))"), F.lit(1)))
    likely = F.filter(F.transform(held, lambda stem: table[stem]), lambda group: F.rlike(words, group["pattern"]))
    matching = F.filter(F.flatten(F.transform(likely, lambda group: group["rules"])),
                        lambda r: F.contains(words, r["keyword"]) & F.rlike(words, r["pattern"]))
    return (docs.withColumn("words", plain_words(F.col("text")))
            .withColumn("detections", _resolved(F.flatten(F.transform(matching, lambda r: _places(words, r))))))


def _joined(labels: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(labels)), ",")


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """Places of the base phrases and all license labels of every document."""
    words = F.col("words")
    n_words = F.greatest(_spaces(words) - 1, F.lit(0))
    first, last, count, labels = [], [], [], []
    for phrase, label in BASE_PHRASES.items():
        inside = F.contains(words, F.lit(f" {phrase} "))
        first.append(F.when(inside, _spaces(F.substring_index(words, f" {phrase} ", 1))))
        last.append(F.when(inside, n_words - _spaces(F.substring_index(words, f" {phrase} ", -1))
                           - len(phrase.split())))
        count.append(F.when(inside, F.regexp_count(words, F.lit(f" {phrase}(?= )"))).otherwise(0))
        labels.append(F.when(inside, F.lit(label)))
    base = F.array_compact(F.array(*labels))
    strongest = F.array_min(F.transform("detections", lambda d: d["priority"]))
    score = F.coalesce(*(F.when(strongest == p, F.lit(c)) for p, c in CERTAINTY.items()), F.lit(0.0))
    return scan_licenses(documents(spark, tables).select(F.col("doc_id").cast("long"), "text")).select(
        "doc_id", n_words.alias("n_words"), sum(count[1:], count[0]).cast("long").alias("n_base"),
        F.least(*first).alias("first_word"), F.greatest(*last).alias("last_word"),
        _joined(base).alias("base_labels"),
        _joined(F.concat(base, F.transform("detections", lambda d: d["label"]))).alias("labels"),
        score.alias("score"))
