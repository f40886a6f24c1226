"""Licences stated in documents, recognised sentence by sentence.

A text is cut into sentences and each is normalised to lower-case words. A statement such
as "released under the ..." is followed by the names of licences; the texts of some
licences are known by their own sentences. The sequence of identifiers found is matched
against ordered rules. Text between two recognised parts does not matter, their order does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read_table

# What comes before a licence's name, unless it is denied, and between two names.
MADE_PUBLIC = "(?:licen[sc]ed|released|distributed|available|published|provided|offered|shared|issued|sourced)"
STATEMENT = (
    r"(?<!\bnot )(?<!\bnot be )(?<!\bnot yet )(?<!\bnever )(?<!\bno longer )(?<!n t )\b"
    rf"(?:{MADE_PUBLIC}(?: (?!(?:not|never|{MADE_PUBLIC}) )[^ ]+)*? under|modify it under|subject to|covered by|governed by)"
    r" (?:either |both |one |any )?(?:of )?(?:the )?(?:terms |conditions |terms and conditions )?(?:of )?(?:either )?(?:the |an? )?"
)
NEXT_NAME = r"\G(?!^)(?: licen[sc]e)? (?:and or|and|or)(?: under)?(?: the)?(?: terms of)?(?: the)? "

VERSION = r"(?: licen[sc]e)?(?: version| ?v)? ?"
# A short name counts as a licence's if the word licence, another name or nothing follows.
SHORT_NAME_END = r"(?: licen[sc]e|(?= (?:or|and|see) |$))"


def _gnu(name: str, short: str, version: str) -> tuple[str, str]:
    """Patterns of a GNU licence: with later versions, and of this version alone."""
    name = rf"(?:gnu )?(?:{name} public licen[sc]e(?: (?:gnu )?{short})?|{short})"
    later = r"(?: of the licen[sc]e)?(?: ?\+| (?:or|and) (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?)"
    publisher = r"(?: as published by the free software foundation)?(?: either)?"
    after, before = rf"{name}{publisher}{VERSION}{version}", rf"version {version}"
    return rf"{after}{later}|{before}{later} of the {name}|{before} of the {name}{later}", rf"{after}|{before} of the {name}"


GPL2_LATER, GPL2 = _gnu("general", "gpl", "2(?: 0)?")
GPL3_LATER, GPL3 = _gnu("general", "gpl", "3(?: 0)?")
LGPL2_LATER, LGPL2 = _gnu("(?:lesser|library) general", "lgpl", "2 1")
LGPL3_LATER, LGPL3 = _gnu("lesser general", "lgpl", "3(?: 0)?")
AGPL3_LATER, AGPL3 = _gnu("affero general", "agpl", "3(?: 0)?")


def _creative_commons(identifier: str, long: str) -> dict[str, tuple[str, str]]:
    """Names of all versions of a Creative Commons licence."""
    name = rf"(?:cc|creative commons) (?:{identifier.lower().replace('-', ' ')}|{long})(?: licen[sc]e)?(?: version| v)? ?"
    return {
        f"cc-{identifier.lower()}-{version}-name": (f"CC-{identifier}-{version}", name + version.replace(".", " "))
        for version in ("4.0", "3.0", "2.5", "2.0", "1.0")
    }


SHARE_ALIKE, NON_COMMERCIAL, NO_DERIVATIVES = " share ?alike", " non ?commercial", " no ?deriv(?:ative)?s"

# Identifier: the licence, and its name in a statement. Names of later versions come first.
NAMES = {
    "apache-name": ("Apache-2.0", rf"apache(?: software)?{VERSION}2(?: 0)?"),
    "mit-name": ("MIT", rf"(?:mit|expat)(?: x11| expat)?{SHORT_NAME_END}"),
    "isc-name": ("ISC", rf"isc{SHORT_NAME_END}"),
    "bsd2-name": ("BSD-2-Clause", "(?:2|two) clause (?:simplified )?bsd|bsd (?:2|two) clause|simplified bsd"),
    "bsd3-name": ("BSD-3-Clause", "(?:3|three) clause (?:new |revised |modified )?bsd|bsd (?:3|three) clause|(?:new|revised|modified) bsd"),
    "mpl2-name": ("MPL-2.0", rf"(?:mozilla public licen[sc]e(?: mpl)?|mpl){VERSION}2(?: 0)?"),
    "gpl2-later-name": ("GPL-2.0-or-later", GPL2_LATER),
    "gpl3-later-name": ("GPL-3.0-or-later", GPL3_LATER),
    "lgpl2-later-name": ("LGPL-2.1-or-later", LGPL2_LATER),
    "lgpl3-later-name": ("LGPL-3.0-or-later", LGPL3_LATER),
    "agpl3-later-name": ("AGPL-3.0-or-later", AGPL3_LATER),
    "gpl2-name": ("GPL-2.0", GPL2),
    "gpl3-name": ("GPL-3.0", GPL3),
    "lgpl2-name": ("LGPL-2.1", LGPL2),
    "lgpl3-name": ("LGPL-3.0", LGPL3),
    "agpl3-name": ("AGPL-3.0", AGPL3),
    # Without a version, these name any.
    "lgpl-name": ("LGPL", "(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)"),
    "agpl-name": ("AGPL", "(?:gnu )?(?:affero general public licen[sc]e|agpl)"),
    "gpl-name": ("GPL", "(?:gnu )?(?:general public licen[sc]e|gpl)"),
    "bsd-name": ("BSD", f"bsd{SHORT_NAME_END}"),
    "epl2-name": ("EPL-2.0", rf"(?:eclipse public licen[sc]e(?: epl)?|epl){VERSION}2(?: 0)?"),
    "boost-name": ("BSL-1.0", rf"boost software{VERSION}(?:1 0)?|bsl 1 0"),
    "zlib-name": ("Zlib", f"zlib(?: libpng)?{SHORT_NAME_END}"),
    "unlicense-name": ("Unlicense", "unlicen[sc]e"),
    **_creative_commons("BY", "attribution"),
    **_creative_commons("BY-SA", f"attribution{SHARE_ALIKE}"),
    **_creative_commons("BY-NC", f"attribution{NON_COMMERCIAL}"),
    **_creative_commons("BY-ND", f"attribution{NO_DERIVATIVES}"),
    **_creative_commons("BY-NC-SA", f"attribution{NON_COMMERCIAL}{SHARE_ALIKE}"),
    **_creative_commons("BY-NC-ND", f"attribution{NON_COMMERCIAL}{NO_DERIVATIVES}"),
    "cc0-name": ("CC0-1.0", "(?:creative commons )?cc0(?: 1 0)?|creative commons zero"),
}

# Identifier: a sentence, or its telling part, of a licence's own text.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files the software to deal in the software without restriction",
    "mit-notice": "the above copyright notice and this permission notice (?:including the next paragraph )?shall be included"
    " in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is"
    " hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-redistribute": "redistribution and use in source and binary forms with or without modification are permitted"
    " provided that the following conditions are met",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorse": "may be used to endorse or promote products derived from this software",
    "bsd-as-is": "as is and any express or implied warranties",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and"
    " accompanying documentation covered by this license",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "zlib-altered": "altered source versions must be plainly marked as such",
    "unlicense-domain": "this is free and unencumbered software released into the public domain",
}

# Licence, and the identifiers that must follow each other.
RULES = (
    *((license, (name,)) for name, (license, _) in NAMES.items()),
    ("MIT", ("mit-grant", "mit-notice")),
    ("ISC", ("isc-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Zlib", ("zlib-origin", "zlib-altered")),
    ("Unlicense", ("unlicense-domain",)),
    ("BSD-3-Clause", ("bsd-redistribute", "bsd-endorse")),
    ("BSD-3-Clause", ("bsd-redistribute", "bsd-binary", "bsd-endorse")),
    ("BSD-2-Clause", ("bsd-redistribute", "bsd-binary", "bsd-as-is")),
)

# A sentence ends at its mark, unless a small letter or a number follows, or at a line without words.
SENTENCE_END = r"(?<=[.!?])\s++(?![a-z0-9])|\n[^\p{L}\p{N}\n]*+\n"
# "License: MIT" states a licence too, and so do "Dual-licensed: MIT or ...", "MIT licensed" and the form in source files.
LABEL = r"(?i)\blicen[sc]e(?:d|-identifier)?:\s"
NAME_FIRST = r"(?i)(?<!not )(?<![\w.+-])([\w.+-]++) licen[sc]ed\b(?!,? (?:under|by|to|from|for|as)\b)"

WORD_END = r"(?![\p{L}\p{N}])"
_ANY_NAME = "|".join(f"(?:{name}){WORD_END}" for _, name in NAMES.values())
_ANY_SENTENCE = "|".join(SENTENCES.values())
# A heading consists of a licence's name alone.
HEADING = rf"^(?=.*licen[sc]e)(?:the )?(?=(?:{_ANY_NAME})$)"
RECOGNISED = rf"(?:(?:{STATEMENT}|{NEXT_NAME})(?=(?:{_ANY_NAME}))|{HEADING}|\b(?=(?:{_ANY_SENTENCE})\b))({_ANY_NAME}|{_ANY_SENTENCE})"


def recognised_sentences(text: Column) -> Column:
    """Identifiers of the licence names and sentences recognised in a text, in its order."""
    known = {name: pattern for name, (_, pattern) in NAMES.items()} | SENTENCES
    identifier = lambda found: F.coalesce(*(F.when(found.rlike(f"^(?:{pattern})$"), name) for name, pattern in known.items()))
    labelled = lambda sentence: F.regexp_replace(
        F.regexp_replace(sentence, LABEL, " licensed under "), NAME_FIRST, " licensed under $1 licence "
    )
    normal = lambda sentence: F.trim(F.regexp_replace(F.lower(labelled(sentence)), r"[^\p{L}\p{N}+]+", " "))
    found = lambda sentence: F.regexp_extract_all(normal(sentence), F.lit(RECOGNISED), F.lit(1))
    return F.transform(F.flatten(F.transform(F.split(text, SENTENCE_END), found)), identifier)


def stated_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, n_statements, sentences): the licences that each document states.

    Needs doc_id and text; other columns are ignored. A row for each document and
    licence; none for documents without a licence, so none for null or empty texts.
    `sentences` are all recognised identifiers in order. Repeated rows give repeated results.
    """
    sequence = F.concat(F.lit(" "), F.array_join("sentences", "  "), F.lit(" "))
    counted = F.array(
        *(
            F.struct(
                F.lit(name).alias("license"),
                sum(
                    F.size(F.split(sequence, f" {'  '.join(ids)} ")) - 1
                    for rule_name, ids in RULES
                    if rule_name == name
                ).alias("n_statements"),
            )
            for name in dict.fromkeys(name for name, _ in RULES)
        )
    )
    return (
        docs.select("doc_id", recognised_sentences(F.col("text")).alias("sentences"))
        .where(F.size("sentences") > 0)
        .select("doc_id", "sentences", F.explode(counted).alias("found"))
        .where("found.n_statements > 0")
        .select("doc_id", "found.license", "found.n_statements", "sentences")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in all documents."""
    return stated_licenses(read_table(spark, data_dir, "documents"))
