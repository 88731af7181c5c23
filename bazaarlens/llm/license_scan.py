"""Licences that a text names or quotes, recognised sentence by sentence.

Each sentence is normalised and looked up among known licence sentences. The
known ones, in their order, are matched against rules: a rule is a run of
sentences that together state one licence. Longer rules come first and use up
their sentences, so a full licence text is not reported as a shorter one too.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names that people give licences in "licensed under ...", by SPDX identifier. All known sentences
#: are in normalised form: lower case, words and digits only.
NAMES = {
    "MIT": ["mit license", "mit", "mit open source license", "expat license"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache 2 0 license",
                   "apache 2 0", "apache 2 license", "apache software license version 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "ISC": ["isc license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mozilla public license v 2 0"],
    "EPL-1.0": ["eclipse public license v1 0", "eclipse public license 1 0"],
    "EPL-2.0": ["eclipse public license v2 0", "eclipse public license 2 0", "eclipse public license v 2 0"],
    "EUPL-1.2": ["european union public license 1 2", "eupl version 1 2", "eupl 1 2"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0", "boost software license"],
    "OFL-1.1": ["sil open font license version 1 1", "sil open font license 1 1"],
    "Artistic-2.0": ["artistic license 2 0", "artistic license version 2 0"],
    "Zlib": ["zlib license"],
    "0BSD": ["0bsd license", "zero clause bsd license"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal license", "creative commons zero v1 0 universal"],
}
#: The GNU licences, their versions, and the Creative Commons terms with their words.
GNU = {"GPL": ("general", ["2.0", "3.0"]), "LGPL": ("lesser general", ["2.1", "3.0"]), "AGPL": ("affero general", ["3.0"])}
CC_TERMS = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives",
            "BY-NC": "attribution noncommercial", "BY-NC-SA": "attribution noncommercial sharealike",
            "BY-NC-ND": "attribution noncommercial noderivatives"}
#: Sentences of licence texts and notices, by the short names that the rules use.
QUOTED = {
    "reserved": "all rights reserved",
    "apache use": "you may not use this file except in compliance with the license",
    "apache copy": "you may obtain a copy of the license at",
    "apache address": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "mit grant": "permission is hereby granted free of charge to any person obtaining a copy of this software"
                 " and associated documentation files the software to deal in the software without restriction"
                 " including without limitation the rights to use copy modify merge publish distribute sublicense"
                 " and or sell copies of the software and to permit persons to whom the software is furnished to do so"
                 " subject to the following conditions",
    "mit notice": "the above copyright notice and this permission notice shall be included in all copies or"
                  " substantial portions of the software",
    "bsd grant": "redistribution and use in source and binary forms with or without modification are permitted"
                 " provided that the following conditions are met",
    "bsd source": "redistributions of source code must retain the above copyright notice this list of conditions and"
                  " the following disclaimer",
    "bsd binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions"
                  " and the following disclaimer in the documentation and or other materials provided with the"
                  " distribution",
    "bsd names": "nor the names of its contributors may be used to endorse or promote products derived from this"
                 " software without specific prior written permission",
    "isc grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
                 " hereby granted provided that the above copyright notice and this permission notice appear in all"
                 " copies",
    "0bsd grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is"
                  " hereby granted",
    "zlib grant": "permission is granted to anyone to use this software for any purpose including commercial"
                  " applications and to alter it and redistribute it freely subject to the following restrictions",
    "mpl notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: Runs of quoted sentences and the licence that each states; earlier rules go first.
TEXTS = [
    (["bsd grant", "bsd source", "bsd binary", "bsd names"], "BSD-3-Clause"),
    (["bsd grant", "bsd source", "bsd binary"], "BSD-2-Clause"),
    (["licensed Apache-2.0", "apache use", "apache address"], "Apache-2.0"),
    (["licensed Apache-2.0", "apache use", "apache copy"], "Apache-2.0"),
    (["licensed Apache-2.0", "apache use"], "Apache-2.0"),
    (["mit grant", "mit notice"], "MIT"), (["mit grant"], "MIT"), (["isc grant"], "ISC"), (["0bsd grant"], "0BSD"),
    (["zlib grant"], "Zlib"), (["mpl notice"], "MPL-2.0"), (["unlicense"], "Unlicense"),
]


def licence_names() -> dict[str, list[str]]:
    """Every licence with its names, those of the GNU and Creative Commons families spelled out."""
    found = {name: list(names) for name, names in NAMES.items()}
    for short, (words, versions) in GNU.items():
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ")
            exact = [f"{gnu}{kind} {mark}{n}" for gnu in ("gnu ", "") for kind in (f"{words} public license", short.lower())
                     for mark in ("", "v", "version ") for n in {number, version.replace(".", " ")}]
            exact += [f"{short.lower()}v{number}", f"gnu {short.lower()}v{number}"]
            found[f"{short}-{version}-only"] = exact + [f"{short.lower()} {version.replace('.', ' ')} only"]
            found[f"{short}-{version}-or-later"] = [
                f"{name} {later}" for name in exact for later in ("or later", "or any later version")]
    for terms, words in CC_TERMS.items():
        for version, scope in (("3.0", "unported"), ("4.0", "international")):
            number = version.replace(".", " ")
            found[f"CC-{terms}-{version}"] = [
                f"cc {terms.lower().replace('-', ' ')} {number}", f"creative commons {words} {number} {scope} license",
                f"creative commons {words} {number} license"]
    return found


def known_sentences() -> tuple[dict[str, str], list[tuple[list[str], str]]]:
    """Known sentences with their identifiers, and the rules over runs of identifiers."""
    known = {text: name for name, text in QUOTED.items()}
    known[QUOTED["isc grant"].replace("and or distribute", "and distribute")] = "isc grant"
    rules = list(TEXTS)
    for short, (words, versions) in GNU.items():
        terms = (f"you can redistribute it and or modify it under the terms of the gnu {words} public license as"
                 " published by the free software foundation")
        known[terms] = f"{short} terms"
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ")
            for later, end in (("or-later", f"either version {number} of the license or at your option any later version"),
                               ("only", f"version {number} of the license")):
                # The version follows after a comma, or after a semicolon as a sentence of its own.
                known[end] = f"version {version} {later}"
                known[f"{terms} {end}"] = f"{short} {version} {later}"
                rules += [([f"{short} {version} {later}"], f"{short}-{version}-{later}"),
                          ([f"{short} terms", f"version {version} {later}"], f"{short}-{version}-{later}")]
    # A licence text uses up the "all rights reserved" of the copyright line above it.
    rules = [(["reserved", *run], name) for run, name in rules] + rules
    for name, said in licence_names().items():
        spdx = " ".join(name.lower().replace("-", " ").replace(".", " ").split())
        known |= {f"licensed under {n}": f"licensed {name}" for n in [*said, spdx]}
        rules.append(([f"licensed {name}"], name))
    return known, [*rules, (["reserved"], "LicenseRef-all-rights-reserved")]


KNOWN, NAMED_RULES = known_sentences()
#: The number of each identifier, one wording of each sentence by number, and the rules over numbers.
NUMBERS = {name: i for i, name in enumerate(dict.fromkeys(KNOWN.values()), 1)}
SENTENCES = {NUMBERS[name]: text for text, name in reversed(KNOWN.items())}
RULES = [(tuple(NUMBERS[part] for part in run), name) for run, name in NAMED_RULES]
#: Wordings that differ from text to text, and what stands for them in known sentences.
WORDINGS = [
    (r"\blicence", "license"),
    (r"^(?:this (?:program|library|software) is free software )(?=you can redistribute it)", ""),
    (r"^(?:neither the names? of .{1,200} )?nor (?:the )?names of (?:its|their|the|any) contributors may be used",
     "nor the names of its contributors may be used"),
    (r"^(?:(?:.{1,80} )?(?:is|are) (?:also |made )?)?(?:licensed|released|distributed|available"
     r"|published|provided) under (?:the )?(?:terms (?:and conditions )?of (?:the )?|an? )?", "licensed under "),
    (r"^(licensed under .*?) (?:the license|see .*|which is available at .*)$", "$1"),
]
#: Known sentences hold one of these words, in any wording.
HINT = r"licen[sc]e|\bunder\b|permission|permitted|redistribut|reserved|public domain"
#: An SPDX line names one licence or two.
SPDX_TWO = r"SPDX-License-Identifier:[ \t]*\(?([^\s()]+) (?:OR|AND) ([^\s()]+)\)?"
#: A sentence ends at a line without words, or at . : ; ! ? before white space, but not after "v." for version.
SENTENCE_END = r"(?<!\b[vV])[.:;!?]+\s+|\n(?:[^\p{L}\p{N}\n]*\n)+|[.:;!?]+$"
#: What may start an item of a list, but also a wrapped line or one of a comment in source code.
LIST_MARK = r"\n\s*(?=[*\-0-9(])"


def sentence_numbers(text: Column) -> Column:
    """The numbers of the known sentences of a text, in order."""
    known = F.from_json(F.lit(json.dumps({text: NUMBERS[name] for text, name in KNOWN.items()})), "map<string,int>")

    def number(sentence: Column) -> Column:
        words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
        for wording, common in WORDINGS:
            words = F.regexp_replace(words, wording, common)
        # Few sentences hold one of these words, and the others need no search.
        return F.when(F.lower(sentence).rlike(HINT), F.try_element_at(known, words))

    def cut_unknown(sentences: Column, at: str) -> Column:
        return F.flatten(F.transform(sentences, lambda s: F.when(
            number(s).isNull() & s.contains("\n"), F.split(s, at)).otherwise(F.array(s))))

    # A licence sentence that is wrapped over lines, or follows other lines, is found either way.
    text = F.regexp_replace(F.coalesce(text, F.lit("")), SPDX_TWO, "\n\nlicensed under $1\n\nlicensed under $2\n\n")
    text = F.regexp_replace(text, r"SPDX-License-Identifier:[ \t]*", "\n\nlicensed under ")
    text = F.regexp_replace(text, r"(licensed under [AL]?GPL-\d\.\d)\+", "$1-or-later")
    sentences = F.split(text, SENTENCE_END)
    lines = cut_unknown(cut_unknown(sentences, LIST_MARK), "\n")
    return F.filter(F.transform(lines, number), lambda n: n.isNotNull())


def licenses_of(numbers: Column) -> Column:
    """The licences that rules find in a run of sentence numbers, each once, by name."""
    rules = F.array(*(F.struct(F.lit("".join(f",{n}," for n in run)).alias("run"), F.lit(name).alias("name"))
                      for run, name in RULES))
    run = F.array_join(F.transform(numbers, lambda n: F.concat(F.lit(","), n.cast("string"), F.lit(","))), "")
    start = F.struct(run.alias("left"), F.array().cast("array<string>").alias("found"))
    return F.when(F.size(numbers) == 0, F.array().cast("array<string>")).otherwise(F.aggregate(
        rules, start, lambda state, rule: F.when(state["left"].contains(rule["run"]), F.struct(
            F.replace(state["left"], rule["run"], F.lit("|")).alias("left"),
            F.array_append(state["found"], rule["name"]).alias("found"))).otherwise(state),
        lambda state: F.array_sort(F.array_distinct(state["found"]))))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id_col``, ``sentences`` (numbers) and ``licenses`` (SPDX names).

    A text without known sentences, an empty or a null one has empty arrays. Rows
    with repeated ids are kept; other columns are not read.
    """
    return docs.select(F.col(id_col), sentence_numbers(F.col(text_col)).alias("sentences")).select(
        id_col, "sentences", licenses_of(F.col("sentences")).alias("licenses"))
