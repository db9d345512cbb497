"""Recognise licences by their sentences.

A text's words, without case and punctuation, are searched for sentences that
licences are known to consist of.  Each becomes an identifier, and ordered
rules read the sequence of identifiers: the first rule that fits takes its
sentences, and the next ones see what is left.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from waitline.llm.support import let

#: The GNU licences: identifier, name and version.
GNU = [(f"{short}{version.removesuffix(' 0').replace(' ', '_')}", f"gnu {name} public license", version) for short, name, versions in (
    ("GPL", "general", ("2", "2 0", "3", "3 0")), ("LGPL", "lesser general", ("2", "2 0", "2 1", "3", "3 0")),
    ("LGPL", "library general", ("2", "2 0")), ("AGPL", "affero general", ("3", "3 0"))) for version in versions]


def gnu_notices(licence: str, name: str, version: str) -> dict[str, str]:
    """The usual notices of a GNU licence, for this version only or for later ones too."""
    by = "as published by the free software foundation"
    this = [f"licensed under the {name} version {version}", f"under the terms of the {name} version {version}",
            f"under the terms of the {name} version {version} {by}", f"under the terms of version {version} of the {name}",
            f"under the terms of version {version} of the {name} {by}", f"under the terms of the {name} {by} version {version}",
            f"under the terms of the {name} {by} version {version} of the license"]
    either = [f"under the terms of the {name} {by} either version {version}{end}" for end in ("", " of the license")]
    later = ("or at your option any later version", "or any later version", "or later")
    return {s: f"{licence}_named" for s in this} | {f"{s} {end}": f"{licence}_or_later" for s in this + either for end in later}


#: Short names of licences, as in SPDX tags: an identifier for each.
TAGS = {
    "mit": "MIT_named", "apache 2 0": "Apache2_named", "isc": "ISC_named", "mpl 2 0": "MPL2_named", "unlicense": "Unlicense_named",
    "bsd 2 clause": "BSD2_named", "bsd 3 clause": "BSD3_named", "bsd 4 clause": "BSD4_named",
    "cc0 1 0": "CC0_named", "epl 2 0": "EPL2_named", "zlib": "Zlib_named",
    "cc by 4 0": "CC_BY_named", "cc by sa 4 0": "CC_BY_SA_named", "cc by nc 4 0": "CC_BY_NC_named",
    "cc by nd 4 0": "CC_BY_ND_named", "cc by nc nd 4 0": "CC_BY_NC_ND_named", "cc by nc sa 4 0": "CC_BY_NC_SA_named",
    **{f"{short} {version}{end}": f"{name}_{'or_later' if end == ' or later' else 'named'}"
       for short, version, name in (("gpl", "2 0", "GPL2"), ("gpl", "3 0", "GPL3"), ("lgpl", "2 0", "LGPL2"), ("lgpl", "2 1", "LGPL2_1"),
                                    ("lgpl", "3 0", "LGPL3"), ("agpl", "3 0", "AGPL3"))
       for end in ("", " only", " or later")},
}
#: Names that people write in a sentence.
SPOKEN = {"mit license": "MIT_named", "gplv2": "GPL2_named", "gplv3": "GPL3_named", "lgplv3": "LGPL3_named", "agplv3": "AGPL3_named",
          "zlib license": "Zlib_named", "eclipse public license 2 0": "EPL2_named", "eclipse public license v 2 0": "EPL2_named"}

#: Known sentences, normalised: an identifier for each.
SENTENCES = {
    **{f"spdx license identifier {tag}": name for tag, name in TAGS.items()},
    **{f"{start} the {spoken}": name for start in ("licensed under", "released under", "under the terms of") for spoken, name in SPOKEN.items()},
    "released under the mit license": "MIT_named",
    "licensed under the mit license": "MIT_named",
    "distributed under the mit license": "MIT_named",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "MIT_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MIT_notice",
    "the software is provided as is without warranty of any kind": "no_warranty",
    "licensed under the apache license version 2 0": "Apache2_named",
    "released under the apache license version 2 0": "Apache2_named",
    "you may not use this file except in compliance with the license": "Apache_comply",
    "you may obtain a copy of the license at": "Apache_copy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "Apache_as_is",
    **{s: name for licence in GNU for s, name in gnu_notices(*licence).items()},
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BSD_grant",
    "redistributions of source code must retain the above copyright notice": "BSD_source",
    "redistributions in binary form must reproduce the above copyright notice": "BSD_binary",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "BSD_advert",
    "the person who associated a work with this deed has dedicated the work to the public domain": "CC0_named",
    "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0": "EPL2_named",
    "this software is provided as is without any express or implied warranty": "Zlib_as_is",
    "the origin of this software must not be misrepresented": "Zlib_origin",
    "may be used to endorse or promote products derived from this software without specific prior written permission": "BSD_endorse",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "ISC_grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted": "ISC_grant",
    "subject to the terms of the mozilla public license v 2 0": "MPL2_named",
    "licensed under cc by 4 0": "CC_BY_named",
    "licensed under cc by sa 4 0": "CC_BY_SA_named",
    "licensed under cc by nc 4 0": "CC_BY_NC_named",
    **{f"licensed under {article}creative commons attribution {kind}4 0 international": name for article in ("a ", "the ", "")
       for kind, name in (("", "CC_BY_named"), ("sharealike ", "CC_BY_SA_named"), ("noncommercial ", "CC_BY_NC_named"),
                          ("noderivatives ", "CC_BY_ND_named"), ("noncommercial noderivatives ", "CC_BY_NC_ND_named"),
                          ("noncommercial sharealike ", "CC_BY_NC_SA_named"))},
    "this is free and unencumbered software released into the public domain": "Unlicense_named",
    "all rights reserved": "reserved",
}

#: Rules, tried in this order: a sequence of identifiers and the licence that it means.
RULES = (
    ("Apache2_named,(Apache_comply,)?(Apache_copy,)?(Apache_as_is,)?", "Apache-2.0"),
    ("(MIT_named,)?MIT_grant,MIT_notice,(no_warranty,)?", "MIT"),
    ("MIT_named,", "MIT"),
    ("(BSD4_named,)?(reserved,)?BSD_grant,BSD_source,BSD_binary,BSD_advert,(BSD_endorse,)?", "BSD-4-Clause"),
    ("BSD4_named,", "BSD-4-Clause"),
    ("(BSD3_named,)?(reserved,)?BSD_grant,BSD_source,BSD_binary,BSD_endorse,", "BSD-3-Clause"),
    ("BSD3_named,", "BSD-3-Clause"),
    ("BSD2_named,", "BSD-2-Clause"),
    ("(reserved,)?BSD_grant,BSD_source,(BSD_binary,)?", "BSD-2-Clause"),
    ("(ISC_named,)?ISC_grant,(no_warranty,)?", "ISC"),
    ("ISC_named,", "ISC"),
    ("(Zlib_named,)?(Zlib_as_is,)?Zlib_origin,", "Zlib"),
    ("Zlib_named,", "Zlib"),
    ("(EPL2_named,)+", "EPL-2.0"),
    ("(CC0_named,)+", "CC0-1.0"),
    ("GPL3_or_later,", "GPL-3.0-or-later"),
    ("GPL2_or_later,", "GPL-2.0-or-later"),
    ("GPL3_named,", "GPL-3.0-only"),
    ("GPL2_named,", "GPL-2.0-only"),
    ("LGPL3_or_later,", "LGPL-3.0-or-later"),
    ("LGPL2_1_or_later,", "LGPL-2.1-or-later"),
    ("LGPL2_or_later,", "LGPL-2.0-or-later"),
    ("LGPL3_named,", "LGPL-3.0-only"),
    ("LGPL2_1_named,", "LGPL-2.1-only"),
    ("LGPL2_named,", "LGPL-2.0-only"),
    ("AGPL3_or_later,", "AGPL-3.0-or-later"),
    ("AGPL3_named,", "AGPL-3.0-only"),
    ("MPL2_named,", "MPL-2.0"),
    ("CC_BY_NC_ND_named,", "CC-BY-NC-ND-4.0"),
    ("CC_BY_NC_SA_named,", "CC-BY-NC-SA-4.0"),
    ("CC_BY_ND_named,", "CC-BY-ND-4.0"),
    ("CC_BY_NC_named,", "CC-BY-NC-4.0"),
    ("CC_BY_SA_named,", "CC-BY-SA-4.0"),
    ("CC_BY_named,", "CC-BY-4.0"),
    ("Unlicense_named,(no_warranty,)?", "Unlicense"),
    ("reserved,", "all rights reserved"),
)
#: What stands between words.
GAP = r"[^\p{L}\p{N}]+"
#: Any known sentence has one of these words.
HINT = rf"(?i)licen[sc]e|gplv|permission|redistribution|warranty|public{GAP}domain|all{GAP}(?:rights|advertising)|misrepresented"


def sentences(text: Column) -> Column:
    """Identifiers of the known sentences in a text, in order of place.  A longer
    sentence goes before a shorter one that starts at the same word."""
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), GAP, " "), F.lit(" "))
    starts = {}  # by first word, so that most words rule out all sentences at once
    for first, rest in (s.split(" ", 1) for s in sorted(SENTENCES, key=len, reverse=True)):
        starts.setdefault(first, []).append(rest)
    known = "|".join(f"{first} (?:{'|'.join(rests)})" for first, rests in starts.items())
    found = F.regexp_extract_all(words, F.lit(rf"(?<= )(?:{known})(?= )"), 0)
    names = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    return F.when(text.rlike(HINT), F.transform(found, lambda s: names[s])).otherwise(F.array().cast("array<string>"))


def licences(found: Column) -> Column:
    """What the rules make of a sequence of identifiers: ``licences``, in the order
    of the rules and each once, and ``unexplained``, the sentences that no rule took."""
    rules = F.array(*[F.struct(F.lit(f"(?<=,){p}").alias("pattern"), F.lit(name).alias("name")) for p, name in RULES])
    start = F.struct(F.concat(F.lit(","), F.array_join(F.transform(found, lambda s: F.concat(s, F.lit(","))), "")).alias("left"),
                     F.array().cast("array<string>").alias("names"))

    def apply(state: Column, rule: Column) -> Column:
        fits = F.regexp_like(state["left"], rule["pattern"])
        return F.struct(F.when(fits, F.regexp_replace(state["left"], rule["pattern"], ",")).otherwise(state["left"]).alias("left"),
                        F.when(fits, F.array_union(state["names"], F.array(rule["name"]))).otherwise(state["names"]).alias("names"))

    return let(F.aggregate(rules, start, apply), lambda end: F.struct(
        end["names"].alias("licences"), F.array_remove(F.split(end["left"], ","), "").alias("unexplained")))
