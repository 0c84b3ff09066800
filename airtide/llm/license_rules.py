"""Signatures of licenses, as families of names with their versions.

A signature is a line of words. ``(a|b)`` is a choice, ``[a]`` may be missing, and ``{v}`` stands for the version,
with or without the word before it. A signature with a version outranks one without. Names that are too common to count
alone, such as ``ruby``, count in an SPDX license identifier.
"""

from __future__ import annotations

#: (label, keyword that must occur, names, versions)
FAMILIES = [
    ("gpl", "public", "gnu general public licen[sc]e", "1 2 3"),
    ("gpl", "gpl", "[gnu] gpl", "1 2 3"),
    ("lgpl", "public", "gnu (lesser|library) general public licen[sc]e", "2 2.1 3"),
    ("lgpl", "lgpl", "[gnu] lgpl", "2 2.1 3"),
    ("agpl", "affero", "[gnu] affero general public licen[sc]e", "1 3"),
    ("agpl", "agpl", "[gnu] agpl", "1 3"),
    ("gfdl", "documentation", "gnu free documentation licen[sc]e", "1.1 1.2 1.3"),
    ("gfdl", "gfdl", "[gnu] gfdl", "1.1 1.2 1.3"),
    ("apache", "apache", "apache [software] licen[sc]e", "1 1.1 2"),
    ("apache", "asl", "asl", "1 1.1 2"),
    ("mpl", "mozilla", "mozilla public licen[sc]e", "1 1.1 2"),
    ("mpl", "mpl", "mpl", "1 1.1 2"),
    ("epl", "eclipse", "eclipse public licen[sc]e", "1 2"),
    ("eupl", "union", "european union public licen[sc]e", "1 1.1 1.2"),
    ("eupl", "eupl", "eupl", "1 1.1 1.2"),
    ("cddl", "common", "common development and distribution licen[sc]e", "1 1.1"),
    ("cddl", "cddl", "cddl", "1 1.1"),
    ("cpl", "common", "common public licen[sc]e", "0.5 1"),
    ("afl", "academic", "academic free licen[sc]e", "1.1 1.2 2 2.1 3"),
    ("osl", "open", "open software licen[sc]e", "1 1.1 2 2.1 3"),
    ("ofl", "font", "[sil] open font licen[sc]e", "1 1.1"),
    ("artistic", "artistic", "artistic licen[sc]e", "1 2"),
    ("ecl", "educational", "educational community licen[sc]e", "1 2"),
    ("lppl", "latex", "latex project public licen[sc]e", "1 1.1 1.2 1.3"),
    ("psf", "python", "python software foundation licen[sc]e", "2"),
    ("php", "php", "php licen[sc]e", "3 3.01"),
    ("zpl", "zope", "zope public licen[sc]e", "1.1 2 2.1"),
    ("bsl", "boost", "boost software licen[sc]e", "1"),
    ("busl", "business", "business source licen[sc]e", "1.1"),
    ("sspl", "server", "server side public licen[sc]e", "1"),
    ("odbl", "database", "open database licen[sc]e", "1"),
    ("cecill", "cecill", "cecill [licen[sc]e]", "1 1.1 2 2.1"),
    ("cc0", "cc0", "cc0", "1"),
    ("mit", "mit", "(under|of|by) the mit licen[sc]e", ""),
    ("mit", "mit", "mit licen[sc]e", ""),
    ("isc", "isc", "isc licen[sc]e", ""),
    ("zlib", "zlib", "zlib [libpng] licen[sc]e", ""),
    ("x11", "x11", "x11 licen[sc]e", ""),
    ("ncsa", "ncsa", "[university of illinois] ncsa open source licen[sc]e", ""),
    ("unlicense", "unlicense", "the unlicense", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e", ""),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e", ""),
    ("postgresql", "postgresql", "postgresql licen[sc]e", ""),
    ("ruby", "ruby", "ruby licen[sc]e", ""),
    ("bsd-2", "bsd", "(2|two|simplified) [clause] bsd [licen[sc]e]", ""),
    ("bsd-2", "bsd", "bsd (2|two) clause [licen[sc]e]", ""),
    ("bsd-3", "bsd", "(3|three|new|modified|revised) [clause] bsd [licen[sc]e]", ""),
    ("bsd-3", "bsd", "bsd (3|three) clause [licen[sc]e]", ""),
    ("bsd-4", "bsd", "(4|four|original) [clause] bsd [licen[sc]e]", ""),
    ("bsd-4", "bsd", "bsd (4|four) clause [licen[sc]e]", ""),
    ("bsd", "bsd", "bsd [style] licen[sc]e", ""),
    ("public-domain", "domain", "(in|into|to) the public domain", ""),
    ("all-rights-reserved", "reserved", "all rights reserved", ""),
]

#: Short names that are also written in one word with their version, as in ``GPLv3``.
JOINED = {"gpl", "lgpl", "agpl", "gfdl", "apache", "asl", "mpl", "eupl", "cddl", "cecill"}

#: (label, keyword that must occur, sentence, versions) from license texts and the notices that go with them.
SENTENCES = [
    *[(label, "published", f"{name} general public licen[sc]e as published by the free software foundation [either]", versions)
      for label, name, versions in (("gpl", "gnu", "1 2 3"), ("lgpl", "gnu (lesser|library)", "2 2.1 3"))],
    ("agpl", "published", "gnu affero general public licen[sc]e as published by the free software foundation [either]", "3"),
    ("ofl", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software", ""),
    ("bsl", "hereby", "permission is hereby granted free of charge to any person or organization", ""),
    ("mit", "hereby", "permission is hereby granted free of charge to any person", ""),
    ("isc", "permission", "permission to use copy modify and [or] distribute this software for any purpose", ""),
    ("bsd", "redistribution", "redistribution and use in source and binary forms", ""),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty", ""),
    ("unlicense", "unencumbered", "this is free and unencumbered software", ""),
]

#: (label, identifier, versions) of SPDX license identifiers that no name above covers.
IDENTIFIERS = [
    ("apache", "apache", "1 1.1 2"), ("epl", "epl", "1 2"), ("cpl", "cpl", "1"), ("afl", "afl", "1.1 1.2 2 2.1 3"),
    ("osl", "osl", "1 1.1 2 2.1 3"), ("ofl", "ofl", "1 1.1"), ("artistic", "artistic", "1 2"), ("ecl", "ecl", "1 2"),
    ("lppl", "lppl", "1 1.1 1.2 1.3"), ("psf", "(psf|python)", "2"), ("php", "php", "3 3.01"), ("zpl", "zpl", "1.1 2 2.1"),
    ("bsl", "bsl", "1"), ("busl", "busl", "1.1"), ("sspl", "sspl", "1"), ("odbl", "odbl", "1"), ("mit", "mit", ""),
    ("isc", "isc", ""), ("zlib", "zlib", ""), ("x11", "x11", ""), ("ncsa", "ncsa", ""), ("unlicense", "unlicense", ""),
    ("ms-pl", "ms pl", ""), ("ms-rl", "ms rl", ""), ("postgresql", "postgresql", ""), ("ruby", "ruby", ""), ("0bsd", "0bsd", ""),
]

#: One identifier after the tag or after another one, with the word that joins it to the next. A space goes before it.
IDENTIFIER = (r"(?:(?<=:identifier )|(?<=:(?:or|and|with) )(?<!^)\G)(\d+:[a-z0-9]+ "
              r"(?:\d+:(?:\d{1,3}|\d[a-z]|only|later|clause|by|nc|nd|sa|pl|rl|exception) |\d+:or \d+:later )*+"
              r"(?:\d+:(?:or|and|with) )?)")
TAGGED = "(?<=  )"

#: Terms of Creative Commons licenses: each is written in short and in full, in five versions.
CREATIVE_COMMONS = {
    "by": "attribution", "by-sa": "attribution share[ ]alike", "by-nd": "attribution no deriv(s|atives)",
    "by-nc": "attribution non[ ]commercial", "by-nc-sa": "attribution non[ ]commercial share[ ]alike",
    "by-nc-nd": "attribution non[ ]commercial no deriv(s|atives)",
}
CREATIVE_COMMONS_VERSIONS = "1 2 2.5 3 4"


def _word(word: str) -> str:
    return rf"\d+:{word} "


def signature(words: str, version: str = "", joined: bool = False) -> str:
    """Regular expression for a signature over numbered words such as ``" 0:mit 1:license "``.

    If ``joined``, the version begins in the last word of the name.
    """
    out = "(?<= )"
    if joined:
        words, _, last = words.rpartition(" ")
    for word in words.replace("share[ ]alike", "SHARE").replace("non[ ]commercial", "NONCOM").split():
        if word == "SHARE":
            out += rf"(?:{_word('share')}{_word('alike')}|{_word('sharealike')})"
        elif word == "NONCOM":
            out += rf"(?:{_word('non')}{_word('commercial')}|{_word('noncommercial')})"
        elif word.startswith("[") and word.endswith("]"):
            out += f"(?:{_word(word[1:-1])})?"
        else:
            out += _word(word.replace("(", "(?:"))
    if version:
        first, *rest = version.split(".")
        if joined:
            out += _word(f"{last}v?{first}")
        else:
            out += f"(?:{_word('licen[sc]e')})?(?:{_word('(?:version|v)')})?" + _word(f"v?{first}")
        out += "".join(_word(f"{part}[a-c]?") for part in rest) or rf"(?:{_word('0')})?(?!\d+:[1-9] )"
    return out


def rules() -> list[dict]:
    """All signatures in order: those with a version first. ``rank`` is 1 for them and 2 for bare names."""
    families = [*FAMILIES, *SENTENCES]
    for terms, name in CREATIVE_COMMONS.items():
        families.append((f"cc-{terms}", "cc", f"cc {terms.replace('-', ' ')}", CREATIVE_COMMONS_VERSIONS))
        families.append((f"cc-{terms}", "commons", f"creative commons {name}", CREATIVE_COMMONS_VERSIONS))
    found = [{"label": f"{label}-{v}", "keyword": f":{keyword} ", "pattern": signature(name, v), "rank": 1}
             for label, keyword, name, versions in families for v in versions.split()]
    found += [{"label": f"{label}-{v}", "keyword": f":{keyword}", "pattern": signature(name, v, joined=True), "rank": 1}
              for label, keyword, name, versions in [*FAMILIES, ("apache", "apache", "apache", "1 1.1 2")]
              if name.split()[-1] in JOINED for v in versions.split()]
    # The web server has the same name and versions, so the license's needs its full version and no server after it.
    found.append({"label": "apache-2", "keyword": ":apache ", "rank": 1, "pattern":
                  f"(?<= ){_word('apache')}{_word('v?2')}{_word('0')}" + r"(?!\d+:(?:\d|https?d? |web |server ))"})
    found += [{"label": f"{label}-{v}" if v else label, "keyword": ":identifier ", "rank": 1 if v else 2,
               "pattern": signature(name, v).replace("(?<= )", f"(?<= )(?={_word(name.split()[0])}){TAGGED}", 1)}
              for label, name, versions in IDENTIFIERS for v in versions.split() or [""]]
    found += [{"label": label, "keyword": f":{keyword} ", "pattern": signature(name), "rank": 2}
              for label, keyword, name, _ in families]
    return found
