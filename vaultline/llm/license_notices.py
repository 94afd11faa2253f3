"""License names and notices in texts, also misspelt ones.

Every notice may differ from the text by a number of edits that grows with
its length. Cut into one piece more than that, at least one piece must stand
in the text unchanged. One automaton finds all pieces of all notices in a
single pass; around each find, the notice is matched with a bounded number of
errors and the best match kept.

Texts and notices are compared as words: ASCII letters in lower case, digits
and non-ASCII characters, one space apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import islice, pairwise

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.llm.frames import map_texts

#: License names that are found as they stand, and their labels.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Words of common license names, notices and addresses, by label.
NOTICES = {
    "agpl": ["gnu affero general public license"],
    "apache": [
        "apache license version 2 0",
        "apache org licenses license 2 0",
        "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis",
    ],
    "artistic": ["artistic license 2 0"],
    "boost": ["boost software license"],
    "bsd": [
        "bsd license", "bsd 2 clause", "bsd 3 clause",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ],
    "cc-by": ["creative commons attribution", "creativecommons org licenses by"],
    "cc-by-nc": ["cc by nc", "creative commons attribution noncommercial", "creativecommons org licenses by nc"],
    "cc-by-nd": ["cc by nd", "creative commons attribution noderivatives", "creativecommons org licenses by nd"],
    "cc-by-sa": ["cc by sa", "creative commons attribution sharealike", "creativecommons org licenses by sa"],
    "cc0": ["cc0 1 0", "creativecommons org publicdomain zero"],
    "epl": ["eclipse public license"],
    "gfdl": ["gnu free documentation license"],
    "gpl": [
        "gnu general public license",
        "this program is free software you can redistribute it and or modify it under the terms of",
        "this program is distributed in the hope that it will be useful but without any warranty",
    ],
    "isc": ["isc license", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license"],
    "mit": [
        "released under the mit license", "licensed under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ],
    "mpl": ["mozilla public license"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "zlib": ["zlib license", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"],
}

#: Letters of a notice for each edit it may differ by, up to a number; short ones may not differ.
LETTERS_PER_EDIT = 10
MOST_EDITS = 6
LEAST_LETTERS = 20

#: Lower-cases A-Z and turns all other ASCII characters but digits into spaces.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


@dataclass(frozen=True)
class Notice:
    """A notice as words, spaces around it included, and the edits allowed."""

    label: str
    words: str
    edits: int
    is_name: bool

    @cached_property
    def pattern(self) -> regex.Pattern:
        return regex.compile(f"(?b)(?:{regex.escape(self.words, literal_spaces=True)}){{e<={self.edits}}}")

    def pieces(self) -> list[tuple[int, str]]:
        """Places and texts of one piece more than there may be edits."""
        cuts = [len(self.words) * i // (self.edits + 1) for i in range(self.edits + 2)]
        return [(a, self.words[a:b]) for a, b in pairwise(cuts)]


def _edits(words: str) -> int:
    return 0 if len(words) < LEAST_LETTERS else min(len(words) // LETTERS_PER_EDIT, MOST_EDITS)


@cache
def _search() -> tuple[list[Notice], ahocorasick.Automaton]:
    """All notices, and an automaton of their pieces that tells for each the
    notices it belongs to and its places in them."""
    notices = [Notice(label, f" {words} ", 0, True) for words, label in NAMES.items()]
    notices += [Notice(label, f" {words} ", _edits(words), False) for label, several in NOTICES.items() for words in several]
    owners: dict[str, list[tuple[int, int]]] = {}
    for number, notice in enumerate(notices):
        for at, piece in notice.pieces():
            owners.setdefault(piece, []).append((number, at))
    automaton = ahocorasick.Automaton()
    for piece, of in owners.items():
        automaton.add_word(piece, (len(piece), of))
    automaton.make_automaton()
    return notices, automaton


def _matches(words: str) -> list[tuple[int, int, int, Notice]]:
    """``(start, end, edits, notice)`` of every notice in the spaced words."""
    notices, automaton = _search()
    found = []
    settled = [0] * len(notices)  # up to where each notice has been matched
    for last, (size, owners) in automaton.iter(words):
        for number, at in owners:
            notice, begin = notices[number], last + 1 - size - at
            if not notice.edits:
                found.append((begin, last + 1, 0, notice))
            elif last >= settled[number]:
                area = max(begin - notice.edits, settled[number])
                match = notice.pattern.search(words, area, begin + len(notice.words) + notice.edits)
                if match:
                    settled[number] = match.end()
                    found.append((match.start(), match.end(), sum(match.fuzzy_counts), notice))
    return _clearest(sorted(found, key=lambda m: m[:3]))


def _clearest(found: list[tuple[int, int, int, Notice]]) -> list[tuple[int, int, int, Notice]]:
    """Drop a match with edits where a notice about as long or longer fits the
    same words with fewer: similar notices differ in few letters."""
    kept, ahead = [], 0
    longest = max((m[1] - m[0] for m in found), default=0)
    for start, end, edits, notice in found:
        while found[ahead][0] + longest <= start:
            ahead += 1
        better = False
        for other in islice(found, ahead, None):
            if other[0] >= end or better:
                break
            better = other[1] > start and other[2] < edits and len(other[3].words) + edits >= len(notice.words)
        if not better:
            kept.append((start, end, edits, notice))
    return kept


def find_notices(text: str) -> tuple[int, list[dict]]:
    """Number of words, and the license names and notices among them."""
    words = text.encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()
    spaced = f" {b' '.join(words).decode('utf-8', 'surrogatepass')} "
    found = _matches(spaced)
    if not found:
        return len(words), []
    spaces = [m.start() for m in re.finditer(" ", spaced)]
    places = [m.span() for m in _WORD.finditer(text)]
    notices = []
    for start, end, edits, notice in found:
        first, last = bisect_right(spaces, start) - 1, bisect_left(spaces, end - 1) - 1
        notices.append({
            "label": notice.label, "is_name": notice.is_name, "first_word": first, "last_word": last, "start": places[first][0],
            "end": places[last][1], "edits": edits, "likeness": 1 - edits / len(notice.words),
        })
    return len(words), notices


NOTICES_SCHEMA = (
    "n_words long, notices array<struct<label:string,is_name:boolean,first_word:int,last_word:int,start:int,end:int,edits:int,likeness:double>>"
)


def license_notices(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by ``n_words`` and ``notices``; other columns stay,
    except that these replace columns of the same names.

    A notice has its license's ``label``, whether it ``is_name`` (found as it
    stands, see ``NAMES``), its first and last word, its ``start`` and
    exclusive ``end`` in code points, the ``edits`` by which it differs, and
    its ``likeness`` from 0 to 1. NULL and empty texts have none; an empty
    table gives no rows.
    """
    return map_texts(docs, "text", find_notices, NOTICES_SCHEMA)


def labels_text(notices: Column) -> Column:
    """Distinct labels of the notices, sorted and comma-joined."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda x: x["label"]))), ",")
