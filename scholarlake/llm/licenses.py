"""License notices in documents, found by fingerprints and confirmed by alignment.

The notices to look for are known wordings: sentences that name a license, and
whole license texts. Their three-word shingles are winnowed (Schleimer et al.,
"Winnowing: local algorithms for document fingerprinting", 2003): of every few
neighbouring ones, the one with the least hash is kept in an inverted index. A
document whose words meet the index gets candidates, each with the place where
the notice would begin. A sequence alignment around that place then counts the
notice's words that are really there, in order, with a few changed, missing or
added. The words that tell licenses apart must all be there, and no others.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.llm.words import split_words, word_hashes
from scholarlake.session import reads

_GNU = {"gpl": ("", ("1", "2", "3")), "lgpl": ("Lesser ", ("2.1", "3")), "agpl": ("Affero ", ("3",))}
_GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
               "as published by the Free Software Foundation")
_CREATIVE_COMMONS = {"by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
                     "by-nc": "Attribution-NonCommercial", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
                     "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
# Licenses by the names that sentences give them.
_NAMED = {"apache-1.1": "Apache License 1.1", "apache-2.0": "Apache License 2.0", "artistic-2.0": "Artistic License 2.0",
          "bsd": "BSD License", "bsd-2-clause": "BSD 2-Clause License", "bsd-3-clause": "BSD 3-Clause License",
          "bsl-1.0": "Boost Software License 1.0", "epl-1.0": "Eclipse Public License 1.0",
          "epl-2.0": "Eclipse Public License 2.0", "isc": "ISC License", "mit": "MIT License",
          "mpl-1.1": "Mozilla Public License 1.1", "mpl-2.0": "Mozilla Public License 2.0",
          "mit-0": "MIT-0 License", "unlicense": "Unlicense", "zlib": "zlib License"}


def _sentences() -> dict[str, list[str]]:
    """The sentences by which texts state their license."""
    found = defaultdict(list, {
        "apache-2.0-header": ["you may not use this file except in compliance with the License. You may "
                              "obtain a copy of the License at"],
        "mit-permission": ["Permission is hereby granted, free of charge, to any person obtaining a copy of "
                           "this software and associated documentation files"],
        "bsd": ["Redistribution and use in source and binary forms, with or without modification, are "
                "permitted provided that the following conditions are met"],
        "lgpl-2.0": ["This work is licensed under the GNU Library General Public License, version 2"],
        "agpl-3.0": ["GNU Affero General Public License Version 3, 19 November 2007"],
        "cc0-1.0": ["Licensed under CC0 1.0", "Released into the public domain under CC0 1.0 Universal"],
    })
    for name, title in _NAMED.items():
        found[name].append(f"Released under the {title}")
    for version in ("1.1", "2.0"):
        found[f"apache-{version}"].append(f"Licensed under the Apache License, Version {version}")
        found[f"mpl-{version}"].append("This Source Code Form is subject to the terms of the Mozilla Public "
                                       f"License, v. {version}")
    for family, (kind, versions) in _GNU.items():
        found[f"{family}-header"].append(_GNU_HEADER.format(kind))
        for version in versions:
            found[f"{family}-{float(version)}"] += [
                f"Licensed under the GNU {kind}General Public License, version {version}",
                f"This work is licensed under the GNU {kind}General Public License, version {version}",
                f"{_GNU_HEADER.format(kind)}, either version {version} of the License"]
    for version in ("1.1", "1.2", "1.3"):
        found[f"gfdl-{version}"] += [
            f"This work is licensed under the GNU Free Documentation License, version {version}",
            "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU "
            f"Free Documentation License, Version {version}"]
    for short, title in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            found[f"cc-{short}-{version}"] += [
                f"Licensed under CC {short} {version}",
                f"This work is licensed under a Creative Commons {title} {version} "
                + ("International License" if version == "4.0" else "License")]
        found[f"cc-{short}-4.0"].append(
            f"the terms and conditions of this Creative Commons {title} 4.0 International Public License")
    for name in [n for n in found if n[-1].isdigit() or n in _NAMED and n != "bsd"]:
        found[name].append(f"SPDX-License-Identifier: {name}")
    return dict(found)


def known_notices() -> dict[str, list[str]]:
    """Every known wording by license: the sentences, and the whole texts kept beside this module."""
    found = _sentences()
    for file in resources.files("scholarlake.llm").joinpath("license_texts").iterdir():
        found.setdefault(file.name.removesuffix(".txt"), []).append(file.read_text(encoding="utf-8"))
    return found


# Words that make another license of the same wording; in sentences, names and numbers do so too.
VARIANTS = frozenset(b"lesser affero sharealike noncommercial noderivatives noderivs".split())
NAMES = VARIANTS | frozenset(
    b"general library sa nc nd cc0 apache artistic boost bsd eclipse isc mit mozilla unlicense zlib "
    b"gpl lgpl agpl gfdl mpl epl bsl 0bsd ncsa ofl".split())
# A number that goes on behind a notice, as in version 2.1 behind version 2.
_GOES_ON = re.compile(r"(?<=[0-9])\.0*[1-9]|-[0-9]")
SHINGLE_WORDS = 3
# Neighbouring shingles of which one enters the index, for sentences and for whole texts.
WINDOW, TEXT_WINDOW = 2, 8
# Words from which a notice counts as a whole text, and the share of its fingerprints that a
# document must have near one place to be compared with it.
TEXT_WORDS, TEXT_SHARE = 60, 0.25
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
MATCH_DDL = "doc_id long, license string, coverage double, start long, end long"


class NoticeIndex:
    """Word numbers of the notices and an inverted index of their fingerprints.

    A notice is known by its place in ``names`` and ``notices``.
    """

    def __init__(self, notices: Mapping[str, str | Sequence[str]]):
        self.ids: dict[bytes, int] = {word: i for i, word in enumerate(sorted(NAMES), 1)}
        known = [(name, split_words(text)) for name, texts in sorted(notices.items())
                 for text in ([texts] if isinstance(texts, str) else texts)]
        self.names = [name for name, _ in known]
        self.notices = [[self.ids.setdefault(w, len(self.ids) + 1) for w in words] for _, words in known]
        self.variants = {self.ids[w] for w in VARIANTS}
        self.telling = {i for w, i in self.ids.items() if w in NAMES or w.isdigit()}
        self.index, self.prints = defaultdict(set), [0] * len(known)
        for number, words in enumerate(self.notices):
            codes = self.codes(np.array(words, np.int64))
            order = word_hashes([str(c).encode() for c in codes])
            window = WINDOW if len(words) < TEXT_WORDS else TEXT_WINDOW
            places = {at + int(order[at:at + window].argmin())
                      for at in range(max(1, len(codes) - window + 1)) if len(codes)}
            self.prints[number] = len(places)
            for place in places:
                self.index[int(codes[place])].add((number, place))
        self.known = np.array([*sorted(self.index), np.iinfo(np.int64).max])

    def codes(self, ids: np.ndarray) -> np.ndarray:
        n = max(0, len(ids) - SHINGLE_WORDS + 1)
        parts = [ids[i:i + n] for i in range(SHINGLE_WORDS)]
        code = np.zeros(n, np.int64)
        for part in parts:
            code = code * (len(self.ids) + 1) + part
        return np.where(np.all([p > 0 for p in parts], axis=0), code, -1)

    def candidates(self, ids: np.ndarray) -> Iterator[tuple[int, int]]:
        """Notices that share fingerprints with a text, and where they would begin."""
        codes, begins = self.codes(ids), defaultdict(list)
        whole = np.flatnonzero(codes >= 0)
        for at in whole[self.known[np.searchsorted(self.known, codes[whole])] == codes[whole]]:
            for number, place in self.index[int(codes[at])]:
                begins[number].append(int(at) - place)
        for number, places in begins.items():
            size = len(self.notices[number])
            if size < TEXT_WORDS:
                yield from ((number, begin) for begin in set(places))
            else:
                yield from ((number, begin) for begin in dense_places(
                    np.array(sorted(places)), size, TEXT_SHARE * self.prints[number]))

    def same_license(self, number: int, part: np.ndarray) -> bool:
        """Whether a part of a text has the telling words of a notice, all of them and no others."""
        words = self.notices[number]
        telling = self.telling if len(words) < TEXT_WORDS else self.variants
        return [w for w in words if w in telling] == [w for w in part.tolist() if w in telling]


def align(notice: list[int], text: np.ndarray, begin: int, band: int) -> tuple[int, int, int]:
    """Most words of ``notice`` found in order near ``begin``, and the span they take.

    Word i of the notice may match a text word up to ``band`` places from
    ``begin`` + i. Returns (words found, first text word, word after the last).
    """
    none = (0, 0, 0)  # words found, minus the last text word, minus the first: fewest gaps win
    best = [none] * (2 * band + 1)
    for i, word in enumerate(notice):
        row = []
        for shift in range(2 * band + 1):
            at = begin + i + shift - band
            skipped = best[shift + 1] if shift < 2 * band else none
            found = max(skipped, row[-1] if row else none)
            if 0 <= at < len(text) and text[at] == word:
                n, _, first = best[shift]
                found = max(found, (n + 1, -at, first if n else -at))
            row.append(found)
        best = row
    n, last, first = max(best)
    return n, -first, 1 - last


def dense_places(begins: np.ndarray, size: int, least: float) -> Iterator[int]:
    """Where at least ``least`` of the sorted ``begins`` lie within an eighth of ``size``, most first.

    Places less than half of ``size`` apart count once.
    """
    while len(begins) and len(begins) >= least:
        near = np.searchsorted(begins, begins + size // 8, "right") - np.arange(len(begins))
        best = int(near.argmax())
        if near[best] < least:
            return
        yield int(begins[best])
        begins = begins[np.abs(begins - begins[best]) > size // 2]


def find_text(notice: list[int], text: np.ndarray, begin: int) -> tuple[int, int, int]:
    """As ``align``, for a whole license text, in which up to an eighth may have been put in or left out.

    The words found in order are counted with one bit for each word of the
    notice (Hyyrö, "Bit-parallel LCS-length computation revisited", 2004). The
    span goes on only as long as at least half of its words are found.
    """
    slack = len(notice) // 8
    low = max(0, begin - slack)
    part = text[low:max(0, begin + len(notice) + 2 * slack)].tolist()

    def reach(words: list[int], part: list[int]) -> tuple[int, int]:
        places, every = defaultdict(int), (1 << len(words)) - 1
        for i, word in enumerate(words):
            places[word] |= 1 << i
        free, best = every, (0, 0, 0)
        for size, word in enumerate(part, 1):
            hit = free & places.get(word, 0)
            if hit:
                free = (free + hit | free - hit) & every
                n = len(words) - free.bit_count()
                best = max(best, (2 * n - size, n, size))
        return best[1:]

    _, end = reach(notice, part)
    n, size = reach(notice[::-1], part[:end][::-1])
    return n, low + end - size, low + end


def find_notices(documents: DataFrame, notices: Mapping[str, str | Sequence[str]] | None = None, *,
                 coverage: float = 0.8, band: int = 3) -> DataFrame:
    """(doc_id, license, coverage, start, end), one row per notice found.

    ``notices`` has one or more wordings for each license. At least ``coverage``
    of the notice's words are there; ``start`` and ``end`` are code points. Where
    notices overlap, the one wins that has most words found beyond those missing,
    then the better covered, then the first by name. Null and empty texts have
    none, repeated rows give repeated results, other columns are ignored, and an
    empty table gives an empty result.
    """
    index = NoticeIndex(known_notices() if notices is None else notices)

    def search(text: str) -> Iterator[tuple[str, float, int, int]]:
        get = index.ids.get
        ids = np.array([get(w, 0) for w in split_words(text)], np.int64)
        found, places = [], None
        for number, begin in index.candidates(ids):
            words = index.notices[number]
            n, first, last = (align(words, ids, begin, band) if len(words) < TEXT_WORDS
                              else find_text(words, ids, begin))
            if n >= coverage * len(words) and index.same_license(number, ids[first:last]):
                places = places or [m.span() for m in _WORD.finditer(text)]
                if not _GOES_ON.match(text, places[last - 1][1]):
                    found.append((len(words) - 2 * n, -n / len(words), index.names[number], first, last))
        taken = []
        for _, share, name, first, last in sorted(found):
            if all(last <= a or b <= first for a, b in taken):
                taken.append((first, last))
                yield name, -share, places[first][0], places[last - 1][1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(doc, *match) for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for match in search(text or "")]
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "license", "coverage", "start", "end"), r)) for r in rows],
                pa.schema([("doc_id", pa.int64()), ("license", pa.string()), ("coverage", pa.float64()),
                           ("start", pa.int64()), ("end", pa.int64())]))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, MATCH_DDL)


@reads("documents")
def license_notices(documents: DataFrame) -> DataFrame:
    """Every known license notice in the whole corpus."""
    return find_notices(documents)
